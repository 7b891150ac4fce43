"""DuckDB SQL equivalent of the weather code forecast."""

from skygauge.operators.readings_sql import hourly_readings_sql

CODE_OUTLOOK_SQL = f"""
WITH RECURSIVE hours AS (
    SELECT station_id, hour, weather_code AS code FROM {hourly_readings_sql("weather_docs", "doc_id")}
    WHERE weather_code IS NOT NULL
), moves AS (
    SELECT a.code AS from_code, b.code AS to_code, count(*) AS seen
    FROM hours AS a JOIN hours AS b
      ON a.station_id = b.station_id AND b.hour = a.hour + INTERVAL 1 HOUR
    GROUP BY ALL
), cells AS (
    SELECT code AS from_code, unnest((SELECT list(DISTINCT code) FROM hours)) AS to_code
    FROM hours GROUP BY code
), matrix AS (
    SELECT from_code, to_code,
           coalesce(coalesce(seen, 0) / sum(seen) OVER (PARTITION BY from_code),
                    (from_code = to_code)::INT) AS probability
    FROM cells LEFT JOIN moves USING (from_code, to_code)
), ahead AS (
    SELECT from_code, to_code, 1 AS hours_ahead, probability FROM matrix
    UNION ALL
    SELECT a.from_code, m.to_code, a.hours_ahead + 1, sum(a.probability * m.probability)
    FROM ahead AS a JOIN matrix AS m ON a.to_code = m.from_code
    WHERE a.hours_ahead < 24 GROUP BY ALL)
SELECT * FROM ahead
"""
