"""DuckDB SQL equivalents of the warehouse loads."""

from skygauge.operators.readings_sql import DISTINCT_READINGS_SQL, with_region_sql
from skygauge.schema import MEASURES
from skygauge.streaming.ingest_sql import LOADED_ROWS_SQL

ALL_ROWS_SQL = "SELECT * FROM weather_rows"

STAR_READINGS_SQL = f"""
SELECT station_id, date, id AS source_id, strftime(date, '%Y%m%d')::INT AS day_key, region,
       coalesce(condition_group, 'unknown') AS condition_group,
       {", ".join(f"CASE WHEN isfinite(f.{m}) THEN f.{m} END AS {m}" for m in MEASURES)}
FROM {with_region_sql(DISTINCT_READINGS_SQL)} AS f LEFT JOIN weather_codes USING (weather_code)
"""

DAILY_REPORT_SQL = f"""
WITH facts AS (
    SELECT * FROM (
        SELECT * FROM ({LOADED_ROWS_SQL}) JOIN weather_messages USING (message_id, station_id)
        UNION ALL BY NAME FROM {DISTINCT_READINGS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY received_at DESC NULLS LAST, message_id DESC) = 1)
SELECT region, date::DATE AS day, coalesce(condition_group, 'unknown') AS condition_group,
       count(*) AS facts, count(message_id) AS from_topic, count(DISTINCT station_id) AS stations,
       avg(temperature_2m) FILTER (isfinite(temperature_2m)) AS avg_temperature,
       avg(relative_humidity_2m) FILTER (isfinite(relative_humidity_2m)) AS avg_humidity,
       max(rain) FILTER (isfinite(rain)) AS max_rain
FROM {with_region_sql("facts")} LEFT JOIN weather_codes USING (weather_code) GROUP BY ALL
"""
