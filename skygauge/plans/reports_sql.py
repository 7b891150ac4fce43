"""DuckDB SQL equivalents of the station and region reports."""

from skygauge.operators.readings_sql import (
    TEMPERATURE_READINGS_SQL,
    WET_HOURS_SQL,
    hourly_readings_sql,
    with_region_sql,
)
from skygauge.plans.search_sql import RECENT_DOCUMENTS_SQL

REGION_ROLLUP_SQL = f"""
WITH hours AS (
    SELECT *, region AS home, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS month
    FROM {with_region_sql(hourly_readings_sql("weather_rows", "id"))})
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year'
            WHEN home IS NOT NULL THEN 'region' ELSE 'total' END AS level,
       coalesce(home, 'all') AS region, coalesce(month, year, 'all') AS period,
       count(*) AS hours, count(DISTINCT station_id) AS stations,
       avg(temperature_2m) FILTER (isfinite(temperature_2m)) AS avg_temperature,
       avg((rain > 0)::INT) FILTER (isfinite(rain)) AS rainy_share
FROM hours GROUP BY ROLLUP (home, year, month) HAVING count(*) > 0
"""

TOP_RAIN_DAYS_SQL = f"""
WITH days AS (
    SELECT station_id, hour::DATE AS day, round(sum(rain), 2) AS total_rain,
           count(*)::INT AS rainy_hours
    FROM {WET_HOURS_SQL} GROUP BY ALL)
SELECT row_number() OVER (ORDER BY total_rain DESC, day, station_id)::INT AS position, *
FROM days QUALIFY position <= 5
"""

DAILY_EXTREMES_SQL = f"""
SELECT station_id, timezone('America/New_York', timezone('UTC', date))::DATE AS local_day,
       count(*) AS readings,
       max(temperature_2m) AS max_temperature,
       first(date ORDER BY temperature_2m DESC, date) AS max_at,
       min(temperature_2m) AS min_temperature,
       first(date ORDER BY temperature_2m, date) AS min_at
FROM {TEMPERATURE_READINGS_SQL} GROUP BY ALL
"""

RECENT_RAIN_SQL = f"""
WITH docs AS (
    SELECT *, date::DATE AS day, isfinite(rain) AND rain > 0 AS rainy
    FROM {with_region_sql(f"({RECENT_DOCUMENTS_SQL})")}
), days AS (
    SELECT region, DATE '2023-11-30' + unnest(range(31))::INT AS day FROM docs GROUP BY region
), codes AS (
    SELECT region, day, weather_code AS top_code FROM docs
    WHERE rainy AND weather_code IS NOT NULL GROUP BY region, day, weather_code
    QUALIFY row_number() OVER (PARTITION BY region, day ORDER BY count(*) DESC, weather_code) = 1)
SELECT region, day, count(doc_id) AS doc_count, count(*) FILTER (rainy) AS rainy_docs,
       max(rain::DOUBLE) FILTER (rainy) AS max_rain, top_code
FROM days LEFT JOIN docs USING (region, day) LEFT JOIN codes USING (region, day) GROUP BY ALL
"""

MONTHLY_CONDITIONS_SQL = """
WITH counts AS (
    SELECT station_id, date_trunc('month', date)::DATE AS month, weather_code,
           count(*) AS doc_count,
           avg(temperature_2m::DOUBLE) FILTER (isfinite(temperature_2m)) AS avg_temperature
    FROM weather_docs WHERE station_id IS NOT NULL AND weather_code IS NOT NULL GROUP BY ALL)
SELECT station_id, month,
       row_number() OVER (in_month ORDER BY doc_count DESC, weather_code)::INT AS position,
       counts.weather_code, label, doc_count, doc_count / sum(doc_count) OVER in_month AS share,
       avg_temperature
FROM counts LEFT JOIN weather_codes USING (weather_code)
WINDOW in_month AS (PARTITION BY station_id, month) QUALIFY position <= 3
"""

STATION_HISTOGRAMS_SQL = """
WITH docs AS (
    SELECT station_id, floor(temperature_2m::DOUBLE / 5)::BIGINT * 5 AS bucket, doc_id
    FROM weather_docs WHERE station_id IS NOT NULL AND isfinite(temperature_2m)
), buckets AS (
    SELECT station_id, unnest(generate_series(min(bucket), max(bucket), 5)) AS bucket
    FROM docs GROUP BY station_id
), counts AS (
    SELECT station_id, bucket, count(doc_id) AS doc_count
    FROM buckets LEFT JOIN docs USING (station_id, bucket) GROUP BY ALL)
SELECT *, sum(doc_count) OVER (PARTITION BY station_id ORDER BY bucket)
          / sum(doc_count) OVER (PARTITION BY station_id) AS cumulative_share
FROM counts
"""

WIND_ROSE_SQL = f"""
WITH directions AS (
    SELECT region, unnest([10, 100]) AS height_m,
           unnest([wind_direction_10m, wind_direction_100m]) AS direction
    FROM {with_region_sql("weather_docs")}
), used AS (
    SELECT *, floor((direction + 11.25) / 22.5)::INT % 16 AS sector
    FROM directions WHERE direction BETWEEN 0 AND 360
), sectors AS (
    SELECT region, height_m, unnest(range(16))::INT AS sector, count(*) AS total
    FROM used GROUP BY region, height_m)
SELECT region, height_m, sector, count(direction) AS doc_count,
       count(direction) / any_value(total) AS share
FROM sectors LEFT JOIN used USING (region, height_m, sector) GROUP BY ALL
"""
