"""DuckDB SQL equivalents of the time series jobs."""

from skygauge.operators.readings_sql import TEMPERATURE_READINGS_SQL, WET_HOURS_SQL

HOURLY_SERIES_SQL = f"""
WITH observed AS (
    SELECT station_id, date_trunc('hour', date) AS hour_start, avg(temperature_2m) AS temperature
    FROM {TEMPERATURE_READINGS_SQL} GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS distance,
           lead(temperature) OVER series AS next_temperature
    FROM observed WINDOW series AS (PARTITION BY station_id ORDER BY hour_start))
SELECT *, false AS filled FROM observed
UNION ALL
SELECT station_id, hour_start + to_hours(step),
       temperature + (next_temperature - temperature) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 13)
"""

ROLLING_TREND_SQL = f"""
SELECT station_id, date, count(*) OVER past_day AS readings,
       avg(temperature_2m) OVER past_day AS avg_temperature,
       min(temperature_2m) OVER past_day AS min_temperature,
       max(temperature_2m) OVER past_day AS max_temperature
FROM {TEMPERATURE_READINGS_SQL}
WINDOW past_day AS (
    PARTITION BY station_id ORDER BY epoch_us(date)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

RAIN_SPELLS_SQL = f"""
WITH runs AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour)) AS run
    FROM {WET_HOURS_SQL})
SELECT station_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*)::INT AS hours,
       sum(rain) AS total_rain, max(rain) AS peak_rain
FROM runs GROUP BY station_id, run
"""
