"""DuckDB reference queries for the live views' contents once the topic is fully consumed."""

from skygauge.operators.messages_sql import (
    VALIDATED_MESSAGES_SQL,
    INDEXABLE_MESSAGES_SQL,
    INDEX_MEASURES_SQL,
    TIMELY_MESSAGES_SQL,
)
from skygauge.operators.readings_sql import with_region_sql

DAILY_TEMPERATURE_SQL = f"""
SELECT date::DATE AS day, count(*) AS messages, avg(temperature_2m) AS avg_temperature,
       min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature
FROM {INDEXABLE_MESSAGES_SQL} GROUP BY ALL
"""

CODE_RANKING_SQL = f"""
WITH codes AS (
    SELECT trunc(weather_code)::INT AS weather_code, count(*) AS messages,
           avg(temperature_2m) AS avg_temperature
    FROM {INDEXABLE_MESSAGES_SQL} WHERE weather_code IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY messages DESC, weather_code)::INT AS position, *
FROM codes QUALIFY position <= 10
"""

CURRENT_CONDITIONS_SQL = f"""
SELECT station_id, message_id, date, {INDEX_MEASURES_SQL}
FROM {INDEXABLE_MESSAGES_SQL} WHERE station_id IS NOT NULL AND date <= received_at
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY date DESC, received_at DESC, message_id DESC) = 1
"""

ERROR_RATES_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'decode_error') AS decode_errors,
       count(*) FILTER (status = 'validation_error') AS validation_errors,
       count(*) FILTER (status = 'processing_error') AS processing_errors,
       1 - ok / count(*) AS error_rate
FROM {VALIDATED_MESSAGES_SQL} GROUP BY 1
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT station_id, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 300) AS on_time,
       count(*) FILTER (delay > 300 AND delay <= 172800) AS late,
       count(*) FILTER (delay > 172800) AS too_late, max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(date)) / 1e6 AS delay FROM {INDEXABLE_MESSAGES_SQL})
WHERE station_id IS NOT NULL GROUP BY ALL
"""

SLIDING_RAIN_SQL = f"""
WITH hours AS (
    SELECT station_id, date_trunc('hour', date) AS hour, max(rain) AS rain
    FROM {TIMELY_MESSAGES_SQL} WHERE rain > 0 GROUP BY ALL
), windows AS (
    SELECT *, time_bucket(INTERVAL 3 HOURS, hour) - to_hours(unnest([0, 3])) AS window_start
    FROM hours)
SELECT station_id, window_start, count(*)::INT AS wet_hours, sum(rain) AS total_rain
FROM windows GROUP BY ALL
"""

REGION_HOURLY_SQL = f"""
SELECT region, date_trunc('hour', date) AS hour_start,
       coalesce(condition_group, 'unknown') AS condition_group, count(*) AS messages,
       count(DISTINCT station_id) AS stations, avg(temperature_2m) AS avg_temperature
FROM {with_region_sql(TIMELY_MESSAGES_SQL)} AS m
LEFT JOIN weather_codes AS c ON c.weather_code = trunc(m.weather_code)
GROUP BY 1, 2, 3
"""

STATION_SESSIONS_SQL = """
WITH silences AS (
    SELECT station_id, received_at,
           received_at - lag(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS gap
    FROM weather_messages WHERE station_id IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 3 HOURS)
              OVER (PARTITION BY station_id ORDER BY received_at) AS session
    FROM silences)
SELECT station_id, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS messages
FROM sessions GROUP BY station_id, session
"""

FROST_ALERTS_SQL = f"""
WITH readings AS (
    SELECT station_id, date, temperature_2m FROM {TIMELY_MESSAGES_SQL}
    WHERE temperature_2m BETWEEN -90 AND 60
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY received_at DESC, message_id DESC) = 1
), next_thaws AS (
    SELECT *, min(date) FILTER (temperature_2m >= 2)
              OVER (PARTITION BY station_id ORDER BY date DESC) AS closed_at
    FROM readings)
SELECT station_id, min(date) AS opened_at, closed_at, min(temperature_2m) AS min_temperature
FROM next_thaws WHERE temperature_2m <= 0 GROUP BY ALL
"""
