"""DuckDB SQL equivalents of the data quality jobs."""

from itertools import combinations

from skygauge.operators.readings_sql import (
    DISTINCT_READINGS_SQL,
    TEMPERATURE_READINGS_SQL,
)
from skygauge.plans.quality import CONTINUOUS_MEASURES
from skygauge.schema import MEASURES

MEASURE_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS measure, count(*) FILTER (x IS NULL) AS null_count,
       count(*) FILTER (isnan(x)) AS nan_count, count(*) FILTER (isinf(x)) AS infinite_count,
       count(finite) AS finite_count, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM (SELECT {name}::DOUBLE AS x, CASE WHEN isfinite(x) THEN x END AS finite FROM weather_rows)"""
    for name in MEASURES
)

CORRELATIONS_SQL = f"WITH readings AS {DISTINCT_READINGS_SQL}" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pairs,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM readings WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in combinations(CONTINUOUS_MEASURES, 2)
)

ANOMALIES_SQL = f"""
SELECT station_id, date, temperature_2m, avg(temperature_2m) OVER season AS usual_temperature,
       (temperature_2m - usual_temperature) / stddev_samp(temperature_2m) OVER season AS z_score
FROM {TEMPERATURE_READINGS_SQL}
WINDOW season AS (PARTITION BY station_id, month(date))
QUALIFY count(*) OVER season >= 24 AND count(DISTINCT temperature_2m) OVER season > 1
    AND abs(z_score) > 3
"""

SENSOR_FAULTS_SQL = f"""
WITH neighbours AS (
    SELECT station_id, date, temperature_2m AS own,
           CASE WHEN date - lag(date) OVER series <= INTERVAL 2 HOURS
                THEN lag(temperature_2m) OVER series END AS earlier,
           CASE WHEN lead(date) OVER series - date <= INTERVAL 2 HOURS
                THEN lead(temperature_2m) OVER series END AS later
    FROM {TEMPERATURE_READINGS_SQL} WINDOW series AS (PARTITION BY station_id ORDER BY date)
), chains AS (
    SELECT *, count(*) FILTER (own IS DISTINCT FROM earlier)
              OVER (PARTITION BY station_id ORDER BY date) AS chain
    FROM neighbours)
SELECT station_id, date, 'range' AS fault FROM {DISTINCT_READINGS_SQL}
WHERE isfinite(temperature_2m) AND temperature_2m NOT BETWEEN -90 AND 60
   OR isfinite(relative_humidity_2m) AND relative_humidity_2m NOT BETWEEN 0 AND 100
   OR isfinite(rain) AND rain < 0
UNION ALL
SELECT station_id, date, 'spike' FROM neighbours
WHERE own - earlier > 10 AND own - later > 10 OR earlier - own > 10 AND later - own > 10
UNION ALL
SELECT station_id, date, 'stuck' FROM chains WINDOW whole AS (PARTITION BY station_id, chain)
QUALIFY max(date) OVER whole - min(date) OVER whole >= INTERVAL 5 HOURS
"""

STATION_COVERAGE_SQL = """
WITH docs AS (
    SELECT station_id, date_trunc('hour', date) AS hour,
           date_diff('hour', hour, lead(hour) OVER (PARTITION BY station_id ORDER BY date)) AS step
    FROM weather_docs WHERE station_id IS NOT NULL)
SELECT station_id, station_id IN (SELECT station_id FROM stations) AS listed,
       count(hour) AS doc_count, count(DISTINCT hour) AS hours,
       min(hour) AS first_hour, max(hour) AS last_hour,
       hours / (date_diff('hour', first_hour, last_hour) + 1) AS completeness,
       CASE WHEN hours > 0 THEN greatest(max(step) - 1, 0) END AS longest_gap_hours
FROM (SELECT station_id, hour, step FROM docs FULL JOIN stations USING (station_id))
GROUP BY station_id
"""
