"""DuckDB SQL equivalents of the fetch planning jobs."""

from skygauge.operators.responses_sql import IS_ALIGNED_SQL, RECORDS_SQL, WITH_TIMES_SQL
from skygauge.schema import MEASURES

_MEASURE_COLUMNS_SQL = ", ".join(MEASURES)

_UNFETCHED_DAYS_SQL = """(
    SELECT station_id, DATE '2020-01-01' + unnest(range(1462))::INT AS day
    FROM stations WHERE feed = 'api'
    EXCEPT SELECT station_id, request_date FROM api_responses WHERE len(temperature_2m) > 0)"""

RESPONSE_AUDIT_SQL = f"""
SELECT response_id, station_id, request_date, len(times) AS points,
       len([x FOR x IN flatten([{_MEASURE_COLUMNS_SQL}]) IF x IS NULL OR NOT isfinite(x)]) AS missing_values,
       CASE WHEN points IS NULL THEN 'no_axis' WHEN points = 0 THEN 'empty'
            WHEN ({IS_ALIGNED_SQL}) IS NOT TRUE THEN 'ragged'
            WHEN missing_values > 0 THEN 'holes' ELSE 'ok' END AS status
FROM {WITH_TIMES_SQL}
"""

MISSING_DAYS_SQL = f"""
WITH runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INT AS run
    FROM {_UNFETCHED_DAYS_SQL})
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM runs GROUP BY station_id, run
"""

PENDING_REQUESTS_SQL = f"""
SELECT station_id, latitude, longitude, day AS request_date,
       timezone('UTC', timezone('America/New_York', day::TIMESTAMP)) AS starts_at,
       timezone('UTC', timezone('America/New_York', (day + 1)::TIMESTAMP)) AS ends_at,
       date_diff('hour', starts_at, ends_at)::INT AS hours
FROM {_UNFETCHED_DAYS_SQL} JOIN stations USING (station_id)
"""

REVISIONS_SQL = f"""
WITH fetched AS (
    SELECT station_id, date, fetched_at, response_id, unnest({list(MEASURES)}) AS measure,
           unnest([CASE WHEN isfinite(x) THEN x END FOR x IN [{_MEASURE_COLUMNS_SQL}]]) AS value
    FROM {RECORDS_SQL}
), compared AS (
    SELECT measure, first(value ORDER BY fetched_at, response_id) AS earlier,
           last(value ORDER BY fetched_at, response_id) AS later
    FROM fetched GROUP BY station_id, date, measure HAVING count(DISTINCT response_id) > 1)
SELECT measure, count(*) AS refetched, count(*) FILTER (later != earlier) AS changed,
       count(later) FILTER (earlier IS NULL) AS filled,
       count(earlier) FILTER (later IS NULL) AS lost,
       avg(abs(later - earlier)) FILTER (later != earlier) AS avg_change,
       max(abs(later - earlier)) FILTER (later != earlier) AS max_change
FROM compared GROUP BY measure
"""
