"""DuckDB SQL equivalent of exploding API responses, as subqueries for use in job queries."""

from skygauge.schema import MEASURES

IS_ALIGNED_SQL = " AND ".join(f"len({name}) = len(times)" for name in MEASURES)

WITH_TIMES_SQL = """(
    SELECT *, CASE WHEN interval_s > 0 THEN range(time_start, time_end, interval_s) END AS times
    FROM (SELECT DISTINCT ON (response_id) * FROM api_responses))"""

RECORDS_SQL = f"""(
    SELECT response_id, station_id, request_date, fetched_at,
           make_timestamp(unnest(times) * 1000000) AS date,
           {", ".join(f"unnest({name}) AS {name}" for name in MEASURES)}
    FROM {WITH_TIMES_SQL} WHERE {IS_ALIGNED_SQL})"""
