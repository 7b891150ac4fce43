"""DuckDB SQL equivalents of the jobs that load weather API responses."""

from skygauge.operators.messages_sql import INDEX_MEASURES_SQL
from skygauge.operators.responses_sql import RECORDS_SQL
from skygauge.plans.search_sql import daily_trend_sql
from skygauge.schema import MEASURES

_MEASURE_COLUMNS_SQL = ", ".join(MEASURES)
_ALL_MEASURES_PRESENT_SQL = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)

PUBLISHED_MESSAGES_SQL = f"""
SELECT response_id, station_id, strftime(date, '%Y-%m-%d %H:%M:%S') AS date, {_MEASURE_COLUMNS_SQL}
FROM {RECORDS_SQL}
WHERE request_date BETWEEN DATE '2020-01-01' AND DATE '2024-01-01' AND {_ALL_MEASURES_PRESENT_SQL}
"""

# The receipts, excluding the partitions and offsets assigned by the topic.
RECEIPTS_SQL = f"""
SELECT response_id, strftime(date, '%Y-%m-%d %H:%M:%S') AS date, station_id,
       if({_ALL_MEASURES_PRESENT_SQL}, 'delivered', 'invalid') AS outcome,
       if(outcome = 'delivered', 'WEATHER', NULL) AS topic
FROM {RECORDS_SQL} WHERE request_date BETWEEN DATE '2020-01-01' AND DATE '2024-01-01'
"""

PUBLISHED_TREND_SQL = daily_trend_sql(
    f"""(SELECT date::TIMESTAMP AS date, {INDEX_MEASURES_SQL} FROM ({PUBLISHED_MESSAGES_SQL}))
    WHERE {_ALL_MEASURES_PRESENT_SQL}"""
)

_TABLE_MEASURES_SQL = ", ".join(
    (
        f"try_cast(round({name}) AS INT) AS {name}"
        if name == "weather_code"
        else f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    )
    for name in MEASURES
)

BACKFILLED_READINGS_SQL = f"""
SELECT station_id, date, response_id, {_TABLE_MEASURES_SQL} FROM {RECORDS_SQL}
QUALIFY row_number() OVER (
    PARTITION BY station_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
"""
