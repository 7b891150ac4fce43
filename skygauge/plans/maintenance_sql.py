"""DuckDB SQL equivalents of the maintenance jobs."""

from skygauge.operators.messages_sql import INDEX_MEASURES_SQL, index_value_sql
from skygauge.operators.readings_sql import DISTINCT_READINGS_SQL
from skygauge.schema import MEASURES, TABLE_TYPES

COMPACTED_INDEX_SQL = f"""
SELECT *, count(*) OVER reading AS copies,
       count(DISTINCT ({", ".join(MEASURES)})) OVER reading > 1 AS revised
FROM weather_docs
WINDOW reading AS (PARTITION BY station_id, date, CASE WHEN station_id IS NULL THEN doc_id END)
QUALIFY doc_id = max(doc_id) OVER reading
"""

_MISMATCHED_MEASURES_SQL = ", ".join(
    f"CASE WHEN d.{m} IS DISTINCT FROM r.{m} THEN '{m}' END" for m in MEASURES
)

STORE_DIFFERENCES_SQL = f"""
WITH d AS (
    SELECT station_id, date, doc_id, {INDEX_MEASURES_SQL} FROM weather_docs
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY doc_id DESC) = 1
), r AS (SELECT station_id, date, id AS row_id, {INDEX_MEASURES_SQL} FROM {DISTINCT_READINGS_SQL})
SELECT station_id, date,
       CASE WHEN row_id IS NULL THEN 'only_index' WHEN doc_id IS NULL THEN 'only_table'
            ELSE 'differs' END AS finding,
       doc_id, row_id, CASE WHEN finding = 'differs' THEN concat_ws(',', {_MISMATCHED_MEASURES_SQL}) END AS fields
FROM d FULL JOIN r USING (station_id, date) WHERE fields IS DISTINCT FROM ''
"""

# The missing readings inserted to reconcile the index and the table, excluding generated IDs.
HEALED_READINGS_SQL = f"""
SELECT station_id, date, 'table' AS target, doc_id AS source_id,
       {", ".join(f"{name}::{sql_type} AS {name}" for name, sql_type in TABLE_TYPES.items())}
FROM weather_docs ANTI JOIN weather_rows USING (station_id, date) WHERE station_id IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY station_id, date)
UNION ALL
SELECT station_id, date, 'index', id, {", ".join(map(index_value_sql, MEASURES))}
FROM {DISTINCT_READINGS_SQL} ANTI JOIN weather_docs USING (station_id, date)
WHERE temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL
  AND {" AND ".join(f"({m} IS NULL OR {index_value_sql(m)} IS NOT NULL)" for m in MEASURES)}
"""
