"""DuckDB reference queries for the ingest jobs' output once the topic is fully consumed."""

from skygauge.operators.messages_sql import (
    VALIDATED_MESSAGES_SQL,
    INDEXABLE_MESSAGES_SQL,
    INDEX_MEASURES_SQL,
    INSERTABLE_MESSAGES_SQL,
)
from skygauge.operators.readings_sql import DISTINCT_READINGS_SQL
from skygauge.plans.lag_sql import COMMITTED_OFFSETS_SQL
from skygauge.schema import MEASURES


def _measure_columns_sql(weather_code_expr: str) -> str:
    return ", ".join(
        f"{weather_code_expr} AS {m}" if m == "weather_code" else m for m in MEASURES
    )


_INTEGER_WEATHER_CODE_SQL = (
    "if(weather_code = trunc(weather_code), try_cast(weather_code AS BIGINT), NULL)"
)
_TABLE_MEASURES_SQL = _measure_columns_sql("round(weather_code)::INT")

ARCHIVED_RECORDS_SQL = f"""
SELECT station_id, nullif(trim(date_content), '') AS date, {_measure_columns_sql(_INTEGER_WEATHER_CODE_SQL)}
FROM {VALIDATED_MESSAGES_SQL}
"""

INDEXED_DOCUMENTS_SQL = f"SELECT message_id, station_id, date, {INDEX_MEASURES_SQL} FROM {INDEXABLE_MESSAGES_SQL}"

# Rows of the relational table, excluding the generated id.
LOADED_ROWS_SQL = f"SELECT message_id, station_id, date, {_TABLE_MEASURES_SQL} FROM {INSERTABLE_MESSAGES_SQL}"

SINK_SUMMARY_SQL = " UNION ALL ".join(
    f"""
SELECT '{sink}' AS sink, count(*) AS stored,
       (SELECT count(*) FROM weather_messages) - count(*) AS refused,
       count(DISTINCT station_id) AS stations,
       avg(temperature_2m::DOUBLE) FILTER (isfinite(temperature_2m)) AS avg_temperature
FROM ({stored_sql})"""
    for sink, stored_sql in [
        ("csv", ARCHIVED_RECORDS_SQL),
        ("index", INDEXED_DOCUMENTS_SQL),
        ("table", LOADED_ROWS_SQL),
    ]
)

DELIVERY_TOTALS_SQL = f"""
WITH outcomes AS (
    SELECT unnest(['created', 'processing_error', 'decode_error', 'validation_error',
                   'index_error']) AS outcome
), delivered AS (
    SELECT CASE WHEN indexable THEN 'created' WHEN status = 'ok' THEN 'index_error'
                ELSE status END AS outcome, message_id, value
    FROM {VALIDATED_MESSAGES_SQL})
SELECT outcome, count(message_id) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM outcomes LEFT JOIN delivered USING (outcome) GROUP BY outcome
"""

UPSERTED_READINGS_SQL = f"""
SELECT * EXCLUDE (received_at) FROM (
    SELECT station_id, date, message_id, received_at, {_TABLE_MEASURES_SQL}
    FROM {INDEXABLE_MESSAGES_SQL} WHERE station_id IS NOT NULL
    UNION ALL
    SELECT station_id, date, NULL, NULL, {", ".join(MEASURES)} FROM {DISTINCT_READINGS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY station_id, date ORDER BY received_at DESC NULLS LAST, message_id DESC) = 1
"""

CAUGHT_UP_MESSAGES_SQL = f"""
WITH stored AS (
    SELECT 'csv' AS sink, message_id, temperature_2m FROM {VALIDATED_MESSAGES_SQL}
    UNION ALL SELECT 'index', message_id, temperature_2m::FLOAT FROM {INDEXABLE_MESSAGES_SQL}
    UNION ALL SELECT 'table', message_id, temperature_2m FROM {INSERTABLE_MESSAGES_SQL})
SELECT sink, message_id, topic_partition, topic_offset, station_id,
       if(stored.sink IS NULL, 'refused', 'stored') AS outcome, temperature_2m
FROM (SELECT *, unnest(['csv', 'index', 'table']) AS sink FROM weather_messages)
LEFT JOIN {COMMITTED_OFFSETS_SQL} USING (sink, topic_partition) LEFT JOIN stored USING (sink, message_id)
WHERE committed_offset IS NULL OR topic_offset > committed_offset
"""

# The table load log, excluding the free-text reason column.
LOAD_LOG_SQL = f"""
SELECT message_id, topic_partition, topic_offset, try(decode(value)) AS received_text,
       if(date_text IS NULL, 'error', 'inserted') AS outcome, date_text
FROM weather_messages
LEFT JOIN (SELECT message_id, date_content AS date_text FROM {INSERTABLE_MESSAGES_SQL}) USING (message_id)
"""
