"""DuckDB SQL equivalents of the message diagnostics jobs."""

from skygauge.operators.messages_sql import (
    VALIDATED_MESSAGES_SQL,
    INDEXABLE_MESSAGES_SQL,
    VALID_AFTER_REPAIR_SQL,
    INDEX_MEASURES_SQL,
    JSON_MEMBERS_SQL,
    index_value_sql,
)
from skygauge.schema import MEASURES, RECORD_FIELDS

MESSAGE_VERDICTS_SQL = (
    f"SELECT message_id, status, bad_field FROM {VALIDATED_MESSAGES_SQL}"
)

_INDEX_TYPE_ERROR_CASES_SQL = " ".join(
    f"WHEN {name} IS NOT NULL AND {index_value_sql(name)} IS NULL THEN '{name}'"
    for name in MEASURES
)

SENDER_ERRORS_SQL = f"""
WITH judged AS (
    SELECT station_id, message_id, received_at, indexable,
           CASE WHEN status = 'ok' THEN 'index_error' ELSE status END AS refusal,
           CASE WHEN status != 'ok' THEN bad_field WHEN date IS NULL THEN 'date' {_INDEX_TYPE_ERROR_CASES_SQL}
           END AS at_fault,
           count(*) OVER (PARTITION BY station_id) AS sent
    FROM {VALIDATED_MESSAGES_SQL})
SELECT station_id, refusal AS status, at_fault AS bad_field, count(*) AS messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       max(message_id) AS last_message_id, count(*) / any_value(sent) AS share
FROM judged WHERE NOT indexable GROUP BY ALL
"""

PAYLOAD_FIELDS_SQL = f"""
SELECT key AS field, kind AS json_type, key IN {RECORD_FIELDS} AS declared, count(*) AS messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {JSON_MEMBERS_SQL} GROUP BY key, kind
"""

RECOVERED_DOCUMENTS_SQL = f"""
SELECT message_id, station_id, date, {INDEX_MEASURES_SQL}
FROM {VALID_AFTER_REPAIR_SQL} ANTI JOIN {INDEXABLE_MESSAGES_SQL} USING (message_id)
"""
