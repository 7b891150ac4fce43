"""DuckDB SQL equivalent of message decoding, as subqueries for use in job queries."""

from skygauge.schema import INDEX_TYPES, MEASURES, RECORD_FIELDS, REQUIRED_FIELDS

_DECIMAL_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"

# Every message with its text, and its JSON if it is an object. DuckDB's parser alone would also
# accept trailing commas and other spellings of NaN and Infinity.
_MESSAGE_TEXTS_SQL = r"""(
    SELECT *, regexp_replace(text, '"([^"\\]|\\.)*"|NaN|Infinity|null', '0', 'g') AS skeleton,
           json_valid(text) AND NOT regexp_matches(skeleton, ',\s*[\]}]|[nN]') AS is_json,
           CASE WHEN is_json AND try(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM (SELECT *, try(decode(value)) AS text FROM weather_messages))"""

# The top-level members of each object, keeping the last value for duplicate keys.
JSON_MEMBERS_SQL = f"""(
    SELECT message_id, received_at, member.key, member.value ->> '$' AS content,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind
    FROM {_MESSAGE_TEXTS_SQL}, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1)"""

# Every message with the JSON type and value of each record field.
_FIELDS_SQL = f"""(
    SELECT * FROM {_MESSAGE_TEXTS_SQL} LEFT JOIN (
        SELECT message_id, {", ".join(
            f"max(kind) FILTER (key = '{name}') AS {name}_kind, "
            f"max(content) FILTER (key = '{name}') AS {name}_content"
            for name in RECORD_FIELDS
        )} FROM {JSON_MEMBERS_SQL} GROUP BY message_id) USING (message_id))"""


def _parse_date_sql(text: str) -> str:
    return (
        f"CASE WHEN date_kind = 'string' AND regexp_full_match({text}, '{_DATE_PATTERN}') "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


def _parse_measures_sql(quoted_too: bool) -> str:
    return ", ".join(
        f"CASE WHEN {name}_kind = 'number' OR {quoted_too} AND {name}_kind = 'string' "
        f"AND regexp_full_match({name}_content, '{_DECIMAL_PATTERN}') "
        f"THEN {name}_content::DOUBLE END AS {name}"
        for name in MEASURES
    )


def _is_optional_and_absent_sql(name: str) -> str:
    return "false" if name in REQUIRED_FIELDS else f"{name}_kind IS NULL"


def index_value_sql(name: str) -> str:
    """Return SQL that casts a measure to its index type, or null if non-finite or out of range."""
    value = f"trunc({name})" if INDEX_TYPES[name] == "int" else name
    return (
        f"CASE WHEN isfinite({name}) THEN try_cast({value} AS {INDEX_TYPES[name]}) END"
    )


INDEX_MEASURES_SQL = ", ".join(
    f"{index_value_sql(name)} AS {name}" for name in MEASURES
)

_MEASURES_FIT_INDEX_SQL = " AND ".join(
    f"({m} IS NULL OR {index_value_sql(m)} IS NOT NULL)" for m in MEASURES
)

# Every message with its date, measures, validation status, and whether the index accepts it.
VALIDATED_MESSAGES_SQL = f"""(
    SELECT *, {_parse_date_sql("date_content")} AS date, {_parse_measures_sql(quoted_too=False)},
           CASE WHEN object IS NULL THEN NULL WHEN date_kind IS DISTINCT FROM 'string' THEN 'date'
                {" ".join(f"WHEN {m} IS NULL AND NOT {_is_optional_and_absent_sql(m)} THEN '{m}'" for m in MEASURES)}
           END AS bad_field,
           CASE WHEN text IS NULL THEN 'processing_error'
                WHEN NOT is_json THEN 'decode_error'
                WHEN object IS NULL OR bad_field IS NOT NULL THEN 'validation_error'
                ELSE 'ok' END AS status,
           status = 'ok' AND date IS NOT NULL AND {_MEASURES_FIT_INDEX_SQL} AS indexable
    FROM {_FIELDS_SQL})"""

INDEXABLE_MESSAGES_SQL = f"(SELECT * FROM {VALIDATED_MESSAGES_SQL} WHERE indexable)"

TIMELY_MESSAGES_SQL = f"""(
    SELECT * FROM {INDEXABLE_MESSAGES_SQL}
    WHERE station_id IS NOT NULL AND received_at BETWEEN date AND date + INTERVAL 48 HOURS)"""

# Messages that the relational table accepts.
INSERTABLE_MESSAGES_SQL = f"""(
    SELECT *, {_parse_date_sql("date_content")} AS date, {_parse_measures_sql(quoted_too=True)}
    FROM {_FIELDS_SQL}
    WHERE date IS NOT NULL
      AND (weather_code IS NULL OR try_cast(round(weather_code) AS INT) IS NOT NULL)
      AND {" AND ".join(
          f"({name} IS NOT NULL OR {name}_kind = 'null' OR {_is_optional_and_absent_sql(name)})" for name in MEASURES
      )})"""

_NORMALIZED_ISO_DATE_SQL = (
    r"regexp_replace(regexp_replace(date_content, '(\d)T(\d)', '\1 \2'), 'Z$', '')"
)

# Messages that the index accepts after repair, including those that needed no repair.
VALID_AFTER_REPAIR_SQL = f"""(
    SELECT *, {_parse_date_sql(_NORMALIZED_ISO_DATE_SQL)} AS date, {_parse_measures_sql(quoted_too=True)}
    FROM {_FIELDS_SQL}
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)} AND {_MEASURES_FIT_INDEX_SQL}
      AND {" AND ".join(
          f"({name} IS NOT NULL OR coalesce({name}_kind, 'null') = 'null')" for name in MEASURES
      )})"""
