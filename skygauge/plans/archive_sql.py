"""DuckDB SQL equivalents of the CSV archive jobs."""

from skygauge.schema import MEASURES

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
_INTEGER_PATTERN = r"[+-]?\d+"
_FIRST_FIELD_PATTERN = '^("([^"]|"")*"|[^",][^,]*|),'


def _parse_field_sql(position: int, name: str) -> str:
    pattern, sql_type = (
        (_INTEGER_PATTERN, "BIGINT")
        if name == "weather_code"
        else (_NUMBER_PATTERN, "DOUBLE")
    )
    field = f"fields[{position}]"
    matches_pattern = f"regexp_full_match({field}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({field} AS {sql_type}) END"


_MEASURE_EXPRESSIONS = {
    name: _parse_field_sql(position, name)
    for position, name in enumerate(MEASURES, start=1)
}
_ALL_MEASURES_PARSED_SQL = " AND ".join(
    f"(fields[{position}] = '' OR {expr} IS NOT NULL)"
    for position, expr in enumerate(_MEASURE_EXPRESSIONS.values(), start=1)
)

ARCHIVE_RECORDS_SQL = rf"""
WITH split AS (
    SELECT *, regexp_replace(regexp_extract(line, '{_FIRST_FIELD_PATTERN}', 1), '^"(.*)"$', '\1') AS first,
           [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN string_split(regexp_replace(line, '{_FIRST_FIELD_PATTERN}', ''), ',')] AS fields,
           regexp_matches(line, '{_FIRST_FIELD_PATTERN}') AND len(fields) = 12 AND {_ALL_MEASURES_PARSED_SQL} AS sound,
           CASE WHEN sound AND regexp_full_match(first, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                THEN try_strptime(first, '%Y-%m-%d %H:%M:%S') END AS date
    FROM archive_lines)
SELECT file_id, line_no, station_id,
       CASE WHEN NOT sound THEN 'malformed' WHEN date IS NULL THEN 'no_date'
            ELSE 'ok' END AS status,
       date, {", ".join(f"CASE WHEN sound THEN {expr} END AS {name}" for name, expr in _MEASURE_EXPRESSIONS.items())}
FROM split
"""

# The rows that a restore inserts, without their generated id.
RESTORED_READINGS_SQL = f"""
SELECT * EXCLUDE (file_id, line_no, status) REPLACE (try_cast(weather_code AS INT) AS weather_code)
FROM ({ARCHIVE_RECORDS_SQL}) ANTI JOIN weather_rows USING (station_id, date)
WHERE status = 'ok' AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY file_id DESC, line_no DESC) = 1
"""

ARCHIVE_COVERAGE_SQL = f"""
WITH archived AS (
    SELECT DISTINCT station_id, date, true AS in_archive
    FROM ({ARCHIVE_RECORDS_SQL}) WHERE status = 'ok'
), stored AS (SELECT DISTINCT station_id, date, true AS in_table FROM weather_rows)
SELECT station_id, date_trunc('month', date)::DATE AS month,
       count(*) FILTER (in_table AND in_archive) AS protected,
       count(*) FILTER (in_archive IS NULL) AS unprotected,
       count(*) FILTER (in_table IS NULL) AS restorable
FROM stored FULL JOIN archived USING (station_id, date) WHERE station_id IS NOT NULL GROUP BY ALL
"""
