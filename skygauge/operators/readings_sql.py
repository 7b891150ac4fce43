"""DuckDB SQL equivalent of reading deduplication, as subqueries for use in job queries."""

DISTINCT_READINGS_SQL = """(
    SELECT * FROM weather_rows WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY id DESC) = 1)"""

TEMPERATURE_READINGS_SQL = (
    f"(SELECT * FROM {DISTINCT_READINGS_SQL} WHERE isfinite(temperature_2m))"
)


def hourly_readings_sql(table: str, id_column: str) -> str:
    return f"""(
    SELECT *, date_trunc('hour', date) AS hour FROM {table} WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date_trunc('hour', date)
        ORDER BY date DESC, {id_column} DESC) = 1)"""


WET_HOURS_SQL = f"""(
    SELECT station_id, hour, rain::DOUBLE AS rain FROM {hourly_readings_sql("weather_docs", "doc_id")}
    WHERE isfinite(rain) AND rain > 0)"""


def with_region_sql(relation: str) -> str:
    return f"""(
    SELECT r.*, coalesce(nullif(lower(trim(s.region, ' ')), ''), 'unknown') AS region
    FROM {relation} AS r LEFT JOIN stations AS s USING (station_id))"""
