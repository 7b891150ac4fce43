"""DuckDB SQL equivalents of the console's search, chart and dashboard queries."""

ALL_DOCUMENTS_SQL = "SELECT * FROM weather_docs"
FIRST_DOCUMENTS_SQL = "SELECT * FROM weather_docs ORDER BY doc_id LIMIT 10"
DOCUMENT_COUNT_SQL = "SELECT count(*) AS doc_count FROM weather_docs"
WARM_DOCUMENTS_SQL = "SELECT * FROM weather_docs WHERE temperature_2m BETWEEN 20 AND 30"
RAINY_DOCUMENTS_SQL = "SELECT * FROM weather_docs WHERE isfinite(rain) AND rain > 0"
RECENT_DOCUMENTS_SQL = "SELECT * FROM weather_docs WHERE date::DATE BETWEEN DATE '2023-11-30' AND DATE '2023-12-30'"

_MEAN_TEMPERATURE_EXPR = "avg(temperature_2m::DOUBLE) FILTER (isfinite(temperature_2m))"

AVERAGE_TEMPERATURE_SQL = (
    f"SELECT {_MEAN_TEMPERATURE_EXPR} AS avg_temperature FROM weather_docs"
)

HUMIDITY_EXTREMES_SQL = """
SELECT max(relative_humidity_2m)::DOUBLE AS max_humidity,
       min(relative_humidity_2m)::DOUBLE AS min_humidity
FROM weather_docs WHERE isfinite(relative_humidity_2m)
"""

TEMPERATURE_HISTOGRAM_SQL = """
WITH docs AS (
    SELECT floor(temperature_2m::DOUBLE / 5)::BIGINT * 5 AS bucket, doc_id
    FROM weather_docs WHERE isfinite(temperature_2m)
), buckets AS (SELECT unnest(generate_series(min(bucket), max(bucket), 5)) AS bucket FROM docs)
SELECT bucket, count(doc_id) AS doc_count FROM buckets LEFT JOIN docs USING (bucket) GROUP BY ALL
"""


def daily_trend_sql(from_clause: str) -> str:
    return f"""
WITH docs AS (SELECT date::DATE AS day, date, temperature_2m FROM {from_clause}),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM docs)
SELECT day, count(date) AS doc_count, {_MEAN_TEMPERATURE_EXPR} AS avg_temperature
FROM days LEFT JOIN docs USING (day) GROUP BY ALL
"""


DAILY_TREND_SQL = daily_trend_sql("weather_docs")

_RANKED_CODES_CTE = f"""
WITH codes AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, weather_code)::INT AS position,
           weather_code, count(*) AS doc_count, {_MEAN_TEMPERATURE_EXPR} AS avg_temperature
    FROM weather_docs WHERE weather_code IS NOT NULL GROUP BY weather_code)"""

TOP_CODES_SQL = f"""{_RANKED_CODES_CTE}
SELECT position, weather_code, doc_count,
       (SELECT coalesce(sum(doc_count), 0)::BIGINT FROM codes
        WHERE position > 10) AS other_doc_count
FROM codes WHERE position <= 10
"""

TEMPERATURE_BY_CODE_SQL = (
    f"{_RANKED_CODES_CTE} SELECT * FROM codes WHERE position <= 10"
)

TOP_RAIN_READINGS_SQL = """
SELECT row_number() OVER (
           ORDER BY CASE WHEN isfinite(rain) THEN rain END DESC NULLS LAST, doc_id
       )::INT AS position, *
FROM weather_docs QUALIFY position <= 5
"""

DASHBOARD_SQL = f"""
WITH humidities AS (
    SELECT relative_humidity_2m::DOUBLE AS humidity FROM weather_docs WHERE isfinite(humidity))
SELECT 'total' AS panel, 'all' AS bucket, count(*) AS doc_count, NULL::DOUBLE AS value
FROM weather_docs
UNION ALL SELECT 'warm', 'all', count(*), NULL FROM ({WARM_DOCUMENTS_SQL})
UNION ALL SELECT 'rainy', 'all', count(*), NULL FROM ({RAINY_DOCUMENTS_SQL})
UNION ALL SELECT 'recent', 'all', count(*), NULL FROM ({RECENT_DOCUMENTS_SQL})
UNION ALL SELECT 'avg_temperature', 'all', count(*), {_MEAN_TEMPERATURE_EXPR}
          FROM weather_docs WHERE isfinite(temperature_2m)
UNION ALL SELECT 'max_humidity', 'all', count(*), max(humidity) FROM humidities
UNION ALL SELECT 'min_humidity', 'all', count(*), min(humidity) FROM humidities
UNION ALL SELECT 'histogram', bucket::VARCHAR, doc_count, NULL FROM ({TEMPERATURE_HISTOGRAM_SQL})
UNION ALL SELECT 'daily', day::VARCHAR, doc_count, avg_temperature FROM ({DAILY_TREND_SQL})
UNION ALL SELECT 'codes', weather_code::VARCHAR, doc_count, avg_temperature
          FROM ({TEMPERATURE_BY_CODE_SQL})
"""
