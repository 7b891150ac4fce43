"""DuckDB SQL equivalent of the preset user searches."""

SEARCH_PANELS_SQL = """
WITH hits AS (
    FROM (
        SELECT 'mild' AS search, 2.5::DOUBLE AS width, 12 AS size, doc_id, weather_code,
               temperature_2m::DOUBLE AS measure
        FROM weather_docs WHERE temperature_2m BETWEEN -2.5 AND 17.5
        UNION ALL
        SELECT 'downpour', 0.5, 100, doc_id, weather_code, rain FROM weather_docs WHERE rain >= 2
        UNION ALL
        SELECT 'thin_air', 20, 3, doc_id, weather_code, surface_pressure
        FROM weather_docs WHERE surface_pressure <= 990
    ) SELECT *, floor(measure / width)::BIGINT AS bucket WHERE isfinite(measure)
), buckets AS (
    SELECT search, width, unnest(range(min(bucket), max(bucket) + 1)) AS bucket
    FROM hits GROUP BY search, width
)
SELECT search, 'histogram' AS panel,
       row_number() OVER (PARTITION BY search ORDER BY bucket)::INT AS position,
       NULL::BIGINT AS item, count(doc_id) AS doc_count, bucket * width AS value
FROM buckets LEFT JOIN hits USING (search, width, bucket) GROUP BY search, width, bucket
UNION ALL
SELECT search, 'codes',
       row_number() OVER (PARTITION BY search ORDER BY count(*) DESC, weather_code)::INT AS place,
       weather_code, count(*), avg(measure)
FROM hits WHERE weather_code IS NOT NULL GROUP BY search, size, weather_code QUALIFY place <= size
UNION ALL
SELECT search, 'top',
       row_number() OVER (PARTITION BY search ORDER BY measure DESC, doc_id)::INT AS place,
       doc_id, 1, measure
FROM hits QUALIFY place <= size
"""
