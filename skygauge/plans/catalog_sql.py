"""DuckDB SQL equivalent of the store listing."""

STORE_LISTING_SQL = """
SELECT 'documents_store' AS store, true AS present, count(*) AS row_count, 15 AS column_count
FROM weather_docs
UNION ALL SELECT 'table_store', true, count(*), 15 FROM weather_rows
UNION ALL SELECT 'archive_store', true, count(*), 4 FROM archive_lines
UNION ALL SELECT 'absent_store', false, NULL, NULL
"""
