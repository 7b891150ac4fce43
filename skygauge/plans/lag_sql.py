"""DuckDB SQL equivalents of the committed offset and sink lag queries."""

COMMITTED_OFFSETS_SQL = """(
    SELECT sink, topic_partition, topic_offset AS committed_offset, committed_at FROM sink_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY sink, topic_partition))"""

SINK_LAGS_SQL = f"""
WITH sinks AS (SELECT sink FROM sink_commits UNION SELECT unnest(['csv', 'index', 'table'])),
partitions AS (
    SELECT topic_partition FROM sink_commits UNION SELECT topic_partition FROM weather_messages
), judged AS (
    SELECT *, committed_offset IS NULL OR topic_offset > committed_offset AS pending
    FROM sinks CROSS JOIN partitions
    LEFT JOIN {COMMITTED_OFFSETS_SQL} USING (sink, topic_partition)
    LEFT JOIN weather_messages USING (topic_partition))
SELECT sink, topic_partition, committed_offset, committed_at, max(topic_offset) AS end_offset,
       count(message_id) FILTER (pending) AS lag_messages,
       min(received_at) FILTER (pending) AS oldest_pending_at,
       coalesce(epoch((SELECT max(received_at) FROM weather_messages) - oldest_pending_at), 0)
           AS lag_seconds
FROM judged GROUP BY sink, topic_partition, committed_offset, committed_at
"""
