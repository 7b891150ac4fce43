"""DuckDB reference queries for the relay jobs' output once the topic is fully consumed."""

# Replayed messages, excluding the batch number.
REPLAYED_MESSAGES_SQL = """
SELECT message_id, topic_partition, topic_offset, sha256(value) AS value_sha256
FROM weather_messages
"""

# Deduplicated messages, excluding the message_id of whichever duplicate was forwarded.
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT station_id, sha256(value) AS value_sha256 FROM weather_messages
WHERE station_id IS NOT NULL AND value IS NOT NULL
"""

PARTITION_TRAFFIC_SQL = """
SELECT topic_partition, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM weather_messages GROUP BY ALL
"""
