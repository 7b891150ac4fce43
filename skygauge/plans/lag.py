"""Compute each sink's consumer lag from its committed offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    struct,
    try_element_at,
    zeroifnull,
)

from skygauge.functions.times import seconds_between
from skygauge.operators.readings import get_latest_per_key
from skygauge.session import materialize_to_parquet
from skygauge.sources.tables import read_tables
from skygauge.streaming.ingest import SINKS


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per sink and partition (not the highest offset after a rewind)."""
    return get_latest_per_key(commits, ["sink", "topic_partition"], ["commit_id"])


def compute_sink_lag(
    messages: DataFrame, commits: DataFrame, sinks: Sequence[str] = SINKS
) -> DataFrame:
    """Compute the lag per partition for every sink that is listed in ``sinks`` or has a commit.

    ``lag_messages`` counts the messages past the committed offset, or all if there is no commit.
    ``lag_seconds`` is the time from the oldest of them to the latest arrival in the whole topic.

    The committed offsets split each partition into offset ranges, which are aggregated in a single
    scan regardless of the number of sinks. Later steps operate on one row per partition.
    """
    commit_entry = struct("sink", struct("topic_offset", "committed_at"))
    partition_commits = get_committed_offsets(commits).groupBy("topic_partition")
    partition_commits = materialize_to_parquet(
        partition_commits.agg(
            map_from_entries(collect_list(commit_entry)).alias("commits")
        )
    )
    topic_window = Window.partitionBy()
    sinks_with_commits = flatten(collect_set(map_keys("commits")).over(topic_window))
    sink_commit = try_element_at("commits", col("sink"))
    offset_ranges = col("stretches")

    def is_pending(offset_range: Column) -> Column:
        return sink_commit["topic_offset"].isNull() | (
            offset_range["last_offset"] > sink_commit["topic_offset"]
        )

    oldest_pending_at = array_min("pending.oldest")
    pending_count = aggregate(
        "pending.messages", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        _aggregate_offset_ranges(messages, partition_commits)
        .join(partition_commits, "topic_partition", "full")
        .withColumn("sinks", array_union(lit(list(sinks)), sinks_with_commits))
        .withColumn(
            "newest", F.max(array_max(offset_ranges["newest"])).over(topic_window)
        )
        .withColumn("sink", explode("sinks"))
        .withColumn("pending", F.filter(offset_ranges, is_pending))
        .select(
            "sink",
            "topic_partition",
            sink_commit["topic_offset"].alias("committed_offset"),
            sink_commit["committed_at"].alias("committed_at"),
            array_max(offset_ranges["last_offset"]).alias("end_offset"),
            zeroifnull(pending_count).alias("lag_messages"),
            oldest_pending_at.alias("oldest_pending_at"),
            zeroifnull(seconds_between(oldest_pending_at, "newest")).alias(
                "lag_seconds"
            ),
        )
    )


def sink_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sink's lag in messages and seconds for each topic partition."""
    return compute_sink_lag(
        *read_tables(spark, data_dir, "weather_messages", "sink_commits")
    )


def _aggregate_offset_ranges(
    messages: DataFrame, partition_commits: DataFrame
) -> DataFrame:
    committed_offsets = map_values("commits")["topic_offset"].alias("marks")
    range_index = array_size(
        F.filter("marks", lambda offset: offset < col("topic_offset"))
    )
    range_stats = struct(
        count("*").alias("messages"),
        F.max("topic_offset").alias("last_offset"),
        F.min("received_at").alias("oldest"),
        F.max("received_at").alias("newest"),
    )
    return (
        messages.join(
            partition_commits.select("topic_partition", committed_offsets),
            "topic_partition",
            "left",
        )
        .withColumn("marks_passed", range_index)
        .groupBy("topic_partition", "marks_passed")
        .agg(range_stats.alias("stretch"))
        .groupBy("topic_partition")
        .agg(collect_list("stretch").alias("stretches"))
    )
