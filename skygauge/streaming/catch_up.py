"""Resume ingestion from the offsets committed by previous consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, current_timestamp, date_trunc, isnull

from skygauge.functions.times import to_utc_ntz
from skygauge.plans.lag import get_committed_offsets
from skygauge.schema import MESSAGE, SINK_COMMIT
from skygauge.session import new_work_folder, materialize_to_parquet
from skygauge.sources.stores import SerialTable, new_commit_name
from skygauge.sources.tables import read_table
from skygauge.sources.topics import open_message_topic
from skygauge.streaming.ingest import FanOut
from skygauge.streaming.runner import await_all_queries


def catch_up(sinks: FanOut, commits_table: SerialTable) -> None:
    """Advance each sink from its committed offsets to the end of the topic and commit the new ones.

    A sink with no committed offset for a partition reads it from the beginning. The new offsets are
    derived from the sinks' contents after all queries terminate. Until then, progress is tracked in
    the streaming checkpoints, so a run interrupted at any point can safely be retried.
    """
    committed = get_committed_offsets(commits_table.read()).select(
        "sink", "topic_partition", "topic_offset"
    )
    committed = materialize_to_parquet(
        committed.withColumnRenamed("topic_offset", "committed")
    )
    is_pending = isnull("committed") | (col("topic_offset") > col("committed"))

    def filter_pending(sink: str, messages: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per topic partition.
        sink_offsets = broadcast(committed.filter(col("sink") == sink))
        return (
            messages.join(sink_offsets, "topic_partition", "left")
            .filter(is_pending)
            .select(*MESSAGE)
        )

    await_all_queries(*sinks.start(choose=filter_pending))
    now = to_utc_ntz(date_trunc("second", current_timestamp()))
    new_offsets = (
        sinks.handled()
        .groupBy("sink", "topic_partition")
        .agg(F.max("topic_offset").alias("topic_offset"))
        .join(committed, ["sink", "topic_partition"], "left")
        .filter(is_pending)
    )
    commits_table.append(
        new_offsets.withColumn("committed_at", now), new_commit_name("catch-up")
    )


def catch_up_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up three new sinks from a data folder's commits and return what each one processed."""
    folder = new_work_folder(spark, "catch-up")
    commits_table = SerialTable(spark, f"{folder}/sink_commits.parquet", SINK_COMMIT)
    commits_table.seed(read_table(spark, data_dir, "sink_commits"))
    sinks = FanOut.at(open_message_topic(spark, data_dir), folder)
    catch_up(sinks, commits_table)
    return sinks.handled()
