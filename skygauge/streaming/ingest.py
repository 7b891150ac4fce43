"""Ingest the topic into three sinks: CSV archive, document index and relational table.

Each sink has its own query and checkpoint, so it receives every message and can be stopped and
restarted independently. Each sink decodes and writes a batch in a single pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from skygauge.functions.numbers import finite_or_null
from skygauge.operators.messages import decode_for_archive
from skygauge.schema import DEAD_LETTER, RECORD_FIELDS, TOPIC_POSITION
from skygauge.session import new_work_folder
from skygauge.sources.csv_archive import create_archive_writer, read_archive
from skygauge.sources.files import Location
from skygauge.sources.tables import create_empty_dataframe
from skygauge.sources.topics import Topic, open_message_topic
from skygauge.streaming.runner import (
    parse_batch_number,
    await_all_queries,
    start,
    start_foreach_batch,
)
from skygauge.streaming.sinks import OUTCOMES, IndexSink, Sink, TableSink

SINKS = ("csv", "index", "table")


def start_ingest(
    topic: Topic,
    sink: Sink,
    checkpoint: str,
    every: str | None = None,
    merge_every: int | None = None,
) -> StreamingQuery:
    """Stream a topic into a sink, starting from the earliest offset.

    If ``merge_every`` is set, the sink's small commits are compacted every ``merge_every`` batches.
    """
    return _start_sink_query(topic.stream(), sink, checkpoint, every, merge_every)


def _start_sink_query(
    messages: DataFrame,
    sink: Sink,
    checkpoint: str,
    every: str | None,
    merge_every: int | None,
) -> StreamingQuery:
    def write_batch(validated: DataFrame, commit: str) -> None:
        sink.store(validated, commit)
        if merge_every and (parse_batch_number(commit) + 1) % merge_every == 0:
            sink.merge_commits()

    return start_foreach_batch(sink.check(messages), write_batch, checkpoint, every)


def start_archive(
    topic: Topic,
    archive_path: str,
    checkpoint: str,
    every: str | None = None,
    from_latest: bool = False,
) -> StreamingQuery:
    """Append one unvalidated CSV record per message to the archive, creating it if missing.

    With ``from_latest``, the first run skips the topic's existing backlog. The backlog's end
    offsets are persisted before any batch runs, so a restart skips exactly the same messages no
    matter how early the job failed.
    """
    checkpoint_dir = Location(topic.spark, checkpoint)
    backlog_end_file = checkpoint_dir / "backlog-end"
    attached_marker = checkpoint_dir / "attached"
    if not attached_marker.exists():
        if from_latest and not backlog_end_file.exists():
            backlog_end_file.write_text(topic.end())
        if backlog_end_file.exists():
            new_messages = topic.stream(after=backlog_end_file.read_text())
            await_all_queries(
                _start_archive_query(new_messages, archive_path, checkpoint, every=None)
            )
        attached_marker.write_text("")
    return _start_archive_query(topic.stream(), archive_path, checkpoint, every)


def _start_archive_query(
    messages: DataFrame, archive_path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    Location(messages.sparkSession, archive_path).make_folder()
    return start(
        create_archive_writer(decode_for_archive(messages), archive_path),
        checkpoint,
        every,
    )


@dataclass(frozen=True)
class FanOut:
    """Fan-out from one topic to all three sinks, with their data and checkpoints in ``folder``."""

    topic: Topic
    folder: str
    index: IndexSink
    table: TableSink

    @classmethod
    def at(cls, topic: Topic, folder: str, table: TableSink | None = None) -> Self:
        table = table or TableSink.at(topic.spark, folder)
        return cls(topic, folder, IndexSink.at(topic.spark, folder), table)

    @property
    def archive(self) -> str:
        return f"{self.folder}/archive"

    def start(
        self,
        sinks: Sequence[str] = SINKS,
        every: str | None = None,
        merge_every: int | None = None,
        choose: Callable[[str, DataFrame], DataFrame] = lambda sink, messages: messages,
    ) -> list[StreamingQuery]:
        """Start a query for each named sink. If one fails to start, stop those already running.

        ``choose`` optionally filters the message stream for each sink.
        """

        def start_sink(name: str) -> StreamingQuery:
            messages = choose(name, self.topic.stream())
            checkpoint = f"{self.folder}/checkpoints/{name}"
            if name == "csv":
                return _start_archive_query(messages, self.archive, checkpoint, every)
            sink = {"index": self.index, "table": self.table}[name]
            return _start_sink_query(messages, sink, checkpoint, every, merge_every)

        queries: list[StreamingQuery] = []
        try:
            for name in sinks:
                queries.append(start_sink(name))
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def summary(self) -> DataFrame:
        """Return stored and rejected counts, station count and mean temperature per ``sink``."""
        return reduce(DataFrame.union, starmap(_summarize_sink, self._contents()))

    def handled(self) -> DataFrame:
        """Return each message's outcome per ``sink``: 'stored' (with temperature) or 'refused'."""
        return reduce(DataFrame.union, starmap(_get_message_outcomes, self._contents()))

    def _contents(self) -> list[tuple[str, DataFrame, DataFrame]]:
        spark = self.topic.spark
        return [
            (
                "csv",
                read_archive(spark, self.archive),
                create_empty_dataframe(spark, DEAD_LETTER),
            ),
            ("index", self.index.documents.read(), self.index.dead_letters.read()),
            ("table", self.table.rows.read(), self.table.dead_letters.read()),
        ]


def _get_message_outcomes(
    sink: str, stored: DataFrame, refused: DataFrame
) -> DataFrame:
    return _union_stored_and_rejected(stored, refused).select(
        lit(sink).alias("sink"),
        *TOPIC_POSITION,
        "station_id",
        when(col("kept"), "stored").otherwise("refused").alias("outcome"),
        col("temperature_2m").cast("double"),
    )


def _summarize_sink(sink: str, stored: DataFrame, refused: DataFrame) -> DataFrame:
    return _union_stored_and_rejected(stored, refused.select()).select(
        lit(sink).alias("sink"),
        count_if("kept").alias("stored"),
        count_if(~col("kept")).alias("refused"),
        count_distinct("station_id").alias("stations"),
        avg(finite_or_null("temperature_2m")).alias("avg_temperature"),
    )


def summarize_partition_offsets(index: IndexSink) -> DataFrame:
    """Summarize the offsets the index has stored or rejected, per topic partition.

    ``stored + refused = distinct_offsets`` confirms that restarts wrote no duplicates.
    """
    records = _union_stored_and_rejected(
        index.documents.read(), index.dead_letters.read()
    )
    return records.groupBy("topic_partition").agg(
        count_if("kept").alias("stored"),
        (count_if(~col("kept")) - count_if("repaired")).alias("refused"),
        count_distinct("topic_offset").alias("distinct_offsets"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )


def _union_stored_and_rejected(stored: DataFrame, refused: DataFrame) -> DataFrame:
    flagged_stored = stored.withColumn("kept", lit(True))
    return flagged_stored.unionByName(
        refused.withColumn("kept", lit(False)), allowMissingColumns=True
    )


def sum_delivery_reports(deliveries: DataFrame) -> DataFrame:
    """Sum the per-batch delivery reports by outcome, with zeros for outcomes that never occurred."""
    one_row = deliveries.sparkSession.range(1, numPartitions=1)
    zero_counts = one_row.select(explode(lit(list(OUTCOMES))), lit(0), lit(0))
    return (
        deliveries.select("outcome", "messages", "value_bytes")
        .union(zero_counts)
        .groupBy("outcome")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )


def archive_topic_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages in ``data_dir`` into a new CSV archive and return its records."""
    folder = new_work_folder(spark, "archive")
    archive_path = f"{folder}/archive"
    await_all_queries(
        start_archive(
            open_message_topic(spark, data_dir), archive_path, f"{folder}/checkpoint"
        )
    )
    return read_archive(spark, archive_path).select("station_id", *RECORD_FIELDS)


def ingest_into_new_index(topic: Topic, report: bool = False) -> IndexSink:
    """Stream all of a topic's messages into a new index in the shared work folder."""
    folder = new_work_folder(topic.spark, "index")
    index = IndexSink.at(topic.spark, folder, report)
    await_all_queries(start_ingest(topic, index, f"{folder}/checkpoint"))
    return index


def index_topic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages in ``data_dir`` into a new index and return its documents."""
    documents = ingest_into_new_index(
        open_message_topic(spark, data_dir)
    ).documents.read()
    return documents.select("message_id", "station_id", *RECORD_FIELDS)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the messages in ``data_dir`` and report how many were indexed or failed at each stage."""
    index = ingest_into_new_index(open_message_topic(spark, data_dir), report=True)
    return sum_delivery_reports(index.deliveries.read())


def load_topic_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages in ``data_dir`` into a new relational table and return its rows."""
    folder = new_work_folder(spark, "table")
    table = TableSink.at(spark, folder)
    await_all_queries(
        start_ingest(open_message_topic(spark, data_dir), table, f"{folder}/checkpoint")
    )
    return table.rows.read().select("id", "message_id", "station_id", *RECORD_FIELDS)


def fan_out_to_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages in ``data_dir`` into three new sinks concurrently and summarize each."""
    fan_out = FanOut.at(
        open_message_topic(spark, data_dir), new_work_folder(spark, "stores")
    )
    await_all_queries(*fan_out.start())
    return fan_out.summary()
