"""Streaming jobs that forward messages unchanged to another topic or to the console."""

import math
import os
import sys
import time
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import replace
from itertools import accumulate, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from skygauge.functions.columns import evaluate_once
from skygauge.schema import MESSAGE, TOPIC_POSITION
from skygauge.session import cached, clone_session, new_work_folder
from skygauge.sources.files import Journal, Location
from skygauge.sources.stores import AppendTable, new_commit_name
from skygauge.sources.tables import read_parquet
from skygauge.sources.topics import FolderTopic, Topic, open_message_topic
from skygauge.streaming.runner import (
    LARGE_STATE_CONF,
    await_all_queries,
    start_foreach_batch,
)
from skygauge.streaming.sinks import value_bytes

BATCH_NUMBER_SCHEMA = {"batch_no": "bigint"}
PARTITION_TRAFFIC_SCHEMA = {
    "topic_partition": "int",
    "messages": "bigint",
    "value_bytes": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
}

# Lower bound on the rows-per-file limit of the queue, however small the batch limit is.
_MIN_QUEUE_FILE_ROWS = 1000

# Maximum size of a batch printed on the driver, and the estimated non-string bytes per line.
_MAX_DRIVER_PRINT_BYTES = 16 << 20
_LINE_OVERHEAD_BYTES = 128


def start_paced_replay(
    source: Topic,
    target: Topic,
    checkpoint: str,
    batch_limit: int,
    pause_seconds: float,
    every: str | None = None,
) -> StreamingQuery:
    """Forward every message in batches of at most ``batch_limit``, pausing between them.

    Each partition is sent in offset order, and each message is tagged with its ``batch_no``.
    """
    sender = _RateLimitedSender(
        target, Location(source.spark, checkpoint), batch_limit, pause_seconds
    )
    return start_foreach_batch(
        source.stream(in_offset_order=True), sender, checkpoint, every
    )


class _RateLimitedSender:
    """A ``foreachBatch`` handler that queues each micro-batch and forwards it in fixed-size chunks.

    Spark's built-in source rate limits can't do this: they either count files or are approximate.
    """

    def __init__(
        self, target: Topic, folder: Location, batch_limit: int, pause_seconds: float
    ):
        if batch_limit < 1:
            raise ValueError("batch_limit must be at least 1")
        self.target = target
        self.batch_limit = batch_limit
        self.pause_seconds = pause_seconds
        self._queue = folder / "queue"
        self._receipts = Journal(folder / "sent")
        self._next_send = time.monotonic()

    def __call__(self, messages: DataFrame, commit: str) -> None:
        last_entry = self._receipts.latest()
        chunks_sent = last_entry["portion"] if last_entry.get("commit") == commit else 0
        queue = _FileBackedQueue(
            self._queue / commit, messages, max(self.batch_limit, _MIN_QUEUE_FILE_ROWS)
        )
        chunk_starts = enumerate(range(0, queue.size, self.batch_limit), start=1)
        for chunk_number, start_index in islice(chunk_starts, chunks_sent, None):
            self._send(
                queue.read(start_index, self.batch_limit),
                f"{commit}-{chunk_number:010}",
            )
            self._receipts.record(commit=commit, portion=chunk_number)

    def _send(self, batch: DataFrame, commit: str) -> None:
        time.sleep(max(0.0, self._next_send - time.monotonic()))
        self.target.send(
            batch.withColumn("batch_no", lit(self._receipts.count())), commit
        )
        self._next_send = time.monotonic() + self.pause_seconds


class _FileBackedQueue:
    """Messages sorted by offset and written once to ``folder``, one contiguous range per file."""

    def __init__(self, folder: Location, messages: DataFrame, rows_per_file: int):
        if not folder.exists():
            staging_dir = Location(folder.spark, new_commit_name(folder.path))
            sorted_messages = messages.orderBy(
                "topic_offset", "topic_partition", "message_id"
            )
            numbered_messages = sorted_messages.withColumn(
                "place", monotonically_increasing_id()
            )
            numbered_messages.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir.path
            )
            staging_dir.move_to(folder)
        self._folder = folder
        file_stats = (
            self._rows("")
            .groupBy("_metadata.file_name")
            .agg(F.min("place"), F.count("*"))
        )
        self._files = sorted(
            file_stats.toDF("name", "first", "size").collect(), key=lambda f: f.first
        )
        self._starts = [0, *accumulate(file.size for file in self._files)]
        self.size = self._starts[-1]

    def read(self, start_index: int, count: int) -> DataFrame:
        """Read up to ``count`` messages from ``start_index``, opening only the files that hold them."""
        bounds = start_index, min(start_index + count, self.size) - 1
        first_file, last_file = (
            bisect_right(self._starts, row_index) - 1 for row_index in bounds
        )
        id_bounds = (
            self._files[i].first + n - self._starts[i]
            for i, n in zip((first_file, last_file), bounds)
        )
        rows = self._rows(
            *(file.name for file in self._files[first_file : last_file + 1])
        )
        return rows.filter(col("place").between(*id_bounds)).drop("place")

    def _rows(self, *file_names: str) -> DataFrame:
        paths = ((self._folder / name).path for name in file_names)
        return read_parquet(self._folder.spark, MESSAGE | {"place": "bigint"}, *paths)


def start_deduplication(
    source: Topic, target: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Forward messages deduplicated by station and exact payload, with no watermark.

    Messages with a null station or value are dropped. Duplicates can arrive arbitrarily late, so
    the state keeps a 32-byte hash of every distinct message, distributed over the executors' disks.
    """
    station_prefix = concat(col("station_id").cast("string"), lit(":")).cast("binary")
    fingerprint = unhex(sha2(concat(station_prefix, "value"), 256)).alias("fingerprint")
    deduplicated = (
        replace(source, spark=clone_session(source.spark, LARGE_STATE_CONF))
        .stream()
        .filter(isnotnull("station_id") & isnotnull("value"))
        .select("*", evaluate_once(fingerprint))
        .filter(~_is_duplicate_in_arrow_batch("fingerprint"))
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )

    def forward_batch(messages: DataFrame, commit: str) -> None:
        if target.has(commit):
            # A replayed batch is not sent again, but must still run for its state to be committed.
            messages.write.format("noop").mode("append").save()
        else:
            target.send(messages, commit)

    return start_foreach_batch(
        deduplicated, forward_batch, checkpoint, every, session=source.spark
    )


def _is_duplicate_in_arrow_batch(key_column: str) -> Column:
    """Flag rows whose key already occurred in the same Arrow batch, for map-side deduplication.

    A streaming ``dropDuplicates`` does not deduplicate before its shuffle, so a device stuck
    resending one message would create a hot key and send every duplicate to the same task.
    """

    @arrow_udf("boolean")
    def is_duplicate(keys: pa.Array) -> pa.Array:
        return pc.not_equal(
            pc.rank(keys, tiebreaker="first"), pc.rank(keys, tiebreaker="min")
        )

    return is_duplicate.asNondeterministic()(key_column)


def start_console(
    topic: Topic,
    checkpoint: str,
    every: str | None = None,
    newest: int | None = None,
    log: AppendTable | None = None,
) -> StreamingQuery:
    """Print each batch's messages (only the latest ``newest``, if set) and its traffic metrics.

    Spark's console sink collects every batch to the driver, whereas :func:`print_messages` prints
    large batches on the executors. If ``log`` is given, the traffic metrics are also appended to it.
    """

    def print_batch(messages: DataFrame, commit: str) -> None:
        print(f"Batch {commit}")
        display_rows = messages.withColumn(
            "value", make_valid_utf8(col("value").cast("string"))
        )
        if newest is not None:
            display_rows = display_rows.orderBy(
                desc("received_at"), desc("message_id")
            ).limit(newest)
        print_messages(display_rows)
        offset = col("topic_offset")
        message_metrics = messages.select(
            "topic_partition", lit(1), value_bytes(), offset, offset
        )
        with cached(
            _aggregate_traffic(message_metrics.toDF(*PARTITION_TRAFFIC_SCHEMA))
        ) as traffic:
            _print_on_driver(traffic.orderBy("topic_partition"))
            if log:
                log.append(traffic, commit)

    return start_foreach_batch(topic.stream(), print_batch, checkpoint, every)


def print_messages(df: DataFrame) -> None:
    """Print every row untruncated: on the driver, or on the executors if the total exceeds 16 MiB.

    Spark redirects task output to the executor's standard error, which is the current terminal in
    local mode and the executor log on a cluster.
    """
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    row_count, total_bytes = df.agg(
        F.count("*"), F.sum(sum(string_sizes, lit(_LINE_OVERHEAD_BYTES)))
    ).first()
    if row_count and total_bytes > _MAX_DRIVER_PRINT_BYTES:
        print(
            f"{row_count} messages follow on the executors' standard error",
            file=sys.stderr,
        )
        _print_on_executors(df)
    else:
        _print_on_driver(
            df.hint("rebalance").sortWithinPartitions("topic_partition", "topic_offset")
        )


def _print_on_driver(df: DataFrame) -> None:
    for (line,) in _to_json_lines(df).toLocalIterator():
        print(line)


def _print_on_executors(df: DataFrame) -> None:
    def set_stdout_lock(command: int) -> None:
        """Lock or unlock the pipe an executor's tasks share, if supported, so lines don't interleave."""
        with suppress(OSError):
            os.lockf(sys.stdout.fileno(), command, 0)

    def print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = b"\n".join([*batch["line"].cast(pa.binary()).to_pylist(), b""])
            set_stdout_lock(os.F_LOCK)
            try:
                with open(sys.stdout.fileno(), "wb", closefd=False) as console:
                    console.write(text)
            finally:
                set_stdout_lock(os.F_ULOCK)
        return iter(())

    _to_json_lines(df).mapInArrow(print_lines, "line string").write.format("noop").mode(
        "append"
    ).save()


def _to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON line, which also escapes control characters for the terminal."""
    return df.select(to_json(struct("*"), {"ignoreNullFields": "false"}).alias("line"))


def _aggregate_traffic(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("topic_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def _value_sha256() -> Column:
    return sha2("value", 256).alias("value_sha256")


def paced_topic_replay(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Replay the messages in ``data_dir`` into a new topic in equal batches and list its messages."""
    source = open_message_topic(spark, data_dir)
    folder = new_work_folder(spark, "replay")
    target = FolderTopic(spark, f"{folder}/topic", carried=BATCH_NUMBER_SCHEMA).create()
    batch_limit = max(1, math.ceil(source.read().count() / batches))
    await_all_queries(
        start_paced_replay(source, target, f"{folder}/checkpoint", batch_limit, 0)
    )
    return target.read().select(*TOPIC_POSITION, _value_sha256(), "batch_no")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the messages in ``data_dir`` into a new topic and list its messages."""
    folder = new_work_folder(spark, "resends")
    target = FolderTopic(spark, f"{folder}/topic").create()
    await_all_queries(
        start_deduplication(
            open_message_topic(spark, data_dir), target, f"{folder}/checkpoint"
        )
    )
    return target.read().select("station_id", _value_sha256(), "message_id")


def print_stream_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the messages in ``data_dir`` to the console and return traffic metrics per partition."""
    folder = new_work_folder(spark, "console")
    log = AppendTable(spark, f"{folder}/log", PARTITION_TRAFFIC_SCHEMA)
    await_all_queries(
        start_console(
            open_message_topic(spark, data_dir), f"{folder}/checkpoint", log=log
        )
    )
    return _aggregate_traffic(log.read())
