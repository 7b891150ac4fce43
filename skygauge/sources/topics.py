"""Topics: ordered message logs that jobs consume as streams and publish to.

Jobs only see the columns of ``schema.MESSAGE``, so they run unchanged on folder and Kafka topics.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    current_timestamp,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from skygauge.functions.times import to_utc_ntz
from skygauge.operators.numbering import with_offsets
from skygauge.schema import MESSAGE, Schema, to_ddl
from skygauge.session import get_parallelism
from skygauge.sources.files import Location
from skygauge.sources.stores import SerialTable
from skygauge.sources.tables import read_parquet, repartition_small_input, table_path

_BATCH_BYTES_PER_TASK = 128 << 20

_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"

# A Kafka message's id packs the partition number into this many low bits, below the offset.
_PARTITION_BITS = 16


class Topic(Protocol):
    """The topic interface that jobs depend on.

    ``max_disorder`` is how far a message's arrival time can lag behind the latest one read so far.
    Setting it lets windowed jobs evict old state; ``None`` means lateness is unbounded.
    """

    spark: SparkSession
    max_disorder: timedelta | None

    def stream(
        self, after: str | None = None, in_offset_order: bool = False
    ) -> DataFrame:
        """Stream the messages, starting from ``after``, a position returned by :meth:`end`.

        ``in_offset_order`` prevents lower offsets from arriving after higher ones.
        """

    def end(self) -> str:
        """Return the topic's current end position as a string that a job can persist."""

    def send(self, messages: DataFrame, commit: str) -> None:
        """Publish ``station_id`` and ``value``, with any other columns as message metadata."""

    def has(self, commit: str) -> bool:
        """Return whether the commit is known to be published, so resending it would be a no-op."""

    def partition_counts(self, commit: str) -> dict[int, int]:
        """Return a commit's message count per partition, if the topic supports it."""


@dataclass
class FolderTopic:
    """A Parquet-backed topic: a dump of a broker's topic, or an intermediate topic between jobs.

    :param carried: extra columns stored alongside the standard message columns.
    :param files_per_batch: maximum files per micro-batch. By default batches are limited by size.
    """

    spark: SparkSession
    path: str
    carried: Schema = field(default_factory=dict)
    partitions: int = 8
    files_per_batch: int | None = None
    max_disorder: timedelta | None = None

    def create(self) -> "FolderTopic":
        """Create the topic if it is missing, so that consumers can start before any producer."""
        Location(self.spark, self.path).make_folder()
        return self

    @property
    def name(self) -> str:
        return Location(self.spark, self.path).name

    def read(self, commit: str | None = None) -> DataFrame:
        """Read all messages, or only those of one commit, as a batch DataFrame."""
        if commit:
            return self._log.read(commit)
        return read_parquet(self.spark, MESSAGE | self.carried, self.path)

    def stream(
        self, after: str | None = None, in_offset_order: bool = False
    ) -> DataFrame:
        """Stream the messages. Spark splits each micro-batch into tasks by size, without a shuffle.

        Only a single-file dump, which cannot grow, is repartitioned like a small table.
        """
        # File order may differ from offset order, so preserving it needs all new files in a batch.
        limit_options = {} if in_offset_order else self._batch_limit()
        messages = self._files(self.spark.readStream.options(**limit_options))
        if after:
            # Filtering only on the file path lets Spark skip files without opening them.
            return messages.filter(f"{_FILE_ID_EXPR} NOT IN ({after})")
        location = Location(self.spark, self.path)
        is_dump = location.is_file() and not in_offset_order
        return (
            repartition_small_input(messages, location.size(), "message_id")
            if is_dump
            else messages
        )

    def end(self) -> str:
        """Return the comma-separated ids of all files currently in the topic."""
        file_ids = (
            self._files(self.spark.read)
            .selectExpr(f"{_FILE_ID_EXPR} AS number")
            .distinct()
        )
        return file_ids.agg(concat_ws(",", collect_list("number"))).first()[0]

    def send(self, messages: DataFrame, commit: str) -> None:
        """Publish once per commit name, preserving any existing partition, offset or arrival time.

        By default, messages are partitioned by station and get non-consecutive offsets, which
        avoids a shuffle.
        """
        defaults = {
            "topic_partition": pmod(F.hash("station_id"), self.partitions),
            "received_at": to_utc_ntz(current_timestamp()),
        }
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        self._log.append(messages.withColumns(missing), commit)

    def send_in_order(
        self, messages: DataFrame, commit: str, key: str, order_by: str
    ) -> None:
        """Like :meth:`send`, but with consecutive offsets that continue from each partition's last.

        Messages with the same ``key`` share a partition, and their offsets follow ``order_by``.
        """
        partition = pmod(F.hash(key), self.partitions)
        bucket = pmod(xxhash64(key), get_parallelism(self.spark))
        routed_df = messages.withColumn("topic_partition", partition)
        end_offsets = (
            self._log.read()
            .groupBy("topic_partition")
            .agg(F.max("topic_offset").alias("end"))
        )
        offset = col("offset") + zeroifnull(col("end") + 1)
        numbered_df = with_offsets(
            routed_df, lit(1), "topic_partition", bucket, [key, order_by]
        )
        # Safe to broadcast: one row per topic partition.
        joined_df = numbered_df.join(broadcast(end_offsets), "topic_partition", "left")
        self.send(joined_df.withColumn("topic_offset", offset), commit)

    def has(self, commit: str) -> bool:
        return self._log.has(commit)

    def partition_counts(self, commit: str) -> dict[int, int]:
        return dict(
            sorted(self.read(commit).groupBy("topic_partition").count().collect())
        )

    def _files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            raise FileNotFoundError(f"there is no topic at {self.path}")
        return (
            reader.schema(to_ddl(MESSAGE))
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    @cached_property
    def _log(self) -> SerialTable:
        id_columns = ("message_id", "topic_offset")
        return SerialTable(self.spark, self.path, MESSAGE | self.carried, id_columns)

    def _batch_limit(self) -> dict[str, int]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {
            "maxBytesPerTrigger": get_parallelism(self.spark) * _BATCH_BYTES_PER_TASK
        }


@dataclass
class KafkaTopic:
    """A Kafka topic keyed by station. Requires the ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink is at-least-once: a retried task sends its messages again.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = 10_000_000
    max_disorder: timedelta | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self, after: str | None = None, in_offset_order: bool = False
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(after)
        )
        return from_broker_records(reader.load())

    def end(self) -> str:
        """Return ``latest``, which Spark resolves to offsets and checkpoints before any batch."""
        return "latest"

    def send(self, messages: DataFrame, commit: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_broker_records(messages).write.format("kafka").options(**options).save()

    def has(self, commit: str) -> bool:
        return False

    def partition_counts(self, commit: str) -> dict[int, int]:
        return {}

    def read_options(self, after: str | None = None) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": after or "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Split a partition skewed by a high-volume station across multiple tasks.
            "minPartitions": str(get_parallelism(self.spark)),
            **self.options,
        }


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    partition = col("partition")
    offset = col("offset")
    return records.select(
        (shiftleft(offset, _PARTITION_BITS) + partition).alias("message_id"),
        partition.alias("topic_partition"),
        offset.alias("topic_offset"),
        to_utc_ntz("timestamp").alias("received_at"),
        col("key").cast("string").try_cast("bigint").alias("station_id"),
        "value",
    )


def to_broker_records(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink, with extra columns as headers."""
    headers = (
        struct(lit(name), col(name).cast("string"))
        for name in messages.columns
        if name not in ("station_id", "value")
    )
    return messages.select(
        col("station_id").cast("string").cast("binary").alias("key"),
        "value",
        array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def open_topic(
    spark: SparkSession,
    address: str,
    carried: Schema | None = None,
    max_disorder: timedelta | None = None,
) -> Topic:
    """Open a Kafka topic for ``kafka://SERVERS/NAME``, or a folder topic for any other address."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name, max_disorder=max_disorder)
    return FolderTopic(spark, address, carried or {}, max_disorder=max_disorder)


def open_message_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open a data folder's ``weather_messages`` table as a topic."""
    return FolderTopic(spark, table_path(data_dir, "weather_messages"))
