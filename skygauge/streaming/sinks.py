"""Validating sinks for the document index and the relational table.

Each sink either stores a message or routes it to a dead-letter table with its raw bytes and the
rejection reason. Every write has a commit ID, so replaying a batch only performs the writes that
the failed attempt did not complete.
"""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when, zeroifnull

from skygauge.functions.numbers import round_to_int
from skygauge.operators.messages import (
    is_accepted,
    validate_for_index,
    validate_for_table,
    with_rejection_reason,
)
from skygauge.schema import ARRIVAL_ORDER, DEAD_LETTER, DOCUMENT, ROW, TOPIC_POSITION
from skygauge.sources.jdbc import JdbcTable
from skygauge.sources.stores import AppendTable, SerialTable

INDEXED_DOCUMENT_SCHEMA = (
    DOCUMENT | TOPIC_POSITION | {"value_bytes": "int", "repaired": "boolean"}
)
LOADED_ROW_SCHEMA = ROW | TOPIC_POSITION | ARRIVAL_ORDER
DELIVERY_SCHEMA = {
    "batch": "string",
    "outcome": "string",
    "messages": "bigint",
    "value_bytes": "bigint",
}

OUTCOMES = (
    "created",
    "processing_error",
    "decode_error",
    "validation_error",
    "index_error",
)


class Sink(Protocol):
    """A destination that a topic can be streamed into."""

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode a stream of messages and validate each against the sink's rules."""

    def store(self, validated_df: DataFrame, commit_id: str) -> None:
        """Write one batch of validated messages. Must be idempotent."""

    def merge_commits(self) -> None:
        """Compact the small files from earlier batches. Call only while no batch is being written."""


@dataclass(frozen=True)
class IndexSink:
    """Stores valid messages as typed documents, with per-batch outcome counts in ``deliveries``."""

    documents: SerialTable
    dead_letters: AppendTable
    deliveries: AppendTable | None = None

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str, report: bool = False) -> Self:
        """Open a sink with its tables under ``base_dir``, creating them if missing."""
        return cls(
            SerialTable(
                spark,
                f"{base_dir}/weather_docs.parquet",
                INDEXED_DOCUMENT_SCHEMA,
                by_month=True,
            ),
            AppendTable(spark, f"{base_dir}/index_dead_letters.parquet", DEAD_LETTER),
            (
                AppendTable(spark, f"{base_dir}/deliveries.parquet", DELIVERY_SCHEMA)
                if report
                else None
            ),
        )

    def check(self, messages: DataFrame) -> DataFrame:
        return with_index_metadata(
            with_rejection_reason(validate_for_index(messages)), repaired=False
        )

    def store(self, validated_df: DataFrame, commit_id: str) -> None:
        self.documents.append_or_set_aside(
            validated_df, is_accepted(), self.dead_letters, commit_id
        )
        if self.deliveries and not self.deliveries.has(commit_id):
            self.deliveries.append(self._outcomes(commit_id), commit_id)

    def merge_commits(self) -> None:
        for table in filter(None, (self.documents, self.dead_letters, self.deliveries)):
            table.merge_commits()

    def _outcomes(self, commit_id: str) -> DataFrame:
        """Count outcomes from the committed rows, so the report always matches the tables."""
        created_df = self.documents.read(commit_id).select(
            lit("created"), "value_bytes"
        )
        rejected_df = self.dead_letters.read(commit_id).select("status", value_bytes())
        return (
            created_df.union(rejected_df)
            .toDF("outcome", "value_bytes")
            .groupBy("outcome")
            .agg(
                count("*").alias("messages"), F.sum("value_bytes").alias("value_bytes")
            )
            .withColumn("batch", lit(commit_id))
        )


@dataclass(frozen=True)
class TableSink:
    """Inserts valid messages into the relational table with a surrogate key."""

    rows: SerialTable | JdbcTable
    dead_letters: AppendTable

    @classmethod
    def at(
        cls, spark: SparkSession, base_dir: str, jdbc_table: JdbcTable | None = None
    ) -> Self:
        """Open or create a sink under ``base_dir``. Valid rows go to ``jdbc_table`` if given."""
        return cls(
            jdbc_table
            or SerialTable(
                spark,
                f"{base_dir}/weather_rows.parquet",
                LOADED_ROW_SCHEMA,
                by_month=True,
            ),
            AppendTable(spark, f"{base_dir}/table_dead_letters.parquet", DEAD_LETTER),
        )

    def check(self, messages: DataFrame) -> DataFrame:
        return round_weather_code(with_rejection_reason(validate_for_table(messages)))

    def store(self, validated_df: DataFrame, commit_id: str) -> None:
        self.rows.append_or_set_aside(
            validated_df, is_accepted(), self.dead_letters, commit_id
        )

    def merge_commits(self) -> None:
        self.dead_letters.merge_commits()
        if isinstance(self.rows, SerialTable):
            self.rows.merge_commits()


def with_index_metadata(validated_df: DataFrame, repaired: bool) -> DataFrame:
    """Add the metadata columns that the index stores with each record."""
    return validated_df.withColumns(
        {"value_bytes": value_bytes(), "repaired": lit(repaired)}
    )


def round_weather_code(readings: DataFrame) -> DataFrame:
    """Round ``weather_code`` to an integer as the relational table does; the index truncates it."""
    return readings.withColumn("weather_code", round_to_int("weather_code"))


def clear_accepted_values(validated_df: DataFrame) -> DataFrame:
    """Set the raw ``value`` of accepted messages to null, which makes rows far cheaper to cache."""
    return validated_df.withColumn("value", when(~is_accepted(), col("value")))


def value_bytes() -> Column:
    return zeroifnull(length("value"))
