"""Upserts into a table keyed by station and time, where resends and revisions replace older rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skygauge.functions.times import month_of
from skygauge.operators.messages import (
    is_accepted,
    validate_for_index,
    with_rejection_reason,
)
from skygauge.operators.readings import (
    deduplicate_readings,
    get_latest_per_key,
    flag_missing_station,
)
from skygauge.schema import (
    ARRIVAL_ORDER,
    DEAD_LETTER,
    MEASURES,
    READING_KEY,
    TABLE_TYPES,
)
from skygauge.session import cached, new_work_folder
from skygauge.sources.keyed import KeyedTable
from skygauge.sources.stores import AppendTable
from skygauge.sources.tables import read_table
from skygauge.sources.topics import open_message_topic
from skygauge.streaming.ingest import start_ingest
from skygauge.streaming.runner import await_all_queries
from skygauge.streaming.sinks import round_weather_code, clear_accepted_values


@dataclass(frozen=True)
class UpsertSink:
    """A sink that upserts valid messages by station and date.

    The latest message by arrival order takes precedence. The arrival order is stored with each row,
    so the result is the same regardless of read order or replays.
    """

    readings: KeyedTable
    dead_letters: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> Self:
        """Open a sink with its tables under ``base_dir``, creating them if missing."""
        readings = KeyedTable(
            spark,
            f"{base_dir}/latest_readings",
            READING_KEY | ARRIVAL_ORDER | TABLE_TYPES,
            keys=READING_KEY,
            period=month_of("date"),
            precedence=ARRIVAL_ORDER,
        )
        dead_letters = AppendTable(
            spark, f"{base_dir}/upsert_dead_letters.parquet", DEAD_LETTER
        )
        return cls(readings, dead_letters)

    def seed(self, source_df: DataFrame) -> None:
        """Seed once from the relational table. Null arrival columns let any message replace a row."""
        if not self.readings.progress.get("seeded"):
            null_arrival_cols = dict.fromkeys(ARRIVAL_ORDER, lit(None))
            seed_df = deduplicate_readings(source_df, *MEASURES).withColumns(
                null_arrival_cols
            )
            self.readings.merge(seed_df, seeded=True)

    def check(self, messages: DataFrame) -> DataFrame:
        validated_df = flag_missing_station(validate_for_index(messages)).drop(
            "date_text"
        )
        return clear_accepted_values(validated_df)

    def store(self, validated_df: DataFrame, commit_id: str) -> None:
        with cached(validated_df):
            accepted_df = round_weather_code(validated_df.filter(is_accepted())).select(
                *self.readings.schema
            )
            self.readings.merge(
                get_latest_per_key(accepted_df, READING_KEY, list(ARRIVAL_ORDER))
            )
            self.dead_letters.append(
                with_rejection_reason(validated_df.filter(~is_accepted())), commit_id
            )

    def merge_commits(self) -> None:
        self.dead_letters.merge_commits()


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages in ``data_dir`` into a copy of ``weather_rows`` and return the result."""
    work_dir = new_work_folder(spark, "upsert")
    sink = UpsertSink.at(spark, work_dir)
    sink.seed(read_table(spark, data_dir, "weather_rows"))
    await_all_queries(
        start_ingest(
            open_message_topic(spark, data_dir), sink, f"{work_dir}/checkpoint"
        )
    )
    return sink.readings.read().drop("received_at")
