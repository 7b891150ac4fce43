"""Base class and helpers for streaming jobs that incrementally maintain a materialized view."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from skygauge.operators.messages import get_valid_readings
from skygauge.operators.readings import has_station
from skygauge.schema import Schema
from skygauge.session import clone_session, new_work_folder
from skygauge.sources.keyed import KeyedTable
from skygauge.sources.topics import Topic, open_message_topic
from skygauge.streaming.runner import await_all_queries, start_foreach_batch

# Allowed lateness: a reading that takes longer than this to arrive is too late for live metrics.
MAX_DELAY = timedelta(hours=48)


class LiveView(ABC):
    """A materialized view that is updated after every batch and can be read while the stream runs.

    The result table and the checkpoint are both stored in ``folder``. The result is independent of
    read order, batch size and number of restarts.
    """

    schema: Schema
    keys: tuple[str, ...]
    output_mode = "update"
    state_settings: Mapping[str, str] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/result", self.schema, self.keys, self.period()
        )

    @abstractmethod
    def changes(self, topic: Topic) -> DataFrame:
        """Return the streaming DataFrame whose batches are passed to :meth:`store`."""

    def period(self) -> Column | None:
        """Return the table's partition expression, or None if it is unpartitioned."""
        return None

    def store(self, batch: DataFrame, commit: str) -> None:
        """Upsert one batch into the table. Implementations must be idempotent."""
        self.table.merge(batch)

    def start(self, topic: Topic, every: str | None = None) -> StreamingQuery:
        if self.state_settings:
            topic = replace(topic, spark=clone_session(self.spark, self.state_settings))
        return start_foreach_batch(
            self.changes(topic),
            self.store,
            f"{self.folder}/checkpoint",
            every,
            mode=self.output_mode,
            session=self.spark,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @classmethod
    def at(cls, spark: SparkSession, folder: str, data_dir: str | None = None) -> Self:
        """Open the view in ``folder``. Views that join lookup tables read them from ``data_dir``."""
        return cls(spark, folder)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the messages in ``data_dir`` into a new view and return its final rows."""
        view = cls.at(spark, new_work_folder(spark, cls.__name__), data_dir)
        await_all_queries(view.start(open_message_topic(spark, data_dir)))
        return view.read()


def stream_station_readings(topic: Topic) -> DataFrame:
    """Return the stream of valid readings that have a station ID."""
    return get_valid_readings(topic.stream().filter(has_station()))


def stream_timely_readings(topic: Topic) -> DataFrame:
    """Filter :func:`stream_station_readings` to those received up to ``MAX_DELAY`` after their date."""
    date = col("date")
    return stream_station_readings(topic).filter(
        col("received_at").between(date, date + MAX_DELAY)
    )


def message_count() -> Column:
    return count("*").alias("messages")
