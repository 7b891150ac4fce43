"""Sessionization of messages to track when each station was online."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from skygauge.functions.times import HOUR, day_of, epoch_hour
from skygauge.operators.readings import has_station
from skygauge.operators.series import preceding_rows_frame
from skygauge.session import cached
from skygauge.sources.topics import Topic
from skygauge.streaming.live import LiveView, message_count


class StationSessions(LiveView):
    """Message sessions per station, split at inactivity gaps longer than ``gap_hours``.

    Spark's session windows would withhold open sessions, drop late messages, and send all of a
    station's messages to one task. Instead, each batch is pre-aggregated to at most one partial
    session (a burst) per station and ``gap_hours`` bucket. The stored sessions serve as the state:
    those near a partial session are read back, merged with it and replaced.
    """

    schema = {
        "station_id": "bigint",
        "first_received": "timestamp_ntz",
        "last_received": "timestamp_ntz",
        "messages": "bigint",
    }
    keys = ("station_id", "last_received")
    gap_hours = 3

    def period(self) -> Column:
        # Partition by end time so sessions that new messages can extend are in the latest partitions.
        return day_of("last_received")

    def changes(self, topic: Topic) -> DataFrame:
        return topic.stream().filter(has_station()).select("station_id", "received_at")

    def store(self, batch_df: DataFrame, commit_id: str) -> None:
        if self.table.progress.get("batch") == commit_id:
            return
        if not self.table.periods():
            self.table.merge(self._join_up(self._bursts(batch_df)), batch=commit_id)
            return
        with cached(self._bursts(batch_df)) as partial_sessions, cached(
            self._stored_near(partial_sessions)
        ) as nearby_sessions:
            self.table.exchange(
                nearby_sessions,
                self._join_up(partial_sessions.union(nearby_sessions)),
                batch=commit_id,
            )

    def _bursts(self, messages: DataFrame) -> DataFrame:
        time_bucket = floor(epoch_hour("received_at") / self.gap_hours).alias("slot")
        partial_sessions = messages.groupBy("station_id", time_bucket).agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            message_count(),
        )
        return partial_sessions.drop("slot")

    def _stored_near(self, partial_sessions: DataFrame) -> DataFrame:
        time_bounds = partial_sessions.groupBy("station_id").agg(
            (F.min("first_received") - self.gap_hours * HOUR).alias("earliest"),
            (F.max("last_received") + self.gap_hours * HOUR).alias("latest"),
        )
        (first_day,) = time_bounds.select(
            day_of(F.min("earliest")).cast("string")
        ).first()
        days = self.table.periods(since=first_day) if first_day else []
        return (
            self.table.read(days, matching=time_bounds.select("station_id"))
            .join(time_bounds, "station_id")
            .filter(col("last_received") >= col("earliest"))
            .filter(col("first_received") <= col("latest"))
            .select(*self.schema)
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        station_window = Window.partitionBy("station_id").orderBy(
            "first_received", "last_received"
        )
        session_expiry = (
            F.max("last_received").over(preceding_rows_frame(station_window))
            + self.gap_hours * HOUR
        )
        return (
            intervals.withColumn(
                "after_silence", col("first_received") > session_expiry
            )
            .withColumn("session", count_if("after_silence").over(station_window))
            .groupBy("station_id", "session")
            .agg(
                F.min("first_received").alias("first_received"),
                F.max("last_received").alias("last_received"),
                F.sum("messages").alias("messages"),
            )
        )


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return each station's sessions, including open ones."""
    return StationSessions.over(spark, data_dir)
