"""Frost alerts, opened when a station reaches freezing and closed once it has thawed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from skygauge.functions.numbers import is_plausible_temperature
from skygauge.functions.times import day_of
from skygauge.operators.readings import get_latest_per_key
from skygauge.operators.series import preceding_rows_frame
from skygauge.schema import ARRIVAL_ORDER, READING_KEY
from skygauge.session import cached
from skygauge.sources.keyed import KeyedTable
from skygauge.sources.topics import Topic
from skygauge.streaming.live import LiveView, stream_timely_readings

# Hysteresis: the gap between the thresholds keeps alerts from flapping around the freezing point.
OPEN_THRESHOLD_DEGREES = 0
CLOSE_THRESHOLD_DEGREES = 2


class FrostAlerts(LiveView):
    """Live view with one row per frost alert; ``closed_at`` is null while the alert is open.

    A late or revised reading can shift, split or cancel an alert, so readings are persisted and
    each batch recomputes its stations' alerts from the earliest affected day. Each alert stores
    its daily minimums, which are used in place of the readings before that day, so the cost of
    recomputing does not grow with the alert's duration.
    """

    schema = {
        "station_id": "bigint",
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "min_temperature": "double",
        "daily_lows": "array<struct<date: timestamp_ntz, temperature_2m: double>>",
    }
    keys = ("station_id", "opened_at", "closed_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = KeyedTable(
            spark,
            f"{folder}/readings",
            READING_KEY | ARRIVAL_ORDER | {"temperature_2m": "double"},
            keys=READING_KEY,
            period=day_of("date"),
            precedence=ARRIVAL_ORDER,
        )

    def period(self) -> Column:
        # Partition by close date, so the alerts a batch can change are in the latest partitions
        # or in 'open', which sorts after every date.
        return coalesce(day_of("closed_at").cast("string"), lit("open"))

    def changes(self, topic: Topic) -> DataFrame:
        plausible_readings = stream_timely_readings(topic).filter(
            is_plausible_temperature("temperature_2m")
        )
        return plausible_readings.select(*self.readings.schema)

    def store(self, batch: DataFrame, commit: str) -> None:
        is_initial_load = not self.readings.periods()
        changed_days, changed_rows = self.readings.merge(
            get_latest_per_key(batch, READING_KEY, list(ARRIVAL_ORDER))
        )
        if is_initial_load:
            self.table.merge(detect_frost_alerts(changed_rows))
        elif changed_days:
            first_day = day_of(F.min("date")).alias("first_day")
            with cached(
                changed_rows.groupBy("station_id").agg(first_day)
            ) as first_days:
                self._revise(first_days, since=changed_days[0])

    def read(self) -> DataFrame:
        return super().read().drop("daily_lows")

    def _revise(self, first_days: DataFrame, since: str) -> None:
        """Recompute each station's alerts from its ``first_day``, skipping partitions before ``since``."""
        first_day = col("first_day")
        stations = first_days.select("station_id")
        readings = (
            self.readings.read(self.readings.periods(since), matching=stations)
            .join(first_days, "station_id")
            .filter(day_of("date") >= first_day)
            .select("station_id", "date", "temperature_2m")
        )
        stale_alerts = (
            self.table.read(self.table.periods(since), matching=stations)
            .join(first_days, "station_id")
            .filter(isnull("closed_at") | (day_of("closed_at") >= first_day))
        )
        earlier_lows = (
            stale_alerts.select("station_id", first_day, inline("daily_lows"))
            .filter(day_of("date") < first_day)
            .drop("first_day")
        )
        self.table.exchange(
            stale_alerts, detect_frost_alerts(readings.union(earlier_lows))
        )


def detect_frost_alerts(readings: DataFrame) -> DataFrame:
    """Return the frost alerts in temperature readings, which must be unique by station and date.

    Each station-day is first aggregated independently. Only its first segment and its unclosed
    segment can belong to an alert spanning days, so at most two rows per day are shuffled to a
    station's single task.
    """
    date = col("date")
    temperature = col("temperature_2m")
    is_freezing = temperature <= OPEN_THRESHOLD_DEGREES
    is_thawed = temperature >= CLOSE_THRESHOLD_DEGREES
    events = readings.filter(is_freezing | is_thawed).select(
        "station_id",
        day_of(date).alias("stretch"),
        date,
        when(is_freezing, date).alias("opened_at"),
        when(is_thawed, date).alias("closed_at"),
        when(is_freezing, temperature).alias("min_temperature"),
    )
    has_frost = isnotnull("opened_at")
    is_first_of_day = col("thaws") == 0
    is_complete_alert = ~is_first_of_day & isnotnull("closed_at")
    segments = (
        _merge_alert_segments(events, F.min(date).alias("date"))
        .filter(has_frost | is_first_of_day)
        .withColumn("stretch", when(is_complete_alert, date))
    )
    daily_lows = sort_array(
        collect_list(when(has_frost, struct("opened_at", "min_temperature")))
    )
    alerts = _merge_alert_segments(segments, daily_lows.alias("daily_lows"))
    return alerts.filter(has_frost).drop("stretch", "thaws")


def _merge_alert_segments(segments: DataFrame, extra_agg: Column) -> DataFrame:
    """Merge segments in date order per station and ``stretch``, ending a group at each thaw."""
    preceding_rows = preceding_rows_frame(
        Window.partitionBy("station_id", "stretch").orderBy("date")
    )
    return (
        segments.withColumn("thaws", count("closed_at").over(preceding_rows))
        .groupBy("station_id", "stretch", "thaws")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
            F.min("min_temperature").alias("min_temperature"),
            extra_agg,
        )
    )


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return the frost alerts, including open ones."""
    return FrostAlerts.over(spark, data_dir)
