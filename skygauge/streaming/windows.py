"""Streaming aggregations over event-time windows: sliding rainfall and hourly regional metrics."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    collect_set,
    lit,
    pmod,
    timestamp_seconds,
    when,
)

from skygauge.functions.times import day_of, epoch_hour, hour_start, to_utc_ntz
from skygauge.operators.readings import UNKNOWN, with_region
from skygauge.session import IntermediateTables
from skygauge.sources.keyed import KeyedTable
from skygauge.sources.tables import read_tables
from skygauge.sources.topics import Topic
from skygauge.streaming.live import MAX_DELAY, LiveView, stream_timely_readings
from skygauge.streaming.runner import LARGE_STATE_CONF


class SlidingRain(LiveView):
    """Rainfall per station over sliding windows.

    A reading reports the rain of the past hour, so each hour counts once, using its maximum value.
    Tracking one maximum per hour of the window allows this to be done in a single aggregation.
    """

    schema = {
        "station_id": "bigint",
        "window_start": "timestamp_ntz",
        "wet_hours": "int",
        "total_rain": "double",
    }
    keys = ("station_id", "window_start")
    state_settings = LARGE_STATE_CONF
    window_hours = 6
    slide_hours = 3

    def period(self) -> Column:
        return day_of("window_start")

    def changes(self, topic: Topic) -> DataFrame:
        window = F.window(
            "event_hour", f"{self.window_hours} hours", f"{self.slide_hours} hours"
        )
        rain = col("rain")
        hour_bucket = pmod("hour", self.window_hours)
        hourly_maxima = (
            F.max(when(hour_bucket == i, rain)) for i in range(self.window_hours)
        )
        rain_readings = (
            stream_timely_readings(topic)
            .filter(rain > 0)
            .select("station_id", "date", rain)
        )
        return (
            _with_event_hour(rain_readings, topic)
            .groupBy("station_id", window)
            .agg(array_compact(array(*hourly_maxima)).alias("rains"))
            .select(
                "station_id",
                to_utc_ntz("window.start").alias("window_start"),
                array_size("rains").alias("wet_hours"),
                aggregate("rains", lit(0.0), lambda acc, x: acc + x).alias(
                    "total_rain"
                ),
            )
        )


class RegionHourly(LiveView):
    """Message count, distinct stations and mean temperature per region, hour and condition group.

    The stream is stateless. Each batch is pre-aggregated per station and added to the stored
    aggregates for only the affected hours. To keep station counts distinct, a second table records
    the groups in which each station has been counted. Lookup joins run after pre-aggregation, so a
    high-volume station doesn't skew them.
    """

    schema = {
        "region": "string",
        "hour_start": "timestamp_ntz",
        "condition_group": "string",
        "messages": "bigint",
        "stations": "bigint",
        "temperature_sum": "double",
    }
    keys = ("region", "hour_start", "condition_group")

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, codes: DataFrame
    ):
        super().__init__(spark, folder)
        self.stations = stations
        self.codes = codes
        key_schema = {"station_id": "bigint"} | {
            name: self.schema[name] for name in self.keys
        }
        self.counted = KeyedTable(
            spark, f"{folder}/counted", key_schema, key_schema, self.period()
        )

    @classmethod
    def at(cls, spark: SparkSession, folder: str, data_dir: str | None = None) -> Self:
        if data_dir is None:
            raise ValueError(
                "this view needs a data folder with stations and weather_codes"
            )
        return cls(
            spark, folder, *read_tables(spark, data_dir, "stations", "weather_codes")
        )

    def period(self) -> Column:
        return day_of("hour_start")

    def changes(self, topic: Topic) -> DataFrame:
        return stream_timely_readings(topic).select(
            "station_id",
            hour_start(epoch_hour("date")).alias("hour_start"),
            col("weather_code").cast("int"),
            lit(1).alias("messages"),
            col("temperature_2m").alias("temperature_sum"),
        )

    def store(self, batch_df: DataFrame, commit_id: str) -> None:
        """Commit the aggregates first, with the commit ID, so a replay only updates ``counted``."""
        with IntermediateTables(free_shuffles=False) as intermediates:
            station_totals = intermediates.write(self._visits(batch_df))
            days = station_totals.agg(
                collect_set(self.period().cast("string"))
            ).first()[0]
            seen_stations = self.counted.read(
                days, matching=station_totals.select(*self.counted.keys)
            )
            new_stations = intermediates.write(
                station_totals.join(seen_stations, self.counted.keys, "anti")
            )
            if self.table.progress.get("batch") != commit_id:
                stored_totals = self.table.read(
                    days, matching=station_totals.select(*self.keys).distinct()
                )
                dfs = (
                    stored_totals,
                    station_totals,
                    new_stations.select(*self.keys, lit(1).alias("stations")),
                )
                combined_df = reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), dfs
                )
                self.table.merge(
                    _sum_totals(combined_df, self.keys, "stations"), batch=commit_id
                )
            self.counted.merge(new_stations)

    def read(self) -> DataFrame:
        avg_temperature = col("temperature_sum") / col("messages")
        return (
            super()
            .read()
            .withColumn("avg_temperature", avg_temperature)
            .drop("temperature_sum")
        )

    def _visits(self, batch_df: DataFrame) -> DataFrame:
        totals_by_code = _sum_totals(
            batch_df, ["station_id", "hour_start", "weather_code"]
        )
        enriched_df = with_region(totals_by_code, self.stations).join(
            self.codes, "weather_code", "left"
        )
        return _sum_totals(
            enriched_df.fillna(UNKNOWN, ["condition_group"]), self.counted.keys
        )


def _sum_totals(df: DataFrame, keys: Sequence[str], *extra_cols: str) -> DataFrame:
    sum_cols = ("messages", "temperature_sum", *extra_cols)
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_cols))


def _with_event_hour(readings: DataFrame, topic: Topic) -> DataFrame:
    """Add the epoch ``hour`` of on-time readings, and its start as ``event_hour`` for windowing.

    A watermark evicts the state of closed windows. It is only set if the topic bounds how far out
    of order messages can be, since it would otherwise drop messages.
    """
    df = readings.withColumn("hour", epoch_hour("date"))
    df = df.withColumn("event_hour", timestamp_seconds(col("hour") * 3600))
    if topic.max_disorder is None:
        return df
    watermark_delay = MAX_DELAY + topic.max_disorder
    return df.withWatermark("event_hour", f"{watermark_delay.total_seconds()} seconds")


def stream_sliding_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return 6-hour rainfall per station, every 3 hours."""
    return SlidingRain.over(spark, data_dir)


def stream_region_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return the hourly regional metrics for the live map."""
    return RegionHourly.over(spark, data_dir)
