"""Live charts and health monitors, each implemented as a single streaming aggregation.

Partial aggregation before the shuffle keeps a high-volume station from causing skew. The state
store holds one row per day, hour, weather code or station.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, isnotnull

from skygauge.functions.times import day_of, epoch_hour, hour_start, seconds_between
from skygauge.operators.buckets import top_rows
from skygauge.operators.messages import get_valid_readings, is_accepted, validate
from skygauge.operators.readings import get_latest_per_key
from skygauge.schema import ARRIVAL_ORDER, INDEX_TYPES, conform_to_schema
from skygauge.sources.topics import Topic
from skygauge.streaming.live import (
    MAX_DELAY,
    LiveView,
    message_count,
    stream_station_readings,
)
from skygauge.streaming.runner import LARGE_STATE_CONF, SMALL_STATE_CONF

ON_TIME_SECONDS = 300


class DailyTemperature(LiveView):
    """Daily temperature statistics by event date. Late readings are always included."""

    schema = {
        "day": "date",
        "messages": "bigint",
        "avg_temperature": "double",
        "min_temperature": "double",
        "max_temperature": "double",
    }
    keys = ("day",)
    state_settings = SMALL_STATE_CONF

    def changes(self, topic: Topic) -> DataFrame:
        by_day = get_valid_readings(topic.stream()).groupBy(day_of("date").alias("day"))
        return by_day.agg(
            message_count(),
            avg("temperature_2m").alias("avg_temperature"),
            F.min("temperature_2m").alias("min_temperature"),
            F.max("temperature_2m").alias("max_temperature"),
        )


class TopWeatherCodes(LiveView):
    """The most frequent weather codes, ranked. State keeps counts for all codes, not just the top N."""

    schema = {
        "position": "int",
        "weather_code": "int",
        "messages": "bigint",
        "avg_temperature": "double",
    }
    keys = ("position",)
    output_mode = "complete"
    state_settings = SMALL_STATE_CONF
    size = 10

    def changes(self, topic: Topic) -> DataFrame:
        return (
            get_valid_readings(topic.stream())
            .filter(isnotnull("weather_code"))
            .groupBy(col("weather_code").cast("int").alias("weather_code"))
            .agg(message_count(), avg("temperature_2m").alias("avg_temperature"))
        )

    def store(self, batch: DataFrame, commit: str) -> None:
        self.table.merge(
            top_rows(batch, self.size, desc("messages"), asc("weather_code"))
        )


class CurrentConditions(LiveView):
    """The latest reading per station. Readings dated after their arrival (clock skew) are ignored."""

    schema = {
        "station_id": "bigint",
        "message_id": "bigint",
        "date": "timestamp_ntz",
    } | INDEX_TYPES
    keys = ("station_id",)
    state_settings = LARGE_STATE_CONF

    def changes(self, topic: Topic) -> DataFrame:
        readings = stream_station_readings(topic).filter(
            col("date") <= col("received_at")
        )
        typed_readings = conform_to_schema(readings, self.schema | ARRIVAL_ORDER)
        return get_latest_per_key(typed_readings, self.keys, ["date", *ARRIVAL_ORDER])


class ErrorRates(LiveView):
    """The fraction of malformed and invalid messages per hour of arrival."""

    schema = {
        "hour_start": "timestamp_ntz",
        "ok": "bigint",
        "decode_errors": "bigint",
        "validation_errors": "bigint",
        "processing_errors": "bigint",
        "error_rate": "double",
    }
    keys = ("hour_start",)
    state_settings = SMALL_STATE_CONF

    def changes(self, topic: Topic) -> DataFrame:
        status = col("status")
        arrival_hour = hour_start(epoch_hour("received_at"))
        by_hour = validate(topic.stream()).groupBy(arrival_hour.alias("hour_start"))
        return by_hour.agg(
            count_if(is_accepted()).alias("ok"),
            count_if(status == "decode_error").alias("decode_errors"),
            count_if(status == "validation_error").alias("validation_errors"),
            count_if(status == "processing_error").alias("processing_errors"),
            (count_if(~is_accepted()) / count("*")).alias("error_rate"),
        )


class ArrivalDelays(LiveView):
    """Arrival delay statistics per station, for detecting connectivity problems and clock skew."""

    schema = {
        "station_id": "bigint",
        "early": "bigint",
        "on_time": "bigint",
        "late": "bigint",
        "too_late": "bigint",
        "max_delay_s": "double",
    }
    keys = ("station_id",)
    state_settings = LARGE_STATE_CONF

    def changes(self, topic: Topic) -> DataFrame:
        delay = col("delay")
        max_delay_seconds = MAX_DELAY.total_seconds()
        delays = stream_station_readings(topic).withColumn(
            "delay", seconds_between("date", "received_at")
        )
        return delays.groupBy("station_id").agg(
            count_if(delay < 0).alias("early"),
            count_if(delay.between(0, ON_TIME_SECONDS)).alias("on_time"),
            count_if((delay > ON_TIME_SECONDS) & (delay <= max_delay_seconds)).alias(
                "late"
            ),
            count_if(delay > max_delay_seconds).alias("too_late"),
            F.max(delay).alias("max_delay_s"),
        )


def stream_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return the daily temperature statistics."""
    return DailyTemperature.over(spark, data_dir)


def stream_top_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return the most frequent weather codes."""
    return TopWeatherCodes.over(spark, data_dir)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return the latest reading per station."""
    return CurrentConditions.over(spark, data_dir)


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return the hourly error rates."""
    return ErrorRates.over(spark, data_dir)


def stream_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in ``data_dir`` and return the arrival delays per station."""
    return ArrivalDelays.over(spark, data_dir)
