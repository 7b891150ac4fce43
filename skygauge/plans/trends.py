"""Per-station time series jobs: hourly resampling, rolling statistics and rain spell detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from skygauge.functions.times import epoch_hour, hour_start
from skygauge.operators.readings import get_temperature_readings, get_wet_hours
from skygauge.operators.series import (
    interpolate_gaps,
    compute_rolling_24h_stats,
    with_run_ids,
)
from skygauge.sources.tables import read_table


def compute_hourly_temperatures(
    rows_df: DataFrame, max_gap_hours: int = 12
) -> DataFrame:
    """Compute each station's hourly mean temperature, interpolating gaps up to ``max_gap_hours``."""
    hourly_df = (
        get_temperature_readings(rows_df)
        .groupBy("station_id", epoch_hour("date").alias("hour"))
        .agg(avg("temperature_2m").alias("temperature"))
    )
    return interpolate_gaps(hourly_df, "temperature", max_gap_hours).select(
        "station_id", hour_start("hour").alias("hour_start"), "temperature", "filled"
    )


def compute_rolling_temperatures(rows_df: DataFrame) -> DataFrame:
    """Compute the station's trailing 24-hour mean, min and max temperature for each reading."""
    renames = {
        "mean": "avg_temperature",
        "lowest": "min_temperature",
        "highest": "max_temperature",
    }
    return compute_rolling_24h_stats(
        get_temperature_readings(rows_df), "temperature_2m"
    ).withColumnsRenamed(renames)


def find_wet_spells(documents_df: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive wet hours. A dry or missing hour ends a run."""
    grouped_runs = with_run_ids(get_wet_hours(documents_df), ["station_id"]).groupBy(
        "station_id", "run"
    )
    return grouped_runs.agg(
        hour_start(F.min("hour")).alias("first_hour"),
        hour_start(F.max("hour")).alias("last_hour"),
        count("*").cast("int").alias("hours"),
        F.sum("rain").alias("total_rain"),
        F.max("rain").cast("double").alias("peak_rain"),
    ).drop("run")


def hourly_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ``weather_rows`` to an hourly temperature series per station."""
    return compute_hourly_temperatures(read_table(spark, data_dir, "weather_rows"))


def rolling_24h_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature statistics per station from ``weather_rows``."""
    return compute_rolling_temperatures(read_table(spark, data_dir, "weather_rows"))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rain spells in ``weather_docs``, with duration, total and peak rain."""
    return find_wet_spells(read_table(spark, data_dir, "weather_docs"))
