"""Deduplication of repeated and revised readings, and station region lookup."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, max_by, struct, trim, when

from skygauge.functions.numbers import is_finite, is_positive
from skygauge.functions.times import epoch_hour

UNKNOWN = "unknown"


def has_station() -> Column:
    return isnotnull("station_id")


def flag_missing_station(validated_df: DataFrame) -> DataFrame:
    """Change ``status`` from 'ok' to 'no_station' for records with a null ``station_id``."""
    status = col("status")
    is_missing_station = (status == "ok") & ~has_station()
    return validated_df.withColumn(
        "status", when(is_missing_station, "no_station").otherwise(status)
    )


def get_latest_per_key(
    df: DataFrame, keys: Collection[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    This uses an aggregation rather than a ranking window, so each task partially aggregates before
    the shuffle, and a hot key with a third of all rows costs no more than any other. Tied rows
    must be exact duplicates, and a single ``order_by`` column must not be null.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Flat aggregates allow hash aggregation, whereas a struct forces sort aggregation.
        (order_col,) = order_by
        latest_values = (max_by(name, order_col).alias(name) for name in value_cols)
        return grouped.agg(F.max(order_col).alias(order_col), *latest_values).select(
            *df.columns
        )
    latest_df = grouped.agg(F.max(struct(*order_by, *value_cols)).alias("winner"))
    return latest_df.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def deduplicate_readings(df: DataFrame, *measures: str) -> DataFrame:
    """Return the last inserted row for each station and date, with the given measures."""
    readings = df.filter(has_station()).select("station_id", "date", "id", *measures)
    return get_latest_per_key(readings, ["station_id", "date"], ["id"])


def get_temperature_readings(df: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_readings` and keep the readings with a finite temperature."""
    return (
        deduplicate_readings(df, "temperature_2m")
        .drop("id")
        .filter(is_finite("temperature_2m"))
    )


def get_hourly_readings(
    records: DataFrame, id_column: str, *measures: str
) -> DataFrame:
    """Return the latest reading for each station and ``hour`` (hours since the epoch).

    This leaves at most 8,784 rows per station per year, regardless of reporting frequency, so
    downstream windows can safely partition by station.
    """
    hour = epoch_hour("date").alias("hour")
    readings = records.filter(has_station()).select(
        "station_id", hour, "date", id_column, *measures
    )
    return get_latest_per_key(readings, ["station_id", "hour"], ["date", id_column])


def get_wet_hours(documents: DataFrame) -> DataFrame:
    """Apply :func:`get_hourly_readings` to indexed documents and keep the hours with rain."""
    return (
        get_hourly_readings(documents, "doc_id", "rain")
        .filter(is_positive("rain"))
        .drop("doc_id")
    )


def normalize_region() -> Column:
    """Normalize ``region``, which the stations table spells inconsistently and sometimes omits."""
    normalized = lower(trim("region"))
    return when(normalized != "", normalized).otherwise(UNKNOWN)


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's ``region``, or 'unknown' if the station has none or is unmatched.

    The stations table grows with the data, so Spark broadcasts it only while it is below the size
    threshold. Aggregate by station first, so that a hot station can't skew a shuffle join.
    """
    joined_df = df.join(stations.select("station_id", "region"), "station_id", "left")
    return joined_df.withColumn("region", normalize_region())
