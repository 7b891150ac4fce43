"""Time series operators over each station's readings.

The data is skewed: one station may hold a third of all readings. To avoid sorting a station's raw
readings in one task, these operators use hourly rows or partition the series into time blocks.
Timestamps have one-second precision, so a station has at most 86,400 distinct readings a day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from skygauge.functions.times import epoch_day, day_of, epoch_hour, start_of_day


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_run_ids(hourly_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``run`` ID for each run of consecutive hours in a ``by`` group (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("hour"))
    return hourly_df.withColumn("run", col("hour") - row_number)


def interpolate_gaps(hourly_df: DataFrame, value_col: str, max_gap: int) -> DataFrame:
    """Linearly interpolate a station's gaps of up to ``max_gap`` hours, flagged as ``filled``."""
    value, hour, step, distance = map(col, (value_col, "hour", "step", "distance"))
    window = Window.partitionBy("station_id").orderBy("hour")
    lead_exprs = {
        "distance": lead(hour).over(window) - hour,
        "next_value": lead(value).over(window),
    }
    missing_hours = when(distance <= max_gap + 1, distance - 1).otherwise(0)
    interpolated = value + (col("next_value") - value) * step / distance
    return (
        hourly_df.withColumns(lead_exprs)
        .withColumn("step", explode(sequence(lit(0), missing_hours)))
        .select(
            "station_id",
            (hour + step).alias("hour"),
            when(step == 0, value).otherwise(interpolated).alias(value_col),
            (step > 0).alias("filled"),
        )
    )


def compute_rolling_24h_stats(readings: DataFrame, value_col: str) -> DataFrame:
    """Compute ``readings``, ``mean``, ``lowest`` and ``highest`` over a trailing 24-hour window.

    Readings must be unique by station and date. A reading exactly 24 hours older is excluded.

    Spark recomputes a sliding frame for each row, which is quadratic for a station that reports
    every second. Instead, the window is split into the start of the current day and the end of
    the previous day, both of which are running aggregates.
    """
    days_ago = col("days_ago")
    exploded_df = readings.withColumn("days_ago", explode(lit([0, 1]))).withColumns(
        {
            "day": epoch_day("date") + days_ago,
            "time_of_day": col("date") - start_of_day(day_of("date")),
            "today": when(days_ago == 0, col(value_col)),
            "yesterday": when(days_ago == 1, col(value_col)),
        }
    )
    day_window = Window.partitionBy("station_id", "day")
    frames = {
        "today": cumulative_frame(day_window.orderBy("time_of_day")),
        "yesterday": cumulative_frame(
            day_window.orderBy(desc("time_of_day"), days_ago)
        ),
    }
    partial_aggs = {
        f"{agg_func.__name__}_{day}": agg_func(day).over(frame)
        for day, frame in frames.items()
        for agg_func in (F.count, F.sum, F.min, F.max)
    }
    count = col("count_today") + col("count_yesterday")
    total = col("sum_today") + zeroifnull("sum_yesterday")
    return (
        exploded_df.withColumns(partial_aggs)
        .filter(days_ago == 0)
        .select(
            "station_id",
            "date",
            count.alias("readings"),
            (total / count).alias("mean"),
            least("min_today", "min_yesterday").alias("lowest"),
            greatest("max_today", "max_yesterday").alias("highest"),
        )
    )


def assign_overlapping_blocks(
    readings: DataFrame, block_hours: int, margin_hours: int
) -> DataFrame:
    """Assign each reading to its time ``block`` and replicate it into nearby blocks' margins.

    ``at_home`` marks the row in the reading's primary block. A window partitioned by station and
    block then includes everything within ``margin_hours`` of those rows. Filter on ``at_home``
    afterwards to drop the replicas.
    """
    first_block, primary_block, last_block = (
        floor((col("hour") + shift) / block_hours)
        for shift in (-margin_hours, 0, margin_hours)
    )
    return (
        readings.withColumn("hour", epoch_hour("date"))
        .withColumn("block", explode(sequence(first_block, last_block)))
        .withColumn("at_home", col("block") == primary_block)
        .drop("hour")
    )
