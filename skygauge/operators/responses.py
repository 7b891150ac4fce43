"""Operators for weather API responses, which hold a time axis and one value array per measure."""

from datetime import date
from math import inf, nan

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    arrays_overlap,
    arrays_zip,
    bit_or,
    call_function,
    col,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    try_add,
    when,
)

from skygauge.functions.columns import first_match
from skygauge.functions.numbers import finite_or_null
from skygauge.functions.times import from_epoch_seconds
from skygauge.schema import MEASURES
from skygauge.session import materialize_to_parquet

# Each API request covers one calendar day in this time zone.
REQUEST_ZONE = "America/New_York"

# Inclusive date range of the history expected for every API-sourced station.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2024, 1, 1)


def count_axis_points() -> Column:
    """Count the timestamps in [``time_start``, ``time_end``) at steps of ``interval_s``.

    Returns null if the time axis is missing or invalid.
    """
    step = col("interval_s")
    # Cast to decimal to avoid overflow on extreme bounds.
    span = col("time_end").cast("decimal(20)") - col("time_start")
    num_steps = call_function("div", span + step - 1, step)
    return when(step > 0, when(span <= 0, 0).otherwise(num_steps))


def is_aligned() -> Column:
    """Check that the time axis is valid and every array has one element per timestamp."""
    lengths = array_distinct(array(*map(array_size, MEASURES)))
    return (
        (array_size(lengths) == 1) & (lengths[0] == count_axis_points())
    ).eqNullSafe(True)


def explode_to_records(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode aligned responses to a row per timestamp: ``keep_cols``, ``date`` and measures."""
    elements = posexplode(arrays_zip(*MEASURES)).alias("step", "element")
    epoch_seconds = col("time_start") + col("step").cast("bigint") * col("interval_s")
    return (
        responses.filter(is_aligned())
        .select(*keep_cols, "time_start", "interval_s", elements)
        .select(
            *keep_cols, from_epoch_seconds(epoch_seconds).alias("date"), "element.*"
        )
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``.

    Duplicates are detected from the ID column alone, so only the duplicated rows are sorted.
    """
    duplicate_ids = materialize_to_parquet(
        responses.groupBy("response_id").count().filter("count > 1").drop("count")
    )
    deduplicated_df = responses.join(
        duplicate_ids, "response_id", "semi"
    ).dropDuplicates(["response_id"])
    return responses.join(duplicate_ids, "response_id", "anti").union(deduplicated_df)


def find_overlapping_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that cover any station-day on which two responses share an hour.

    Each response's hours are encoded as one bitmask per day, to avoid shuffling exploded records.
    """

    def step_to_hour(_: Column, step: Column) -> Column:
        epoch_seconds = try_add("time_start", step.cast("bigint") * col("interval_s"))
        return floor(epoch_seconds / 3600)

    def build_day_bitmask(day: Column) -> Column:
        def set_hour_bit(mask: Column, hour: Column) -> Column:
            bit = F.pow(2, pmod(hour, 24)).cast("int")
            return when(floor(hour / 24) == day, mask.bitwiseOR(bit)).otherwise(mask)

        return struct(
            day.alias("day"), aggregate("hours", lit(0), set_hour_bit).alias("bits")
        )

    days = array_distinct(transform("hours", lambda hour: floor(hour / 24)))
    coverage_df = responses.withColumn(
        "hours", transform(MEASURES[0], step_to_hour)
    ).select("response_id", "station_id", inline(transform(days, build_day_bitmask)))
    has_overlap = (F.sum("bits") != bit_or("bits")).alias("shared_hour")
    overlap_days = (
        coverage_df.groupBy("station_id", "day").agg(has_overlap).filter("shared_hour")
    )
    overlap_ids = coverage_df.join(
        materialize_to_parquet(overlap_days), ["station_id", "day"], "semi"
    ).select("response_id")
    return responses.join(
        materialize_to_parquet(overlap_ids.distinct()), "response_id", "semi"
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its ``points``, ``missing_values`` and ``status``.

    The status is the first match among 'no_axis', 'empty', 'ragged' (an array's length doesn't
    match the axis), 'holes' (null or non-finite elements) and 'ok'.
    """
    missing_count = aggregate(
        array(*MEASURES), lit(0).cast("bigint"), _add_missing_count
    )
    error_conditions = {
        "no_axis": isnull("points"),
        "empty": col("points") == 0,
        "ragged": ~is_aligned(),
        "holes": col("missing_values") > 0,
    }
    status = first_match(error_conditions).otherwise("ok").alias("status")
    return (
        responses.withColumns(
            {"points": count_axis_points(), "missing_values": missing_count}
        )
        .select(
            "response_id",
            "station_id",
            "request_date",
            "points",
            "missing_values",
            status,
        )
        .distinct()
    )


def _add_missing_count(count: Column, values: Column) -> Column:
    # This check is never true for an array with nulls. Most arrays pass and skip the slow lambda.
    all_finite = ~arrays_overlap(values, lit([nan, inf, -inf]))
    missing_count = array_size(
        F.filter(values, lambda value: finite_or_null(value).isNull())
    )
    return when(values.isNull() | all_finite, count).otherwise(count + missing_count)
