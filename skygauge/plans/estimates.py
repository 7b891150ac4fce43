"""Approximate aggregations using mergeable sketches: one scan each, with a bounded shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from skygauge.functions.numbers import is_finite
from skygauge.functions.times import month_of
from skygauge.operators.buckets import doc_count
from skygauge.operators.readings import has_station
from skygauge.sources.tables import read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Bounds the relative rank error of a percentile at 1/1000.
_PERCENTILE_ACCURACY = 1000
# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Tracking 3,000 senders uses a 4,096-slot map, which overcounts by at most 3.5/4096 of all
# messages and never undercounts.
_MAX_TRACKED_SENDERS = 3000
# At most 100 stations can each have a one percent share; the rest is headroom for overcounts.
_TOP_K_SENDERS = 200


def estimate_monthly_percentiles(
    documents: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate ``temperature`` percentiles per ``month``, along with the month's exact count."""
    fractions = [percent / 100 for percent in percents]
    temperature = col("temperature_2m").cast("double")
    estimates = percentile_approx(temperature, fractions, _PERCENTILE_ACCURACY)
    percentile_rows = inline(arrays_zip(lit(list(percents)), "estimates"))
    return (
        documents.filter(is_finite("temperature_2m"))
        .groupBy(month_of("date").alias("month"))
        .agg(doc_count(), estimates.alias("estimates"))
        .select("month", "doc_count", percentile_rows.alias("percent", "temperature"))
        .select("month", "percent", "doc_count", "temperature")
    )


def estimate_distinct_counts(documents: DataFrame) -> DataFrame:
    """Estimate distinct ``stations`` and ``readings`` per ``period``: month, year and 'all'.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    monthly_sketches = (
        documents.filter(has_station())
        .withColumn("reading", xxhash64("station_id", "date"))
        .groupBy(month_of("date").alias("month"))
        .agg(
            doc_count(),
            hll_sketch_agg("station_id", _HLL_LG_CONFIG_K).alias("stations"),
            hll_sketch_agg("reading", _HLL_LG_CONFIG_K).alias("readings"),
        )
    )
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    distinct_readings = hll_sketch_estimate(hll_union_agg("readings"))
    return (
        monthly_sketches.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("stations"),
            least(distinct_readings, F.sum("doc_count")).alias("readings"),
        )
    )


def estimate_top_senders(messages: DataFrame) -> DataFrame:
    """Return stations that sent about one percent of all messages or more, with estimated counts."""
    sketch_args = map(lit, (_TOP_K_SENDERS, _MAX_TRACKED_SENDERS))
    top_senders = call_function("approx_top_k", col("station_id"), *sketch_args)
    return (
        messages.filter(has_station())
        .agg(top_senders.alias("senders"), count("*").alias("total_messages"))
        .select(inline("senders").alias("station_id", "messages"), "total_messages")
        .filter(col("messages") * 100 >= col("total_messages"))
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly temperature percentiles for the bands of a trend chart."""
    return estimate_monthly_percentiles(read_table(spark, data_dir, "weather_docs"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and readings per period, to monitor coverage and duplication."""
    return estimate_distinct_counts(read_table(spark, data_dir, "weather_docs"))


def approx_busiest_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which stations send the most messages to the topic."""
    return estimate_top_senders(read_table(spark, data_dir, "weather_messages"))
