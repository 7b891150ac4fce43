"""Compute all search dashboard panels from a single scan of the index."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from skygauge.functions.numbers import finite_or_null, is_positive
from skygauge.functions.times import epoch_day, lookback_date_range, within_days
from skygauge.operators.buckets import bucket_index, fill_gaps
from skygauge.plans.search import BUCKET_DEGREES, PAGE_SIZE, REPORT_TIME, WARM_RANGE
from skygauge.session import checkpoint_dataframe
from skygauge.sources.tables import read_table


def build_dashboard(documents: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row per ``panel`` and ``bucket``, with its ``doc_count`` and ``value``.

    The index is pre-aggregated once by day, temperature bucket and weather code. All panels read
    the checkpointed aggregates, so they stay consistent even while new documents arrive.
    """
    aggregates = checkpoint_dataframe(_pre_aggregate(documents, as_of))
    buckets = _aggregate_chart(aggregates, "bucket").withColumn("value", lit(None))
    histogram = fill_gaps(buckets, "bucket", endless=True)
    daily_stats = fill_gaps(_aggregate_chart(aggregates, "day"), "day")
    code_stats = _aggregate_chart(aggregates, "weather_code").orderBy(
        desc("doc_count"), "weather_code"
    )
    panels = [
        _build_metric_panels(aggregates),
        _format_panel("histogram", histogram, col("bucket") * BUCKET_DEGREES),
        _format_panel("daily", daily_stats, date_from_unix_date("day")),
        _format_panel("codes", code_stats.limit(PAGE_SIZE), col("weather_code")),
    ]
    return reduce(DataFrame.union, panels)


def search_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Compute all metrics and charts for the search dashboard."""
    return build_dashboard(read_table(spark, data_dir, "weather_docs"), as_of)


def _pre_aggregate(documents: DataFrame, as_of: datetime | None) -> DataFrame:
    temperature = finite_or_null("temperature_2m")
    humidity = finite_or_null("relative_humidity_2m")
    return documents.groupBy(
        epoch_day("date").alias("day"),
        bucket_index("temperature_2m", BUCKET_DEGREES).alias("bucket"),
        "weather_code",
    ).agg(
        count("*").alias("documents"),
        count_if(col("temperature_2m").between(*WARM_RANGE)).alias("warm"),
        count_if(is_positive("rain")).alias("rainy"),
        count_if(within_days("date", *lookback_date_range(as_of))).alias("recent"),
        count(temperature).alias("temperatures"),
        F.sum(temperature).alias("temperature_sum"),
        count(humidity).alias("humidities"),
        F.max(humidity).alias("max_humidity"),
        F.min(humidity).alias("min_humidity"),
    )


def _build_metric_panels(aggregates: DataFrame) -> DataFrame:
    def build_metric(
        panel: str, count_column: str, value: Column | None = None
    ) -> Column:
        return struct(
            lit(panel).alias("panel"),
            lit("all").alias("bucket"),
            zeroifnull(F.sum(count_column)).alias("doc_count"),
            lit(value).cast("double").alias("value"),
        )

    metrics = array(
        build_metric("total", "documents"),
        build_metric("warm", "warm"),
        build_metric("rainy", "rainy"),
        build_metric("recent", "recent"),
        build_metric("avg_temperature", "temperatures", _mean_temperature()),
        build_metric("max_humidity", "humidities", F.max("max_humidity")),
        build_metric("min_humidity", "humidities", F.min("min_humidity")),
    )
    return aggregates.agg(metrics.alias("figures")).select(inline("figures"))


def _aggregate_chart(aggregates: DataFrame, key: str) -> DataFrame:
    return (
        aggregates.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.sum("documents").alias("doc_count"), _mean_temperature().alias("value"))
    )


def _format_panel(name: str, chart: DataFrame, label: Column) -> DataFrame:
    return chart.select(lit(name), label.cast("string"), "doc_count", "value")


def _mean_temperature() -> Column:
    return try_divide(F.sum("temperature_sum"), F.sum("temperatures"))
