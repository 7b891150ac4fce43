"""Search and chart queries that the console runs against the document index.

The queries do not deduplicate, so a reading stored twice is counted twice. Searches return all
hits without pagination. Null, NaN and infinite values never match a filter and are excluded from
statistics.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col

from skygauge.functions.numbers import finite_or_null, is_positive
from skygauge.functions.times import lookback_date_range
from skygauge.operators.buckets import (
    daily_histogram,
    doc_count,
    histogram,
    top_rows,
    top_terms,
    top_terms_with_other_count,
)
from skygauge.sources.tables import read_table

# Default ``as_of`` timestamp for the built-in "last 30 days" reports.
REPORT_TIME = datetime(2023, 12, 30, 13, 45)

WARM_RANGE = (20, 30)
BUCKET_DEGREES = 5
PAGE_SIZE = 10


def mean_temperature() -> Column:
    return avg(finite_or_null("temperature_2m")).alias("avg_temperature")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_docs")


def scan_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, typed according to the index mapping."""
    return _documents(spark, data_dir)


def preview_documents(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``size`` documents by ``doc_id`` as a preview of the index."""
    return _documents(spark, data_dir).orderBy("doc_id").limit(size)


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, to monitor indexing."""
    return _documents(spark, data_dir).agg(doc_count())


def temperature_range_search(
    spark: SparkSession, data_dir: str, limits: tuple[float, float] = WARM_RANGE
) -> DataFrame:
    """Return the readings with a temperature within ``limits``, inclusive."""
    return _documents(spark, data_dir).filter(col("temperature_2m").between(*limits))


def rainy_readings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with positive rainfall."""
    return _documents(spark, data_dir).filter(is_positive("rain"))


def last_30_days_search(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return readings from the UTC day of ``as_of`` (now if None) and the previous 30 full days."""
    return read_table(spark, data_dir, "weather_docs", days=lookback_date_range(as_of))


def average_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature across all readings."""
    return _documents(spark, data_dir).agg(mean_temperature())


def humidity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum relative humidity across all readings."""
    humidity = finite_or_null("relative_humidity_2m").cast("double")
    return _documents(spark, data_dir).agg(
        F.max(humidity).alias("max_humidity"), F.min(humidity).alias("min_humidity")
    )


def temperature_histogram(
    spark: SparkSession, data_dir: str, width: float = BUCKET_DEGREES
) -> DataFrame:
    """Return the temperature histogram, including empty buckets."""
    return histogram(_documents(spark, data_dir), "temperature_2m", width)


def compute_temperature_trend(documents: DataFrame) -> DataFrame:
    """Compute the document count and mean temperature per UTC day, including empty days."""
    return daily_histogram(documents, "date", mean_temperature())


def daily_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily temperature trend for the whole index."""
    return compute_temperature_trend(_documents(spark, data_dir))


def top_weather_codes(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the most frequent weather codes and the count of readings with any other code."""
    return top_terms_with_other_count(_documents(spark, data_dir), "weather_code", size)


def temperature_by_weather_code(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the mean temperature for each of the most frequent weather codes."""
    return top_terms(
        _documents(spark, data_dir), "weather_code", size, mean_temperature()
    )


def top_rain_readings(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the individual readings with the highest rainfall."""
    rain_desc = finite_or_null("rain").desc_nulls_last()
    return top_rows(_documents(spark, data_dir), size, rain_desc, asc("doc_id"))
