"""Bucket aggregations and rankings used to build charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from skygauge.functions.numbers import finite_or_null, is_finite
from skygauge.functions.times import epoch_day
from skygauge.session import get_parallelism

# A gap is expanded this many buckets at a time, so that an outlier can't force one huge array.
_GAP_CHUNK_SIZE = 10_000


def doc_count() -> Column:
    return F.count("*").alias("doc_count")


def bucket_index(field: str, width: float) -> Column:
    """Return the bucket index ``floor(value / width)``, or null for non-finite values."""
    return floor(finite_or_null(field).cast("double") / width)


def histogram(
    df: DataFrame, field: str, width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``doc_count`` of finite values per ``bucket`` (lower bound), with gaps filled."""
    return cumulative_histogram(df, field, width, by).drop("cumulative_share")


def cumulative_histogram(
    df: DataFrame, field: str, width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`histogram` with the ``cumulative_share`` of values up to each bucket."""
    if not width > 0:
        raise ValueError("the width of a bucket must be positive")
    bucket = bucket_index(field, width).alias("bucket")
    window = Window.partitionBy(*by)
    share = F.sum("doc_count").over(window.orderBy("bucket")) / F.sum("doc_count").over(
        window
    )
    counts_df = df.filter(is_finite(field)).groupBy(*by, bucket).agg(doc_count())
    shares_df = counts_df.withColumn("cumulative_share", share)
    filled_df = fill_gaps(
        shares_df, "bucket", by=by, carried=["cumulative_share"], endless=True
    )
    return filled_df.withColumn("bucket", col("bucket") * width)


def daily_histogram(df: DataFrame, field: str, *metrics: Column) -> DataFrame:
    """Return ``doc_count`` and the given aggregates for every ``day`` from first to last."""
    daily_df = df.groupBy(epoch_day(field).alias("day")).agg(doc_count(), *metrics)
    return fill_gaps(daily_df, "day").withColumn("day", date_from_unix_date("day"))


def fill_gaps(
    buckets: DataFrame,
    key: str,
    zero_fill_cols: Sequence[str] = ("doc_count",),
    by: Sequence[str] = (),
    bounds: tuple[int, int] | None = None,
    carried: Sequence[str] = (),
    endless: bool = False,
) -> DataFrame:
    """Add rows for the missing integer keys of each ``by`` group.

    Keys range from the group's minimum to its maximum, or over ``bounds``. In the new rows,
    ``zero_fill_cols`` are zero, ``carried`` columns are forward-filled and other values are null.
    Each existing bucket generates the empty ones after it, so the source is scanned only once.

    Set ``endless`` if the key range is unbounded, unlike days or compass sectors. A single outlier
    can then create a gap of any size, so the gap chunks are repartitioned across all tasks.
    """
    key_col = col(key)
    slot = col("slot")
    chunk = col("chunk")
    lower_bound, upper_bound = map(lit, bounds or (key_col, key_col))
    window = Window.partitionBy(*by).orderBy(key)
    slot_range = {
        "first_slot": when(lag(key).over(window).isNull(), lower_bound).otherwise(
            key_col
        ),
        "last_slot": coalesce(lead(key).over(window) - 1, upper_bound),
    }
    chunk_end = least(chunk + (_GAP_CHUNK_SIZE - 1), "last_slot")
    value_exprs = {
        name: when(slot == key_col, col(name)).otherwise(
            0 if name in zero_fill_cols else None
        )
        for name in buckets.columns
        if name not in (key, *by, *carried)
    }
    chunk_starts = sequence("first_slot", "last_slot", lit(_GAP_CHUNK_SIZE))
    chunks = buckets.withColumns(slot_range).withColumn("chunk", explode(chunk_starts))
    if endless:
        chunks = chunks.repartition(get_parallelism(buckets.sparkSession), *by, chunk)
    return (
        chunks.withColumn("slot", explode(sequence(chunk, chunk_end)))
        .withColumns({key: slot, **value_exprs})
        .drop(*slot_range, "chunk", "slot")
    )


def top_rows(df: DataFrame, size: int, *order_by: Column) -> DataFrame:
    """Return the top ``size`` rows with their ``position``. Tasks emit only their local top N."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(size).select(position.alias("position"), "*")


def top_terms(df: DataFrame, field: str, size: int, *metrics: Column) -> DataFrame:
    """Return the most frequent non-null values of a field, breaking ties by ascending value.

    Each row has its ``position``, its exact ``doc_count`` and the given aggregates.
    """
    return top_rows(
        _aggregate_terms(df, field, *metrics), size, desc("doc_count"), asc(field)
    )


def top_terms_with_other_count(df: DataFrame, field: str, size: int) -> DataFrame:
    """Return :func:`top_terms` with ``other_doc_count``, the row count of the remaining terms."""
    # The rollup's grand total is ranked as an extra row, and always sorts first.
    rollup_df = (
        _aggregate_terms(df, field)
        .rollup(field)
        .agg(F.sum("doc_count").alias("doc_count"))
    )
    count = col("doc_count")
    position = col("position")
    other_count = F.sum(when(position == 1, count).otherwise(-count)).over(
        Window.partitionBy()
    )
    return (
        top_rows(rollup_df, size + 1, count.desc(), asc_nulls_first(field))
        .withColumns({"position": position - 1, "other_doc_count": other_count})
        .filter(position > 0)
    )


def _aggregate_terms(df: DataFrame, field: str, *metrics: Column) -> DataFrame:
    return df.filter(isnotnull(field)).groupBy(field).agg(doc_count(), *metrics)
