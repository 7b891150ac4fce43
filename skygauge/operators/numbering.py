"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skygauge.operators.series import cumulative_frame


def with_offsets(
    df: DataFrame, size: Column, group_col: str, bucket: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add ``offset``: the total ``size`` of the preceding rows with the same ``group_col``.

    Rows are ordered by ``bucket`` and then by ``order_by``. They are sorted only within buckets,
    and the group-level window processes only bucket totals. ``df`` is read twice, so it should be
    materialized.
    """

    def exclusive_prefix_sum(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        return (
            F.sum(value).over(
                cumulative_frame(
                    Window.partitionBy(*partition_cols).orderBy(*sort_cols)
                )
            )
            - value
        )

    df = df.withColumn("lane", bucket)
    keys = [group_col, "lane"]
    bucket_offset = exclusive_prefix_sum(col("total"), [group_col], ["lane"]).alias(
        "offset"
    )
    offsets_df = (
        df.groupBy(*keys).agg(F.sum(size).alias("total")).select(*keys, bucket_offset)
    )
    offset = col("offset") + exclusive_prefix_sum(size, keys, order_by)
    return df.join(offsets_df, keys).withColumn("offset", offset).drop("lane")
