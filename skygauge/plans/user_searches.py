"""User-defined range searches on any measure, with three chart panels per search."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from skygauge.functions.numbers import is_finite
from skygauge.operators.buckets import bucket_index, doc_count, fill_gaps, top_rows
from skygauge.plans.search import BUCKET_DEGREES, PAGE_SIZE
from skygauge.schema import MEASURES, conform_to_schema
from skygauge.session import checkpoint_dataframe
from skygauge.sources.tables import create_empty_dataframe, read_table

PANEL_ROW = {
    "search": "string",
    "panel": "string",
    "position": "int",
    "item": "bigint",
    "doc_count": "bigint",
    "value": "double",
}


@dataclass(frozen=True)
class Search:
    """A range query for documents whose ``measure`` is finite and within ``[low, high]``.

    ``width`` is the histogram bucket width, and ``size`` is the row limit of the two top-N panels.
    """

    name: str
    measure: str
    low: float = -math.inf
    high: float = math.inf
    width: float = BUCKET_DEGREES
    size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(f"{self.name}: {self.measure} is not a measure")
        if not (0 < self.width < math.inf and self.size >= 0):
            raise ValueError(
                f"{self.name}: the width must be positive and the size not negative"
            )

    def is_hit(self) -> Column:
        return is_finite(self.measure) & col(self.measure).between(self.low, self.high)


PRESET_SEARCHES = (
    Search("mild", "temperature_2m", low=-2.5, high=17.5, width=2.5, size=12),
    Search("downpour", "rain", low=2, width=0.5, size=100),
    Search("thin_air", "surface_pressure", high=990, width=20, size=3),
)


def answer(documents_df: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Build three panels for each search, with each panel's rows numbered from 1 in ``position``.

    'histogram' has each bucket's lower bound as ``value``, including empty buckets. 'codes' has the
    most frequent weather codes as ``item``, with the measure's mean. 'top' has the ids of the hits
    with the highest measure values. The first two panels share a single scan across all searches.
    A DataFrame lists its files only once, so all panels read the same snapshot of the index.
    """
    if len({search.name for search in searches}) < len(searches):
        raise ValueError("searches must have different names")
    if not searches:
        return create_empty_dataframe(documents_df.sparkSession, PANEL_ROW)
    pre_agg_df = checkpoint_dataframe(_pre_aggregate(documents_df, searches))
    panels = [
        _build_histogram_panels(pre_agg_df),
        _build_weather_code_panels(pre_agg_df),
        *(_build_top_hits_panel(documents_df, search) for search in searches),
    ]
    return reduce(
        DataFrame.union, (conform_to_schema(panel, PANEL_ROW) for panel in panels)
    )


def run_user_searches(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = PRESET_SEARCHES
) -> DataFrame:
    """Run the searches against ``weather_docs`` and return their chart panels."""
    return answer(read_table(spark, data_dir, "weather_docs"), searches)


def _pre_aggregate(documents_df: DataFrame, searches: Sequence[Search]) -> DataFrame:
    def build_hit_struct(search: Search) -> Column:
        hit_struct = struct(
            lit(search.name).alias("search"),
            lit(float(search.width)).alias("width"),
            lit(search.size).alias("size"),
            bucket_index(search.measure, search.width).alias("bucket"),
            col(search.measure).cast("double").alias("measure"),
        )
        return when(search.is_hit(), hit_struct)

    return (
        documents_df.select(
            "weather_code", inline(array(*map(build_hit_struct, searches)))
        )
        .filter(isnotnull("search"))
        .groupBy("search", "width", "size", "bucket", "weather_code")
        .agg(doc_count(), F.sum("measure").alias("total"))
    )


def _build_histogram_panels(pre_agg_df: DataFrame) -> DataFrame:
    bucket = col("bucket")
    group_keys = ["search", "width"]
    counts_df = pre_agg_df.groupBy(*group_keys, bucket).agg(
        F.sum("doc_count").alias("doc_count")
    )
    counts_df = counts_df.withColumn(
        "lowest", F.min(bucket).over(Window.partitionBy(*group_keys))
    )
    return fill_gaps(
        counts_df, "bucket", by=group_keys, carried=["lowest"], endless=True
    ).withColumns(
        {
            "panel": lit("histogram"),
            "position": bucket - col("lowest") + 1,
            "item": lit(None),
            "value": bucket * col("width"),
        }
    )


def _build_weather_code_panels(pre_agg_df: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("search").orderBy(desc("doc_count"), "item")
    hit_count = F.sum("doc_count")
    return (
        pre_agg_df.filter(isnotnull("weather_code"))
        .groupBy("search", "size", col("weather_code").alias("item"))
        .agg(hit_count.alias("doc_count"), (F.sum("total") / hit_count).alias("value"))
        .withColumns(
            {"panel": lit("codes"), "position": row_number().over(rank_window)}
        )
        .filter(col("position") <= col("size"))
    )


def _build_top_hits_panel(documents_df: DataFrame, search: Search) -> DataFrame:
    hits_df = (
        documents_df.filter(search.is_hit())
        .select("doc_id", search.measure)
        .toDF("item", "value")
    )
    literal_cols = {
        "search": lit(search.name),
        "panel": lit("top"),
        "doc_count": lit(1),
    }
    return top_rows(hits_df, search.size, desc("value"), asc("item")).withColumns(
        literal_cols
    )
