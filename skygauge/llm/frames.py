"""DataFrame transformations shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from skygauge.operators.components import connected_components
from skygauge.session import IntermediateTables, ship_package

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def configure_session(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the size of Arrow batches.

    Processing a batch takes about 30 times its size in memory, so the limit is set to 4 MiB
    unless the session already has one. A text larger than the limit is never split.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after setting up the session with :func:`configure_session`."""
    configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, but ``func`` maps one input batch to one output batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def wrap_documents(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions, and add ``columns``."""
    extra_columns = (column.alias(name) for name, column in columns.items())
    return documents.select(struct("*").alias("document"), *extra_columns)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the smallest id per ``key``. Expects :func:`wrap_documents` output.

    Spark reduces each group to one row per task before the shuffle, so skewed keys are safe.
    """
    window = Window.partitionBy(key).orderBy(col("document.doc_id").asc_nulls_last())
    return (
        df.withColumn("rank", row_number().over(window)).filter("rank = 1").drop("rank")
    )


def fingerprint(value: Column | str) -> Column:
    """Return the first 128 bits of a string's SHA-256, treating null as the empty string."""
    return unhex(substring(sha2(coalesce(value, lit("")), 256), 1, 32))


def bounded_sample(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    """Sample about ``size`` rows by hash of ``key``, or all rows if there are at most ``size``.

    Rows with the same key are either all included or all excluded.
    """
    return df.filter(pmod(xxhash64(key), lit(max(df.count(), 1))) < size)


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``node``, given the edges (``a``, ``b``)."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def with_representatives(
    nodes: DataFrame, edges: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Add ``leader``: the smallest (``first_id``, ``digest``) in each node's component."""
    labelled = tables.write(with_components(nodes, edges))
    sort_key = struct(isnull("first_id").alias("nameless"), "first_id", "digest")
    representatives = tables.write(
        labelled.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    return labelled.join(representatives, "component")
