"""Readers that load the tables of a data folder with their declared schemas.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from skygauge import schema
from skygauge.sources.commits import DateRange, read_current
from skygauge.sources.files import Location

SCHEMAS = {
    "weather_messages": schema.MESSAGE,
    "api_responses": schema.RESPONSE,
    "weather_docs": schema.DOCUMENT,
    "weather_rows": schema.ROW,
    "archive_lines": schema.ARCHIVE_LINE,
    "stations": schema.STATION,
    "weather_codes": schema.WEATHER_CODE,
    "sink_commits": schema.SINK_COMMIT,
}

# Spark doesn't create scan splits smaller than 4 MiB, but 256 KiB is enough to justify a task when
# the input is compressed text that has to be parsed.
_MIN_SPLIT_BYTES = 4 << 20
_PARSING_TASK_BYTES = 256 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: DateRange | None = None
) -> DataFrame:
    """Read a table, optionally filtered to the date range ``days``."""
    return read_current(
        Location(spark, table_path(data_dir, name)), SCHEMAS[name], days
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition small inputs for CPU-heavy per-row processing."""
    size_bytes = Location(spark, table_path(data_dir, name)).size()
    return repartition_small_input(read_table(spark, data_dir, name), size_bytes)


def read_parquet(spark: SparkSession, columns: schema.Schema, *paths: str) -> DataFrame:
    """Read exactly the given columns from Parquet paths. With no paths, the result is empty."""
    if not paths:
        return create_empty_dataframe(spark, columns)
    return (
        spark.read.schema(schema.to_ddl(columns)).parquet(*paths).selectExpr(*columns)
    )


def create_empty_dataframe(spark: SparkSession, columns: schema.Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def repartition_small_input(
    df: DataFrame, size_bytes: int, *unique_key: str
) -> DataFrame:
    """Repartition a fixed-size input that is too small for its scan to use every core.

    Larger inputs are not shuffled. Rows are distributed round-robin or, if ``unique_key`` is
    given, hash-partitioned on it, which preserves their relative order.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _PARSING_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, *unique_key)
