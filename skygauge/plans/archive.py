"""Jobs that parse legacy CSV archive files and restore missing readings from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit

from skygauge.functions.times import month_of
from skygauge.operators.messages import is_accepted
from skygauge.operators.readings import (
    has_station,
    get_latest_per_key,
    flag_missing_station,
)
from skygauge.schema import ARCHIVE_LINE, READING_KEY, ROW
from skygauge.session import cached, new_work_folder
from skygauge.sources.csv_archive import parse_lines
from skygauge.sources.stores import SerialTable, Snapshots, new_commit_name
from skygauge.sources.tables import read_for_parsing, read_table

REJECTED_LINE = ARCHIVE_LINE | {"status": "string"}


def restore_from_archive(
    lines: DataFrame, table: SerialTable, rejected_store: Snapshots
) -> DataFrame:
    """Insert archived readings that are missing from the table, and return the inserted rows.

    Lines are deduplicated by station and date, keeping the last line of the last file. Existing
    rows are never updated, so a rerun inserts nothing. Invalid lines go to ``rejected_store``.
    """
    key_columns = list(READING_KEY)
    commit = new_commit_name("restore")
    with cached(flag_missing_station(parse_lines(lines))) as parsed:
        rejected_store.replace(parsed.filter(~is_accepted()).select(*REJECTED_LINE))
        valid_readings = parsed.filter(is_accepted()).drop("line", "status")
        missing_readings = (
            get_latest_per_key(valid_readings, key_columns, ["file_id", "line_no"])
            .join(
                table.read().select(*key_columns).distinct(), key_columns, "left_anti"
            )
            .withColumn("weather_code", col("weather_code").try_cast("int"))
        )
        table.append(table.with_empty_columns(missing_readings), commit)
    return table.read(commit)


def compute_archive_coverage(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Count distinct readings in the table, the archive or both, per station and ``month``.

    ``unprotected`` readings have no valid archive line and could not be restored if the table were
    lost. ``restorable`` ones exist only in the archive: :func:`restore_from_archive` inserts them.
    """
    archived = parse_lines(lines).filter(is_accepted()).select(*READING_KEY, lit(False))
    in_table = col("in_table")
    in_archive = col("in_archive")
    return (
        rows.select(*READING_KEY, lit(True).alias("in_table"))
        .union(archived)
        .filter(has_station())
        .groupBy(*READING_KEY)
        .agg(
            bool_or(in_table).alias("in_table"), bool_or(~in_table).alias("in_archive")
        )
        .groupBy("station_id", month_of("date").alias("month"))
        .agg(
            count_if(in_table & in_archive).alias("protected"),
            count_if(~in_archive).alias("unprotected"),
            count_if(~in_table).alias("restorable"),
        )
    )


def read_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archive line into a typed record with a validation status."""
    return parse_lines(read_for_parsing(spark, data_dir, "archive_lines")).drop("line")


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the relational table the archive covers, and how much it could add."""
    lines = read_for_parsing(spark, data_dir, "archive_lines")
    return compute_archive_coverage(lines, read_table(spark, data_dir, "weather_rows"))


def restore_from_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a copy of a data folder's table from its archive, and return the inserted rows."""
    folder = new_work_folder(spark, "restore")
    table = SerialTable(spark, f"{folder}/weather_rows.parquet", ROW)
    table.seed(read_table(spark, data_dir, "weather_rows"))
    lines = read_for_parsing(spark, data_dir, "archive_lines")
    return restore_from_archive(
        lines, table, Snapshots(spark, f"{folder}/unusable_lines")
    )
