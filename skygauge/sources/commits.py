"""Directory layout and read helpers for commit-based tables.

Each commit is a ``commit=NAME`` partition. In tables queried by date, each commit is further
partitioned by ``month=FIRST_DAY`` so that date filters benefit from partition pruning.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skygauge.functions.times import within_days
from skygauge.schema import Schema, to_ddl
from skygauge.sources.files import Journal, Location

MONTH_COLUMN = "month"

# Start and end dates of a query, both inclusive.
DateRange = tuple[date, date]


def commit_folder(table: Location, commit: str) -> Location:
    return table / f"commit={commit}"


def merge_journal(table: Location) -> Journal:
    """Return the journal of a running compaction: its new ``commit`` and those it ``replaces``."""
    return Journal(table / "_merging")


def list_replaced_commits(table: Location) -> list[str]:
    """List the commits superseded by a published compaction, which may not be deleted yet."""
    compaction = merge_journal(table).latest()
    return (
        compaction["replaces"]
        if compaction and commit_folder(table, compaction["commit"]).exists()
        else []
    )


def read_current(
    table: Location, schema: Schema, date_range: DateRange | None = None
) -> DataFrame:
    """Read any Parquet table, skipping superseded commits and filtering by ``date_range`` if set."""
    df = _read_active_commits(table, schema)
    if date_range:
        start_date, end_date = date_range
        df = df.filter(within_days("date", start_date, end_date))
        if MONTH_COLUMN in df.columns:
            df = df.filter(
                col(MONTH_COLUMN).between(start_date.replace(day=1), end_date)
            )
    return df.selectExpr(*schema)


def _read_active_commits(table: Location, schema: Schema) -> DataFrame:
    """Read the active commits, retrying if a compaction advances during the file listing."""
    reader = table.spark.read.schema(to_ddl(schema))
    if table.is_file():
        return reader.parquet(table.path)
    while True:
        journal_count = merge_journal(table).count()
        replaced_commits = list_replaced_commits(table)
        df = reader.parquet(table.path)
        if (list_replaced_commits(table), merge_journal(table).count()) == (
            replaced_commits,
            journal_count,
        ):
            return (
                df.filter(~col("commit").isin(replaced_commits))
                if replaced_commits
                else df
            )
