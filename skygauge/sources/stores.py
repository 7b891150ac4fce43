"""Parquet stores with idempotent writes, safe to retry without duplicating or losing rows.

Spark writes to a hidden staging folder, which is then published with a single rename, so readers
never see a partial write. Replaced data is moved to the store's ``_replaced`` folder and is never
deleted. Each store supports one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from skygauge.functions.times import month_of
from skygauge.schema import Schema, conform_to_schema, to_ddl
from skygauge.sources.commits import (
    MONTH_COLUMN,
    DateRange,
    commit_folder,
    merge_journal,
    read_current,
    list_replaced_commits,
)
from skygauge.sources.files import Journal, Location
from skygauge.sources.tables import read_parquet

# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition id
# in the bits above them.
_ROW_BITS = 33

# Ids are interleaved across this many write tasks; writes with more partitions are coalesced.
_ID_STRIDE = 1 << 14

SMALL_COMMIT_BYTES = 1 << 30

_SEED_COMMIT = "seed"
_REPLACED_FOLDER = "_replaced"
# The value Spark uses for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_commit_name(prefix: str) -> str:
    """Generate a unique commit name."""
    return f"{prefix}-{uuid.uuid4().hex}"


class AppendTable:
    """An append-only table of named commits, created if missing. Duplicate commits are skipped.

    :param by_month: whether commits are partitioned by the month of ``date``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, by_month: bool = False
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self._partitioning = {MONTH_COLUMN: month_of("date")} if by_month else {}
        self.folder.make_folder()

    def has(self, commit: str) -> bool:
        return (
            commit_folder(self.folder, commit).exists()
            or self._merge_mark(commit).exists()
        )

    def location_of(self, commit: str) -> Location:
        """Return a commit's folder, which is under ``_replaced`` once the commit is compacted."""
        is_merged = self._merge_mark(commit).exists()
        return commit_folder(
            self.folder / _REPLACED_FOLDER if is_merged else self.folder, commit
        )

    def read(
        self, commit: str | None = None, days: DateRange | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to one commit or a date range."""
        return read_current(
            self.location_of(commit) if commit else self.folder, self.schema, days
        )

    def append(self, df: DataFrame, commit: str) -> None:
        if not self.has(commit):
            self.publish(
                self._drafted(
                    conform_to_schema(self._completed(df, commit), self.schema)
                ),
                commit,
            )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with a copy of existing rows, unless it is already seeded."""
        self.append(self.with_empty_columns(df), _SEED_COMMIT)

    def with_empty_columns(self, df: DataFrame) -> DataFrame:
        """Add the table columns missing from ``df`` as nulls, except for generated columns."""
        provided = {*df.columns, *self._generated_columns()}
        return df.withColumns(
            {name: lit(None) for name in self.schema if name not in provided}
        )

    def append_or_set_aside(
        self,
        df: DataFrame,
        is_accepted: Column,
        rejected_table: "AppendTable",
        commit: str,
    ) -> None:
        """Append rows matching ``is_accepted`` to this table and the rest to ``rejected_table``.

        A single write, partitioned by that condition, serves both tables, so the rows are computed
        once without caching. Both tables must be on the same file system.
        """
        if self.has(commit):
            return

        def cast_column(name: str, sql_type: str) -> Column:
            """Cast a column, leaving it null for rows routed to a table that lacks it.

            Those rows may hold values that are invalid for the column's type.
            """
            value = col(name).cast(sql_type)
            if name in self.schema and name in rejected_table.schema:
                return value
            return when(col("accepted") == (name in self.schema), value).alias(name)

        flagged_df = self._completed(df, commit).withColumn(
            "accepted", is_accepted.eqNullSafe(True)
        )
        columns = starmap(cast_column, (self.schema | rejected_table.schema).items())
        staging = self._drafted(flagged_df.select(*columns, "accepted"), "accepted")
        if not rejected_table.has(commit):
            null_partition = "".join(
                f"/{name}={_NULL_PARTITION}" for name in self._partitioning
            )
            rejected_table.publish(staging / f"accepted=false{null_partition}", commit)
        self.publish(staging / "accepted=true", commit)

    def publish(self, staging: Location, commit: str) -> None:
        """Commit a staging folder from this run, creating it first if no rows were written."""
        staging.make_folder()
        staging.move_to(commit_folder(self.folder, commit))

    def merge_commits(self, threshold_bytes: int = SMALL_COMMIT_BYTES) -> None:
        """Compact commits smaller than ``threshold_bytes`` into one, so readers open fewer files.

        The seed commit is excluded because it holds the table's history rather than a batch.

        Readers switch over when the compacted commit is published. The old commits then move to
        ``_replaced``; if that step is interrupted, the next compaction completes it. Their names
        are retained, so a replayed batch is still skipped. In-flight scans must be retried.
        """
        self._retire_replaced()
        commits = [
            name for name in self.folder.names("commit=") if name != _SEED_COMMIT
        ]
        sizes = {name: commit_folder(self.folder, name).size() for name in commits}
        small_commits = [name for name in commits if sizes[name] < threshold_bytes]
        if len(small_commits) < 2 or not any(sizes[name] for name in small_commits):
            return
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(
            *(commit_folder(self.folder, name).path for name in small_commits)
        )
        rebalanced_df = df.withColumns(self._partitioning).hint(
            "rebalance", *self._partitioning
        )
        staging = self._drafted(rebalanced_df)
        merged_commit = new_commit_name("merged")
        merge_journal(self.folder).record(commit=merged_commit, replaces=small_commits)
        self.publish(staging, merged_commit)
        self._retire_replaced()

    def _retire_replaced(self) -> None:
        if replaced := list_replaced_commits(self.folder):
            (self.folder / _REPLACED_FOLDER).make_folder()
            for commit in replaced:
                self._merge_mark(commit).make_folder()
                if commit_folder(self.folder, commit).exists():
                    commit_folder(self.folder, commit).move_to(self.location_of(commit))
            merge_journal(self.folder).record()

    def _drafted(self, df: DataFrame, *partition_columns: str) -> Location:
        staging = _new_draft_folder(self.folder)
        writer = df.withColumns(self._partitioning).write
        writer.partitionBy(*partition_columns, *self._partitioning).parquet(
            staging.path
        )
        return staging

    def _generated_columns(self) -> Sequence[str]:
        return ()

    def _completed(self, df: DataFrame, commit: str) -> DataFrame:
        """Return ``df`` with the table's generated columns added."""
        return df

    def _merge_mark(self, commit: str) -> Location:
        return self.folder / "_merged" / commit


class SerialTable(AppendTable):
    """An :class:`AppendTable` that generates ids for rows that don't have one.

    Ids are positive, unique and increasing across commits. They are not consecutive, which lets
    each task assign ids to its own rows without a shuffle.

    :param id_columns: the columns that hold the id. Defaults to the first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        id_columns: Sequence[str] = (),
        by_month: bool = False,
    ):
        super().__init__(spark, path, schema, by_month)
        self.id_columns = id_columns or list(schema)[:1]
        self._journal = Journal(self.folder / "_ids")

    def last_id(self) -> int:
        """Return the maximum stored id, or 0 if there is none.

        The journal records the maximum id both before and within the last commit. Data is scanned
        only if those values are missing, such as for a table that was populated externally.
        """
        latest = self._journal.latest()
        if not latest:
            return self._highest_id(self.read()) if self.folder.size() else 0
        if "commit" not in latest or not self.has(latest["commit"]):
            return latest["above"]
        if "highest" in latest:
            return max(latest["above"], latest["highest"])
        return max(latest["above"], self._highest_id(self.read(latest["commit"])))

    def merge_commits(self, threshold_bytes: int = SMALL_COMMIT_BYTES) -> None:
        self._journal.record(above=self.last_id())
        super().merge_commits(threshold_bytes)

    def _drafted(self, df: DataFrame, *partition_columns: str) -> Location:
        """Stage ``df``. For a commit, also observe its max id and record it before publishing."""
        entry = self._journal.latest()
        observation = Observation()
        if "commit" not in entry:
            return super()._drafted(df, *partition_columns)
        staging = super()._drafted(
            df.observe(observation, self._highest()), *partition_columns
        )
        self._journal.record(**(entry | observation.get))
        return staging

    def _generated_columns(self) -> Sequence[str]:
        return self.id_columns

    def _completed(self, df: DataFrame, commit: str) -> DataFrame:
        if self.id_columns[0] in df.columns:
            if self._journal.latest() or not self.folder.size():
                self._journal.record(commit=commit, above=self.last_id())
            return df
        last_id = self.last_id()
        self._journal.record(commit=commit, above=last_id)
        row_in_partition = monotonically_increasing_id() % (1 << _ROW_BITS)
        new_id = row_in_partition * _ID_STRIDE + spark_partition_id() + (last_id + 1)
        id_exprs = {name: new_id for name in self.id_columns if name not in df.columns}
        return df.coalesce(_ID_STRIDE).withColumns(id_exprs)

    def _highest_id(self, df: DataFrame) -> int:
        return df.select(self._highest()).first()[0]

    def _highest(self) -> Column:
        return greatest(F.max(self.id_columns[0]), lit(0)).alias("highest")


class Snapshots:
    """A dataset that each run fully overwrites. Readers of the folder see only the current version.

    Swapping versions takes two renames. If a run crashes between them, :meth:`current` still
    returns the previous version, but other readers see no data until the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a staging path that becomes the current version if the block succeeds."""
        self._restore()
        staging = _new_draft_folder(self.folder)
        archive = self.folder / _REPLACED_FOLDER
        yield staging.path
        versions = self.folder.names("version=")
        archive.make_folder()
        try:
            for version in versions:
                (self.folder / f"version={version}").move_to(
                    archive / f"version={version}"
                )
            staging.move_to(
                self.folder / f"version={max(map(int, versions), default=0) + 1:010}"
            )
        finally:
            self._restore()

    def replace(self, df: DataFrame) -> None:
        with self.next_version() as path:
            df.write.parquet(path)

    def current(self) -> Location | None:
        """Return the folder of the latest complete version, or ``None`` if there is none."""
        for parent in (self.folder, self.folder / _REPLACED_FOLDER):
            if versions := parent.names("version="):
                return parent / f"version={versions[-1]}"
        return None

    def read(self, schema: Schema) -> DataFrame:
        version = self.current()
        return read_parquet(self.spark, schema, *([version.path] if version else []))

    def _restore(self) -> None:
        """Restore the latest archived version if its replacement was never published."""
        version = self.current()
        if version and not (self.folder / version.name).exists():
            version.move_to(self.folder / version.name)


def _new_draft_folder(store: Location) -> Location:
    return store / "_drafts" / uuid.uuid4().hex
