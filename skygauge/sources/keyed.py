"""Merge-on-read upserts for plain Parquet, which has no ``MERGE INTO``.

Write cost is proportional to the size of the change: a merge writes only its own rows, as a layer
partitioned by period, and then records the active layers. Reads deduplicate only the periods with
multiple layers. If the keys of the smaller layers can be broadcast, only those keys are
deduplicated; otherwise these periods are deduplicated in a single pass. When a period has too many
layers, the most recent ones are compacted.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from skygauge.functions.columns import all_of
from skygauge.operators.readings import get_latest_per_key
from skygauge.schema import Schema, conform_to_schema
from skygauge.sources.files import Journal, Location
from skygauge.sources.tables import read_parquet

# Maps each period to its layer names, oldest first.
_Layers = dict[str, list[str]]

# The sequence number of the merge that wrote a row, and whether the row is live or a tombstone.
_METADATA_COLUMNS = {"merge_no": "bigint", "live": "boolean"}

# Batches are skewed towards the current period, so rows are salted across this many writers.
# Adaptive query execution coalesces small partitions and splits large ones further.
_WRITERS_PER_PERIOD = 8


class MergeResult(NamedTuple):
    """The sorted periods affected by a merge, and the rows it wrote."""

    periods: list[str]
    rows: DataFrame


class KeyedTable:
    """A single-writer table with one row per key. It is empty until the first merge.

    :param period: partition expression derived from the key, such as the month of a timestamp.
        Its values must be valid folder names.
    :param precedence: ordering columns for rows with the same key. The row with the highest
        values is kept regardless of merge order, and ties go to the later merge.
    :param max_layers: maximum number of layers per period before compaction is triggered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Collection[str],
        period: Column | None = None,
        precedence: Collection[str] = (),
        max_layers: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.period = period
        self.precedence = list(precedence)
        self.max_layers = max_layers
        self._data = Location(spark, path) / "data"
        self._journal = Journal(Location(spark, path) / "_merges")

    @property
    def progress(self) -> dict[str, Any]:
        """Input progress recorded by merges, committed atomically with their rows."""
        return self._journal.latest().get("progress", {})

    def periods(self, since: str = "") -> list[str]:
        """Return the sorted periods that have been written to, from ``since`` onwards."""
        return sorted(period for period in self._layers if period >= since)

    def read(
        self, periods: Iterable[str] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows of the table, optionally limited to the given periods.

        ``matching`` contains a subset of the key columns and filters the table with a semi join.
        The join runs before deduplication, so a small ``matching`` makes the read cheap.
        """
        layers = self._layers
        if periods is not None:
            layers = {period: layers[period] for period in periods if period in layers}
        return self._winners(layers, matching).filter("live").drop(*_METADATA_COLUMNS)

    def merge(self, df: DataFrame, **progress: Any) -> MergeResult:
        """Upsert ``df``, which must have at most one row per key."""
        added = self._commit(self._flagged(df, live=True), progress)
        return MergeResult(
            list(added), read_parquet(self.spark, self.schema, *self._folders(added))
        )

    def exchange(
        self, deletes_df: DataFrame, upserts_df: DataFrame, **progress: Any
    ) -> None:
        """Delete the keys in ``deletes_df`` and upsert ``upserts_df`` in a single commit."""
        changes = self._flagged(deletes_df, live=False).union(
            self._flagged(upserts_df, live=True)
        )
        self._commit(get_latest_per_key(changes, self.keys, ["live"]), progress)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which can be deleted while no writer is running."""
        all_folders = {
            folder
            for layer in self._data.names()
            for folder in self._folders(self._list(layer))
        }
        return sorted(all_folders.difference(self._folders(self._layers)))

    @property
    def _layers(self) -> _Layers:
        return self._journal.latest().get("layers", {})

    def _flagged(self, df: DataFrame, live: bool) -> DataFrame:
        merge_no = lit(self._journal.count() + 1).cast("bigint")
        return conform_to_schema(df, self.schema).withColumns(
            {"merge_no": merge_no, "live": lit(live)}
        )

    def _commit(self, changes: DataFrame, progress: dict[str, Any]) -> _Layers:
        added = self._write(changes)
        layers = self._folded(_combine_layers(self._layers, added))
        self._journal.record(layers=layers, progress=self.progress | progress)
        return added

    def _folded(self, layers: _Layers) -> _Layers:
        to_compact = {
            period: names[self._first_to_fold(period, names) :]
            for period, names in layers.items()
            if len(names) > self.max_layers
        }
        if not to_compact:
            return layers
        older = {
            period: layers[period][: -len(names)]
            for period, names in to_compact.items()
        }
        # A tombstone must be retained while an older layer may still contain its key.
        has_older_layers = self._period_name().isin(
            [period for period in older if older[period]]
        )
        compacted = self._write(
            self._winners(to_compact).filter(col("live") | has_older_layers)
        )
        return _combine_layers(layers | older, compacted)

    def _first_to_fold(self, period: str, layer_names: list[str]) -> int:
        """Return the index of the first layer to compact.

        Leading layers larger than all later ones combined are skipped to limit write amplification.
        """
        sizes = [self._folder(period, name).size() for name in layer_names]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return start

    def _write(self, df: DataFrame) -> _Layers:
        layer = uuid.uuid4().hex
        if self.period is None:
            df.write.parquet(self._folder("all", layer).path)
        else:
            salt = pmod(F.hash(*self.keys), _WRITERS_PER_PERIOD)
            salted_df = df.withColumns({"period": self._period_name(), "salt": salt})
            writer = salted_df.hint("rebalance", "period", "salt").drop("salt").write
            writer.partitionBy("period").parquet((self._data / layer).path)
        return self._list(layer)

    def _winners(self, layers: _Layers, matching: DataFrame | None = None) -> DataFrame:
        def read_layers(selected: _Layers) -> DataFrame:
            df = read_parquet(
                self.spark, self.schema | _METADATA_COLUMNS, *self._folders(selected)
            )
            return (
                df if matching is None else _null_safe_filter_join(df, matching, "semi")
            )

        layered = {period: names for period, names in layers.items() if len(names) > 1}
        unique_df = read_layers(
            {p: names for p, names in layers.items() if p not in layered}
        )
        if not layered:
            return unique_df
        largest = {
            period: [self._largest(period, names)] for period, names in layered.items()
        }
        smaller = {
            p: [name for name in layered[p] if name not in largest[p]] for p in layered
        }
        changes = read_layers(smaller)
        changed_keys = changes.select(*self.keys)
        if _fits_broadcast(changed_keys):
            base_df = read_layers(largest)
            candidates_df = _null_safe_filter_join(base_df, changed_keys, "semi").union(
                changes
            )
            unique_df = unique_df.union(
                _null_safe_filter_join(base_df, changed_keys, "anti")
            )
        else:
            # Both the semi and the anti join would shuffle the largest layers. Keys are unique per
            # layer, so there is no skew and a map-side reduction would only add a sort.
            candidates_df = read_layers(layered).repartition(*self.keys)
        return unique_df.union(
            get_latest_per_key(candidates_df, self.keys, [*self.precedence, "merge_no"])
        )

    def _largest(self, period: str, layer_names: list[str]) -> str:
        return max(layer_names, key=lambda name: self._folder(period, name).size())

    def _period_name(self) -> Column:
        return lit("all") if self.period is None else self.period.cast("string")

    def _list(self, layer: str) -> _Layers:
        return {period: [layer] for period in (self._data / layer).names("period=")}

    def _folders(self, layers: Mapping[str, list[str]]) -> list[str]:
        return [
            self._folder(period, name).path
            for period in layers
            for name in layers[period]
        ]

    def _folder(self, period: str, layer: str) -> Location:
        return self._data / layer / f"period={period}"


def _null_safe_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join. Spark broadcasts ``keys`` if it is small enough."""
    is_match = all_of(
        col(name).eqNullSafe(col(f"their_{name}")) for name in keys.columns
    )
    return df.join(
        keys.toDF(*(f"their_{name}" for name in keys.columns)), is_match, how
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _combine_layers(older: _Layers, newer: _Layers) -> _Layers:
    layers = {
        period: older.get(period, []) + newer.get(period, [])
        for period in older | newer
    }
    return {period: names for period, names in layers.items() if names}
