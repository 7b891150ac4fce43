"""Mixing of sources to target weights, as shuffled shards of fixed-length blocks.

Each source's documents are concatenated and split into blocks. The output is a sequence of slots,
partitioned into shards. Each shard samples how many of its slots each source fills; a source's
n-th slot gets the n-th block of a pseudorandom permutation, with a new permutation for each epoch
over the source. Slots are then joined to blocks. There is no global sort, every shard is planned
independently, and the result depends only on the data and the seed.

A null source is treated like any other source, and a null text has no words. Duplicate rows count
as separate documents.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from skygauge.functions.columns import let
from skygauge.llm import frames
from skygauge.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids, concat_ranges
from skygauge.llm.frames import Batches
from skygauge.llm.words import WORD_PATTERN
from skygauge.operators.numbering import with_offsets
from skygauge.session import get_parallelism, materialize_to_parquet

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000

_FEISTEL_ROUNDS = 6
_DOCUMENT_KEYS = ["source_no", "offset", "size"]
_SLOT_SCHEMA = (
    "shard long, position long, source_no long, epoch long, block long, n_words long"
)


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a mix.

    The mix contains ``share`` of all words and uses each source for at most ``max_epochs`` epochs.
    Each source is hashed into ``lanes`` buckets, so a large source never ends up in a single task.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    lanes: int = 4096
    seed: int = 0


def allocate_budget(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: int
) -> np.ndarray:
    """Split ``total`` by weight, redistributing any excess over a source's cap to the others."""
    caps = max_epochs * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        per_weight = (
            (total - caps[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, caps, weights * per_weight)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


class CorpusMix:
    """A weighted mix of documents (``doc_id``, ``text``, ``source``).

    ``weights`` maps each source to its weight, or is a function that builds that mapping from the
    sources, sorted by code point with null last. Sources without a weight are excluded. Each source
    contributes exactly its target, rounded to the nearest word. More than ``MAX_SOURCES`` sources
    raise a ``ValueError``.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights | Callable[[Sequence[Source]], Weights],
        config: MixConfig = MixConfig(),
    ):
        self._documents, self._recipe = documents, config
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        fingerprint = _document_fingerprint().alias("identity")
        doc_sizes = materialize_to_parquet(
            documents.select("doc_id", "source", fingerprint, word_count.alias("size"))
        )
        sources = _source_targets(doc_sizes, weights, config)
        targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
        self._schedule = _Schedule(sources["source_size"].to_numpy(), targets, config)
        sources_df = broadcast(documents.sparkSession.createDataFrame(sources))
        joined = doc_sizes.join(sources_df, col("source").eqNullSafe(col("name"))).drop(
            "name"
        )
        bucket = pmod(xxhash64("identity", lit(config.seed)), config.lanes)
        doc_offsets = with_offsets(
            joined, col("size"), "source_no", bucket, ["identity"]
        )
        self._layout = materialize_to_parquet(doc_offsets)

    def slots(self) -> DataFrame:
        """Return the source ``block`` and ``n_words`` assigned to each ``shard`` and ``position``."""
        schedule = self._schedule
        spark = self._documents.sparkSession

        def plan_shards(batches: Batches) -> Batches:
            return (
                schedule.slots(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        n_tasks = min(schedule.n_shards, get_parallelism(spark))
        return frames.map_partitions(
            spark.range(0, schedule.n_shards, 1, n_tasks or 1),
            plan_shards,
            _SLOT_SCHEMA,
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and words ``taken``."""
        words_used = (
            self._pieces().groupBy(*_DOCUMENT_KEYS).agg(F.sum("n_words").alias("taken"))
        )
        usage_df = self._layout.join(words_used, _DOCUMENT_KEYS, "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``text`` and ``doc_ids`` per ``shard`` and ``position``.

        Words are joined by single spaces. Only the last block of a source's epoch can be short.
        """
        provenance_columns = ("document.source", "document.doc_id")
        pieces = self._passes().select(*provenance_columns, inline(_pieces_with_text()))
        sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "text")))
        return pieces.groupBy("shard", "position", "source").agg(
            F.sum("n_words").alias("n_words"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            array_join(sorted_pieces["text"], " ").alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document and epoch that uses it.

        If an epoch uses only part of a document, ``text`` holds just those words, single-spaced.
        Rows with the same id, source and text all get their other columns from one of those rows.
        """
        excerpts = array_join(_pieces_with_text()["text"], " ")
        text = when(col("taken") < col("size"), excerpts).otherwise(
            col("document.text")
        )
        wrapped = self._passes().select(
            col("document").withField("text", text).alias("document")
        )
        return wrapped.select("document.*")

    def _pieces(self) -> DataFrame:
        """Return the span of each document used by each slot: ``n_words`` from index ``first``."""
        block_words = self._recipe.block_words
        doc_start = col("offset")
        doc_end = col("offset") + col("size")
        blocks = expr(
            f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
        )
        block_start = col("block") * block_words
        span_start = greatest(doc_start, block_start)
        span_end = least(doc_end, block_start + col("n_words"))
        # Force a sort-merge join: Spark underestimates the slots' size from the shard count and
        # could otherwise broadcast them.
        return (
            self._layout.filter("size > 0")
            .withColumn("block", explode(blocks))
            .join(self.slots().hint("merge"), ["source_no", "block"])
            .withColumns(
                {"first": span_start - doc_start, "n_words": span_end - span_start}
            )
            .filter("n_words > 0")
        )

    def _passes(self) -> DataFrame:
        """Return the ``pieces`` and words ``taken`` per ``document`` and epoch that uses it."""
        piece = struct("offset", "first", "n_words", "shard", "position")
        doc_epochs = self._pieces().groupBy(*_DOCUMENT_KEYS, "identity", "epoch")
        doc_epochs = doc_epochs.agg(
            F.sum("n_words").alias("taken"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
        wrapped = frames.wrap_documents(
            self._documents, identity=_document_fingerprint()
        )
        return frames.deduplicate_by_key(wrapped, "identity").join(
            doc_epochs, "identity"
        )


def _document_fingerprint() -> Column:
    return frames.fingerprint(to_json(struct("doc_id", "source", xxhash64("text"))))


def _pieces_with_text() -> Column:
    """Add a ``text`` field to each element of ``pieces``, tokenizing the document only once."""

    def slice_pieces(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            piece_words = F.slice(words, piece["first"] + 1, piece["n_words"])
            return piece.withField("text", array_join(piece_words, " "))

        return transform("pieces", with_text)

    return let(regexp_extract_all("document.text", lit(WORD_PATTERN), 0), slice_pieces)


def _source_targets(
    doc_sizes: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    config: MixConfig,
) -> pa.Table:
    totals = dict(doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    sources = sorted(totals, key=lambda source: (source is None, source))
    weight_by_source = weights(sources) if callable(weights) else weights
    source_weights = np.array(
        [weight_by_source.get(source, 0) for source in sources], float
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    sizes = np.array([totals[source] for source in sources], np.int64)
    return pa.table(
        {
            "name": pa.array(sources, pa.string()),
            "source_no": np.arange(len(sources)),
            "source_size": sizes,
            "target": allocate_budget(
                sizes, source_weights, config.share * sizes.sum(), config.max_epochs
            ),
        }
    )


class _Schedule:
    """Assigns a source block to each slot, given source sizes and targets in words."""

    def __init__(self, sizes: np.ndarray, targets: np.ndarray, config: MixConfig):
        self._sizes = sizes
        self._targets = targets
        self._recipe = config
        self._n_blocks = -(-sizes // config.block_words)
        full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self._quotas = full_epochs * self._n_blocks - (-remainder // config.block_words)
        self.n_shards = -(-int(self._quotas.sum()) // config.shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        block_words = self._recipe.block_words
        seed = self._recipe.seed
        offsets, counts = self._counts(shard)
        source = segment_ids(counts)
        size = self._sizes[source]
        epoch, index_in_epoch = np.divmod(
            concat_ranges(offsets, counts), self._n_blocks[source]
        )
        keys = mix64(
            (source << 32 | epoch).view(np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
        )
        # Keep a source's partial final block last, so an epoch can end at an exact word count.
        block = _feistel_permute(index_in_epoch, size // block_words, keys)
        epoch_words = np.minimum(size, self._targets[source] - epoch * size)
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "position": np.random.default_rng([seed, shard]).permutation(
                    len(source)
                ),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "n_words": np.minimum(
                    block_words, epoch_words - index_in_epoch * block_words
                ),
            }
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of slots each source fills in earlier shards and in this shard.

        Quotas are split recursively between the two halves of the shard range by a multinomial
        draw. All shards in a range repeat the same seeded draw, so they agree without coordination.
        """
        low, high = 0, self.n_shards
        offsets = np.zeros_like(self._quotas)
        counts = self._quotas
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._recipe.seed, low, high])
            left_counts = _sample_capped_counts(
                counts, (middle - low) * self._recipe.shard_blocks, rng
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts


def _sample_capped_counts(
    quotas: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to the quotas, resampling any draws over quota."""
    counts = np.zeros_like(quotas)
    while n_remaining := n_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, capacity / capacity.sum()), capacity
        )
    return counts


def _feistel_permute(
    values: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each value, skipping out-of-range values.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the
    result is in range.
    """
    permuted = values.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(permuted < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ mix64(keys[pending] + (right << 8 | round_no) * GOLDEN_GAMMA) & mask,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
