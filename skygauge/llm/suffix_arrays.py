"""Deduplication of long passages using a sparse suffix array.

Every window of words has a *minimiser*: the position of its n-gram with the lowest hash.
Identical windows have their minimiser at the same offset, so only suffixes starting at minimisers
are needed, about one in twenty. Suffixes whose leading n-gram is unique are dropped. The rest are
sorted, adjacent suffixes are compared, and each match is extended in both directions.

A suffix stores only the words of the windows that selected it; a longer match is the union of the
matches at successive minimisers. Also sorting each suffix's left context (Loukides and Pissis,
"Bidirectional string anchors", 2021) makes the result exact: no repeated window is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skygauge.llm import blocks
from skygauge.llm.arrays import (
    GOLDEN_GAMMA,
    find_group_minima,
    mix64,
    concat_ranges,
    find_runs,
)
from skygauge.llm.blocks import Block, LookupRequest
from skygauge.llm.frames import Batches, map_partitions
from skygauge.llm.words import TokenizedTexts, text_bytes, window_hashes
from skygauge.session import IntermediateTables

# The suffix at word ``anchor`` of a document, with the words ``start`` to ``end`` as its context.
# A null context marks a span already identified as a duplicate within its own block.
_SUFFIX_SCHEMA = (
    f"{blocks.SPAN_SCHEMA}, doc_id long, anchor long, group long, context binary"
)
_SPAN_COLUMNS = ["block", "row", "start", "end"]


def remove_long_repeats(
    documents: DataFrame,
    min_words: int = 50,
    phrase_words: int = 8,
    crowd: int = 10_000,
) -> DataFrame:
    """Remove every passage of ``min_words`` or more words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by word position. Tied occurrences
    don't precede each other, so duplicate rows get identical results. Null texts have no words
    and stay null. Returns one row per input row, as described in
    :func:`skygauge.llm.blocks.remove_spans`.

    The other parameters affect only performance. ``phrase_words`` is the minimiser n-gram size.
    ``crowd`` is the skew threshold: if a minimiser occurs more often than this, its suffixes are
    partitioned by window hash to spread them across tasks.
    """
    if not 1 <= phrase_words <= min_words:
        raise ValueError("phrase_words must lie between 1 and min_words")
    sampler = _SuffixSampler(min_words, phrase_words, crowd)
    corpus = blocks.pack_blocks(documents)
    n_suffixes = 2 * blocks.count_words(corpus) // (sampler.reach + 2)
    suffixes = blocks.run_corpus_lookup(
        corpus, blocks.FREQUENCY_LOOKUP, sampler.select, n_suffixes, _SUFFIX_SCHEMA
    )
    ordered = suffixes.repartition("group").sortWithinPartitions(
        "group", "doc_id", "anchor"
    )
    with IntermediateTables() as intermediates:
        spans = intermediates.write(
            map_partitions(ordered, sampler.match, blocks.SPAN_SCHEMA)
        )
        return blocks.remove_spans(corpus, intermediates.keep(spans))


@dataclass(frozen=True)
class _SuffixSampler:
    window: int
    phrase: int
    crowd: int

    @property
    def reach(self) -> int:
        """The maximum offset of a minimiser within its window, in words."""
        return self.window - self.phrase

    def select(self, block: Block) -> LookupRequest:
        """Build a lookup request that keeps the suffixes at the block's non-unique minimisers."""
        hashes = block.words.hashes()
        starts = block.words.window_starts(self.window)
        ngram_hashes = window_hashes(hashes, self.phrase)
        anchors = _sliding_argmin(ngram_hashes, self.reach + 1)[starts]
        run_starts, n_windows = find_runs(anchors)
        keys = mix64(ngram_hashes[anchors[run_starts]])

        def build_candidates(counts: np.ndarray) -> pa.Table:
            is_repeated = counts > 1
            selected = concat_ranges(run_starts[is_repeated], n_windows[is_repeated])
            window_keys = window_hashes(hashes, self.window)[starts[selected]]
            is_hot_key = np.repeat(
                counts[is_repeated] > self.crowd, n_windows[is_repeated]
            )
            group_keys = np.where(
                is_hot_key,
                window_keys,
                np.repeat(keys[is_repeated], n_windows[is_repeated]),
            )
            return self._suffixes(
                block, starts[selected], anchors[selected], window_keys, group_keys
            )

        return blocks.build_frequency_request(keys, build_candidates)

    def _suffixes(
        self,
        block: Block,
        starts: np.ndarray,
        anchors: np.ndarray,
        window_keys: np.ndarray,
        group_keys: np.ndarray,
    ) -> pa.Table:
        """Build one suffix per run of windows that share a minimiser and group key.

        Duplicates within the block are emitted as spans with a null context instead.
        """
        run_starts, n_windows = find_runs(group_keys + anchors.view(np.uint64))
        span_starts = starts[run_starts]
        sizes = n_windows + self.window - 1
        locations = block.locate(anchors[run_starts])
        fingerprints = (
            mix64(window_keys[run_starts] + sizes.view(np.uint64)) * GOLDEN_GAMMA
        )
        fingerprints += window_keys[run_starts + n_windows - 1]
        class_ids = np.unique(fingerprints, return_inverse=True)[1]
        is_first, _ = find_group_minima(
            class_ids, locations["doc_id"], locations["start"]
        )

        columns = {
            "doc_id": locations["doc_id"][is_first],
            "anchor": locations["start"][is_first],
            "group": group_keys[run_starts[is_first]].view(np.int64),
            "context": pa.array(
                block.words.excerpts(span_starts[is_first], sizes[is_first]),
                pa.binary(),
            ),
        }
        candidate_spans = block.spans(span_starts[is_first], sizes[is_first])
        suffixes = pa.table(
            {**dict(zip(_SPAN_COLUMNS, candidate_spans.columns)), **columns}
        )

        duplicate_starts, n_duplicates = block.words.stretches(
            starts[np.repeat(~is_first, n_windows)]
        )
        duplicate_spans = block.spans(duplicate_starts, n_duplicates + self.window - 1)
        salt = mix64(
            duplicate_starts.view(np.uint64) * GOLDEN_GAMMA + np.uint64(block.number)
        ).view(np.int64)
        duplicate_spans = duplicate_spans.append_column("group", pa.array(salt))
        return pa.concat_tables([suffixes, duplicate_spans], promote_options="default")

    def match(self, batches: Batches) -> Batches:
        """Yield the duplicate spans from suffixes sorted by group, then by corpus position.

        A group may continue in the next batch; only its first occurrences are carried over.
        """
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            yield batch.filter(batch["context"].is_null()).select(_SPAN_COLUMNS)
            suffixes = pa.concat_batches(
                [*carryover, batch.filter(batch["context"].is_valid())]
            )
            if suffixes.num_rows:
                spans, has_first_occurrence = self._extend_matches(suffixes)
                yield spans
                group_keys = suffixes["group"].to_numpy()
                carryover = [
                    suffixes.filter(
                        has_first_occurrence & (group_keys == group_keys[-1])
                    )
                ]

    def _extend_matches(
        self, suffixes: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the duplicate spans and a mask of the suffixes containing a first occurrence."""
        doc_ids = suffixes["doc_id"].to_numpy()
        anchors = suffixes["anchor"].to_numpy()
        n_left = anchors - suffixes["start"].to_numpy()
        n_right = suffixes["end"].to_numpy() - anchors
        words = TokenizedTexts(text_bytes(suffixes["context"]))
        hashes = words.hashes()
        anchor_indices = words.bounds[:-1] + n_left
        right = _SuffixArray(hashes, anchor_indices, n_right, self.window, step=1)
        left = _SuffixArray(hashes, anchor_indices, n_left + 1, self.reach + 1, step=-1)

        min_offsets = np.full(len(anchors), self.reach)
        max_offsets = np.full(len(anchors), -1)
        has_first_occurrence = np.zeros(len(anchors), bool)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero(
                (offset <= n_left) & (self.window - offset <= n_right)
            )
            window_keys = right.classes(self.window - offset) << 32 | left.classes(
                offset + 1
            )
            class_ids = np.unique(window_keys[candidates], return_inverse=True)[1]
            is_first, first_indices = find_group_minima(
                class_ids, doc_ids[candidates], anchors[candidates]
            )
            has_first_occurrence[candidates[first_indices]] = True
            duplicates = candidates[~is_first]
            min_offsets[duplicates], max_offsets[duplicates] = (
                np.minimum(min_offsets[duplicates], offset),
                offset,
            )

        span_bounds = [anchors - max_offsets, anchors - min_offsets + self.window]
        spans = pa.record_batch(
            [suffixes["block"], suffixes["row"], *span_bounds], _SPAN_COLUMNS
        )
        return spans.filter(max_offsets >= 0), has_first_occurrence


class _SuffixArray:
    """Sort ranks and longest common prefix (LCP) lengths of word sequences.

    Sequences are read from ``starts``, forward if ``step`` is 1 and backward if it is -1.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        max_length: int,
        step: int,
    ):
        offsets = np.arange(max_length + 1)
        words = hashes.take(starts[:, None] + step * offsets, mode="clip")
        words[offsets >= sizes[:, None]] = 0
        order = np.argsort(words.view(f"V{words.strides[0]}").ravel())
        mismatches = words[order[1:]] != words[order[:-1]]
        mismatches[:, max_length] = True
        self._shared_with_previous = np.append(0, mismatches.argmax(axis=1))
        self._ranks = np.argsort(order)

    def classes(self, length: int) -> np.ndarray:
        """Return a class id per sequence, shared by those with the same first ``length`` words."""
        return np.cumsum(self._shared_with_previous < length)[self._ranks]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return minima.astype(np.uint32).astype(np.int64)
