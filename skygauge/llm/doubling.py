"""Deduplicate repeated passages by doubling the window length at each level.

A word window can repeat only if all of its sub-windows do. Short windows are therefore counted
across the corpus first, the texts are pruned to the spans in which every window repeats, and only
those spans are checked with windows twice as long. The first level costs four bytes per word and
prunes most of the text, so the last level's wide fingerprints are needed only for the remainder.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skygauge.llm import blocks
from skygauge.llm.arrays import find_group_minima, mix64
from skygauge.llm.blocks import Block, LookupRequest, LookupSpec
from skygauge.llm.words import window_hashes
from skygauge.session import IntermediateTables


def remove_repeats(
    documents: DataFrame, window: int = 20, first_length: int = 5
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by word position. Ties on both do not
    precede each other, so duplicate rows get identical results. Windows are evaluated on the
    original input and compared by 96-bit fingerprints. Null texts have no words and stay null.
    Returns one row per input row, as described in :func:`skygauge.llm.blocks.remove_spans`.

    The window length doubles from about ``first_length`` until no candidates remain or ``window``
    is reached; any longer repeat is covered by its windows.
    """
    if min(window, first_length) < 1:
        raise ValueError("windows must hold at least one word")
    corpus = blocks.pack_blocks(documents)
    with IntermediateTables() as tables:
        candidates, n_words = corpus, blocks.count_words(corpus)
        for length in _doubling_lengths(window, first_length):
            if n_words == 0:
                break
            candidates = tables.write(
                _find_repeated_spans(candidates, n_words, length, window)
            )
            n_words = blocks.count_words(candidates)
        build_request = partial(_build_duplicate_window_request, length=window)
        spans = blocks.run_corpus_lookup(
            candidates,
            _FIRST_OCCURRENCE_LOOKUP,
            build_request,
            n_words,
            blocks.SPAN_SCHEMA,
        )
        return blocks.remove_spans(corpus, tables.keep(tables.write(spans)))


def repeat_profile(documents: DataFrame, first_length: int = 5) -> dict[int, int]:
    """Estimate the number of words in repeats of each length, doubling until nothing repeats.

    This shows how much text a given ``window`` would match, including first occurrences.
    """
    candidates = blocks.pack_blocks(documents)
    n_words = blocks.count_words(candidates)
    length = first_length
    profile = {}
    with IntermediateTables() as tables:
        while n_words:
            candidates = tables.write(
                _find_repeated_spans(candidates, n_words, length, length)
            )
            n_words = profile[length] = blocks.count_words(candidates)
            length *= 2
    return profile


def _doubling_lengths(window: int, min_length: int) -> Iterator[int]:
    """Yield the lengths obtained by repeatedly halving ``window``, in ascending order."""
    half = (window + 1) // 2
    if min_length <= half < window:
        yield from _doubling_lengths(half, min_length)
        yield half


def _find_repeated_spans(
    candidates: DataFrame, n_words: int, length: int, min_words: int
) -> DataFrame:
    """Find spans of at least ``min_words`` words in which every window of ``length`` repeats."""

    def build_request(block: Block) -> LookupRequest:
        starts = block.words.window_starts(length)

        def prune_block(counts: np.ndarray) -> pa.Table:
            span_starts, n_windows = block.words.stretches(starts[counts > 1])
            sizes = n_windows + length - 1
            return block.narrowed(
                span_starts[sizes >= min_words], sizes[sizes >= min_words]
            )

        return blocks.build_frequency_request(
            window_hashes(block.words.hashes(), length)[starts], prune_block
        )

    return blocks.run_corpus_lookup(
        candidates, blocks.FREQUENCY_LOOKUP, build_request, n_words, blocks.BLOCK_SCHEMA
    )


def _build_duplicate_window_request(block: Block, length: int) -> LookupRequest:
    """Build a request for each window's first occurrence in the block; later ones are duplicates."""
    starts = block.words.window_starts(length)
    hashes = block.words.hashes()
    locations = block.locate(starts)
    keys = window_hashes(hashes, length)[starts]
    checksums = window_hashes(mix64(hashes), length)[starts].astype(np.uint32)
    columns = [keys, checksums, locations["doc_id"], locations["start"]]
    records = np.rec.fromarrays(columns, dtype=_FIRST_OCCURRENCE_LOOKUP.record)
    group_ids = _window_group_ids(records)
    is_local_first, first_idx = find_group_minima(
        group_ids, locations["doc_id"], locations["start"]
    )

    def find_duplicate_spans(is_global_first: np.ndarray) -> pa.Table:
        span_starts, n_windows = block.words.stretches(
            starts[~(is_local_first & is_global_first[group_ids])]
        )
        return block.spans(span_starts, n_windows + length - 1)

    return LookupRequest(keys[first_idx], records[first_idx], find_duplicate_spans)


def _window_group_ids(records: np.ndarray) -> np.ndarray:
    """Assign a dense group id to each distinct fingerprint, ordered by key."""
    _, key_ranks = np.unique(records["key"], return_inverse=True)
    return np.unique(key_ranks << 32 | records["check"], return_inverse=True)[1]


def _is_first_occurrence(records: np.ndarray) -> np.ndarray:
    return find_group_minima(
        _window_group_ids(records), records["doc_id"], records["start"]
    )[0]


_FIRST_OCCURRENCE_LOOKUP = LookupSpec(
    np.dtype([("key", "<u8"), ("check", "<u4"), ("doc_id", "<i8"), ("start", "<i4")]),
    np.dtype(bool),
    _is_first_occurrence,
)
