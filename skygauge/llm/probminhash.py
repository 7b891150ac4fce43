"""Weighted shingling, probability Jaccard similarity and ProbMinHash signatures.

A shingle's weight is its occurrence count in the text. Without repeats, probability Jaccard equals
ordinary Jaccard similarity. See Ertl, "ProbMinHash", 2020, and Moulton and Jiang, "Maximally
consistent sampling and the Jaccard index of probability distributions", 2018.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from skygauge.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids
from skygauge.llm.words import TokenizedTexts, window_hashes

_ARRIVAL_BATCH_SIZE = 1 << 19


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


def shingle(texts: Sequence[bytes], length: int) -> list[Shingles]:
    """Return each text's shingles of ``length`` words. Shorter or empty texts yield one shingle."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    windows = window_hashes(hashes, length)

    def get_shingle_hashes(start: int, n_words: int) -> np.ndarray:
        if n_words >= length:
            return windows[start : start + n_words - length + 1]
        return window_hashes(
            np.append(hashes[start : start + n_words], GOLDEN_GAMMA), n_words + 1
        )

    hashes_per_text = map(
        get_shingle_hashes, words.bounds.tolist(), words.counts.tolist()
    )
    return [
        Shingles(*np.unique(text_hashes, return_counts=True))
        for text_hashes in hashes_per_text
    ]


def compute_signatures(texts: Sequence[Shingles], size: int) -> np.ndarray:
    """Compute ``size`` 16-bit registers per text, each matching with probability equal to similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival
    maps to a random register, which keeps the earliest shingle. A shingle stops once its arrival time
    exceeds that of every register, so in a long text most draw one arrival instead of ``size``.
    """
    seeds = np.concatenate([text.hashes for text in texts])
    rates = np.concatenate([text.weights for text in texts])
    text_ids = segment_ids(np.array([len(text.hashes) for text in texts]))
    min_times = np.full(len(texts) * size, np.inf)
    signatures = np.zeros(len(texts) * size, np.uint16)
    last_arrivals, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = max(1, min(n_drawn, _ARRIVAL_BATCH_SIZE // len(seeds)))
        bits = mix64(
            seeds
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        interarrival_times = -np.log(((bits >> 24) + 0.5) * 2.0**-40)
        interarrival_times[0] += last_arrivals
        arrivals = np.cumsum(interarrival_times, axis=0)
        times = arrivals / rates
        registers = text_ids * size + ((bits & 0xFFFFFF) * size >> 24).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.nonzero(times == min_times[registers])
        signatures[registers[min_indices]] = seeds[min_indices[1]].astype(np.uint16)

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_ids]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_arrivals = arrivals[-1, active]
        n_drawn = n_drawn + batch_size
    return signatures.reshape(-1, size)


def similarity(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    This is the sum, over shared shingles i, of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    When sorted by descending x / y, the first ratio is larger up to i and the second after it.
    """
    positions = np.searchsorted(right.hashes[:-1], left.hashes)
    is_shared = right.hashes[positions] == left.hashes
    x = left.weights[is_shared]
    y = right.weights[positions[is_shared]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    x_prefix_sums = left.weights.sum() - x.sum() + x.cumsum()
    y_suffix_sums = right.weights.sum() - y.cumsum()
    return float((1 / (x_prefix_sums / x + y_suffix_sums / y)).sum())
