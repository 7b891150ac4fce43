"""NumPy helpers shared by the operators."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find_group_minima(
    group_ids: np.ndarray, *sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each group's minimum elements, including ties, and one argmin per group.

    Group ids must be contiguous from 0. ``sort_keys`` are compared in order, most significant first.
    """
    num_groups = group_ids.max(initial=-1) + 1
    is_min = np.ones(len(group_ids), bool)
    for key in sort_keys:
        group_min = np.full(num_groups, np.iinfo(key.dtype).max, key.dtype)
        np.minimum.at(group_min, group_ids[is_min], key[is_min])
        is_min &= key == group_min[group_ids]
    min_indices = np.empty(num_groups, np.int64)
    min_indices[group_ids[is_min]] = np.flatnonzero(is_min)
    return is_min, min_indices


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
