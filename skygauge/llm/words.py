"""Vectorised word tokenization and hashing that avoids allocating a Python object per word."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace

from skygauge.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITE_SPACE = b" \t\n\v\f\r"
_IS_WORD_BYTE = bytes(byte not in _WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. Null becomes an empty string."""
    # Single spaces are not matched, which avoids one replacement per word.
    pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(coalesce(text, lit("")), pattern, " ")


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for null."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


class TokenizedTexts:
    """A flat word index over a batch of texts. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        # Pad the buffer so that an 8-byte read is safe from any position in a word.
        self.data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every ``length``-word window that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def stretches(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of consecutive ``positions`` within one text."""
        run_starts, sizes = find_runs(
            positions - np.arange(len(positions)) + self.text_of(positions)
        )
        return positions[run_starts], sizes

    def excerpts(self, span_starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Return the original bytes of each span of words."""
        byte_ranges = zip(
            self.starts[span_starts].tolist(),
            self.ends[span_starts + sizes - 1].tolist(),
        )
        return [self.data[start:end] for start, end in byte_ranges]

    def strings(self) -> pa.Array:
        offsets = pa.py_buffer(
            sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        )
        content = pa.py_buffer(self.data.translate(None, _WHITE_SPACE))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, content])

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into a uint64."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def suffixes(self, size: int) -> np.ndarray:
        """Return the last ``size`` bytes (at most 8) of each word, packed into a uint64."""
        sizes = np.minimum(self.ends - self.starts, size)
        return self._read(self.ends - sizes, sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        sizes = self.ends - self.starts
        hashes = mix64(self.prefixes(8)) + sizes.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self._read(
            self.starts[word_indices] + offsets,
            np.minimum(sizes[word_indices] - offsets, 8),
        )
        np.add.at(hashes, word_indices, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return hashes

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[sizes]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by recursively combining its two halves."""
    if length == 1:
        return hashes
    shift = length // 2
    half_hashes = window_hashes(hashes, length - shift)
    return mix64(half_hashes[:-shift] * GOLDEN_GAMMA + half_hashes[shift:])
