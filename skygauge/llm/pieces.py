"""Vectorised pre-tokenization: split a batch of texts into pieces that no byte-level BPE token spans.

A piece is an English contraction; a run of letters, numbers or other symbols with its leading
space; or a run of whitespace. A whitespace run before a word excludes its last character.
"""

import re
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from skygauge.llm.arrays import sizes_to_offsets

_UNSEEN, _LETTER, _NUMBER, _SPACE, _SIGN = range(5)
_CHAR_CLASS_CACHE = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
# Contraction suffixes that byte-level tokenizers split off a word.
_CONTRACTION = re.compile("'s|'t|'re|'ve|'m|'ll|'d")


def pretokenize(
    texts: Sequence[str], special_tokens: re.Pattern[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all UTF-8 pieces and each text's offset into them. Special tokens are never split."""
    joined = "".join(texts)
    text_offsets = sizes_to_offsets(np.array(list(map(len, texts)), np.int64))
    special_spans = [
        (start + match.start(), start + match.end())
        for text, start in zip(texts, text_offsets)
        for match in special_tokens.finditer(text)
    ]
    is_hard_boundary = np.zeros(len(joined) + 1, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[
        np.array(special_spans, np.int64)
    ] = True

    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points(code_points)
    is_piece_start = is_hard_boundary.copy()
    class_changes = (char_classes[1:] != char_classes[:-1]) & ~is_hard_boundary[1:-1]
    is_piece_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_piece_start[:-2] |= class_changes & (char_classes[:-1] == _SPACE)
    for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
        if is_piece_start[start] and not is_hard_boundary[start + 1 : end].any():
            is_piece_start[start + 1], is_piece_start[end] = False, True
    for start, end in special_spans:
        is_piece_start[start + 1 : end] = False

    data = np.frombuffer(joined.encode() + b" ", np.uint8)
    char_offsets = np.flatnonzero(is_piece_start)
    byte_offsets = np.flatnonzero(data >> 6 != 0b10)[char_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(char_offsets) - 1, buffers)
    return pieces, np.searchsorted(char_offsets, text_offsets)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    char_classes = _CHAR_CLASS_CACHE[code_points]
    cache_misses = np.flatnonzero(char_classes == _UNSEEN)
    for code_point in np.unique(code_points[cache_misses]):
        _CHAR_CLASS_CACHE[code_point] = _classify_char(chr(code_point))
    char_classes[cache_misses] = _CHAR_CLASS_CACHE[code_points[cache_misses]]
    return char_classes


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category == "Cn":
        # The tokenizers library may use a newer Unicode version than Python and recognise this character.
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        return _classify_char(
            next((probe for probe in "a1" if len(split(probe + char)) == 1), "!")
        )
    if category[0] == "Z" or char in "\t\n\v\f\r\x85":
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(category[0], _SIGN)
