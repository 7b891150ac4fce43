"""Byte-level BPE without replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. The encoder therefore takes the longest match at each
position, found by an Aho-Corasick automaton, and backtracks to shorter tokens when a pair is
incompatible. Each position is abandoned at most once, so time is linear even for very long words.
"""

import json
import re
import struct
import sys
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8

from skygauge.llm import pieces
from skygauge.llm.arrays import sizes_to_offsets, find_runs
from skygauge.llm.frames import select_id_and_text, map_batches

_REMEMBERED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32
_REMEMBERED_PAIRS = 1 << 18
_BYTES_AT_ONCE = 1 << 19

_CodecFunc = Callable[["Codec", pa.RecordBatch], dict[str, pa.Array]]


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    Ids are packed as little-endian unsigned 32-bit integers, the format trainers read. Special
    tokens in the text are recognised, but none are added. Null is treated as empty text, and
    invalid UTF-8 is replaced with U+FFFD. ``tokenizer_file`` uses the JSON format of the
    tokenizers library and is read on the driver.
    """

    def encode_batch(codec: Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"token_ids": codec.encode_all(batch["text"])}

    return _encode_documents(
        documents, tokenizer_file, encode_batch, "token_ids binary"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the ``token_ids`` produced by :func:`encode`, returning ``doc_id`` and ``text``.

    Null decodes to empty text, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(codec: Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": codec.decode_all(batch["token_ids"])}

    df = encoded.select(col("doc_id").cast("long"), "token_ids")
    return _map_with_codec(df, tokenizer_file, decode_batch, "text string")


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the output of :func:`encode` plus the ``text`` from :func:`decode`, in one pass."""

    def round_trip_batch(codec: Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        token_ids = codec.encode_all(batch["text"])
        return {"token_ids": token_ids, "text": codec.decode_all(token_ids)}

    return _encode_documents(
        documents, tokenizer_file, round_trip_batch, "token_ids binary, text string"
    )


def _encode_documents(
    documents: DataFrame, tokenizer_file: str, func: _CodecFunc, schema: str
) -> DataFrame:
    df = select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))
    encoded = _map_with_codec(df, tokenizer_file, func, schema)
    return encoded.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))


def _map_with_codec(
    df: DataFrame, tokenizer_file: str, func: _CodecFunc, schema: str
) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    _check_supported(json.loads(definition))
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(definition)
    )

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = func(tokenizer_broadcast.value.codec, batch)
        # Arrow's pool would otherwise retain freed memory that neither NumPy nor the JVM can use.
        pa.default_memory_pool().release_unused()
        return pa.record_batch({"doc_id": batch["doc_id"], **results})

    return map_batches(df, process_batch, f"doc_id long, {schema}")


class _BroadcastTokenizer:
    """A broadcastable tokenizer definition that lazily builds one codec per worker process.

    A worker evicts a broadcast at the first task that does not use it, so the codec's caches are
    reused across the tasks of one job without holding memory during later jobs.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def codec(self) -> "Codec":
        return Codec(self._definition)


class Codec:
    """Encoder and decoder built from the JSON definition of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        vocab = tokenizer["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        # Store bytes as Latin-1 strings, because the automaton searches text.
        id_to_token = {
            token_id: token.translate(byte_decoder) for token, token_id in vocab.items()
        }
        added_tokens = tokenizer["added_tokens"]
        self._special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        id_to_token |= {
            token_id: token.decode("latin-1")
            for token, token_id in self._special.items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2)
        ]
        self._sizes = [len(token) for token in tokens]
        # All tokens in one buffer with an offset table. The last entry is empty, for unknown ids.
        self._table = pa.array(
            [token.encode("latin-1") for token in tokens], pa.large_binary()
        )

        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        reachable = {token_id for token, token_id in vocab.items() if len(token) == 1}
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            if reachable.issuperset(pair) and self._stay_apart(*pair):
                self._origins[vocab[left + right]] = (rank, *pair)
                reachable.add(vocab[left + right])
            self._ranks[pair] = rank

        token_to_id = {tokens[token_id]: token_id for token_id in reachable}
        self._shorter = {i: _longest_prefix(tokens[i], token_to_id) for i in reachable}
        # The automaton scans pieces in reverse so that matches are reported by start position.
        self._automaton = ahocorasick.Automaton()
        for token_text, token_id in token_to_id.items():
            self._automaton.add_word(token_text[::-1], token_id)
        self._automaton.make_automaton()

        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = re.compile(
            b"|".join(map(re.escape, longest_first)).decode() or "(?!)"
        )
        # Pair compatibility is cached lazily; the full table would take gigabytes.
        self._pairs: dict[int, bool] = {}
        self._piece_ids: dict[bytes, bytes] = {}

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Repeated pieces are encoded only once."""
        return _apply_in_slices(self._encode_slice, texts, pa.binary())

    def decode_all(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        return _apply_in_slices(self._decode_slice, token_ids, pa.string())

    def _encode_slice(self, texts: pa.Array) -> list[bytes]:
        all_pieces, offsets = pieces.pretokenize(
            texts.fill_null("").to_pylist(), self._specials
        )
        dict_encoded = all_pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [
            self._piece_ids.get(piece) or self._learn_piece(piece) for piece in distinct
        ]
        packed = pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        return _concat_parts(packed, offsets)

    def _decode_slice(self, token_ids: pa.Array) -> list[str]:
        packed = token_ids.fill_null(b"").to_pylist()
        ids = np.minimum(np.frombuffer(b"".join(packed), "<u4"), len(self._table) - 1)
        offsets = sizes_to_offsets(
            np.array([len(row) // 4 for row in packed], np.int64)
        )
        texts = _concat_parts(self._table.take(ids), offsets)
        return [text.decode(errors="replace") for text in texts]

    def _learn_piece(self, piece: bytes) -> bytes:
        """Encode a piece and cache the result if the piece is short. A full cache is cleared."""
        packed = self._encode_piece(piece)
        if len(self._piece_ids) >= _REMEMBERED_PIECES:
            self._piece_ids.clear()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._piece_ids[piece] = packed
        return packed

    def _encode_piece(self, piece: bytes) -> bytes:
        if piece in self._special:
            return struct.pack("<I", self._special[piece])
        reversed_piece = piece[::-1].decode("latin-1")
        # A position is the number of remaining bytes minus one. Longer matches are reported first.
        longest_match = dict(reversed(list(self._automaton.iter(reversed_piece))))
        sizes = self._sizes
        prefix_of = self._shorter
        is_compatible = self._compatible
        token_ids: list[int] = []
        dead_ends: set[int] = set()
        position = len(reversed_piece) - 1
        token = longest_match[position]
        while True:
            next_position = position - sizes[token]
            if next_position not in dead_ends and (
                not token_ids or is_compatible(token_ids[-1], token)
            ):
                token_ids.append(token)
                if next_position < 0:
                    return struct.pack(f"<{len(token_ids)}I", *token_ids)
                position = next_position
                token = longest_match[next_position]
                continue
            while prefix_of[token] is None:
                dead_ends.add(position)
                token = token_ids.pop()
                position += sizes[token]
            token = prefix_of[token]

    def _compatible(self, left: int, right: int) -> bool:
        cache_key = left * len(self._sizes) + right
        is_compatible = self._pairs.get(cache_key)
        if is_compatible is None:
            if len(self._pairs) >= _REMEMBERED_PAIRS:
                self._pairs.clear()
            is_compatible = self._pairs[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary precedes the merges that build the tokens.

        Merges at the boundary are undone, latest first. Equal-rank merges apply left to right, so
        a cross-boundary merge loses a tie with the left token and wins a tie with the right token.
        """
        rank_limit = sys.maxsize
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins.get(left, (-1, left, left))
            right_rank, right_prefix, _ = self._origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _apply_in_slices(
    func: Callable[[pa.Array], list], rows: pa.Array, kind: pa.DataType
) -> pa.Array:
    """Apply ``func`` to small slices of whole rows, as it uses about 30x their size in memory."""
    starts = sizes_to_offsets(pc.binary_length(rows).fill_null(0).to_numpy())[:-1]
    slices = map(rows.slice, *find_runs(starts // _BYTES_AT_ONCE))
    return pa.array([result for chunk in slices for result in func(chunk)], kind)


def _concat_parts(parts: pa.LargeBinaryArray, offsets: np.ndarray) -> list[bytes]:
    """Concatenate the parts between consecutive ``offsets`` by slicing their contiguous buffer."""
    _, offset_buffer, data_buffer = parts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[offsets].tolist()
    data = data_buffer.to_pybytes()
    return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def _longest_prefix(token: str, token_to_id: dict[str, int]) -> int | None:
    prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
    return next(
        (token_to_id[prefix] for prefix in prefixes if prefix in token_to_id), None
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 on, in order, to the space and non-printable bytes they escape.

    Vocabularies store all other bytes as themselves.
    """
    escaped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(escaped, 0x100))


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in token_options
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
