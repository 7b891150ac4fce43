"""Corpus-wide lookups for every word window, shuffling only a few bytes per window.

One Spark row per window would shuffle several times the corpus size. Instead, documents are stored
in compressed *blocks* of a few megabytes. Each block sends its distinct fingerprints, packed, to
their hash buckets and receives responses in the same order, so positions need not be shuffled.
A fingerprint is sent once per block, regardless of how often it occurs.

A block is a table of *passages*. Each holds the ``text`` starting at word offset ``start`` of
document ``doc_id``, whose index in the block is ``row``. Initially, passages are whole documents.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import sizes_to_offsets, find_runs
from skygauge.llm.frames import Batches, select_id_and_text, map_partitions
from skygauge.llm.words import TokenizedTexts, text_bytes
from skygauge.session import checkpoint_dataframe, get_parallelism

BLOCK_SCHEMA = "block long, n_words long, content binary"
SPAN_SCHEMA = "block long, row long, start long, end long"

_PACKET_SCHEMA = "block long, bucket long, content binary"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)
_KEYS_PER_BUCKET = 1 << 20


class Block:
    """A deserialized block, with its passages tokenized into words."""

    def __init__(self, number: int, content: bytes):
        self.number = number
        self.passages = pa.ipc.open_stream(content).read_all()
        self.words = TokenizedTexts(text_bytes(self.passages["text"]))

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map word positions to ``row``, ``doc_id`` and ``start``. Null ids become int64 max."""
        passage_idx = self.words.text_of(positions)
        offsets = self.passages["start"].to_numpy() - self.words.bounds[:-1]
        doc_ids = self.passages["doc_id"].fill_null(np.iinfo(np.int64).max)
        return {
            "row": self.passages["row"].to_numpy()[passage_idx],
            "doc_id": doc_ids.to_numpy()[passage_idx],
            "start": positions + offsets[passage_idx],
        }

    def narrowed(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Table:
        """Return this block restricted to the given word ranges, as a ``BLOCK_SCHEMA`` row."""
        texts = pa.array(self.words.excerpts(starts, sizes), pa.binary())
        passages = pa.table({**self.locate(starts), "text": texts})
        return _serialize_block(self.number, int(sizes.sum()), passages)

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Table:
        """Return the given word ranges of this block as ``SPAN_SCHEMA`` rows."""
        locations = self.locate(starts)
        block_ids = np.full(len(starts), self.number)
        start = locations["start"]
        return pa.table(
            {
                "block": block_ids,
                "row": locations["row"],
                "start": start,
                "end": start + sizes,
            }
        )


class LookupRequest(NamedTuple):
    """A block's request ``records``, their ascending ``keys``, and a callback for the responses."""

    keys: np.ndarray
    records: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]


@dataclass(frozen=True)
class LookupSpec:
    """Request and response dtypes, and a function mapping a bucket's records to one reply each."""

    record: np.dtype
    reply: np.dtype
    answer: Callable[[np.ndarray], np.ndarray]


def pack_blocks(documents: DataFrame) -> DataFrame:
    """Pack documents into blocks, checkpointed to shared storage to keep block ids stable."""

    def pack_partition(batches: Batches) -> Batches:
        for block_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            rows = np.arange(batch.num_rows)
            passages = pa.table(
                {
                    "row": rows,
                    "doc_id": batch["doc_id"],
                    "start": 0 * rows,
                    "text": batch["text"],
                }
            )
            n_words = len(TokenizedTexts(text_bytes(batch["text"])))
            yield from _serialize_block(block_id, n_words, passages).to_batches()

    return checkpoint_dataframe(
        map_partitions(select_id_and_text(documents), pack_partition, BLOCK_SCHEMA)
    )


def count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def run_corpus_lookup(
    blocks: DataFrame,
    spec: LookupSpec,
    build_request: Callable[[Block], LookupRequest],
    n_keys: int,
    schema: str,
) -> DataFrame:
    """Run each block's lookup against the corpus and return the rows its callback produces.

    ``n_keys`` is the estimated key count across all blocks and determines the number of buckets.
    """
    n_buckets = max(n_keys // _KEYS_PER_BUCKET, get_parallelism(blocks.sparkSession))

    def send_requests(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, records, _ = build_request(Block(row["block"], row["content"]))
            buckets = ((keys >> 32) * n_buckets >> 32).astype(np.int64)
            starts, sizes = find_runs(buckets)
            block_ids = np.full(len(starts), row["block"])
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "bucket": buckets[starts],
                    "content": _encode_packets(records, sizes),
                }
            )

    def handle_requests(packets: pa.Table) -> pa.Table:
        records, sizes = _decode_packets(packets["content"], spec.record)
        responses = spec.answer(records).astype(spec.reply)
        return packets.drop_columns("content").append_column(
            "content", _encode_packets(responses, sizes)
        )

    def handle_responses(block: Block, packets: pa.Table) -> pa.Table:
        responses, _ = _decode_packets(packets.sort_by("bucket")["content"], spec.reply)
        return build_request(block).conclude(responses)

    by_bucket = map_partitions(blocks, send_requests, _PACKET_SCHEMA).groupBy("bucket")
    return _apply_per_block(
        blocks,
        by_bucket.applyInArrow(handle_requests, _PACKET_SCHEMA),
        handle_responses,
        schema,
    )


def _sum_counts_by_key(records: np.ndarray) -> np.ndarray:
    _, group_ids = np.unique(records["key"], return_inverse=True)
    return np.minimum(
        np.bincount(group_ids, records["count"]), np.iinfo(np.uint32).max
    )[group_ids]


# Buckets compare only 32 bits of each key, so collisions can overcount but never undercount.
FREQUENCY_LOOKUP = LookupSpec(
    np.dtype([("key", "<u4"), ("count", "<u4")]), np.dtype("<u4"), _sum_counts_by_key
)


def build_frequency_request(
    fingerprints: np.ndarray, callback: Callable[[np.ndarray], pa.Table]
) -> LookupRequest:
    """Build a ``FREQUENCY_LOOKUP`` request. ``callback`` gets each fingerprint's corpus count."""
    keys, group_ids, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    records = np.rec.fromarrays(
        [keys.astype(np.uint32), counts], dtype=FREQUENCY_LOOKUP.record
    )
    return LookupRequest(keys, records, lambda totals: callback(totals[group_ids]))


def remove_spans(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every document in the blocks, with the words covered by any span removed.

    The output has the remaining ``text``, the original ``n_words``, ``n_removed``, and
    ``removed_spans`` as half-open word ranges. Trailing whitespace is removed with each word.
    """
    return _apply_per_block(blocks, spans, _remove_block_spans, _CLEANED_SCHEMA)


def _remove_block_spans(block: Block, spans: pa.Table) -> pa.Table:
    words = block.words
    doc_offsets = words.bounds[spans["row"].to_numpy()]
    start_counts, end_counts = (
        np.bincount(doc_offsets + spans[column].to_numpy(), minlength=len(words) + 1)
        for column in ("start", "end")
    )
    span_starts, sizes = words.stretches(
        np.flatnonzero(np.cumsum(start_counts - end_counts))
    )
    rows = words.text_of(span_starts)
    span_bounds = np.searchsorted(span_starts, words.bounds)

    texts = block.passages["text"].cast(pa.binary()).to_pylist()
    span_end_bytes = np.append(words.starts, len(words.data))[span_starts + sizes]
    for row in np.unique(rows):
        row_spans = slice(span_bounds[row], span_bounds[row + 1])
        keep_starts = [words.text_starts[row], *span_end_bytes[row_spans]]
        keep_ends = [
            *words.starts[span_starts[row_spans]],
            words.text_starts[row + 1] - 1,
        ]
        texts[row] = b"".join(
            words.data[start:end] for start, end in zip(keep_starts, keep_ends)
        )

    starts = span_starts - words.bounds[rows]
    removed = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
    return pa.table(
        {
            "doc_id": block.passages["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(sizes)[span_bounds]),
            "removed_spans": pa.ListArray.from_arrays(span_bounds, removed),
        }
    )


def _apply_per_block(
    blocks: DataFrame,
    df: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply_to_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
        return func(
            Block(block["block"][0].as_py(), block["content"][0].as_py()), block_rows
        )

    cogrouped = blocks.groupBy("block").cogroup(df.groupBy("block"))
    return cogrouped.applyInArrow(apply_to_block, schema)


def _serialize_block(number: int, n_words: int, passages: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, passages.schema, options=options) as writer:
        writer.write_table(passages)
    content = sink.getvalue().to_pybytes()
    return pa.table({"block": [number], "n_words": [n_words], "content": [content]})


def _encode_packets(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``records`` into byte-transposed packets: all first bytes, all second bytes, etc.

    This groups the unused high bytes of numbers into long runs that compress well in the shuffle.
    """
    planes = np.frombuffer(records.tobytes(), np.uint8).reshape(-1, records.itemsize).T
    offsets = sizes_to_offsets(sizes)
    return pa.array(
        [planes[:, a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()
    )


def _decode_packets(
    packets: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all packets and the record count of each packet."""
    planes = [
        np.frombuffer(packet, np.uint8).reshape(dtype.itemsize, -1)
        for packet in packets.to_pylist()
    ]
    records = np.frombuffer(b"".join(chunk.T.tobytes() for chunk in planes), dtype)
    return records, np.array([chunk.shape[1] for chunk in planes], np.int64)
