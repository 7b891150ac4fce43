"""Exact prefix filter that prunes near-duplicate candidates without pairwise comparison.

Shingles are ordered globally by ascending document frequency. Any shingle before the first one
that two texts share belongs to only one of them, which bounds their similarity. Near duplicates
must therefore share a shingle in a short *prefix* of each text, while boilerplate common to many
texts mostly falls outside it. See Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008.

In the weighted case, if the shared shingles make up fractions p and q of the two texts' weights,
their probability Jaccard similarity is at most 1 / (1/p + 1/q - 1).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, octet_length

from skygauge.llm import frames, probminhash
from skygauge.llm.arrays import segment_ids
from skygauge.llm.words import text_bytes
from skygauge.session import IntermediateTables, get_parallelism

_COUNT_SCHEMA = "chunk long, slot long, shingles array<long>, texts array<long>"
_PREFIX_SCHEMA = (
    "node long, bucket long, share double, remaining long, shingles long, repeats long"
)
_ROUNDING_TOLERANCE = 1e-6
_TEXT_BYTES_PER_SLOT = 4 << 20


def prefix_buckets(
    texts: DataFrame, shingle_words: int, threshold: float, tables: IntermediateTables
) -> DataFrame:
    """Return ``node`` and ``bucket`` rows such that any pair reaching the threshold shares a bucket.

    ``share`` is the maximum fraction of the node's weight it can share with candidates in that bucket.

    :param texts: a materialised table with one row per ``node``, its ``text`` and its ``chunk`` (a
        group of bounded size). The more similar a chunk's texts, the fewer shingles are shuffled.
    """
    frames.configure_session(texts.sparkSession)
    min_similarity = threshold - _ROUNDING_TOLERANCE
    chunks = texts.select("chunk", "node", "text").groupBy("chunk")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_slots = max(
        get_parallelism(texts.sparkSession), total_bytes // _TEXT_BYTES_PER_SLOT
    )
    counts = chunks.applyInArrow(
        lambda chunk: _counts(chunk, shingle_words, n_slots), _COUNT_SCHEMA
    )
    shared = counts.groupBy("slot").applyInArrow(
        _count_shared_shingles, "chunk long, shingle long, texts long"
    )
    shared = tables.write(shared)
    prefixes = chunks.cogroup(shared.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_shared: _compute_prefixes(
            chunk, chunk_shared, shingle_words, min_similarity
        ),
        _PREFIX_SCHEMA,
    )
    prefixes = tables.write(prefixes)

    bucket_bounds = prefixes.groupBy("bucket").agg(
        F.max("share").alias("most_share"),
        F.min("shingles").alias("fewest_shingles"),
        F.max("repeats").alias("most_repeats"),
    )
    # Upper bound: a candidate shares all remaining shingles, and all its repeats fall among them.
    max_repeats = col("most_repeats")
    max_overlap = (col("remaining") + max_repeats) / (
        col("fewest_shingles") + max_repeats
    )
    max_similarity = 1 / (1 / col("share") + 1 / least("most_share", max_overlap) - 1)
    return (
        prefixes.join(tables.write(bucket_bounds), "bucket")
        .filter(max_similarity >= min_similarity)
        .select("node", "bucket", "share")
    )


def _flatten_shingles(
    chunk: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes and weights, and the shingle count of each text."""
    hashes, weights = zip(
        *probminhash.shingle(text_bytes(chunk["text"]), shingle_words)
    )
    sizes = np.array([len(text_hashes) for text_hashes in hashes])
    return np.concatenate(hashes).view(np.int64), np.concatenate(weights), sizes


def _counts(chunk: pa.Table, shingle_words: int, n_slots: int) -> pa.Table:
    """Compute each shingle's document frequency within a chunk, hash-partitioned into slots."""
    shingles, doc_freqs = np.unique(
        _flatten_shingles(chunk, shingle_words)[0], return_counts=True
    )
    order = np.argsort(shingles % n_slots)
    slot_ids, starts = np.unique(shingles[order] % n_slots, return_index=True)
    offsets = np.append(starts, len(order))
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(slot_ids)),
            "slot": slot_ids,
            "shingles": pa.ListArray.from_arrays(offsets, shingles[order]),
            "texts": pa.ListArray.from_arrays(offsets, doc_freqs[order]),
        }
    )


def _count_shared_shingles(slot: pa.Table) -> pa.Table:
    """Return the global document frequency (``texts``) per ``chunk`` and ``shingle``, if above 1."""
    shingles, doc_freqs = (
        pc.list_flatten(slot[name]).to_numpy() for name in ("shingles", "texts")
    )
    chunks = np.repeat(
        slot["chunk"].to_numpy(), pc.list_value_length(slot["texts"]).to_numpy()
    )
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, doc_freqs).astype(np.int64)[inverse]
    return pa.table({"chunk": chunks, "shingle": shingles, "texts": totals}).filter(
        totals > 1
    )


def _compute_prefixes(
    chunk: pa.Table, shared: pa.Table, shingle_words: int, min_share: float
) -> pa.Table:
    """Return each text's ``shared`` shingles, rarest first, while ``min_share`` of its weight remains."""
    hashes, weights, sizes = _flatten_shingles(chunk, shingle_words)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    doc_freqs = np.ones(len(unique_hashes), np.int64)
    doc_freqs[np.searchsorted(unique_hashes, shared["shingle"].to_numpy())] = shared[
        "texts"
    ].to_numpy()

    text_ids = segment_ids(sizes)
    ends = sizes.cumsum()
    order = np.lexsort((hashes, doc_freqs[inverse], text_ids))
    cum_weights = np.append(0, weights[order].cumsum())
    totals = cum_weights[ends] - cum_weights[ends - sizes]
    shares = (cum_weights[ends][text_ids] - cum_weights[:-1]) / totals[text_ids]
    prefix = np.flatnonzero((shares >= min_share) & (doc_freqs[inverse[order]] > 1))
    text_ids = text_ids[prefix]
    return pa.table(
        {
            "node": chunk["node"].to_numpy()[text_ids],
            "bucket": hashes[order[prefix]],
            "share": shares[prefix],
            "remaining": ends[text_ids] - prefix,
            "shingles": sizes[text_ids],
            "repeats": (totals - sizes)[text_ids],
        }
    )
