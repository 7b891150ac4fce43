"""Exact deduplication that avoids skew by keeping the most duplicated texts out of the shuffle.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly, and the
id to keep for each frequent digest is broadcast so that its duplicates are resolved map-side.
All other digests are rare enough to be grouped by an ordinary shuffle.

Texts are compared after collapsing each run of whitespace to one space; null is treated as empty.
"""

from collections import Counter
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, sha2, unhex

from skygauge.llm.frames import (
    Batches,
    wrap_documents,
    deduplicate_by_key,
    select_id_and_text,
    map_partitions,
)
from skygauge.llm.words import normalize_whitespace
from skygauge.session import IntermediateTables, materialize_to_parquet

MAX_COUNTERS = 16_384


def find_copies(documents: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and text ``digest`` for each row.

    ``keep_id`` is the smallest id among equal texts, and is null only if all their ids are null.
    Duplicate rows each count towards ``group_size`` and get the same result.
    """
    digests = materialize_to_parquet(_compute_digests(documents))
    joined = digests.join(
        broadcast(frequent_digests(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter(isnull("group_size")).withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    resolved = joined.filter(isnotnull("group_size")).unionByName(infrequent)
    return resolved.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_copies(documents: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Deduplicate by text, keeping one unmodified row with the smallest ``doc_id`` (nulls last)."""
    with IntermediateTables() as tables:
        heavy_hitters = frequent_digests(
            tables.write(_compute_digests(documents)), counters
        )
    joined = wrap_documents(documents, digest=_text_digest()).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    is_candidate = isnull("group_size") | col("document.doc_id").eqNullSafe(
        col("keep_id")
    )
    return deduplicate_by_key(joined.filter(is_candidate), "digest").select(
        "document.*"
    )


def frequent_digests(digests: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of at most ``counters`` duplicated digests.

    The merged per-task summaries undercount by at most ``1 / (counters + 1)`` of all rows. Digests
    whose summed counts exceed that bound are verified, so none with twice that share is missed.
    """

    def summarise_partition(batches: Batches) -> Batches:
        summary: Counter[bytes] = Counter()
        for batch in batches:
            summary.update(batch["digest"].to_pylist())
            if len(summary) > counters:
                cutoff = nlargest(counters + 1, summary.values())[-1]
                summary = Counter(
                    {key: n - cutoff for key, n in summary.items() if n > cutoff}
                )
        if summary:
            yield pa.record_batch(
                {"digest": list(summary), "n": list(summary.values())}
            )

    candidates = (
        map_partitions(
            digests.select("digest"), summarise_partition, "digest binary, n long"
        )
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > max(1, digests.count() // (counters + 1)))
    )
    return materialize_to_parquet(
        digests.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )


def _text_digest() -> Column:
    return unhex(sha2(normalize_whitespace("text"), 256))


def _compute_digests(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).select(
        "doc_id", _text_digest().alias("digest")
    )
