"""Tests for exact deduplication against a brute-force reference."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from skygauge.llm.exact_dedup import drop_copies, find_copies, frequent_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    by_id,
    documents,
    collect_tuples,
)

LONG_TEXT = "long " * 200_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\t b",
    "a  b",
    " a b",
    "A b",
    LONG_TEXT + "x",
    LONG_TEXT + "y",
]
TEXTS += ["hot"] * 100 + [f"rare {i % 150}" for i in range(200)]
ROWS = [
    *enumerate(TEXTS),
    (-1, "hot"),
    (-1, "hot"),
    (3, "one"),
    (None, "hot"),
    (None, "nameless"),
]


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def get_expected_groups():
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(normalize_whitespace(text), []).append(doc_id)
    return ids_by_text


@pytest.mark.parametrize("counters", [1, 8, 1000])
def test_results_do_not_depend_on_which_digests_are_broadcast(
    spark, small_batches, counters
):
    expected = Counter()
    for text, ids in get_expected_groups().items():
        keep_id, digest = min(ids, key=by_id), hashlib.sha256(text.encode()).digest()
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    assert (
        Counter(collect_tuples(find_copies(documents(spark, ROWS), counters), "*"))
        == expected
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_copies(docs_df, counters=8)
    actual = Counter(
        (doc_id, normalize_whitespace(text))
        for doc_id, text in collect_tuples(deduped_df, "doc_id", "text")
    )
    assert actual == Counter(
        (min(ids, key=by_id), text) for text, ids in get_expected_groups().items()
    )
    assert_columns_pass_through(deduped_df, docs_df)


def test_frequent_digest_is_detected_and_counted_exactly(spark, small_batches):
    text = when(col("id") % 3 == 1, "hot").otherwise(col("id").cast("string"))
    digests_df = (
        spark.range(3000).select("id", text.cast("binary")).toDF("doc_id", "digest")
    )
    assert collect_tuples(frequent_digests(digests_df, counters=8), "*") == [
        (b"hot", 1, 1000)
    ]


@pytest.mark.parametrize("operator", [find_copies, drop_copies])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
