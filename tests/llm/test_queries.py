"""Tests for the predefined queries and the corpus pipeline on realistic sample data."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skygauge.llm import queries, queries_sql
from skygauge.llm.tables import SCHEMAS, read_table
from skygauge.sources.tables import table_path
from tests.building import make_arrow_table, read_rows
from tests.comparing import to_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_random_words,
    split,
)
from tests.llm.test_near_dedup import probability_jaccard, weights
from tests.llm.test_repeats import brute_force_remove_repeats


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


def get_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.repeated_window_removal, queries_sql.REPEATED_WINDOWS_SQL),
    ],
    ids=["exact duplicates", "repeated windows"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(table_path(sample_dir, "documents"))
        )
        expected = pa.table(connection.sql(sql))
    actual = query(spark, sample_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(expected)


def test_bpe_digests_match_tokenizers_library(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())

    def get_expected_row(doc_id):
        token_ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4"),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual = to_sorted_rows(queries.bpe_round_trip(spark, sample_dir))
    assert sorted(actual) == sorted(map(get_expected_row, texts))


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    n_train_tokens = sum(
        len(split(text)) + 1 for doc_id, text in texts.items() if get_fold(doc_id) != 1
    )
    assert sorted((row.doc_id, row.held_out, row.train_tokens) for row in rows) == [
        (doc_id, get_fold(doc_id) == 1, n_train_tokens) for doc_id in sorted(texts)
    ]
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_near_duplicate_classes_include_every_similar_pair(spark, sample_dir, texts):
    bags = {doc_id: weights(text) for doc_id, text in texts.items()}
    inverted_index = {}
    expected = {}
    for doc_id, bag in sorted(bags.items()):
        overlaps = Counter(
            other
            for shingle in bag.elements()
            for other in inverted_index.get(shingle, ())
        )
        candidates = [
            other for other, weight in overlaps.items() if 2 * weight > bag.total()
        ]
        matched_classes = {
            expected[o]
            for o in candidates
            if 5 * probability_jaccard(bag, bags[o]) >= 4
        }
        expected[doc_id] = min(matched_classes, default=doc_id)
        expected |= {
            other: min(matched_classes)
            for other, class_id in expected.items()
            if class_id in matched_classes
        }
        for shingle in bag:
            inverted_index.setdefault(shingle, []).append(doc_id)
    assert (
        dict(
            to_sorted_rows(
                queries.near_duplicate_classes(spark, sample_dir).drop("kept")
            )
        )
        == expected
    )


def test_removes_long_repeats_and_preserves_other_text(spark, sample_dir, texts):
    rows = queries.repeated_passage_removal(spark, sample_dir).collect()
    expected = {
        doc_id: kept_words
        for doc_id, *_, kept_words in brute_force_remove_repeats(texts.items(), 50)
    }
    assert {row.doc_id: tuple(split(row.text)) for row in rows} == expected


def test_pseudonymises_pii_and_preserves_other_text(spark, sample_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
    )
    for row in queries.pseudonymised_documents(spark, sample_dir).collect():
        original = texts[row.doc_id]
        assert not any(value in row.text for value in pii_pattern.findall(original))
        assert row.text == original or re.search(r"[\d@]", original)


def test_toxicity_predictions_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == (get_fold(row.doc_id) == 0) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[0, 1] == 0 and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )


def write_corpus(folder, documents, labels):
    for name, rows in (("documents", documents), ("labels", labels)):
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_path(folder, name))
    return folder


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    # The texts and insults are synthetic test data.
    clean = [
        " ".join(make_random_words(seed, 120, vocabulary=3000)) for seed in range(300)
    ]
    toxic = [
        " ".join(make_random_words(-n, 60, vocabulary=3000) + ["grumpkin"] * 3)
        for n in range(900, 960)
    ]
    duplicates = [text.replace(" ", "\n") for text in clean[:10]]
    near_duplicates = [f"{text} postscript" for text in clean[5:20]]
    texts = [*clean, *EDGE_CASE_TEXTS, *near_duplicates, *duplicates, *toxic]
    sources = ["a", "b", "b", "b", None]
    documents = [
        {"doc_id": n, "text": t, "source": sources[n % 5]} for n, t in enumerate(texts)
    ]
    labels = [
        {"doc_id": n, "toxic": int(t in toxic)} for n, t in enumerate(texts) if n % 2
    ]
    write_corpus(folder, [*documents, documents[0]], labels)

    docs_df = read_table(spark, folder, "documents")
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, docs_df["lang"]))
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        stage_outputs[name] = to_sorted_rows(docs_df.select("doc_id", "text"))

    def get_doc_ids(stage_name):
        return sorted(doc_id for doc_id, _ in stage_outputs[stage_name])

    assert get_doc_ids("toxicity") == [0, *range(332)]
    assert get_doc_ids("exact_dedup") == [
        doc_id for doc_id in range(322) if texts[doc_id] != ""
    ]
    assert get_doc_ids("near_dedup") == [*range(301), *range(303, 307)]
    word_counts = {
        name: sum(len(split(text)) for _, text in rows)
        for name, rows in stage_outputs.items()
    }
    assert word_counts["mix_sources"] == pytest.approx(word_counts["near_dedup"], abs=2)
    null_source_words = sum(
        len(split(text))
        for doc_id, text in stage_outputs["mix_sources"]
        if doc_id % 5 == 4
    )
    assert null_source_words == pytest.approx(word_counts["near_dedup"] / 2, abs=1)
    assert stage_outputs["bpe"] == stage_outputs["mix_sources"]


def test_pipeline_handles_empty_corpus(spark, folder):
    encoded_df = corpus_pipeline.run(spark, write_corpus(folder, [], []))
    assert (encoded_df.columns, encoded_df.count()) == (
        ["doc_id", "token_ids", "text", "n_tokens"],
        0,
    )
