"""Tests for the positive-unlabelled toxicity classifier on held-out texts. The insults are synthetic."""

import random

import pyarrow as pa
import pytest

from skygauge.llm import toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    make_random_words,
    collect_tuples,
)

INSULTS = ["grumpkin", "Snollygoster!", "blörg", "fopdoodle,"]


def text(seed, is_toxic, length=80):
    insults = random.Random(seed).choices(INSULTS, k=3 * is_toxic)
    return " ".join(make_random_words(seed, length, vocabulary=2000) + insults)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def classifier(spark):
    """Train on a corpus where half the toxic texts are unlabelled and a third of the rows are duplicates."""
    rows = [(n, text(n, n % 8 == 0)) for n in range(1600)]
    rows += [(n, text(0, True)) for n in range(-800, 0)]
    labels = [(n, int(n < 0 or n % 8 == 0)) for n in range(-400, 800)]
    labels += [(8, 0), (8, 1), (9, None), (None, 1), (10**9, 1)]
    return toxicity.train_on_labels(
        documents(spark, rows), make_labels_df(spark, labels)
    )


def test_classifies_held_out_texts_accurately(spark, small_batches, classifier):
    rows = [(n, text(n, n % 2, length=20 + n % 300)) for n in range(5000, 5400)]
    scores = collect_tuples(classifier.score(documents(spark, rows)), "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores) >= 0.99 * len(
        rows
    )


def test_drops_only_toxic_rows_and_scores_the_full_text(spark, classifier):
    clean = [*EDGE_CASE_TEXTS, text(0, False), text(1, False, length=50_000)]
    text_with_toxic_suffix = " ".join([text(2, False, length=20_000), *INSULTS * 20])
    rows = [*enumerate(clean), (3, "one"), (None, "nameless")]
    docs_df = documents(
        spark, [*rows, (100, text_with_toxic_suffix), (101, text(3, True).upper())]
    )
    filtered_df = classifier.drop_toxic(docs_df)
    assert sorted(collect_tuples(filtered_df, "doc_id", "text"), key=str) == sorted(
        rows, key=str
    )
    assert_columns_pass_through(filtered_df, docs_df)


def test_training_on_a_bounded_sample_is_accurate(spark):
    toxic_df = documents(spark, [(n, text(n, True)) for n in range(1000)])
    unlabelled_df = documents(
        spark, [(n, text(n, n % 5 == 0)) for n in range(1000, 3000)]
    )
    config = toxicity.TrainingConfig(toxic_examples=150, unlabelled_examples=500)
    scores = collect_tuples(
        toxicity.train(toxic_df, unlabelled_df, 0.2, config).score(unlabelled_df), "*"
    )
    assert (
        sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores)
        >= 0.99 * 2000
    )


def test_name_in_only_two_toxic_texts_does_not_affect_score(spark):
    rows = [
        (n, text(n, n % 10 == 0) + " Quillon" * 3 * (n in (0, 10))) for n in range(1000)
    ]
    classifier = toxicity.train(
        documents(spark, rows[:200:10]), documents(spark, rows), 0.1
    )
    name_score, empty_score, toxic_score = classifier.predict(
        pa.array(["Quillon", "", text(-1, True)])
    )
    assert name_score == empty_score < toxicity.THRESHOLD < toxic_score


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_drops_no_rows_without_toxic_examples(spark, rows):
    docs_df = documents(spark, rows)
    assert toxicity.train_on_labels(docs_df, make_labels_df(spark, [])).drop_toxic(
        docs_df
    ).count() == len(rows)
