"""Tests for prefix-doubling and suffix-array repeat removal against a brute-force reference."""

import random
from collections import Counter
from functools import partial

import pytest

from skygauge.llm.doubling import remove_repeats, repeat_profile
from skygauge.llm.suffix_arrays import remove_long_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_random_words,
    split,
)

REPEAT_REMOVERS = {
    "doubling": (remove_repeats, 20),
    "doubling to an odd length": (partial(remove_repeats, window=7, first_length=1), 7),
    "suffix array": (remove_long_repeats, 50),
    "crowded suffix array": (
        partial(remove_long_repeats, min_words=9, phrase_words=3, crowd=9),
        9,
    ),
}


def make_overlapping_corpus():
    rng = random.Random(1)
    passage = make_random_words("passage", 130)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 200,
        "tick tock " * 60,
        "\n".join(passage),
        " ".join(passage * 2),
    ]
    for length in (6, 7, 8, 9, 19, 20, 21, 49, 50, 51):
        texts += [
            " ".join(
                make_random_words(f"{length}/{n}", 5)
                + make_random_words(length, length)
            )
            for n in (1, 2)
        ]
    for i in range(40):
        start = rng.randrange(100)
        excerpt = passage[start : start + rng.randrange(5, 90)]
        texts.append(
            "  ".join(
                make_random_words(f"a{i}", 12)
                + excerpt
                + make_random_words(f"b{i}", i % 4)
            )
        )
    texts += [" ".join(make_random_words(seed, 80, vocabulary=2)) for seed in range(4)]
    texts += [" ".join(make_random_words("copied", 60))] * 40
    texts.append(" ".join(make_random_words("long", 30_000) + passage))
    rng.shuffle(texts)
    duplicate_text = " ".join(make_random_words("twice", 70))
    null_id_text = " ".join(make_random_words("nameless", 70))
    return [
        *enumerate(texts, -9),
        (500, duplicate_text),
        (500, duplicate_text),
        (None, null_id_text),
        (501, null_id_text),
    ]


def brute_force_remove_repeats(rows, window):
    def iter_ngrams(doc_id, words):
        for start in range(len(words) - window + 1):
            yield tuple(words[start : start + window]), (by_id(doc_id), start)

    first_seen = {}
    for doc_id, text in rows:
        for ngram, position in iter_ngrams(doc_id, split(text)):
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, text in rows:
        words = split(text)
        repeat_starts = [
            position[1]
            for ngram, position in iter_ngrams(doc_id, words)
            if first_seen[ngram] < position
        ]
        removed_indices = frozenset(
            start + i for start in repeat_starts for i in range(window)
        )
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), removed_indices, kept_words


@pytest.mark.parametrize("name", REPEAT_REMOVERS)
def test_removes_only_later_occurrences_of_each_window(spark, small_batches, name):
    (remove, window), rows = REPEAT_REMOVERS[name], make_overlapping_corpus()
    result = remove(documents(spark, rows)).collect()

    def to_comparable_tuple(row):
        removed_indices = frozenset(
            i for span in row.removed_spans for i in range(span.start, span.end)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed_indices,
            tuple(split(row.text)),
        )

    assert Counter(map(to_comparable_tuple, result)) == Counter(
        brute_force_remove_repeats(rows, window)
    )
    assert {(row.doc_id, row.text) for row in result if not row.n_removed} <= set(rows)


@pytest.mark.parametrize("remove", [remove_repeats, remove_long_repeats])
@pytest.mark.parametrize(
    "texts", [[], [None, ""], [" ".join(make_random_words(0, 90))]]
)
def test_corpus_without_repeats_is_unchanged(spark, remove, texts):
    result = remove(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [(row.text, row.n_removed) for row in result] == [
        (text, 0) for text in texts
    ]


def test_profile_doubles_window_length_until_no_repeats_remain(spark):
    rows = [
        (
            doc_id,
            " ".join(make_random_words(doc_id, 30) + make_random_words("shared", 25)),
        )
        for doc_id in range(2)
    ]
    assert repeat_profile(documents(spark, rows)) == {5: 50, 10: 50, 20: 50, 40: 0}
