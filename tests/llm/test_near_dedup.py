"""Tests for ProbMinHash and near-duplicate classes against brute-force references."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import pytest

from skygauge.llm import near_dedup, probminhash
from skygauge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from skygauge.llm.prefix_filter import prefix_buckets
from skygauge.session import IntermediateTables
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_random_words,
    split,
    collect_tuples,
)


def weights(text, length=5):
    words = split(text)
    return Counter(
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    )


def probability_jaccard(x, y):
    pairs = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n
        / sum(
            m * max(Fraction(xj, xi), Fraction(yj, yi)) for (xj, yj), m in pairs.items()
        )
        for (xi, yi), n in pairs.items()
        if xi and yi
    )


@cache
def corpus():
    """Return the test rows and their expected class IDs, computed by comparing all pairs."""
    rng = random.Random(2)

    def replace_random_words(words, count):
        positions = set(rng.sample(range(len(words)), count))
        return [
            f"e{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = [
        replace_random_words(make_random_words("crowd", 120), rng.randrange(1, 5))
        for _ in range(60)
    ]
    texts += [
        make_random_words("chain", 400)[start : start + 100]
        for start in range(0, 200, 10)
    ]
    texts += [
        make_random_words("boilerplate", 60) + make_random_words(seed, 15)
        for seed in range(20)
    ]
    texts += [
        make_random_words("exactly", 44),
        make_random_words("exactly", 54),
        make_random_words("under", 44),
        make_random_words("under", 55),
    ]
    texts += [
        make_random_words("chorus", 10) * 2,
        make_random_words("chorus", 10) * 20,
        make_random_words("chorus", 10) * 21,
    ]
    texts += [
        make_random_words("long", 6000),
        make_random_words("long", 2000) + make_random_words("tail", 4000),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *["a much copied text of seven words"] * 50,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (-1, "twice"),
        (-1, "twice"),
        (None, "one"),
        (None, "nameless"),
    ]

    bags = [weights(text) for _, text in rows]

    def is_linked(i, j):
        has_overlap = not bags[i].keys().isdisjoint(bags[j].keys())
        return has_overlap and probability_jaccard(bags[i], bags[j]) >= Fraction(4, 5)

    components = corpora.find_connected_components(len(rows), is_linked)
    return rows, [
        min((rows[i][0] for i in component), key=by_id) for component in components
    ]


@pytest.mark.parametrize("vocabulary", [3, 30, 3000])
def test_signatures_estimate_the_exact_similarity(vocabulary):
    texts = [
        " ".join(
            make_random_words(0, 300, vocabulary)
            + make_random_words(n, 8, vocabulary) * 12
        )
        for n in (1, 2)
    ]
    shingles = probminhash.shingle([text.encode() for text in texts], 1)
    exact = float(probability_jaccard(*(weights(text, 1) for text in texts)))
    assert probminhash.similarity(*shingles) == pytest.approx(exact)
    signature_a, signature_b = probminhash.compute_signatures(shingles, 8192)
    assert (signature_a == signature_b).mean() == pytest.approx(exact, abs=0.02)


def test_signatures_do_not_depend_on_batching():
    texts = [
        " ".join(make_random_words(size, size)).encode() for size in (0, 7, 90, 5000)
    ]
    shingles = probminhash.shingle(texts, 5)
    unbatched = [
        probminhash.compute_signatures([doc_shingles], 192)[0].tolist()
        for doc_shingles in shingles
    ]
    assert probminhash.compute_signatures(shingles * 200, 192)[:4].tolist() == unbatched


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(chunk_bytes=4000)]
)
def test_classes_match_brute_force(spark, small_batches, similarity):
    rows, class_ids = corpus()
    expected = Counter(
        (doc_id, class_id, doc_id == class_id)
        for (doc_id, _), class_id in zip(rows, class_ids)
    )
    assert (
        Counter(
            collect_tuples(
                find_near_duplicates(documents(spark, rows), similarity), "*"
            )
        )
        == expected
    )


def test_classes_match_brute_force_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_CROWD", 3)
    rows, class_ids = corpus()
    actual = collect_tuples(
        find_near_duplicates(documents(spark, rows)), "doc_id", "class_id"
    )
    assert Counter(actual) == Counter(
        (doc_id, class_id) for (doc_id, _), class_id in zip(rows, class_ids)
    )


def test_texts_that_reach_the_threshold_share_a_prefix_bucket(spark):
    rng = random.Random(3)
    texts = [
        " ".join(
            make_random_words(n % 2, rng.randrange(30, 40))
            + make_random_words(n, rng.randrange(4), 9) * (1 + n % 5)
        )
        for n in range(120)
    ]
    docs_df = documents(spark, enumerate(texts))
    buckets = defaultdict(set)
    with IntermediateTables() as intermediates:
        nodes_df = intermediates.write(
            docs_df.selectExpr("doc_id AS node", "doc_id % 7 AS chunk", "text")
        )
        for node, bucket in collect_tuples(
            prefix_buckets(nodes_df, 1, 0.8, intermediates), "node", "bucket"
        ):
            buckets[node].add(bucket)
    bags = [weights(text, 1) for text in texts]
    pairs = list(combinations(range(120), 2))
    similar_pairs = {
        (i, j)
        for i, j in pairs
        if probability_jaccard(bags[i], bags[j]) >= Fraction(4, 5)
    }
    assert similar_pairs and similar_pairs <= {
        (i, j) for i, j in pairs if buckets[i] & buckets[j]
    } < set(pairs)


def test_shuffle_size_scales_linearly_with_variants_of_one_text(spark, shuffled_rows):
    def make_variant(doc_id):
        """Replace three words (matches only the original) or four (matches nothing); ID 0 is the original."""
        positions = random.Random(doc_id).sample(
            range(5, 145, 5), 3 + doc_id % 2 if doc_id else 0
        )
        return " ".join(
            f"e{doc_id}" if i in positions else w
            for i, w in enumerate(make_random_words(0, 150))
        )

    def check_classes(n_docs):
        docs_df = documents(
            spark, [(doc_id, make_variant(doc_id)) for doc_id in range(n_docs)]
        )
        result_df = find_near_duplicates(docs_df, SimilarityConfig(chunk_bytes=16_000))
        expected = [(doc_id, doc_id if doc_id % 2 else 0) for doc_id in range(n_docs)]
        assert sorted(collect_tuples(result_df, "doc_id", "class_id")) == expected

    assert shuffled_rows(lambda: check_classes(1200)) < 4.4 * shuffled_rows(
        lambda: check_classes(300)
    )


def test_keeps_one_row_per_class(spark):
    rows, class_ids = corpus()
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        set(class_ids)
    )
    corpora.assert_columns_pass_through(deduped_df, docs_df)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
