"""Tests for the language model: counts, gradients, normalisation and gain over the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from skygauge.llm.language_model import LanguageModel, LanguageModelConfig
from skygauge.llm.log_bilinear import Network, nce_gradient
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    collect_tuples,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def make_markov_text(seed):
    """Generate words from a Markov chain in which the previous word usually predicts the next."""
    rng, word_ids = random.Random(seed), [seed % 30]
    for _ in range(150):
        word_ids.append((word_ids[-1] + rng.choice([1, 1, 1, 7])) % 30)
    return [f"n{word_id}" for word_id in word_ids]


def make_random_network(n_symbols=7, dimensions=3):
    n_params = len(Network.untrained(n_symbols, dimensions).values)
    return Network(np.random.default_rng(0).normal(0, 0.5, n_params), dimensions)


def test_probabilities_sum_to_one_in_every_context():
    network = make_random_network()
    frequencies = np.arange(1, 8) / 28
    trigrams = np.indices((7, 7, 7)).reshape(3, -1).T
    log_lifts = network.log_lifts(
        trigrams[:, :2], trigrams[:, 2], network.log_normalisers(frequencies)
    )
    assert np.exp(log_lifts).reshape(49, 7) @ frequencies == pytest.approx(
        np.ones(49), rel=1e-5
    )


def test_nce_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    contexts, symbols, noise = (
        rng.integers(7, size=shape) for shape in [(6, 2), 6, (2, 4)]
    )

    def nce_objective(params):
        perturbed = Network(params, network.dimensions)
        logits = (
            perturbed.predict(contexts)[1] @ perturbed.outputs.T
            + perturbed.biases
            - math.log(4)
        )
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[np.arange(6), symbols]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    steps = 1e-6 * np.eye(len(network.values))
    expected = [
        (nce_objective(network.values + h) - nce_objective(network.values - h)) / 2e-6
        for h in steps
    ]
    assert nce_gradient(network, contexts, symbols, noise) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("resident_words", [0, 20, 10_000])
def test_counts_are_exact_for_any_resident_vocabulary_size(
    spark, small_batches, resident_words
):
    texts = [
        " ".join(make_random_words(n, 60, 10) + make_random_words(n, 20, 500))
        for n in range(30)
    ]
    train_rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "ÉCOLE École école", "x" * 5000]),
        (0, texts[0]),
    ]
    eval_rows = [
        *train_rows,
        (None, "W1 unseen"),
        (99, " ".join(make_random_words("long", 50_000, 1000))),
    ]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def get_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        )

    model = LanguageModel(
        documents(spark, train_rows), LanguageModelConfig(resident_words=resident_words)
    )
    rows = model.score(documents(spark, eval_rows)).collect()
    actual = Counter(
        (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows
    )
    assert actual == Counter(get_expected_row(*row) for row in eval_rows)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_learns_word_order(spark):
    model = LanguageModel(
        documents(spark, [(n, " ".join(make_markov_text(n))) for n in range(300)])
    )
    held_out = make_markov_text(1000)
    rows = enumerate(
        map(" ".join, [held_out, random.Random(0).sample(held_out, len(held_out))])
    )
    ordered, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 3 and shuffled.perplexity > 30


def test_empty_tables(spark):
    model = LanguageModel(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    scores_df = model.score(documents(spark, [(1, "new words")]))
    assert collect_tuples(scores_df, "n_known", "base_score", "perplexity") == [
        (0, 0.0, pytest.approx(257))
    ]
