"""Tests for embedding near-duplicate detection against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, randn

from skygauge.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from skygauge.llm.quantisation import Index
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    by_id,
    find_connected_components,
    collect_tuples,
)


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, directions):
    orthogonal = normalize_vectors(
        directions - vectors * (directions * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    def to_unit_vector(vector, label):
        norm = (
            math.hypot(*vector)
            if label is not None and vector and None not in vector
            else 0
        )
        return np.array(vector) / norm if 0 < norm < math.inf else []

    vectors = [to_unit_vector(vector, label) for _, vector, label in rows]

    def is_linked(i, j):
        comparable = (
            i != j
            and rows[i][2] == rows[j][2]
            and len(vectors[i]) == len(vectors[j]) > 0
        )
        return bool(comparable and vectors[i] @ vectors[j] >= 0.93)

    for i, component in enumerate(find_connected_components(len(rows), is_linked)):
        component_id = min((rows[j][0] for j in component), key=by_id)
        yield rows[i][0], sum(is_linked(i, j) for j in component), component_id, rows[
            i
        ][0] == component_id


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(tile_side=16, sample_size=100)]
)
def test_links_and_components_match_brute_force(spark, small_batches, search):
    rng = np.random.default_rng(3)
    centre = normalize_vectors(rng.normal(size=10))
    vectors = [*(centre + rng.normal(0, 0.02, (80, 10))), *[centre] * 30]
    vectors += list(rng.normal(size=(100, 10)))
    vectors += [
        [math.cos(0.3 * step), math.sin(0.3 * step)] + [0.0] * 8 for step in range(9)
    ]
    labelled = [([float(x) for x in vector], 0) for vector in rng.permutation(vectors)]
    labelled += [(centre.tolist(), label) for label in (1, 1, 2, None, None)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    labelled += [(vector, 0) for vector in invalid_vectors * 2]
    labelled += [
        ([1.0, 0.0], 0),
        ([1e300, 1e299], 0),
        ([1e-300, 0.0], 0),
        ([0.929, -0.37], 0),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    rows += [rows[0], (None, centre.tolist(), 1)]
    actual = collect_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), search), "*"
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows))


@pytest.mark.parametrize("true_dimensions", [16, 64])
def test_recall_of_pairs_just_above_the_threshold(spark, true_dimensions):
    rng = np.random.default_rng(4)
    basis = rng.normal(size=(true_dimensions, 64))
    points, directions = normalize_vectors(
        rng.normal(size=(2, 1500, true_dimensions)) @ basis
    )
    above = rotate_vectors(points, 0.931, directions)
    below = rotate_vectors(points, 0.929, -directions)
    vectors = np.vstack([points, above, below])
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, rows)).orderBy(
        "vec_id"
    )
    actual = np.array([row.n_links for row in result_df.collect()])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_finds_all_links_between_dense_clusters_and_their_neighbours(spark):
    rng = np.random.default_rng(6)
    centre, direction = normalize_vectors(rng.normal(size=(2, 12)))
    clusters = [
        (centre, 0.03),
        (rotate_vectors(centre, 0.92, direction), 0.03),
        (centre, 0.1),
    ]
    vectors = normalize_vectors(
        np.vstack([mean + rng.normal(0, std, (300, 12)) for mean, std in clusters])
    )
    vectors = np.vstack([vectors, vectors[::7]])
    labels = rng.integers(2, size=len(vectors))
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    components = find_connected_components(len(vectors), lambda i, j: adjacency[i, j])

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), SearchConfig(tile_side=64, recall=1)
    )
    assert sorted(collect_tuples(result_df, "vec_id", "n_links", "component_id")) == [
        (vec_id, adjacency[vec_id].sum() - 1, min(component))
        for vec_id, component in enumerate(components)
    ]


def test_large_dense_cluster_shuffles_few_rows_per_vector(spark, shuffled_rows):
    size, actual = 20_000, []
    vector = array(*(1 + randn(1000 * axis) / 50 for axis in range(16))).alias(
        "embedding"
    )
    cluster_df = spark.range(size).select(
        col("id").alias("vec_id"), vector, lit(0).alias("label")
    )

    def run_search():
        result_df = find_near_duplicate_vectors(cluster_df, SearchConfig(tile_side=128))
        actual.extend(collect_tuples(result_df, "n_links", "component_id"))

    assert shuffled_rows(run_search) < 20 * size
    assert actual == [(size - 1, 0)] * size


def test_index_prunes_most_pairs_and_error_bound_holds():
    vectors = normalize_vectors(np.random.default_rng(5).normal(size=(4000, 64)))
    index = Index.fit(vectors, n_lists=64, n_subspaces=16, cosine=0.93, recall=0.999)
    finer_index = Index.fit(
        vectors, n_lists=512, n_subspaces=16, cosine=0.93, recall=0.999
    )
    assert finer_index.probes(vectors).mean() < index.probes(vectors).mean() < 0.5
    list_ids, codes, errors = index.encode(vectors)
    approximate = index.distances(vectors, 0, codes[list_ids == 0])
    exact = np.linalg.norm(vectors[list_ids == 0, None] - vectors, axis=2)
    assert (abs(approximate - exact) <= errors[list_ids == 0, None] + 1e-3).all()
    assert (approximate - errors[list_ids == 0, None] <= 0.38).mean() < 0.01


def test_tables_without_valid_vectors(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
    assert collect_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, [(7, None, 1)])), "*"
    ) == [(7, 0, 7, True)]
