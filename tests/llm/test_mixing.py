"""Tests for source mixing: exact word targets, block packing and determinism."""

from collections import Counter

import numpy as np
import pytest

from skygauge.llm.mixing import CorpusMix, MixConfig, allocate_budget
from skygauge.llm.queries import cycling_weights
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    split,
    collect_tuples,
)

RECIPE = MixConfig(block_words=16, shard_blocks=40, lanes=8)
SOURCES = ["hot"] * 60 + ["a", "b", "Z", "é", None] * 12 + ["tiny"]


def make_numbered_text(doc_id, n_words):
    return "\n".join(f"{doc_id}:{position}" for position in range(n_words))


ROWS = [
    (n, make_numbered_text(n, 1 + n * 7 % 90), source)
    for n, source in enumerate(SOURCES)
]
ROWS += [
    (200, None, "a"),
    (201, " ", "silent"),
    (202, make_numbered_text(202, 3000), "hot"),
]


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(documents(spark, ROWS), cycling_weights, RECIPE)


@pytest.mark.parametrize(
    ("sizes", "weights", "total", "targets"),
    [
        ([50, 50], [1, 3], 100, [25, 75]),
        ([1, 12, 87], [1, 1, 1], 100, [3, 36, 61]),
        ([0, 10], [3, 1], 10, [0, 10]),
        ([5, 5], [1, 0], 100, [15, 0]),
    ],
)
def test_excess_budget_is_redistributed(sizes, weights, total, targets):
    assert (
        allocate_budget(np.array(sizes), np.array(weights), total, 3).tolist()
        == targets
    )


def test_every_source_meets_its_target(mix):
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split(text))) for doc_id, text, _ in ROWS
    )
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    assert targets["hot"] == pytest.approx(targets["Z"]) == pytest.approx(targets["é"])
    assert (targets["tiny"], targets["silent"]) == (3 * 31, 0)
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = target / max(source_rows[0].source_size, 1)
        assert all(
            np.floor(epochs) * r.size <= r.taken <= np.ceil(epochs) * r.size
            for r in source_rows
        )


def test_blocks_documents_and_usage_agree_on_word_counts(spark, mix):
    blocks = mix.blocks().collect()
    mixed_df = mix.documents()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word for row in mixed_df.collect() for word in split(row.text)
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        dict(collect_tuples(mix.usage(), "doc_id", "taken"))
    )

    assert all(block.n_words == len(block.text.split()) <= 16 for block in blocks)
    assert sum(block.n_words < 16 for block in blocks) <= 3 * len(set(SOURCES))
    assert sorted(block.shard * 40 + block.position for block in blocks) == list(
        range(len(blocks))
    )
    assert_columns_pass_through(mixed_df, documents(spark, ROWS))


def test_shards_interleave_sources_and_shuffle_blocks(mix):
    first_shard = mix.slots().filter("shard = 0").collect()
    assert len({slot.source_no for slot in first_shard}) >= 5
    assert max(slot.block for slot in first_shard) > 40


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    expected = Counter(mix.usage().collect())
    reordered_df = documents(spark, ROWS[::-1], partitions=5)
    assert (
        Counter(CorpusMix(reordered_df, cycling_weights, RECIPE).usage().collect())
        == expected
    )
    reseeded_config = MixConfig(block_words=16, shard_blocks=40, lanes=8, seed=1)
    assert (
        Counter(
            CorpusMix(reordered_df, cycling_weights, reseeded_config).usage().collect()
        )
        != expected
    )


def test_counts_duplicate_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "e f g h i j", "y"),
    ]
    mix = CorpusMix(documents(spark, rows), {"x": 1})
    assert Counter(collect_tuples(mix.usage(), "doc_id", "taken")) == {
        (1, 4): 2,
        (None, 4): 1,
        (2, 0): 1,
    }
    assert Counter(collect_tuples(mix.documents(), "doc_id", "text")) == {
        (1, "a b"): 4,
        (None, "c d"): 2,
    }


def test_empty_table(spark):
    mix = CorpusMix(documents(spark, []), cycling_weights)
    assert (
        mix.usage().collect()
        == mix.blocks().collect()
        == mix.documents().collect()
        == []
    )
