"""Tests that operators which number rows or keep per-task state stay correct under task retries."""

import pytest
from pyspark import TaskContext

from skygauge.llm.doubling import remove_repeats
from skygauge.llm.exact_dedup import find_copies
from skygauge.llm.language_model import LanguageModel
from skygauge.llm.mixing import CorpusMix, MixConfig
from skygauge.llm.suffix_arrays import remove_long_repeats
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import documents, make_random_words

OPERATORS = {
    "doubling": remove_repeats,
    "suffix array": remove_long_repeats,
    "exact copies": find_copies,
    "mix": lambda df: CorpusMix(
        df, {"a": 1, "b": 3}, MixConfig(block_words=16)
    ).usage(),
    "counts": lambda df: LanguageModel(df).score(df).drop("score", "perplexity"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_when_tasks_fail_after_reading(
    spark, small_batches, name
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    rows = [
        (doc_id, " ".join(make_random_words(doc_id % 40, 60)), "ab"[doc_id % 2])
        for doc_id in range(90)
    ]
    stable_df = documents(spark, rows, partitions=2).select("doc_id", "text", "source")
    flaky_df = stable_df.mapInArrow(fail_first_attempt, stable_df.schema)
    assert_same_rows(
        to_sorted_rows(OPERATORS[name](flaky_df)),
        to_sorted_rows(OPERATORS[name](stable_df)),
    )
