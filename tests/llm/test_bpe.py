"""Tests for the backtracking BPE encoder and the decoder against the tokenizers library."""

import gc
import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from skygauge.llm import bpe
from skygauge.llm.queries import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    collect_tuples,
)

TEXT_FRAGMENTS = [*"aeisrtlvdm'S01-=. \n\t\x1c\x85\xa0\u3000é٣"]
TEXT_FRAGMENTS += ["the", "ing", "'ll", "'re", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(Path(resolve_tokenizer_path()).read_text())


def assert_same_ids(codec, library, texts):
    packed_ids = codec.encode_all(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed_ids.to_pylist()
    ] == expected
    assert codec.decode_all(packed_ids).to_pylist() == texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        max_size=4,
    )
)
def test_matches_library_on_arbitrary_text(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_matches_library_on_repeated_characters_with_tied_merges(codec, library):
    assert_same_ids(
        codec, library, [char * n for char in "a0-=. _*!" for n in range(1, 140)]
    )


def test_matches_library_on_long_word_of_concatenated_tokens(codec, library):
    alpha_tokens = sorted(
        token for token in library.get_vocab() if token.isascii() and token.isalpha()
    )
    assert_same_ids(
        codec, library, ["".join(np.random.default_rng(0).permutation(alpha_tokens))]
    )


def test_matches_library_across_unicode_ranges(codec, library):
    code_points = [
        *range(0x900),
        *range(0x900, 0xD800, 41),
        *range(0xE000, 0x34000, 41),
    ]
    assert_same_ids(
        codec, library, ["".join(f"{chr(code_point)}'s" for code_point in code_points)]
    )


def test_decode_matches_library_on_invalid_sequences_and_unknown_ids(codec, library):
    token_ids = np.random.default_rng(1).choice(
        [*range(300), 50256, 50257, 2**32 - 1], (200, 12)
    )
    decoded = codec.decode_all(
        pa.array([row.astype("<u4").tobytes() for row in token_ids])
    )
    assert decoded.to_pylist() == library.decode_batch(
        token_ids.tolist(), skip_special_tokens=False
    )


def test_round_trip_preserves_documents(spark, small_batches):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 100_000]),
        (3, "one"),
        (None, "nameless"),
    ]
    expected = sorted(((doc_id, text or "") for doc_id, text in rows), key=str)
    encoded_df = bpe.encode(documents(spark, rows), resolve_tokenizer_path())
    assert (
        sorted(
            collect_tuples(bpe.decode(encoded_df, resolve_tokenizer_path()), "*"),
            key=str,
        )
        == expected
    )


def test_workers_release_codec_between_jobs(spark):
    def count_codecs(batches):
        codec_count = sum(type(obj) is bpe.Codec for obj in gc.get_objects())
        return (pa.record_batch({"held": [codec_count]}) for _ in batches)

    documents_df = documents(spark, [(n, f"text {n}") for n in range(64)], partitions=8)
    assert len(bpe.round_trip(documents_df, resolve_tokenizer_path()).collect()) == 64
    codec_counts_df = spark.range(8, numPartitions=8).mapInArrow(
        count_codecs, "held long"
    )
    assert collect_tuples(codec_counts_df, "held") == [(0,)] * 8


def test_peak_memory_grows_sublinearly_with_batch_size(codec):
    def measure_peak_bytes(num_texts):
        texts = pa.array(["some plain words " * 240] * num_texts)
        tracemalloc.start()
        try:
            assert codec.decode_all(codec.encode_all(texts)) == texts
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1000) < 2 * measure_peak_bytes(125)


def test_chunking_and_cache_eviction_do_not_change_ids(codec, library, monkeypatch):
    for limit_name in ("_BYTES_AT_ONCE", "_REMEMBERED_PIECES", "_REMEMBERED_PAIRS"):
        monkeypatch.setattr(bpe, limit_name, 100)
    texts = [" ".join(make_random_words(n, n % 40)) for n in range(200)]
    assert_same_ids(codec, library, [*texts, *filter(None, EDGE_CASE_TEXTS), ""])


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = documents(spark, [(1, "")]).withColumn(
        "text", lit(b"a\xffb").cast("string")
    )
    assert collect_tuples(
        bpe.round_trip(invalid_df, resolve_tokenizer_path()), "text"
    ) == [("a\ufffdb",)]


def test_empty_table(spark):
    assert (
        bpe.round_trip(documents(spark, []), resolve_tokenizer_path()).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    word_bpe_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), word_bpe_path)
