"""Queries that run each operator on a full table in a data directory, with default parameters."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, sha2, trim

from skygauge.llm import bpe, toxicity
from skygauge.llm.doubling import remove_repeats
from skygauge.llm.embedding_dedup import find_near_duplicate_vectors
from skygauge.llm.exact_dedup import find_copies
from skygauge.llm.language_model import LanguageModel
from skygauge.llm.mixing import CorpusMix, Source, Weights
from skygauge.llm.near_dedup import find_near_duplicates
from skygauge.llm.pseudonyms import derive_corpus_key, pseudonymise
from skygauge.llm.suffix_arrays import remove_long_repeats
from skygauge.llm.tables import read_table
from skygauge.llm.words import normalize_whitespace

PSEUDONYM_KEY_ENV_VAR = "SKYGAUGE_PSEUDONYM_KEY"

_NUM_FOLDS = 5


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the 50,000-merge byte-level BPE path in ``tokenizer_dir``, else ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def cycling_weights(sources: Sequence[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: 1 + index % 3 for index, source in enumerate(sources)}


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    return bpe.round_trip(_documents(spark, data_dir), resolve_tokenizer_path()).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained without the 20% ``held_out`` fold."""
    documents = _documents(spark, data_dir)
    is_held_out = _in_fold(1)
    model = LanguageModel(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(_documents(spark, data_dir))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label near duplicates and its connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows; return each document's word counts and cleaned-text hash."""
    cleaned_hash = sha2(trim(normalize_whitespace("text")), 256).alias("kept_sha256")
    cleaned = remove_repeats(_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", cleaned_hash)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    return CorpusMix(_documents(spark, data_dir), cycling_weights).usage()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    groups = find_copies(_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with pseudonyms.

    The key is read from ``$SKYGAUGE_PSEUDONYM_KEY``, falling back to one derived from the corpus.
    """
    documents = _documents(spark, data_dir)
    key = os.environ.get(PSEUDONYM_KEY_ENV_VAR, "").encode() or derive_corpus_key(
        documents
    )
    return pseudonymise(documents, key)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training without the labels of the 20% ``held_out`` fold."""
    documents = _documents(spark, data_dir)
    is_held_out = _in_fold(0)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = toxicity.train_on_labels(documents, labels).score(documents)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur earlier in the corpus."""
    return remove_long_repeats(_documents(spark, data_dir))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS).eqNullSafe(
        fold
    )
