"""Text scoring with a neural language model trained on the whole corpus.

Tokens are words with A-Z lowercased, plus an end-of-sequence (EOS) token after each text. The
log-bilinear network predicts *symbols*: EOS, one per common word, and for all other words their
*shape*, a hash bucket of their last two bytes. A word's probability within its symbol is
proportional to its exact training count plus 0.5; each shape reserves another 0.5 for an unseen
word. Probabilities therefore sum to one over an open vocabulary, which stays in a Spark table,
while the network has a fixed size.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from skygauge.llm import frames
from skygauge.llm.arrays import mix64, sizes_to_offsets
from skygauge.llm.frames import Batches
from skygauge.llm.log_bilinear import Network, Trainer
from skygauge.llm.words import TokenizedTexts, text_bytes
from skygauge.session import IntermediateTables, materialize_to_parquet

_EOS_SYMBOL = 0
_SMOOTHING = 0.5
_MAX_BROADCAST_WORD_BYTES = 64
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_lift double, "
    "rare array<binary>"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    The counts of at most ``resident_words`` frequent, short words are broadcast. All others are
    looked up with a join, so this limit does not affect any count.
    """

    common_words: int = 1791
    shapes: int = 256
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.1
    epochs: int = 1
    resident_words: int = 1 << 18


class _TokenBatch(NamedTuple):
    """Concatenated tokens of a batch of texts. ``ranks`` is each word's index in the lexicon."""

    symbols: np.ndarray
    contexts: np.ndarray
    words: pa.Array
    ranks: np.ndarray
    word_bounds: np.ndarray


@dataclass(frozen=True)
class _Lexicon:
    """The broadcast words in descending count order, and the smoothed count of every symbol."""

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    n_shapes: int
    n_texts: int

    @property
    def frequencies(self) -> np.ndarray:
        return self.masses / self.masses.sum()

    def tokenise(self, texts: pa.Array) -> _TokenBatch:
        words = _tokenize_lowercase(texts)
        strings = words.strings()
        ranks = pc.index_in(strings, self.words).fill_null(len(self.words)).to_numpy()
        word_symbols = 1 + self.n_shapes + ranks
        symbols = np.where(
            word_symbols < len(self.masses),
            word_symbols,
            _shape_symbols(words, self.n_shapes),
        )
        symbols = np.insert(symbols, words.bounds[1:], _EOS_SYMBOL)
        last = np.roll(symbols, 1)
        second_last = np.where(last == _EOS_SYMBOL, _EOS_SYMBOL, np.roll(symbols, 2))
        return _TokenBatch(
            symbols, np.stack([last, second_last], axis=1), strings, ranks, words.bounds
        )


class LanguageModel:
    """A language model trained on every token of ``documents``.

    Null texts are treated as empty, and duplicates are counted each time. Each task trains a
    replica of the network on its partition, and the replicas are averaged after every epoch.
    With no training text, all symbols are equally likely.
    """

    def __init__(
        self, documents: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
    ):
        texts = documents.select("text")
        sc = documents.sparkSession.sparkContext
        with IntermediateTables() as tables:
            self.vocabulary = tables.keep(
                tables.write(_count_words(texts, config.shapes))
            )
        n_texts = texts.count()
        n_distinct, n_words = self.vocabulary.agg(F.count("*"), F.sum("count")).first()
        self.n_tokens = (n_words or 0) + n_texts
        self.n_distinct = n_distinct + (n_texts > 0)

        lexicon = _lexicon(self.vocabulary, n_texts, config)
        self._lexicon = sc.broadcast(lexicon)
        network = Network.untrained(len(lexicon.masses), config.dimensions)
        for epoch in range(config.epochs if n_texts else 0):
            network = _train_epoch(network, texts, self._lexicon, config, epoch)
        self._network = sc.broadcast(
            (network, network.log_normalisers(lexicon.frequencies))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` per row.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same
        under a smoothed unigram model with a single unknown token. Null texts are treated as empty.
        """
        lexicon, network = self._lexicon, self._network

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return _compute_partial_scores(batch, lexicon.value, *network.value)

        partial_scores = frames.map_batches(
            frames.select_id_and_text(documents), score_batch, _PARTIAL_SCORE_SCHEMA
        )
        partial_scores = materialize_to_parquet(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_word_stats = (
            partial_scores.select("row", explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(log10(1 + col("count") / _SMOOTHING)).alias("gain"),
            )
        )
        n_tokens = col("n_tokens")
        log_counts = col("log_counts") + col("gain")
        base_total = self.n_tokens + _SMOOTHING * (self.n_distinct + 1)
        score = (
            log_counts
            + col("log_lift")
            - n_tokens * math.log10(lexicon.value.masses.sum())
        )
        return (
            partial_scores.join(rare_word_stats, "row", "left")
            .fillna(0, ["n_found", "gain"])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("n_found")).alias("n_known"),
                (log_counts - n_tokens * math.log10(base_total)).alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / n_tokens).alias("perplexity"),
            )
        )


def _tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in text_bytes(texts)])


def _shape_symbols(words: TokenizedTexts, n_shapes: int) -> np.ndarray:
    """Return each word's shape symbol. Shape ids come after EOS and before the common words."""
    return (1 + ((mix64(words.suffixes(2)) >> 32) * n_shapes >> 32)).astype(np.int32)


def _count_words(texts: DataFrame, n_shapes: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_lowercase(batch["text"])
        encoded = words.strings().dictionary_encode()
        indices = encoded.indices.to_numpy()
        shapes = np.empty(len(encoded.dictionary), np.int32)
        shapes[indices] = _shape_symbols(words, n_shapes)
        counts = np.bincount(indices)
        return pa.record_batch(
            {"word": encoded.dictionary, "shape": shapes, "count": counts}
        )

    partial_counts = frames.map_batches(
        texts, count_batch, "word binary, shape int, count long"
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def _lexicon(
    vocabulary: DataFrame, n_texts: int, config: LanguageModelConfig
) -> _Lexicon:
    broadcast_words = _frequent_words(vocabulary, config.resident_words)
    common_words = broadcast_words.slice(0, config.common_words)
    bucket_counts = np.zeros(1 + config.shapes)
    bucket_counts[_EOS_SYMBOL] = n_texts
    for shape, count in vocabulary.groupBy("shape").agg(F.sum("count")).collect():
        bucket_counts[shape] = count
    np.subtract.at(
        bucket_counts,
        common_words["shape"].to_numpy(),
        common_words["count"].to_numpy(),
    )
    smoothed_counts = (
        np.append(bucket_counts, common_words["count"].to_numpy()) + _SMOOTHING
    )
    words = broadcast_words["word"].combine_chunks()
    counts = broadcast_words["count"].to_numpy()
    return _Lexicon(words, counts, smoothed_counts, config.shapes, n_texts)


def _frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return at most ``max_words`` short words in descending count order.

    The count cutoff comes from a histogram, which avoids a global sort.
    """
    short_words = vocabulary.filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    binned = short_words.withColumn("grade", floor(4 * log2("count")))
    histogram = sorted(binned.groupBy("grade").count().collect(), reverse=True)
    totals = np.cumsum([n_words for _, n_words in histogram])
    cutoff_bin = next(
        (bin_id for (bin_id, _), total in zip(histogram, totals) if total > max_words),
        -1,
    )
    words = binned.filter(col("grade") > cutoff_bin).toArrow()
    return words.sort_by([("count", "descending"), ("word", "ascending")])


def _train_epoch(
    network: Network,
    texts: DataFrame,
    lexicon: Broadcast[_Lexicon],
    config: LanguageModelConfig,
    epoch: int,
) -> Network:
    """Train for one epoch and average the per-task replicas, weighted by tokens seen."""

    def train_partition(batches: Batches) -> Batches:
        seed = epoch << 32 | TaskContext.get().partitionId()
        frequencies = lexicon.value.frequencies
        trainer = Trainer(
            network, frequencies, config.noise_samples, config.learning_rate, seed
        )
        for batch in batches:
            tokens = lexicon.value.tokenise(batch["text"])
            trainer.learn(tokens.contexts, tokens.symbols)
        if trainer.tokens_seen:
            values = trainer.network.values
            weights = np.full(len(values), float(trainer.tokens_seen))
            yield pa.record_batch(
                {"i": np.arange(len(values)), "value": values, "weight": weights}
            )

    replicas = frames.map_partitions(
        texts, train_partition, "i long, value float, weight double"
    )
    weighted_mean = (F.sum(col("value") * col("weight")) / F.sum("weight")).alias(
        "value"
    )
    values = (
        replicas.groupBy("i")
        .agg(weighted_mean)
        .toArrow()
        .sort_by("i")["value"]
        .to_numpy()
    )
    return Network(values.astype(np.float32), network.dimensions)


def _compute_partial_scores(
    batch: pa.RecordBatch,
    lexicon: _Lexicon,
    network: Network,
    log_normalisers: np.ndarray,
) -> pa.RecordBatch:
    """Compute per-text sums. Words outside the lexicon count as unseen and are listed in ``rare``."""
    tokens = lexicon.tokenise(batch["text"])
    text_starts = tokens.word_bounds[:-1] + np.arange(batch.num_rows)
    counts = np.append(lexicon.counts, 0)[tokens.ranks]
    is_rare = counts == 0
    counts = np.insert(counts, tokens.word_bounds[1:], lexicon.n_texts)
    log_lifts = network.log_lifts(tokens.contexts, tokens.symbols, log_normalisers)
    rare_offsets = sizes_to_offsets(is_rare)[tokens.word_bounds]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.word_bounds) + 1,
            "n_known": np.add.reduceat(counts > 0, text_starts, dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + _SMOOTHING), text_starts),
            "log_lift": np.add.reduceat(log_lifts, text_starts, dtype=float)
            / math.log(10),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, tokens.words.filter(is_rare)
            ),
        }
    )
