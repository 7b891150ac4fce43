"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Abuse reports provide positive labels, but reliable negative labels are hard to obtain. The risk on
non-toxic texts is therefore estimated as the risk on unlabelled texts minus the contribution of
toxic ones. Overfitting drives this estimate below zero, in which case training takes a gradient
ascent step (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

The model is linear in its features (``cues``): words and stems overrepresented in toxic texts.
There is no built-in word list, and a score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    lit,
    sqrt,
    xxhash64,
)

from skygauge.llm import frames, probminhash
from skygauge.llm.arrays import mix64, segment_ids, sigmoid
from skygauge.llm.words import TokenizedTexts, text_bytes
from skygauge.session import IntermediateTables

THRESHOLD = 0.5

_STEM_BYTES = (4, 6)
_FAMILY_SHINGLE_WORDS = 12
_TYPICAL_WORDS = 300
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class TrainingConfig:
    """Sample sizes, feature selection thresholds and optimiser hyperparameters.

    About ``toxic_examples`` and ``unlabelled_examples`` texts are sampled by hash. At most ``cues``
    features are selected, each at least ``significance`` standard errors more common in toxic
    texts. ``least_texts`` is the minimum document frequency in the unlabelled sample: rarer
    features would overfit their examples and take weight from features that generalise.
    """

    toxic_examples: int = 10_000
    unlabelled_examples: int = 20_000
    cues: int = 1024
    significance: float = 4.0
    least_texts: int = 5
    steps: int = 400
    learning_rate: float = 0.1
    weight_decay: float = 1e-5


@dataclass(frozen=True)
class Classifier:
    """A linear classifier with one weight per feature hash in ``cues`` and a log-odds bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a full-text toxicity ``score`` from 0 to 1 for each input row.

        Null and empty texts get the same score as any other text with no matching features.
        """
        return documents.select("doc_id", self._score(documents).alias("score"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.filter(self._score(documents) < threshold)

    def predict(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = _build_feature_matrix(texts, self.cues)
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )

    def _score(self, documents: DataFrame) -> Column:
        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        frames.configure_session(documents.sparkSession)
        return toxicity("text")


def train_on_labels(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train with the documents labelled toxic as positives and all documents as unlabelled data.

    ``labels`` has the columns ``doc_id`` and ``toxic``. Labels of 0 are used only to estimate the
    class prior, the toxic fraction of all distinct labelled texts. Null labels are ignored, and
    conflicting labels resolve to toxic.
    """
    doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").alias("toxic"))
    labelled = documents.select("doc_id", xxhash64("text").alias("text")).join(
        doc_labels, "doc_id"
    )
    text_labels = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    prior = text_labels.agg(avg("toxic")).first()[0] or 0.0
    sampled_labels = frames.bounded_sample(
        doc_labels.filter("toxic = 1"), "doc_id", config.toxic_examples
    )
    positives = documents.join(broadcast(sampled_labels), "doc_id", "semi")
    return train(positives, documents, prior, config)


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train on toxic and unlabelled documents. ``prior`` is the toxic fraction of the latter.

    If either set is empty or no features are selected, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be a share")
    sample = _sample_examples(positives, config.toxic_examples, True)
    sample = sample.union(
        _sample_examples(unlabelled, config.unlabelled_examples, False)
    )
    with IntermediateTables() as intermediates:
        examples = intermediates.write(_deduplicate_by_min_shingle(sample))
        vocabulary = _select_features(examples, prior, config)

        def featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, columns, values = _build_feature_matrix(batch["text"], vocabulary)
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, entries)
                for entries in (columns, values)
            ]
            names = ["family", "toxic", "columns", "values"]
            return pa.record_batch(
                [batch["family"], batch["toxic"], *list_arrays], names
            )

        schema = "family long, toxic boolean, columns array<int>, values array<float>"
        matrix = frames.map_batches(examples, featurise, schema).toArrow()
    sorted_matrix = matrix.sort_by([("family", "ascending"), ("toxic", "ascending")])
    return Classifier(
        vocabulary, *_minimise_risk(sorted_matrix, len(vocabulary), prior, config)
    )


def _sample_examples(documents: DataFrame, size: int, is_toxic: bool) -> DataFrame:
    sample = frames.bounded_sample(frames.select_id_and_text(documents), "text", size)
    return sample.select("text", lit(is_toxic).alias("toxic"))


def _deduplicate_by_min_shingle(sample: DataFrame) -> DataFrame:
    """Keep one text per minimum shingle hash and label, so duplicates don't bias training."""

    def add_min_hash(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = probminhash.shingle(
            text_bytes(batch["text"]), _FAMILY_SHINGLE_WORDS
        )
        min_hashes = np.array([shingles.hashes[0] for shingles in shingle_sets]).view(
            np.int64
        )
        return batch.append_column("family", pa.array(min_hashes))

    hashed = frames.map_batches(
        sample, add_min_hash, "text string, toxic boolean, family long"
    )
    return hashed.groupBy("family", "toxic").agg(F.min("text").alias("text"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, plus each text's word count."""
    words = TokenizedTexts(
        [text.translate(_NORMALIZATION_TABLE) for text in text_bytes(texts)]
    )
    rows = [segment_ids(words.counts)]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        is_longer = words.ends - words.starts > size
        rows.append(rows[0][is_longer])
        hashes.append(mix64(words.prefixes(size)[is_longer]))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64), words.counts


def _weight_by_length(
    rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse term frequency matrix, length-normalised to downweight chance matches."""
    packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
    rows = packed_indices >> 32
    values = np.log1p(counts / np.sqrt(1 + lengths[rows] / _TYPICAL_WORDS))
    return rows, packed_indices.astype(np.int32), values.astype(np.float32)


def _build_feature_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, hashes, lengths = _extract_features(texts)
    columns = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return _weight_by_length(rows[columns >= 0], columns[columns >= 0], lengths)


def _feature_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, hashes, lengths = _extract_features(batch["text"])
    encoded = pa.array(hashes).dictionary_encode()
    rows, columns, values = _weight_by_length(rows, encoded.indices.to_numpy(), lengths)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    terms = {
        "toxic": values * is_toxic,
        "unlabelled": values * ~is_toxic,
        "squares": values**2,
        "texts": ~is_toxic,
    }
    sums = {
        name: np.bincount(columns, term).astype(float) for name, term in terms.items()
    }
    return pa.record_batch({"feature": encoded.dictionary, **sums})


def _select_features(
    examples: DataFrame, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select the most statistically significant features that occur mostly in toxic texts."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.empty(0, np.int64)
    schema = (
        "feature long, toxic double, unlabelled double, squares double, texts double"
    )
    toxic_mean = F.sum("toxic") / class_counts[True]
    unlabelled_mean = F.sum("unlabelled") / class_counts[False]
    standard_error = sqrt(F.sum("squares") / (class_counts[True] * class_counts[False]))
    ranked = (
        frames.map_batches(examples, _feature_sums, schema)
        .groupBy("feature")
        .agg(
            F.round((toxic_mean - unlabelled_mean) / standard_error, 6).alias(
                "significance"
            ),
            (2 * prior * toxic_mean >= unlabelled_mean).alias("mostly_toxic"),
            F.sum("texts").alias("texts"),
        )
        .filter(col("texts") >= config.least_texts)
        .filter(col("mostly_toxic") & (col("significance") >= config.significance))
        .orderBy(desc("significance"), "feature")
    )
    return np.array([row.feature for row in ranked.take(config.cues)], np.int64)


def _minimise_risk(
    examples: pa.Table, n_features: int, prior: float, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimising the non-negative PU risk with sigmoid loss."""
    clamped_prior = min(max(prior, 1e-9), 1 - 1e-9)
    parameters = np.append(
        np.zeros(n_features), np.log(clamped_prior / (1 - clamped_prior))
    )
    is_toxic = examples["toxic"].to_numpy()
    rows = segment_ids(pc.list_value_length(examples["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    pos_weights = prior * is_toxic / max(is_toxic.sum(), 1)
    neg_weights = ~is_toxic / max((~is_toxic).sum(), 1) - pos_weights

    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1 if n_features else 0):
        logits = parameters[-1] + np.bincount(
            rows, parameters[columns] * values, len(is_toxic)
        )
        scores = sigmoid(logits)
        is_overfitting = neg_weights @ scores < 0
        logit_grads = (
            (-neg_weights if is_overfitting else neg_weights - pos_weights)
            * scores
            * (1 - scores)
        )
        gradient = np.bincount(columns, logit_grads[rows] * values, n_features)
        gradient = np.append(
            gradient + config.weight_decay * parameters[:-1], logit_grads.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            config.learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return parameters[:-1], float(parameters[-1])
