"""Toxicity scoring with logistic regression, trained by FTRL-Proximal (McMahan et al., 2013).

Each text is represented as a set of hashed unigrams, bigrams and skip-grams. Features record
presence rather than frequency, so two insults weigh as much in a long text as in a short one. L1
regularization keeps the weights sparse, so they are broadcast and scoring takes a single pass with
no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.examples import TrainingExamples, SampleLimits, fit_on_sample
from airtally.llm.words import (
    GOLDEN_RATIO,
    hash_alphanumeric_tokens,
    find_run_starts,
    mix64,
    sorted_unique,
)
from airtally.llm.workers import apply_text_udf, iter_text_slices

THRESHOLD = 0.7

# Word pair distances: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
_FEATURE_BITS = 32
_PREFILTER_BITS = 20
_TRAINING_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A
    feature must occur in at least ``min_texts`` training texts. Each step drops a ``dropout``
    fraction of a text's features, so an insult is learned independently of co-occurring ones.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 8
    min_texts: int = 2
    dropout: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        shift = _FEATURE_BITS - _PREFILTER_BITS
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.features >> shift] = True
        has_words = np.zeros(len(texts), bool)
        candidates = []
        for text_indices, features in _hash_ngrams(texts):
            has_words[text_indices] = True
            candidate_indices = np.flatnonzero(prefilter.take(features >> shift))
            candidates.append(
                (text_indices[candidate_indices], features[candidate_indices])
            )
        text_indices, feature_indices = _lookup_features(candidates, self.features)
        logits = self.bias + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return _sigmoid(logits) * has_words


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on documents labeled in ``labels_df`` (``doc_id``, ``toxic``), up to ``sample_limits``.

    Null labels are ignored. Unless both classes are present, the model scores every text as 0.
    """
    boolean_labels_df = labels_df.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    )
    return fit_on_sample(
        documents_df,
        boolean_labels_df,
        sample_limits,
        partial(fit_examples, settings=settings),
    )


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` for each row's full text, and ``predicted``: 1 if ``score >= threshold``.

    A text that is null or has no words scores 0. Duplicate rows get identical scores. Existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored_df = documents_df.withColumn(
        "score", _predict_toxicity(documents_df.sparkSession, model)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents_df.filter(
        _predict_toxicity(documents_df.sparkSession, model) < threshold
    )


def fit_examples(examples: TrainingExamples, settings: FtrlSettings) -> ToxicityModel:
    """Fit the model to a sample with boolean class labels."""
    if len(examples.classes) < 2:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -np.inf)
    vocabulary, rows = _build_training_rows(examples.texts, settings.min_texts)
    feature_values = _compute_feature_log_ratios(rows, examples.labels, len(vocabulary))
    optimizer = Ftrl(len(vocabulary), settings)
    rows = [row[feature_values[row] > 0] for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row, label in zip(rows, examples.labels):
            active_indices = row[rng.random(len(row)) >= settings.dropout]
            optimizer.learn(active_indices, feature_values[active_indices], label)
    weights = optimizer.weights(np.arange(len(vocabulary))) * feature_values
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        vocabulary[nonzero_indices], weights[nonzero_indices], optimizer.bias
    )


class Ftrl:
    """Online logistic regression with per-coordinate learning rates and L1-induced sparsity."""

    def __init__(self, size: int, settings: FtrlSettings):
        self._settings = settings
        self._pull = np.zeros(size)
        self._squares = np.zeros(size)
        self._bias_squares = 0.0
        self.bias = 0.0

    def weights(self, indices: np.ndarray) -> np.ndarray:
        """Return the closed-form weights that minimize the cumulative regularized loss."""
        settings, z = self._settings, self._pull[indices]
        denominator = (
            settings.beta + np.sqrt(self._squares[indices])
        ) / settings.alpha + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Run one update step on a sparse example with ``values`` at distinct ``indices``."""
        settings = self._settings
        weights = self.weights(indices)
        error = float(_sigmoid(self.bias + (weights * values).sum())) - label
        gradient = error * values
        old_squared_sum = self._squares[indices]
        new_squared_sum = old_squared_sum + gradient**2
        sigma = (np.sqrt(new_squared_sum) - np.sqrt(old_squared_sum)) / settings.alpha
        self._pull[indices] += gradient - sigma * weights
        self._squares[indices] = new_squared_sum
        # The bias is not regularized, so its update reduces to a plain gradient step.
        self._bias_squares += error**2
        self.bias -= settings.alpha * error / (settings.beta + self._bias_squares**0.5)


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences of each n-gram type."""
    words = hash_alphanumeric_tokens(texts)
    text_indices, hashes = words.owners, words.hashes
    yield text_indices, hashes.astype(np.uint32)
    left_hashes = hashes * GOLDEN_RATIO
    for distance in _PAIR_DISTANCES:
        pair_hashes = mix64(
            left_hashes[:-distance] + hashes[distance:] + distance
        ).astype(np.uint32)
        is_same_text = text_indices[:-distance] == text_indices[distance:]
        yield text_indices[distance:][is_same_text], pair_hashes[is_same_text]


def _deduplicate_text_features(
    ngrams: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs, sorted by feature hash."""
    text_indices, features = (
        np.concatenate(arrays).astype(np.uint64) for arrays in zip(*ngrams)
    )
    packed_pairs = sorted_unique(features << 32 | text_indices)
    return packed_pairs.astype(np.int32), (packed_pairs >> 32).astype(np.uint32)


def _lookup_features(
    ngrams: list[tuple[np.ndarray, np.ndarray]], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for features in ``vocabulary``."""
    text_indices, features = _deduplicate_text_features(ngrams)
    feature_indices = np.searchsorted(vocabulary, features)
    in_vocabulary = np.searchsorted(vocabulary, features, "right") > feature_indices
    return text_indices[in_vocabulary], feature_indices[in_vocabulary].astype(np.int32)


def _build_vocabulary(text_batches: list[pa.Array], min_doc_freq: int) -> np.ndarray:
    """Return features found in at least ``min_doc_freq`` texts, sorting one buffer in place."""
    buffer = bytearray()
    for batch in text_batches:
        buffer += _deduplicate_text_features([*_hash_ngrams(batch)])[1].tobytes()
    features = np.frombuffer(buffer, np.uint32)
    features.sort()
    shifted = features[min_doc_freq - 1 :]
    frequent_features = shifted[shifted == features[: len(shifted)]]
    return frequent_features[find_run_starts(frequent_features)]


def _build_training_rows(
    texts: pa.Array, min_doc_freq: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary and each text's feature indices into it."""
    text_batches = [
        texts[row_slice] for row_slice in iter_text_slices(texts, _TRAINING_SLICE_BYTES)
    ]
    vocabulary = _build_vocabulary(text_batches, min_doc_freq)
    rows = []
    for batch in text_batches:
        text_indices, feature_indices = _lookup_features(
            [*_hash_ngrams(batch)], vocabulary
        )
        row_ends = np.cumsum(np.bincount(text_indices, minlength=len(batch)))
        rows += np.split(
            feature_indices[np.argsort(text_indices, kind="stable")], row_ends[:-1]
        )
    return vocabulary, rows


def _compute_feature_log_ratios(
    rows: list[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio minus one standard error, floored at 0.

    This is used as the feature's value when present. A text has thousands of features, of which
    only a few matter. With uniform values, the model would overfit each training text on the rest
    before learning those few (Wang and Manning, 2012).
    """
    counts = np.zeros((2, size), np.float32)
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    clean_probs, toxic_probs = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
    standard_error = np.sqrt((1 / (counts + 0.5)).sum(axis=0))
    return np.maximum(np.abs(np.log(toxic_probs / clean_probs)) - standard_error, 0)
