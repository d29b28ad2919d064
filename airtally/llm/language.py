"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams.
A text is assigned to the nearest codeword using loss-weighted decoding (Escalera, Pujol and Radeva,
2010), which tolerates a few wrong bits and downweights bits that are unreliable for a language.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.examples import TrainingExamples, SampleLimits, fit_on_sample
from airtally.llm.workers import apply_text_udf

UNDETERMINED = "und"

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "runner_up": "string",
    "ambiguous": "boolean",
}
_MAX_NGRAM_LENGTH = 4
_CHUNK_CHARACTERS = 1 << 18
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_LEARNING_RATE = 0.5
_EPOCHS = 2
# Each epoch also trains on excerpts of these lengths, to improve accuracy on short texts.
_EXCERPT_CHARACTERS = (16, 64)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on error-correcting output codes.

    ``codewords`` (+1 or -1) and ``reliability`` are indexed by language and bit, and ``weights``
    by feature and bit.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted mean logistic loss of the classifier ``margins`` for each codeword."""
        return (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )

    def identify(
        self, text: str, min_score_gap: float
    ) -> tuple[str, float, str | None, bool]:
        """Return the predicted language, its score, the runner-up and an ambiguity flag."""
        features, values = _build_ngram_profile(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, None, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, False
        distances = self.distances(values @ self.weights.take(features, axis=0))
        # Codewords differ in about half their bits, so twice the distance gap is the mean log odds.
        odds = np.exp(2 * (distances.min() - distances))
        scores = odds / odds.sum()
        best, runner_up = np.argsort(distances, kind="stable")[:2]
        is_ambiguous = bool(scores[best] - scores[runner_up] < min_score_gap)
        return (
            self.languages[best],
            float(scores[best]),
            self.languages[runner_up],
            is_ambiguous,
        )


def fit_language_model(
    documents: DataFrame, limits: SampleLimits = SampleLimits(4_000)
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` labels of a sample capped by ``limits``."""
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    return fit_on_sample(documents, labels, limits, fit_examples)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` based on each row's full text.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``.
    Ties are broken by language name. A text that is null or has no letters gets ``und`` with score
    0, as does every text if the model has no languages. Duplicate rows get identical results.
    Existing columns with these names are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.identify(text, min_score_gap)
            for text in texts.to_pylist()
        ]
        return pa.array(predictions, pa.struct(_PREDICTION_FIELDS))

    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
    )
    result = apply_text_udf(documents.sparkSession, predict_batch, result_schema)
    return documents.withColumns({name: result[name] for name in _PREDICTION_FIELDS})


def design_codewords(num_languages: int) -> np.ndarray:
    """Build +1/-1 codewords such that any two languages differ in more than half of the bits.

    Small language sets use an exhaustive code, with one bit per binary split. Larger sets use rows
    of a Hadamard matrix, so the number of classifiers grows only linearly.
    """
    row_indices = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, 1 << max(num_languages - 1, 0)) >> row_indices
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (num_languages - 1).bit_length()) & row_indices
        )
    return np.where(bits & 1, 1.0, -1.0)


def fit_examples(examples: TrainingExamples) -> LanguageModel:
    """Train all bit classifiers together with AdaGrad, using balanced class weights.

    Each example is scored before its update (progressive validation) to estimate bit reliability.
    """
    codewords = design_codewords(len(examples.classes))
    weights = np.zeros((_NUM_FEATURES, codewords.shape[1]), np.float32)
    squared_gradients = np.full(len(weights), 1e-3, np.float32)
    correct_counts = np.ones(codewords.shape)
    class_counts = np.bincount(examples.labels)
    random = np.random.default_rng(0)
    for _ in range(_EPOCHS if codewords.size else 0):
        for text, label in zip(examples.texts, examples.labels):
            codeword = codewords[label]
            class_weight = class_counts.mean() / class_counts[label]
            for features, values in map(
                _build_ngram_profile, _augment_with_excerpts(text.as_py(), random)
            ):
                active_weights = weights.take(features, axis=0)
                signed_margins = codeword * (values @ active_weights)
                correct_counts[label] += signed_margins > 0
                errors = (
                    class_weight * codeword * (np.tanh(signed_margins / 2) - 1) / 2
                ).astype(np.float32)
                squared_gradients[features] += values**2 * (errors**2).mean()
                step_sizes = (
                    _LEARNING_RATE * values / np.sqrt(squared_gradients[features])
                )
                weights[features] = active_weights - np.outer(step_sizes, errors)
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(examples.classes, codewords, reliability, weights)


def _augment_with_excerpts(text: str, random: np.random.Generator) -> list[str]:
    starts = {
        size: random.integers(max(len(text) - size, 0) + 1)
        for size in _EXCERPT_CHARACTERS
    }
    return [*(text[start : start + size] for size, start in starts.items()), text]


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(np.strings.isalpha(code_points.view("<U1")), code_points, _SPACE)


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash the n-grams that contain a letter and start within the first ``_CHUNK_CHARACTERS``."""
    code_points = _build_letter_lookup().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != _SPACE
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    has_letter = np.zeros(len(code_points) + 1, bool)
    ngram_hashes = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        has_letter = has_letter[:-1] | is_letter[offset:]
        ngram_hashes.append(hashes[:_CHUNK_CHARACTERS][has_letter[:_CHUNK_CHARACTERS]])
    return np.concatenate(ngram_hashes) >> 32 - _FEATURE_BITS


def _build_ngram_profile(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram hashes and the square roots of their relative frequencies.

    Sorting is the fastest way to count them. Long texts are counted in chunks to bound memory use.
    """
    text = f" {text.lower()} "
    if len(text) <= _CHUNK_CHARACTERS:
        features, counts = np.unique(_hash_ngrams(text), return_counts=True)
    else:
        window_size = _CHUNK_CHARACTERS + _MAX_NGRAM_LENGTH
        chunks = (
            text[start : start + window_size]
            for start in range(0, len(text), _CHUNK_CHARACTERS)
        )
        totals = sum(
            np.bincount(_hash_ngrams(chunk), minlength=_NUM_FEATURES)
            for chunk in chunks
        )
        features = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return features.astype(np.intp), np.sqrt(
        counts / max(counts.sum(), 1), dtype=np.float32
    )
