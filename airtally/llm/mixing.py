"""Resample a corpus to target domain weights when its documents have no domain labels.

A classifier trained on a labelled table gives each document a posterior over the domains, and the
document's tokens are attributed to each domain in that proportion. Projected gradient descent then
fits a nonnegative sampling rate per document, minimizing the squared error between each domain's
expected and target token counts. A token is a word, defined as a run of letters and digits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.examples import TrainingExamples, SampleLimits, fit_on_sample
from airtally.llm.frames import spare_name, deterministic_uniform
from airtally.llm.words import hash_alphanumeric_tokens
from airtally.llm.workers import apply_text_udf, iter_text_slices
from airtally.scratch import materialize

_NUM_FEATURES = 1 << 18
_SMOOTHING = 0.5
# Words are far from independent, so a text's log-likelihood is scaled down to at most this many
# average words. This keeps the posterior of a mixed-domain text from becoming overconfident.
_EVIDENCE_WORDS = 4


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes over hashed words, with ``log_likelihoods`` indexed by domain and feature."""

    domains: list[str]
    log_likelihoods: np.ndarray

    def memberships(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_tokens`` and its ``posterior``, in the order of ``domains``."""
        tokens = hash_alphanumeric_tokens(texts)
        features = (tokens.hashes % _NUM_FEATURES).astype(np.intp)
        text_indices = tokens.owners
        logits = np.zeros((len(texts), len(self.domains)))
        for domain_index, log_likelihoods in enumerate(self.log_likelihoods):
            logits[:, domain_index] = np.bincount(
                text_indices, log_likelihoods.take(features), len(texts)
            )
        logits *= (_EVIDENCE_WORDS / np.maximum(tokens.counts, _EVIDENCE_WORDS))[
            :, None
        ]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-inf))
        posteriors = (odds / odds.sum(axis=1, keepdims=True)).ravel()
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.domains)
        fields = [
            pa.array(tokens.counts),
            pa.ListArray.from_arrays(offsets, posteriors),
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "posterior"])


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights`` for an output of ``token_share`` times the corpus's token count.

    Weights are normalized to sum to 1 over the classifier's domains, and unlisted domains get 0.
    A ``max_rate`` above 1 allows oversampling. Fitting stops after ``max_steps``, or once no
    domain's expected token count changes in a step by more than ``tolerance`` of the target total.
    """

    weights: Mapping[str, float]
    token_share: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 50
    seed: int = 0

    def __post_init__(self):
        if min(*self.weights.values(), self.token_share, self.max_rate) < 0:
            raise ValueError("Weights, token_share and max_rate must not be negative")


@dataclass(frozen=True)
class SamplingRateFit:
    """The gradient descent ``steps``, with per-domain ``expected`` and ``targets`` token counts.

    Each step holds one value per domain. A document's rate is computed by replaying the steps on
    its posterior, so no rates are stored between steps and the fit stays small for any corpus size.
    """

    start: float
    max_rate: float
    steps: Sequence[list[float]] = ()
    targets: Sequence[float] = ()
    expected: Sequence[float] = ()

    def rate(self, posterior: Column) -> Column:
        """Compute the sampling rate by applying each step and clipping to [0, ``max_rate``]."""
        if not self.steps:
            return F.lit(self.start)

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = sum(
                (posterior[i] * step[i] for i in range(len(self.steps[0]))), rate
            )
            return F.least(
                F.greatest(updated_rate, F.lit(0.0)), F.lit(float(self.max_rate))
            )

        return F.aggregate(F.lit(list(self.steps)), F.lit(self.start), apply_step)


def fit_domain_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DomainModel:
    """Train on the documents listed in ``labels`` (``doc_id``, ``domain``), capped by ``limits``."""
    domain_labels = labels.select(
        "doc_id", F.col("domain").cast("string").alias("label")
    )
    return fit_on_sample(documents, domain_labels, limits, _fit_naive_bayes)


def _fit_naive_bayes(examples: TrainingExamples) -> DomainModel:
    counts = np.zeros((len(examples.classes), _NUM_FEATURES))
    for batch_slice in iter_text_slices(examples.texts):
        tokens = hash_alphanumeric_tokens(examples.texts[batch_slice])
        features = (tokens.hashes % _NUM_FEATURES).astype(np.intp)
        np.add.at(counts, (examples.labels[batch_slice][tokens.owners], features), 1)
    # Normalize to equal totals first, so that smoothing doesn't favour domains with few examples.
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    scaled_counts = counts / totals * totals.sum() / max(len(totals), 1)
    return DomainModel(
        examples.classes, np.log(scaled_counts + _SMOOTHING).astype(np.float32)
    )


def plan_mixture(
    documents: DataFrame, model: DomainModel, mixture: Mixture
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` for each input row.

    ``copies`` is the rate after stochastic rounding, using a draw that depends only on the seed, id
    and text. A null or empty text has no tokens and a uniform posterior. Duplicate rows are counted
    separately and get the same ``copies``. If the model knows none of the weighted domains, or there
    are no tokens, every rate is 1. Infeasible targets are approached as closely as ``max_rate``
    allows. Other columns are ignored.
    """
    classified_df = _classify_documents(documents, model, mixture)
    rate = fit_sampling_rates(classified_df, model.domains, mixture).rate(
        F.col("posterior")
    )
    rates_df = classified_df.withColumn("rate", rate)
    return rates_df.withColumn("copies", _copy_count(F.col("rate"), F.col("lot"))).drop(
        "lot"
    )


def mix_documents(
    documents: DataFrame, model: DomainModel, mixture: Mixture
) -> DataFrame:
    """Emit each row ``copies`` times, as computed by ``plan_mixture``, preserving all columns.

    Texts are classified a second time, which is cheaper than a shuffle join with their rates.
    """
    fit = fit_sampling_rates(
        _classify_documents(documents, model, mixture), model.domains, mixture
    )
    posterior_col = spare_name("posterior")
    copy_col = spare_name("copy")
    num_copies = _copy_count(fit.rate(F.col(posterior_col)), _sampling_draw(mixture))
    return (
        documents.withColumn(
            posterior_col,
            _predict_membership(documents.sparkSession, model)["posterior"],
        )
        .withColumn(copy_col, F.explode(F.array_repeat(F.lit(True), num_copies)))
        .drop(posterior_col, copy_col)
    )


def fit_sampling_rates(
    classified_df: DataFrame, domains: Sequence[str], mixture: Mixture
) -> SamplingRateFit:
    """Fit sampling rates to rows with ``n_tokens`` and ``posterior``, in one aggregation per step.

    Each domain's squared error is divided by its token count, and each rate's gradient by its
    document's token count. This bounds the curvature by 1, so a step size of 1 converges, and does
    so in a single step if the posteriors are one-hot.
    """

    def compute_expected_tokens(rate: Column) -> np.ndarray:
        weighted_df = classified_df.select(
            "posterior", (rate * F.col("n_tokens")).alias("tokens")
        )
        domain_sums = [
            F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(len(domains))
        ]
        return np.array(
            [total or 0.0 for total in weighted_df.agg(*domain_sums).first()]
        )

    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    if (
        not weights.any()
        or not (available := compute_expected_tokens(F.lit(1.0))).any()
    ):
        return SamplingRateFit(1.0, 1.0)
    targets = weights / weights.sum() * mixture.token_share * available.sum()
    fit = SamplingRateFit(
        float(min(mixture.token_share, mixture.max_rate)), mixture.max_rate
    )
    expected = fit.start * available
    for _ in range(mixture.max_steps):
        step = (targets - expected) / np.maximum(available, 1)
        fit = replace(fit, steps=(*fit.steps, step.tolist()))
        previous = expected
        expected = compute_expected_tokens(fit.rate(F.col("posterior")))
        if np.abs(expected - previous).max() <= mixture.tolerance * targets.sum():
            break
    return replace(fit, targets=targets.tolist(), expected=expected.tolist())


def _predict_membership(spark: SparkSession, model: DomainModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    result_schema = "n_tokens long, posterior array<double>"
    return apply_text_udf(
        spark, lambda texts: broadcast_model.value.memberships(texts), result_schema
    )


def _classify_documents(
    documents: DataFrame, model: DomainModel, mixture: Mixture
) -> DataFrame:
    membership = _predict_membership(documents.sparkSession, model).alias("membership")
    classified_df = documents.select(
        "doc_id", membership, _sampling_draw(mixture).alias("lot")
    )
    return materialize(classified_df.select("doc_id", "membership.*", "lot"))


def _sampling_draw(mixture: Mixture) -> Column:
    return deterministic_uniform(F.lit(mixture.seed), "doc_id", "text")


def _copy_count(rate: Column, uniform_draw: Column) -> Column:
    return F.floor(rate + uniform_draw).cast("int")
