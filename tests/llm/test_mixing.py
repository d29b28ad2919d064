"""Test domain posteriors, sampling rate fitting, and the resulting sampled mixture."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtally.llm.mixing import (
    Mixture,
    fit_domain_model,
    fit_sampling_rates,
    mix_documents,
    plan_mixture,
)
from tests.builders import rows_of
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

TARGET_MIXTURE = Mixture({"aa": 1, "bb": 1, "cc": 2, "absent": 5}, token_share=0.8)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    langs = rng.choices(["aa", "bb", "cc", "dd"], [5, 2, 2, 1], k=1_500)
    rows = [
        (n, generate_text(rng, rng.randint(5, 40), lang), lang)
        for n, lang in enumerate(langs)
    ]
    return documents(
        spark, [*rows, rows[0], (-1, None), (-2, ""), (None, generate_text(rng, 9))]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_domain_model(
        corpus, corpus.filter("doc_id < 500").selectExpr("doc_id", "lang AS domain")
    )


def test_posteriors_are_confident_for_single_domain_texts_and_soft_for_mixed_texts(
    model,
):
    rng = random.Random(1)
    mixed_text = (
        f"{generate_text(rng, 50_000, 'bb')} {generate_text(rng, 50_000, 'cc')}"
    )
    single_domain, mixed, empty = model.memberships(
        pa.array([generate_text(rng, 30), mixed_text, ""])
    ).to_pylist()
    assert single_domain["posterior"][0] > 0.95
    assert mixed["n_tokens"] == 100_000 and min(mixed["posterior"][1:3]) > 0.25
    assert empty == {"n_tokens": 0, "posterior": [0.25] * 4}


def test_memberships_ignore_case_and_punctuation(model):
    text = generate_text(random.Random(3), 20, "bb")
    clean, noisy = model.memberships(pa.array([text, text.upper().replace(" ", "#$ ")]))
    assert clean == noisy


def test_expected_tokens_match_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.4, 0.15, 0.1], 400)
    memberships_df = spark.createDataFrame(
        pa.table({"n_tokens": token_counts, "posterior": posteriors.tolist()})
    )
    mixture = Mixture({"a": 0.2, "b": 0.4, "c": 0.4}, token_share=0.5, max_rate=1.6)
    fit = fit_sampling_rates(memberships_df, "abc", mixture)
    rates = np.array(
        [
            row[0]
            for row in memberships_df.select(fit.rate(F.col("posterior"))).collect()
        ]
    )
    assert (rates.min(), rates.max()) == (0, 1.6)
    target_tokens = 0.5 * token_counts.sum() * np.array([0.2, 0.4, 0.4])
    assert (rates * token_counts) @ posteriors == pytest.approx(target_tokens, rel=0.01)
    assert fit.expected == pytest.approx((rates * token_counts) @ posteriors)


def test_infeasible_target_is_capped_by_max_rate(spark):
    rows = [(900, [1.0, 0.0]), (100, [0.0, 1.0])]
    memberships_df = spark.createDataFrame(
        rows, "n_tokens long, posterior array<double>"
    )
    fit = fit_sampling_rates(
        memberships_df, "ab", Mixture({"a": 1, "b": 1}, max_rate=2)
    )
    assert fit.expected == pytest.approx([500, 200])


def test_mixed_output_matches_planned_copies_and_target_shares(corpus, model):
    plan = plan_mixture(corpus, model, TARGET_MIXTURE).collect()
    sampled_tokens = sum(
        row.copies * row.n_tokens * np.array(row.posterior) for row in plan
    )
    assert sampled_tokens / sum(row.n_tokens for row in plan) == pytest.approx(
        [0.2, 0.2, 0.4, 0], abs=0.03
    )
    assert len(plan) == corpus.count() and all(
        abs(row.copies - row.rate) < 1 for row in plan
    )

    input_df = with_conflicting_columns(corpus, "rate", "copies", "posterior", "lot")
    mixed_df = mix_documents(input_df.repartition(5), model, TARGET_MIXTURE)
    assert mixed_df.columns == input_df.columns
    expected = [(row.doc_id, "mine") for row in plan for _ in range(row.copies)]
    assert sorted(rows_of(mixed_df, "doc_id", "rate"), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["kalo mine"]], ids=["empty", "blank", "words"]
)
def test_keeps_every_row_once_without_labels(spark, texts):
    input_df = make_numbered_documents(spark, texts)
    untrained_model = fit_domain_model(
        input_df, input_df.selectExpr("doc_id", "lang AS domain")
    )
    assert rows_of(mix_documents(input_df, untrained_model, TARGET_MIXTURE)) == rows_of(
        input_df
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"aa": -1})
