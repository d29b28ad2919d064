"""Test FTRL against a reference update rule, and held-out accuracy. The insults are synthetic."""

import random

import numpy as np
import pytest

from airtally.llm.toxicity import (
    Ftrl,
    FtrlSettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.builders import rows_of
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Return (text, label) pairs. Toxic texts have an insult, or a bigram or skip-gram of benign words."""
    rng = random.Random(seed)

    def make_text(is_toxic: bool) -> str:
        toxic_phrases = [
            ("Grobnak,", "zurf!"),
            ("mud brain", ""),
            (f"go {generate_text(rng, 1)} away", ""),
        ]
        benign_phrases = [("", ""), ("brain", "mud"), ("away", "go")]
        first, second = rng.choice(toxic_phrases if is_toxic else benign_phrases)
        return f"{generate_text(rng, 15)} {first} {generate_text(rng, 15)} {second} {generate_text(rng, 15)}"

    return [(make_text(i % 3 == 0), int(i % 3 == 0)) for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(0, 900))
    labels_df = spark.createDataFrame(
        [*enumerate(labels), (5, None), (None, 1), (-7, 1)], LABELS_SCHEMA
    )
    return fit_toxicity_model(make_numbered_documents(spark, texts), labels_df)


def test_unregularized_ftrl_matches_gradient_descent_with_per_coordinate_learning_rates():
    rng = np.random.default_rng(0)
    settings = FtrlSettings(l1=0, l2=0)
    learner = Ftrl(6, settings)
    weights = np.zeros(6)
    squared_gradient_sums = np.zeros(6)
    for label in rng.integers(2, size=200):
        indices = rng.choice(6, 3, replace=False)
        values = rng.random(3)
        gradient = (
            1 / (1 + np.exp(-learner.bias - weights[indices] @ values)) - label
        ) * values
        squared_gradient_sums[indices] += gradient**2
        weights[indices] -= (
            settings.alpha
            / (settings.beta + np.sqrt(squared_gradient_sums[indices]))
            * gradient
        )
        learner.learn(indices, values, label)
    assert learner.weights(np.arange(6)) == pytest.approx(weights)


def test_detects_toxic_unigrams_bigrams_and_skip_grams_in_unseen_texts(spark, model):
    texts, labels = zip(*make_labelled_texts(1, 150))
    scored_df = score_toxicity(make_numbered_documents(spark, texts), model)
    assert rows_of(scored_df, "doc_id", "predicted") == list(enumerate(labels))


def test_model_is_sparse(model):
    assert 0 < len(model.features) < 1_500 and model.weights.all()


def test_scoring_handles_edge_case_rows(spark, model):
    long_text = "calm words " * 200_000
    rows = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, long_text),
        (4, long_text + "grobnak zurf"),
    ]
    corpus_df = documents(spark, rows + [(None, "GROBNAK, zurf")] * 2)
    scored_df = score_toxicity(
        with_conflicting_columns(corpus_df, "score", "predicted"), model
    )
    actual = rows_of(scored_df, "doc_id", "predicted", "score")
    assert [row[1] for row in actual] == [1, 1, 0, 0, 0, 0, 1]
    assert [row[2] for row in actual[2:5]] == [0, 0, 0] and actual[0] == actual[1]
    assert score_toxicity(make_numbered_documents(spark, []), model).isEmpty()


def test_filter_preserves_input_columns(spark, model):
    input_df = with_conflicting_columns(
        make_numbered_documents(spark, ["kalomi", None, "grobnak zurf"]),
        "score",
        "predicted",
    )
    assert rows_of(drop_toxic(input_df, model)) == rows_of(
        input_df.filter("doc_id < 2")
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 1), (1, 0)]], ids=["none", "one", "two"]
)
def test_drops_no_rows_when_trained_on_too_few_labels(spark, labels):
    corpus_df = make_numbered_documents(spark, ["grobnak", "kalomi"])
    undertrained_model = fit_toxicity_model(
        corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert drop_toxic(corpus_df, undertrained_model).count() == 2
