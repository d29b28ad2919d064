"""Test codeword design, decoding, and language identification accuracy on held-out texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import language
from airtally.llm.examples import TrainingExamples
from airtally.llm.language import LanguageModel, design_codewords, identify_languages
from tests.builders import rows_of
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 30, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    return language.fit_language_model(
        documents(spark, [*rows, (-1, "kalo", None), (-2, None, "aa")])
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 33, 100])
def test_any_two_codewords_differ_in_over_half_of_their_bits(languages):
    codewords = design_codewords(languages)
    assert all((a != b).mean() > 0.5 for a, b in combinations(codewords, 2))
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors():
    codewords = design_codewords(16)
    decoder = LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / 15), np.empty(0)
    )
    for flipped_bits in combinations(range(15), 3):
        margins = codewords[5].copy()
        margins[list(flipped_bits)] *= -1
        assert decoder.distances(margins).argmin() == 5


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([1.0, -2.0])
    for reliability, expected_index in [([0.5, 0.5], 1), ([0.9, 0.1], 0)]:
        decoder = LanguageModel([], codewords, np.array([reliability] * 2), np.empty(0))
        assert decoder.distances(margins).argmin() == expected_index


def test_hadamard_code_distinguishes_many_languages():
    rng = random.Random(1)
    alphabets = [
        "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 6)) + " " for _ in range(12)
    ]
    labels = np.arange(360) % 12
    texts = ["".join(rng.choices(alphabets[label], k=120)) for label in labels]
    fitted_model = language.fit_examples(
        TrainingExamples(pa.array(texts[:300]), labels[:300], alphabets)
    )
    assert [
        fitted_model.identify(text, 0.5)[0] for text in texts[300:]
    ] == alphabets * 5


def test_identifies_unseen_texts_regardless_of_existing_label(spark, model):
    rng = random.Random(2)
    true_langs = [*SYLLABLES] * 10
    input_df = documents(
        spark,
        [(n, generate_text(rng, 8, lang), "aa") for n, lang in enumerate(true_langs)],
    )
    actual = rows_of(
        identify_languages(input_df, model), "doc_id", "lang_pred", "ambiguous"
    )
    assert actual == [(n, lang, False) for n, lang in enumerate(true_langs)]


def test_some_mixed_language_texts_are_flagged_ambiguous(model):
    rng = random.Random(3)
    mixed_texts = (
        f"{generate_text(rng, n, 'aa')} {generate_text(rng, 100 - n, 'dd')}"
        for n in range(30, 70)
    )
    results = [model.identify(text, 0.5) for text in mixed_texts]
    assert {frozenset(result[::2]) for result in results if result[3]} == {
        frozenset(["aa", "dd"])
    }


def test_chunk_size_does_not_affect_prediction(model, monkeypatch):
    text = f"{generate_text(random.Random(5), 30, 'bb')} 123 {generate_text(random.Random(6), 30, 'cc')}"
    unchunked_result = model.identify(text, 0.5)
    monkeypatch.setattr(language, "_CHUNK_CHARACTERS", 7)
    assert model.identify(text, 0.5) == unchunked_result


def test_identification_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    long_text = f"{generate_text(rng, 2_000, 'aa')} {generate_text(rng, 60_000, 'bb')}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 = 15 😀"),
        (3, long_text),
        (None, "жива"),
        (None, "жива"),
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    )
    expected = [
        (None, "dd"),
        (None, "dd"),
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (3, "bb"),
    ]
    assert rows_of(result_df, "doc_id", "lang_pred") == expected
    assert all(
        (0.5 < row.score <= 1) == (row.lang_pred != "und")
        for row in result_df.collect()
    )
    assert identify_languages(make_numbered_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "result"), [([], ("und", 0)), ([(1, "kalo", "aa")], ("aa", 1))]
)
def test_fewer_than_two_languages_need_no_classifier(spark, rows, result):
    fitted_model = language.fit_language_model(documents(spark, rows))
    assert fitted_model.identify("word", 0.5)[:2] == result
