"""Tests for language identification and its conditional random field (CRF) model."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_results,
    make_documents_frame,
    with_clashing_columns,
)
from tests.support import make_frame
from tidymill.llm.kernels.crf import forward_backward
from tidymill.llm.language_id import fit_language_model, identify_languages

# Three synthetic languages. All share the word "na", which can only be classified from context.
SYLLABLES = {
    "aa": ["ka", "ro", "mi", "tu", "sen"],
    "bb": ["schw", "ü", "ng", "ei", "sen"],
    "cc": ["да", "ро", "ми", "ту", "ка"],
}


def generate_text(rng: random.Random, language: str, n_words: int) -> str:
    words = ("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words))
    return " ".join("na" if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, lang, 90), lang)
        for lang in ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 30
    ]
    rows += [rows[0]] * 200 + [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    train_df = with_clashing_columns(
        make_frame(spark, "text string, lang string", rows)
    )
    return fit_language_model(
        train_df, documents_per_language=40, passages_per_language=80
    )


def predict_languages(spark, model, texts) -> list:
    rows = collect_results(
        identify_languages(make_documents_frame(spark, enumerate(texts)), model),
        "identified",
    )
    return [result for _, _, result in sorted(rows, key=lambda row: row[0])]


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    potentials = rng.random((5, 1, 3))
    transitions = rng.random((3, 3))
    expected = np.zeros((5, 3))
    for path in map(np.array, product(range(3), repeat=5)):
        weight = (
            potentials[range(5), 0, path].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        expected[range(5), path] += weight
    actual = np.multiply(*forward_backward(potentials, transitions))[:, 0]
    assert np.allclose(
        actual / actual.sum(1, keepdims=True), expected / expected[0].sum()
    )


def test_model_favours_same_language_transitions(model):
    assert model.languages == ("aa", "bb", "cc")
    assert model.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_labels_each_span_of_code_switched_text(spark, model):
    rng = random.Random(1)
    text = " ".join(
        [
            generate_text(rng, "bb", 10),
            "42 --",
            generate_text(rng, "aa", 25),
            generate_text(rng, "cc", 5),
        ]
    )
    (result,) = predict_languages(spark, model, [text])
    assert result.spans == [(0, 10, "bb"), (12, 25, "aa"), (37, 5, "cc")]
    assert result.language == "aa" and result.score == pytest.approx(25 / 40, abs=0.03)


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, "aa", 100_000) + " " + generate_text(rng, "bb", 200_000)
    (result,) = predict_languages(spark, model, [text])
    assert result.language == "bb" and result.score == pytest.approx(2 / 3, abs=0.02)


def test_only_texts_without_letters_are_undetermined(spark, small_batches, model):
    for text, result in zip(
        EDGE_CASE_TEXTS * 2, predict_languages(spark, model, EDGE_CASE_TEXTS * 2)
    ):
        if any(map(str.isalpha, text or "")):
            assert result.language in model.languages and 1 / 3 <= result.score <= 1
        else:
            assert result == ("und", 0, [])


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, model):
    # Synthetic text with intentionally invalid UTF-8.
    malformed_df = make_frame(
        spark, "text binary", [(b"karomi\xff tusenka \xc3",), (b"\xff",)]
    )
    actual = identify_languages(malformed_df, model).collect()
    assert [row.identified.language for row in actual] == ["aa", "und"]


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    unlabelled_df = make_frame(spark, "text string, lang string", [("words", None)])
    assert predict_languages(spark, fit_language_model(unlabelled_df), ["words"]) == [
        ("und", 0, [])
    ]
    assert predict_languages(spark, model, []) == []
