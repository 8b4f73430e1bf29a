"""Tests for language identification: linear-chain CRF inference against brute force, and held-out accuracy."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm.crf import Posterior, potentials
from lanewise.llm.language import fit_language_model, identify_languages
from lanewise.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    read_sample_rows,
    table,
    with_colliding_columns,
)

# Synthetic languages. All three share the word "so".
SYLLABLES = {
    "aa": ["ka", "ta", "ri", "mon"],
    "bb": ["üb", "sch", "pf", "ein"],
    "cc": ["да", "ну", "ли", "ко"],
}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "so" if i % 5 == 2 else "".join(rng.choices(SYLLABLES[language], k=3))
        for i in range(n_words)
    )


def labelled(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    class_sizes = {"aa": 600, "bb": 40, "cc": 40}
    rows = [
        (generate_language_text(language, 60, seed), language)
        for language, size in class_sizes.items()
        for seed in range(1, size)
    ]
    invalid_rows = [
        (None, "dd"),
        ("123", "dd"),
        (generate_language_text("aa", 9), None),
    ]
    return fit_language_model(
        with_colliding_columns(labelled(spark, rows + invalid_rows)), max_passages=90
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 3, 4, 4, 9])
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        paths = [
            np.array(path, dtype=int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        weights = np.exp(
            [
                scores[np.arange(start, end), y].sum()
                + transitions[y[:-1], y[1:]].sum()
                for y in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(potentials(scores), offsets, transitions)
    assert np.allclose(posterior.labels(), marginals) and np.allclose(
        posterior.transition_counts(), transition_counts
    )


def test_model_favors_same_language_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    text = f"{generate_language_text('bb', 20).upper()}, 42: {generate_language_text('cc', 10)}. {generate_language_text('aa', 10)}"
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert list(map(tuple, row.segments)) == [
        ("bb", 0, 20),
        ("cc", 20, 30),
        ("aa", 30, 40),
    ]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.5, abs=0.02))


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    rows = [
        (1, "12 — 😀 ²"),
        (
            2,
            generate_language_text("aa", 40_000)
            + " "
            + generate_language_text("cc", 60_000),
        ),
        (3, "pf" * 100_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    predictions = identify_languages(
        with_colliding_columns(documents(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {1, 900, 901, 902}
    assert {row.doc_id: row.lang_pred for row in predictions}.items() >= {
        2: "cc",
        3: "bb",
    }.items()
    assert_input_columns_preserved(predictions[0], "score")
    for small_input in ([], [(1, None)], [(1, "k")]):
        assert len(
            identify_languages(documents(spark, small_input), model).collect()
        ) == len(small_input)


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([("x", "aa")], "aa")])
def test_fits_with_zero_or_one_training_row(spark, rows, expected):
    model = fit_language_model(labelled(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "words")]), model).first().lang_pred
        == expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and np.mean(correct) >= 0.97
