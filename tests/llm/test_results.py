"""Whole results of the corpus queries on small tables, and learned models, against plain calculations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from stagekit.llm import language, queries, toxicity


def test_text_vector_is_the_sum_of_bound_letters():
    padded = " ab é ab "
    expected = np.zeros(language.DIMENSION)
    for k in range(len(padded) - 2):
        letters = [np.roll(language._letter_vector(ord(c)), place) for place, c in enumerate(padded[k : k + 3])]
        expected += letters[0].astype(float) * letters[1] * letters[2]
    assert np.array_equal(language.text_vectors(["12 ", "AB--é4ab", None])[1], expected)


def test_copies_do_not_crowd_out_a_language(spark):
    rows = [("der hund und die katze", "de")] * 3000 + [(f"the cat and the dog {'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}", "en") for k in range(100)]
    languages, vectors = language.language_prototypes(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=200)
    assert languages == ["de", "en"]
    own = language.text_vectors(["der hund und die katze"])[0]
    assert vectors[0] @ own / np.linalg.norm(own) == pytest.approx(1, abs=1e-5)


def test_label_model_comes_close_to_the_posterior_of_known_rates():
    rng = np.random.default_rng(15)
    hits, alarms, share = np.array([0.9, 0.8, 0.7, 0.85, 0.6]), np.array([0.05, 0.1, 0.02, 0.2, 0.1]), 0.3
    toxic = rng.random(50_000) < share
    votes = (rng.random((50_000, 5)) < np.where(toxic[:, None], hits, alarms)).astype(float)
    rows, texts = np.unique(votes, axis=0, return_counts=True)
    either = [np.prod(np.where(rows == 1, rates, 1 - rates), axis=1) * p for rates, p in ((hits, share), (alarms, 1 - share))]
    posterior = either[0] / (either[0] + either[1])
    found = toxicity.label_model(rows, texts.astype(float), 5)
    assert np.average(np.abs(found - posterior), weights=texts) < 0.05
