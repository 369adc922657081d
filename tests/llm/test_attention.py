"""Tests for the attention model: probability normalization, causal masking, and gradients."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from stallwise.llm.attention import AttentionModel, ModelShape
from stallwise.llm.batches import lengths_to_offsets

SMALL_SHAPE = ModelShape(width=4, window=5, overlap=2, classes=3, own_embeddings=2)


@pytest.fixture
def model():
    return AttentionModel(np.array([9.0, 0, 4, 7]), np.array([2, 0, 1, 3]), SMALL_SHAPE)


@pytest.fixture
def weights(model):
    return np.random.default_rng(1).normal(0, 0.7, len(model.initial_weights()))


def build_windows(model, texts):
    return model.windows(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )


def score_texts(model, weights, texts, log_lifts=None) -> np.ndarray:
    windows, window_offsets = build_windows(model, texts)
    return np.add.reduceat(
        model.log_probabilities(weights, windows, log_lifts), window_offsets
    )


def compute_log_lifts(model, texts) -> np.ndarray:
    pair_counts = np.zeros(model.pair_kinds, np.int64)
    model.count_pairs(build_windows(model, texts)[0], pair_counts)
    return model.log_lifts(pair_counts)


def test_overlapping_windows_predict_each_token_once(model):
    windows, window_offsets = build_windows(model, [[0, 1, 2, 3], [1], [3, 2, 1]])
    _ = model.padding
    assert window_offsets.tolist() == [0, 2, 3]
    assert windows.tolist() == [
        [_, _, _, 0, 1, 2],
        [0, 1, 2, 3, _, _],
        [_, _, _, 1, _, _],
        [_, _, _, 3, 2, 1],
    ]


@pytest.mark.parametrize("length", [1, 3, 4, 7])
def test_fixed_length_sequence_probabilities_sum_to_one(model, weights, length):
    # Fails if a position attends to a later one, or if a token is not predicted exactly once.
    texts = list(product(range(4), repeat=length))
    assert np.exp(score_texts(model, weights, texts)).sum() == pytest.approx(
        1, rel=1e-5
    )


@pytest.mark.parametrize("own_embeddings", [0, 2, 9])
def test_pair_lifts_boost_observed_text_and_preserve_normalization(own_embeddings):
    shape = replace(SMALL_SHAPE, classes=2, own_embeddings=own_embeddings)
    model = AttentionModel(np.array([9.0, 0, 4, 7]), np.array([2, 0, 1, 3]), shape)
    weights = model.initial_weights()
    observed_text = (2, 3, 0, 1, 2)
    log_lifts = compute_log_lifts(model, [observed_text] * 5 + [(0,)])
    texts = list(product(range(4), repeat=5))
    lifted_probs = np.exp(score_texts(model, weights, texts, log_lifts))
    assert lifted_probs.sum() == pytest.approx(1, rel=1e-5) and lifted_probs.min() > 0
    if own_embeddings:
        assert (
            lifted_probs[texts.index(observed_text)]
            > 20 * np.exp(score_texts(model, weights, [observed_text]))[0]
        )
    else:
        assert lifted_probs == pytest.approx(
            np.exp(score_texts(model, weights, texts)), rel=1e-5
        )


def test_score_is_independent_of_other_texts_in_batch(model, weights):
    text = [3, 0, 2, 2, 1] * 200
    batched_score = score_texts(model, weights, [[1, 1], text, [0]])[1]
    assert batched_score == pytest.approx(score_texts(model, weights, [text])[0])


def test_gradient_matches_finite_differences(model, weights):
    windows, _ = build_windows(model, [[0, 1, 2, 3, 3, 0, 2], [2, 1]])

    def loss(perturbed_weights: np.ndarray) -> float:
        return -model.log_probabilities(perturbed_weights, windows).sum()

    steps = np.eye(len(weights)) * 1e-6
    expected = [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps]
    assert model.gradient(weights, windows) == pytest.approx(expected, abs=1e-6)


def test_training_learns_non_adjacent_dependencies():
    # Each token repeats the one two positions back, so the previous token alone can't predict it.
    rng = np.random.default_rng(2)
    texts = [np.tile(rng.integers(4, size=2), 30) for _ in range(12_000)]
    model = AttentionModel(np.ones(4), np.arange(4), ModelShape())
    windows, _ = build_windows(model, texts[100:])
    weights, window_count = model.train(model.initial_weights(), [windows], rate=0.02)
    assert window_count == len(windows)
    assert score_texts(model, weights, texts[:100]).mean() / 60 > -0.2 * np.log(4)
