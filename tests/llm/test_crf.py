"""Test CRF forward-backward and gradients against brute-force sums over all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from lodgelens.llm.crf import Crf, SparseFeatures

SEQUENCE_LENGTHS = np.array([3, 0, 1, 5, 3, 0, 2])
NUM_LABELS = 3


@pytest.fixture
def case():
    rng = np.random.default_rng(1)
    num_items = SEQUENCE_LENGTHS.sum()
    crf = Crf(
        rng.normal(size=(NUM_LABELS, 6)), rng.normal(size=(NUM_LABELS, NUM_LABELS))
    )
    features = SparseFeatures(
        num_items, rng.integers(num_items, size=40), rng.integers(6, size=40)
    )
    return crf, features, rng.integers(NUM_LABELS, size=num_items)


def compute_path_probabilities(crf, features):
    """Yield each sequence's start offset and the probability of every possible label path."""
    scores = np.zeros((features.count, NUM_LABELS))
    np.add.at(scores, features.items, crf.weights.T[features.ids])
    for start, end in pairwise([0, *np.cumsum(SEQUENCE_LENGTHS)]):
        weights = {
            path: np.exp(
                sum(scores[start + n, label] for n, label in enumerate(path))
                + sum(crf.transitions[transition] for transition in pairwise(path))
            )
            for path in product(range(NUM_LABELS), repeat=end - start)
        }
        total = sum(weights.values())
        yield start, {path: weight / total for path, weight in weights.items()}


def test_marginals_are_sums_over_all_paths(case):
    crf, features, _ = case
    expected = np.zeros((features.count, NUM_LABELS))
    for start, paths in compute_path_probabilities(crf, features):
        for path, probability in paths.items():
            for n, label in enumerate(path):
                expected[start + n, label] += probability
    assert crf.marginals(crf.potentials(features), SEQUENCE_LENGTHS) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences(case):
    crf, features, labels = case

    def log_likelihood():
        sequences = zip(compute_path_probabilities(crf, features), SEQUENCE_LENGTHS)
        return sum(
            np.log(paths[tuple(labels[start : start + n])])
            for (start, paths), n in sequences
        )

    gradients = crf.gradients(features, labels, SEQUENCE_LENGTHS)
    baseline = log_likelihood()
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )
            params[index] -= 1e-6


def test_marginals_are_numerically_stable_for_long_sequence_with_extreme_weights():
    crf = Crf(np.array([[900.0, -900.0], [-900.0, 900.0]]), np.eye(2) * 8)
    labels = np.arange(20_000) % 2
    potentials = crf.potentials(
        SparseFeatures(len(labels), np.arange(len(labels)), labels)
    )
    assert crf.marginals(potentials, np.array([len(labels)]))[:, 1] == pytest.approx(
        labels
    )
