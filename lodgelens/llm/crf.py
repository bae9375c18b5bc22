"""Linear-chain conditional random fields, vectorised over batches of chains.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001. The items of a chain
are the words or lines of one document. Chains are concatenated and delimited by their lengths.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lodgelens.llm.arrays import lengths_to_offsets, parent_indices, ranges

_TRAINING_CHAIN_LENGTH = 32
_MAX_BATCH_ITEMS = 2048
_MIN_BATCHES = 24


class SparseFeatures(NamedTuple):
    """Sparse features for ``count`` items, as parallel arrays of item indices and feature ids.

    Repeated items may be deduplicated; ``occurrences`` then maps each position to its item index.
    """

    count: int
    items: np.ndarray
    ids: np.ndarray
    occurrences: np.ndarray | None = None


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray  # Indexed by [label, feature].
    transitions: np.ndarray  # Indexed by [label, next label].

    def potentials(self, features: SparseFeatures) -> np.ndarray:
        """Compute unary potentials from each item's features, indexed by [item, label]."""
        count, items, ids, occurrences = features
        scores = np.array(
            [np.bincount(items, row.take(ids), count) for row in self.weights]
        )
        potentials = np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)
        return (
            potentials if occurrences is None else potentials.take(occurrences, axis=0)
        )

    def marginals(self, potentials: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute marginal probabilities given the whole chain, indexed by [item, label]."""
        forward, backward = self._messages(potentials, lengths)
        forward *= backward
        return _normalize_rows(forward)

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients (observed - expected) for weights and transitions."""
        potentials = self.potentials(features)
        forward, backward = self._messages(potentials, lengths)
        observed = np.eye(len(self.weights))[labels]
        errors = (observed - _normalize_rows(forward * backward)).T
        if features.occurrences is not None:
            errors = [
                np.bincount(features.occurrences, e, features.count) for e in errors
            ]
        n_features = self.weights.shape[1]
        weight_grad = [
            np.bincount(features.ids, e.take(features.items), n_features)
            for e in errors
        ]

        next_idx = np.flatnonzero(ranges(0, lengths))
        exp_trans = np.exp(self.transitions)
        left = forward[next_idx - 1]
        right = potentials[next_idx] * backward[next_idx]
        right /= ((left @ exp_trans) * right).sum(axis=1, keepdims=True)
        trans_grad = observed[next_idx - 1].T @ observed[next_idx] - exp_trans * (
            left.T @ right
        )
        return np.array(weight_grad), trans_grad

    def _messages(
        self, potentials: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the scaled forward and backward messages for each item.

        Items are packed in time-major order, longest chain first, so that one matrix product
        advances all active chains by one step.
        """
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(active_counts)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        packed_idx = step_offsets[ranges(0, lengths)] + np.repeat(rank, lengths)
        packed_potentials = np.empty_like(potentials)
        packed_potentials[packed_idx] = potentials
        bounds = step_offsets.tolist()
        steps = list(zip(bounds, bounds[1:], bounds[2:]))

        exp_trans = np.exp(self.transitions - self.transitions.max())
        ones = np.ones_like(exp_trans)
        forward = packed_potentials.copy()
        backward = np.ones_like(packed_potentials)
        for prev_start, start, end in steps:
            message = forward[start:end]
            message *= forward[prev_start : prev_start + end - start].dot(exp_trans)
            message /= message.dot(ones)
        for prev_start, start, end in reversed(steps):
            message = (packed_potentials[start:end] * backward[start:end]).dot(
                exp_trans.T
            )
            backward[prev_start : prev_start + end - start] = message / message.dot(
                ones
            )
        return [messages.take(packed_idx, axis=0) for messages in (forward, backward)]


def fit_crf(
    extract_features: Callable[[np.ndarray, np.ndarray], SparseFeatures],
    example_labels: np.ndarray,
    example_lengths: np.ndarray,
    shape: tuple[int, int],
    mean_run: float,
    epochs: int = 3,
    learning_rate: float = 0.2,
    most_batch_items: int = _MAX_BATCH_ITEMS,
) -> Crf:
    """Fit a CRF by maximum likelihood with AdaGrad, on examples whose items all share one label.

    Such examples contain no label changes, so they are split into runs averaging ``mean_run``
    items, which are shuffled and concatenated into fully labelled training chains.
    ``extract_features(items, lengths)`` featurises them; ``shape`` is (n_labels, n_features).
    """
    rng = np.random.default_rng(0)
    crf = Crf(np.zeros(shape), np.zeros((shape[0], shape[0])))
    grad_sq_sums = np.full(shape, 1.0), np.full(crf.transitions.shape, 1.0)
    labels = np.repeat(example_labels, example_lengths)
    batch_size = int(
        np.clip(len(labels) // _MIN_BATCHES, _TRAINING_CHAIN_LENGTH, most_batch_items)
    )
    for _ in range(epochs):
        shuffled_items = _shuffle_runs(example_lengths, mean_run, rng)
        for start in range(0, len(shuffled_items), batch_size):
            items = shuffled_items[start : start + batch_size]
            lengths = np.bincount(np.arange(len(items)) // _TRAINING_CHAIN_LENGTH)
            grads = crf.gradients(
                extract_features(items, lengths), labels[items], lengths
            )
            for param, grad, sq_sum in zip(
                (crf.weights, crf.transitions), grads, grad_sq_sums
            ):
                sq_sum += grad * grad
                param += learning_rate * grad / np.sqrt(sq_sum)
    return crf


def _shuffle_runs(
    lengths: np.ndarray, mean_run: float, rng: np.random.Generator
) -> np.ndarray:
    split_counts = np.cumsum(rng.random(lengths.sum()) < 1 / mean_run)
    run_ids = parent_indices(lengths) + split_counts
    return np.argsort(
        rng.permutation(run_ids.max(initial=0) + 1)[run_ids], kind="stable"
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    rows /= (rows @ np.ones(rows.shape[1]))[:, None]
    return rows
