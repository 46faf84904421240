"""A linear-chain conditional random field (CRF) for binary sequence labelling."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clicksieve.llm.fitting import minimise

FeatureSequence = Sequence[Sequence[str]]


class LinearChainCRF(NamedTuple):
    """Feature weights for the positive label and transition scores between adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: FeatureSequence) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to false."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        get_weight = self.weights.get
        scores = [
            sum([get_weight(name, 0.0) for name in features]) for features in sequence
        ]
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[FeatureSequence, Sequence[bool]]],
    l2_penalty: float = 1.0,
    max_iter: int = 500,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the labels."""
    steps = [features for sequence, _ in examples for features in sequence]
    labels = np.array([label for _, targets in examples for label in targets], np.int64)
    lengths = np.array(
        [len(sequence) for sequence, _ in examples if sequence], np.int64
    )
    vocabulary = sorted({name for features in steps for name in features})
    feature_index = {name: column for column, name in enumerate(vocabulary)}
    columns = np.array(
        [feature_index[name] for features in steps for name in sorted(features)],
        np.int64,
    )
    rows = np.repeat(np.arange(len(steps)), [len(features) for features in steps])

    starts = np.cumsum(lengths) - lengths
    # Vectorise across sequences: ``step_indices[t]`` indexes step ``t + 1`` of each that has one.
    step_indices = [starts[lengths > t] + t for t in range(1, lengths.max(initial=0))]
    non_initial = np.setdiff1d(np.arange(len(steps)), starts)
    observed_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(rows, params[columns], len(steps))
        log_z, marginals, expected_counts = _forward_backward(
            scores, params[-4:], starts + lengths - 1, step_indices
        )
        weight_gradient = np.bincount(
            columns, (marginals - labels)[rows], len(vocabulary)
        )
        loss = log_z - scores @ labels - params[-4:] @ observed_counts
        gradient = np.concatenate([weight_gradient, expected_counts - observed_counts])
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    fitted_params = minimise(
        loss_and_gradient, np.zeros(len(vocabulary) + 4), max_iter, tolerance=1e-4
    )
    weights = dict(zip(vocabulary, fitted_params[:-4].tolist(), strict=True))
    return LinearChainCRF(weights, fitted_params[-4:].reshape(2, 2).tolist())


def _forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    last_indices: np.ndarray,
    step_indices: list[np.ndarray],
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, positive-label marginals and expected transition counts.

    The forward pass tracks the log odds of a positive label given the steps so far. The backward
    pass propagates each step's marginal probabilities to the previous step's labels.
    """
    trans_00, trans_01, trans_10, trans_11 = transitions
    log_odds, log_z = scores.astype(float), 0.0
    for indices in step_indices:
        log_alpha_0 = np.logaddexp(trans_00, log_odds[indices - 1] + trans_10)
        log_odds[indices] += (
            np.logaddexp(trans_01, log_odds[indices - 1] + trans_11) - log_alpha_0
        )
        log_z += log_alpha_0.sum()
    log_z += np.logaddexp(0, log_odds[last_indices]).sum()

    marginals, p_given_next_0, p_given_next_1 = (
        (1 + np.tanh((log_odds + shift) / 2)) / 2
        for shift in (0, trans_10 - trans_00, trans_11 - trans_01)
    )
    expected_counts = np.zeros(4)
    for indices in reversed(step_indices):
        p_1 = marginals[indices]
        p_10 = (1 - p_1) * p_given_next_0[indices - 1]
        p_11 = p_1 * p_given_next_1[indices - 1]
        marginals[indices - 1] = p_10 + p_11
        expected_counts += np.array([1 - p_1 - p_10, p_1 - p_11, p_10, p_11]).sum(
            axis=1
        )
    return log_z, marginals, expected_counts
