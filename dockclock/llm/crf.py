"""Pairwise conditional random fields in NumPy: belief propagation, training and Viterbi decoding.

Score arrays have one row per label and one column per node or edge.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Edges = tuple[np.ndarray, np.ndarray]

_DAMPING = 0.25
_CONVERGENCE_TOLERANCE = 0.01


class Graph(NamedTuple):
    """Feature indices per node (one row per feature template) and the edges of each edge type."""

    features: np.ndarray
    links: Sequence[Edges]


class Weights(NamedTuple):
    """CRF weights: ``unary[label, feature]`` and ``pair[edge type, source label, target label]``.

    Edge types may span several axes, in which case a graph lists them in row-major order.
    """

    unary: np.ndarray
    pair: np.ndarray


def node_scores(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Compute the unary score of each label for each node."""
    return sum(weights.unary.take(template, axis=1) for template in features)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities in place."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _scatter_add(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, row, size) for row in values])


def run_belief_propagation(
    weights: Weights, graph: Graph, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run damped sum-product message passing until convergence, for at most ``sweeps`` iterations.

    Returns the label marginals of each node and the expected count of each weight in ``pair``.
    These converge to the exact values on chains, and are the usual loopy approximation otherwise.
    """
    unary_scores = node_scores(weights, graph.features)
    num_labels = len(unary_scores)
    potentials = np.exp(weights.pair).reshape(-1, num_labels, num_labels)
    # Messages to the source and target nodes of each edge type, as log odds relative to label 0.
    messages = [
        np.zeros((2, num_labels, len(src)), unary_scores.dtype)
        for src, _ in graph.links
    ]

    def compute_cavity_beliefs(edge_type: int) -> list[np.ndarray]:
        endpoints = zip(graph.links[edge_type], messages[edge_type], strict=True)
        return [
            _softmax(scores.take(nodes, axis=1) - message)
            for nodes, message in endpoints
        ]

    scores = unary_scores
    for _ in range(sweeps):
        new_scores = unary_scores.copy()
        for edge_type, potential in enumerate(potentials):
            src_beliefs, dst_beliefs = compute_cavity_beliefs(edge_type)
            odds = (potential @ dst_beliefs, potential.T @ src_beliefs)
            for nodes, message, new_message in zip(
                graph.links[edge_type], messages[edge_type], odds, strict=True
            ):
                np.log(new_message, out=new_message)
                for label in range(1, num_labels):
                    message[label] += (1 - _DAMPING) * (
                        new_message[label] - new_message[0] - message[label]
                    )
                    np.add.at(new_scores[label], nodes, message[label])
        max_delta, scores = np.abs(new_scores - scores).max(initial=0), new_scores
        if max_delta < _CONVERGENCE_TOLERANCE:
            break
    expected_counts = np.zeros_like(potentials)
    for edge_type, potential in enumerate(potentials):
        src_beliefs, dst_beliefs = compute_cavity_beliefs(edge_type)
        normalizers = (src_beliefs * (potential @ dst_beliefs)).sum(axis=0)
        expected_counts[edge_type] = potential * (
            (src_beliefs / normalizers) @ dst_beliefs.T
        )
    return _softmax(scores), expected_counts.reshape(weights.pair.shape)


def fit(
    prior: Weights,
    graph: Graph,
    labels: np.ndarray,
    sweeps: int,
    num_steps: int = 60,
    penalty: float = 1.0,
) -> Weights:
    """Maximize the likelihood of ``labels`` using AdaGrad, with an L2 ``penalty`` around ``prior``.

    Weights that get no gradient from the training examples keep their prior values.
    """
    weights = Weights(prior.unary.copy(), prior.pair.copy())
    one_hot = np.eye(len(prior.unary))[:, labels]
    observed_counts = np.stack(
        [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.links]
    )
    grad_sq_sums = [np.full_like(param, 1e-8) for param in weights]
    for _ in range(num_steps):
        beliefs, expected_counts = run_belief_propagation(weights, graph, sweeps)
        errors = one_hot - beliefs
        unary_grad = sum(
            _scatter_add(row, errors, prior.unary.shape[1]) for row in graph.features
        )
        grads = (
            unary_grad,
            observed_counts.reshape(expected_counts.shape) - expected_counts,
        )
        for param, prior_param, grad, grad_sq_sum in zip(
            weights, prior, grads, grad_sq_sums, strict=True
        ):
            grad = grad - penalty * (param - prior_param)
            grad_sq_sum += grad**2
            param += 0.7 * grad / np.sqrt(grad_sq_sum)
    return weights


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels for concatenated chains of the given positive ``lengths``."""
    longest_first = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    nodes_by_step = [
        starts[:count] + step for step, count in enumerate(active_counts, 1)
    ]
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, int)
    for nodes in nodes_by_step:
        path_scores = best_scores[:, None, nodes - 1] + transitions[:, :, None]
        backpointers[:, nodes] = path_scores.argmax(axis=0)
        best_scores[:, nodes] += path_scores.max(axis=0)
    labels = best_scores.argmax(axis=0)
    for nodes in reversed(nodes_by_step):
        labels[nodes - 1] = backpointers[labels[nodes], nodes]
    return labels
