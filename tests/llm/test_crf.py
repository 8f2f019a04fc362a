"""Tests for belief propagation and Viterbi decoding against brute-force enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from dockclock.llm import crf


def random_weights(
    seed: int, num_nodes: int, num_edge_types: int = 1, coupling: float = 1.0
) -> crf.Weights:
    rng = np.random.default_rng(seed)
    return crf.Weights(
        rng.normal(size=(3, num_nodes)),
        coupling * rng.normal(size=(num_edge_types, 3, 3)),
    )


def compute_exact_marginals(weights: crf.Weights, graph: crf.Graph) -> np.ndarray:
    nodes = np.arange(weights.unary.shape[1])
    marginals = np.zeros_like(weights.unary)
    for labels in map(np.array, product(range(3), repeat=len(nodes))):
        edge_types = zip(weights.pair, graph.links, strict=True)
        pair_scores = (
            pair[labels[src], labels[dst]].sum() for pair, (src, dst) in edge_types
        )
        marginals[labels, nodes] += np.exp(
            weights.unary[labels, nodes].sum() + sum(pair_scores)
        )
    return marginals / marginals.sum(axis=0)


@pytest.mark.parametrize("seed", range(4))
def test_beliefs_are_exact_on_chain_and_approximate_on_loopy_graph(seed):
    nodes = np.arange(6)
    chain_edges = (nodes[:-1], nodes[1:])
    skip_edges = (np.array([0, 1]), np.array([4, 5]))
    for edges, coupling, tolerance in (
        ([chain_edges], 1.0, 0.005),
        ([chain_edges, skip_edges], 0.5, 0.02),
    ):
        weights = random_weights(seed, 6, len(edges), coupling)
        graph = crf.Graph(nodes[None], edges)
        beliefs, _ = crf.run_belief_propagation(weights, graph, sweeps=50)
        assert beliefs == pytest.approx(
            compute_exact_marginals(weights, graph), abs=tolerance
        )


@pytest.mark.parametrize("seed", range(4))
def test_viterbi_finds_best_labels_for_each_chain(seed):
    lengths = np.array([3, 1, 6, 2, 6])
    scores, (transitions,) = random_weights(seed, lengths.sum())

    def decode_brute_force(chain: np.ndarray) -> tuple:
        def score(labels: tuple) -> float:
            transition_score = sum(map(transitions.item, pairwise(labels)))
            return chain[labels, range(len(labels))].sum() + transition_score

        return max(product(range(3), repeat=chain.shape[1]), key=score)

    chains = np.split(scores, np.cumsum(lengths)[:-1], axis=1)
    expected = [label for chain in chains for label in decode_brute_force(chain)]
    assert crf.viterbi(scores, transitions, lengths).tolist() == expected
