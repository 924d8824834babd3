"""Small-scale reference implementations used to validate the distributed algorithms."""

from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def solve_page_rank(
    nodes: Iterable[Hashable], weights: Mapping[tuple, float], damping: float = 0.85
) -> dict:
    """Compute exact PageRank by solving the linear system for the full transition matrix."""
    node_index = {node: position for position, node in enumerate(nodes)}
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(node_index, ranks, strict=True))
