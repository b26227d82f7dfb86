"""Cover trees over unit vectors (Beygelzimer et al., 2006) and dual-tree traversal.

A tree is stored as a matrix with one row per level, mapping each point to the centre of its node.
A centre remains a centre at all lower levels, and the covering radius halves at each level.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from chainwright.llm.arrays import run_start_mask, label_components

# Below this covering radius, the next level is the leaf level, with one node per point.
FINEST_RADIUS = 2**-6

# Slack added to distance bounds; much larger than their rounding error.
DISTANCE_TOLERANCE = 1e-6


class CoverTree(NamedTuple):
    """Unit vectors, their weights (row counts), and their centres at each level."""

    points: np.ndarray
    weights: np.ndarray
    centres: np.ndarray


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre closer than ``radius``.

    Centres are at least ``radius`` apart, and point 0 is always a centre.
    """
    centres = np.full(len(points), -1)
    for point in range(len(points)):
        if centres[point] < 0:
            centres[
                (centres < 0) & (cosine_to_distance(points @ points[point]) < radius)
            ] = point
            centres[point] = point
    return centres


def build_levels(points: np.ndarray) -> np.ndarray:
    """Build the centre assignments for each level of a cover tree, from the root to the leaves."""
    leaves = np.arange(len(points))
    levels, radius = [np.zeros_like(leaves)], 1.0
    while radius >= FINEST_RADIUS and (levels[-1] != leaves).any():
        order = np.argsort(levels[-1], kind="stable")
        centres = leaves.copy()
        node_starts = np.flatnonzero(run_start_mask(levels[-1][order])).tolist()
        for start, end in pairwise([*node_starts, len(order)]):
            if end - start > 1:
                members = order[start:end]
                centres[members] = members[build_greedy_net(points[members], radius)]
        levels.append(centres)
        radius /= 2
    return np.array([*levels, leaves], np.int32)


def traverse_dual_tree(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run a similarity join between two trees without enumerating pairs in fully matched nodes.

    For the left points followed by the right points, return the total weight of their neighbours
    in the other tree and the smallest point index in their connected component. A node pair is
    pruned if its lower distance bound exceeds the threshold, matched in full if its upper bound is
    within the threshold, and otherwise expanded into its child pairs.
    """
    max_distance = cosine_to_distance(min_cosine)
    n_left = len(left.points)
    neighbour_weights = np.zeros(n_left + len(right.points), np.int64)
    roots = np.arange(len(neighbour_weights))
    frontier, candidates = [np.zeros(1, int)] * 2, np.ones((1, 1), bool)
    depth = max(len(left.centres), len(right.centres))
    for level in range(depth):
        a, b = (_Level(*side, level) for side in zip((left, right), frontier))
        candidates = candidates[a.parents][:, b.parents]
        cosines = left.points[a.nodes] @ right.points[b.nodes].T
        if level == depth - 1:
            may_match = matched = cosines >= min_cosine
        else:
            distances = cosine_to_distance(cosines)
            radii = a.radii[:, None] + b.radii + DISTANCE_TOLERANCE
            may_match = distances - radii <= max_distance
            matched = distances + radii <= max_distance
        matched = matched & candidates
        if matched.any():
            matched_weights = np.append(
                a.spread(matched @ b.weights), b.spread(a.weights @ matched)
            )
            neighbour_weights += matched_weights
            centres = np.where(
                matched_weights > 0, np.append(a.centres, b.centres + n_left), roots
            )
            left_idx, right_idx = np.nonzero(matched)
            edges = np.append(roots, a.nodes[left_idx]), np.append(
                centres, b.nodes[right_idx] + n_left
            )
            roots = label_components(len(roots), roots[edges[0]], roots[edges[1]])[
                roots
            ]
        candidates &= may_match & ~matched
        active = candidates.any(1), candidates.any(0)
        frontier, candidates = (a.nodes[active[0]], b.nodes[active[1]]), candidates[
            active[0]
        ][:, active[1]]
    return neighbour_weights, roots


class _Level:
    """Children of the ``above`` nodes: centres, parent indices, covering radii and weights."""

    def __init__(self, tree: CoverTree, above: np.ndarray, level: int):
        parent_centres, self.centres = tree.centres[
            np.clip([level - 1, level], 0, len(tree.centres) - 1)
        ]
        self.members = np.flatnonzero(np.isin(parent_centres, above))
        self.nodes, self.node_of = np.unique(
            self.centres[self.members], return_inverse=True
        )
        self.parents = np.searchsorted(above, parent_centres[self.nodes])
        self.radii, self.weights = np.zeros(len(self.nodes)), np.zeros(
            len(self.nodes), np.int64
        )
        products = tree.points[self.members] * tree.points[self.centres[self.members]]
        np.maximum.at(self.radii, self.node_of, cosine_to_distance(products.sum(1)))
        np.add.at(self.weights, self.node_of, tree.weights[self.members])

    def spread(self, node_values: np.ndarray) -> np.ndarray:
        """Copy each node's value to its member points. Points outside these nodes get 0."""
        point_values = np.zeros(len(self.centres), np.int64)
        point_values[self.members] = node_values[self.node_of]
        return point_values
