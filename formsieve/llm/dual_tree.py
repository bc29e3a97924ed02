"""Assign integer points to their nearest codebook entries using dual kd-tree traversal.

Based on Curtin, "A Dual-Tree Algorithm for Fast k-means Clustering With Large k" (2017). Both trees are
traversed level by level. The bounding boxes of a node pair bound the distances between their members, and a
pair is pruned once another entry node is guaranteed to be closer. A point node with one remaining candidate is
assigned in bulk. Distances are computed, in exact integer arithmetic, only for leaves with multiple candidates.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KdTree:
    """A balanced kd-tree in which node ``n`` has children ``2n + 1`` and ``2n + 2`` and all leaves have equal depth.

    Each node covers the possibly empty slice ``points[start:stop]`` and caches its bounding box and sum. ``order``
    maps the sorted ``points`` to their original row indices.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree by splitting each node at the median of its widest dimension.

        Splitting stops once no leaf has more than ``leaf_size`` points. ``points`` must not be empty.
        """
        order = np.arange(len(points))
        levels = []
        num_nodes = 1
        while True:
            bounds = np.arange(num_nodes + 1) * len(points) // num_nodes
            start, stop, sorted_points = bounds[:-1], bounds[1:], points[order]
            low, high, sums = (
                reducer.reduceat(sorted_points, start)
                for reducer in (np.minimum, np.maximum, np.add)
            )
            levels.append((start, stop, low, high, sums))
            if num_nodes * leaf_size >= len(points):
                return cls(sorted_points, order, *map(np.concatenate, zip(*levels)))
            node_ids = np.repeat(np.arange(num_nodes), stop - start)
            split_dims = (high - low).argmax(axis=1)[node_ids]
            order = order[
                np.lexsort(
                    (sorted_points[np.arange(len(points)), split_dims], node_ids)
                )
            ]
            num_nodes = 2 * num_nodes

    @property
    def depth(self) -> int:
        return len(self.start).bit_length() - 1

    def first_rows(self) -> np.ndarray:
        """Return the smallest original row index in each node."""
        return np.minimum.reduceat(
            np.append(self.order, 0), np.column_stack([self.start, self.stop]).ravel()
        )[::2]


class Assignment(NamedTuple):
    """The entry assigned to each point, in input order, and the sum and count of points per entry.

    ``distances`` is the number of point-to-entry distances computed.
    """

    entries: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    distances: int


class Codebook:
    """Integer codebook entries indexed by a kd-tree."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._tree = KdTree.build(entries, leaf_size=1)
        self._first_entry = self._tree.first_rows()
        self._squared_lengths = _squared_lengths(entries)

    def assign(self, tree: KdTree) -> Assignment:
        """Assign each point in ``tree`` to its nearest entry by squared distance, breaking ties by lowest index."""
        (assigned_nodes, assigned_entries), (leaves, candidates) = self._traverse(tree)
        nearest = np.empty(len(tree.points), np.int64)
        sums = np.zeros_like(self.entries)
        num_distances = 0
        np.add.at(sums, assigned_entries, tree.sums[assigned_nodes])
        for start, stop, entry_id in zip(
            tree.start[assigned_nodes], tree.stop[assigned_nodes], assigned_entries
        ):
            nearest[start:stop] = entry_id

        is_ambiguous = np.zeros(len(tree.points), bool)
        for first, last in pairwise([*_run_starts(leaves), len(leaves)]):
            leaf_slice = slice(tree.start[leaves[first]], tree.stop[leaves[first]])
            entry_ids = np.sort(candidates[first:last])
            # Omit the point's squared norm because it is constant across entries.
            scores = self._squared_lengths[entry_ids] - 2 * (
                tree.points[leaf_slice] @ self.entries[entry_ids].T
            )
            nearest[leaf_slice], is_ambiguous[leaf_slice] = (
                entry_ids[scores.argmin(axis=1)],
                True,
            )
            num_distances += scores.size
        np.add.at(sums, nearest[is_ambiguous], tree.points[is_ambiguous])
        counts = np.bincount(nearest, minlength=len(self.entries))
        return Assignment(nearest[np.argsort(tree.order)], sums, counts, num_distances)

    def _traverse(self, tree: KdTree) -> tuple[Pairs, Pairs]:
        """Return (node, entry) pairs for nodes assigned in bulk and (leaf, candidate entry) pairs for the rest."""
        point_nodes = np.zeros(1, np.int64)
        entry_nodes = np.zeros(1, np.int64)
        assigned_nodes = []
        assigned_entries = []
        for level in range(max(tree.depth, self._tree.depth, 1)):
            if level < tree.depth:
                point_nodes, entry_nodes = _expand_children(
                    tree, point_nodes, entry_nodes
                )
            if level < self._tree.depth:
                entry_nodes, point_nodes = _expand_children(
                    self._tree, entry_nodes, point_nodes
                )
            point_nodes, entry_nodes = self._prune(tree, point_nodes, entry_nodes)
            # Duplicate entries count as one candidate because ties always resolve to the lowest index.
            is_resolved = (np.bincount(point_nodes)[point_nodes] == 1) & (
                self._tree.low[entry_nodes] == self._tree.high[entry_nodes]
            ).all(axis=1)
            assigned_nodes.append(point_nodes[is_resolved])
            assigned_entries.append(self._first_entry[entry_nodes[is_resolved]])
            point_nodes = point_nodes[~is_resolved]
            entry_nodes = entry_nodes[~is_resolved]
        return (np.concatenate(assigned_nodes), np.concatenate(assigned_entries)), (
            point_nodes,
            self._first_entry[entry_nodes],
        )

    def _prune(
        self, tree: KdTree, point_nodes: np.ndarray, entry_nodes: np.ndarray
    ) -> Pairs:
        """Keep pairs whose lower bound can beat or tie their point node's best upper bound, sorted by point node."""
        gap_above = self._tree.low[entry_nodes] - tree.high[point_nodes]
        gap_below = tree.low[point_nodes] - self._tree.high[entry_nodes]
        lower = _squared_lengths(np.maximum(np.maximum(gap_above, gap_below), 0))
        upper, entry_ids = (
            _squared_lengths(np.minimum(gap_above, gap_below)),
            self._first_entry[entry_nodes],
        )
        order = np.lexsort((entry_ids, upper, point_nodes))
        point_nodes, entry_nodes, lower, upper, entry_ids = (
            column[order]
            for column in (point_nodes, entry_nodes, lower, upper, entry_ids)
        )
        best = np.searchsorted(point_nodes, point_nodes)
        is_candidate = (lower < upper[best]) | (lower == upper[best]) & (
            entry_ids <= entry_ids[best]
        )
        return point_nodes[is_candidate], entry_nodes[is_candidate]


def _expand_children(
    tree: KdTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> Pairs:
    """Expand ``nodes`` into their non-empty children, repeating the paired node for each child."""
    children = (2 * nodes[:, None] + [1, 2]).ravel()
    is_non_empty = tree.start[children] < tree.stop[children]
    return children[is_non_empty], np.repeat(paired_nodes, 2)[is_non_empty]


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))
