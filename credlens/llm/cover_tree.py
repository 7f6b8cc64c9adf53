"""Cover trees over unit vectors, with dual-tree traversal.

The metric is angular distance. A node's children cover its points within half the radius of its
level and are separated by more than that distance. The first child shares its parent's center
(Beygelzimer, Kakade and Langford, 2006). Levels with no split are skipped, and the points of a
small node become its direct children.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from credlens.llm.columns import find_run_starts

_SMALL_NODE_SIZE = 16
_BATCH_ROWS = 256

# Exceeds the rounding error of arccos angles. Bounds are only trusted outside this margin.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree over ``points``, which are identified by ``ids``.

    Node ``i`` contains ``size[i]`` consecutive points starting with its center at ``begin[i]``, all
    within ``radius[i]`` of that center. Node 0 is the root. A node's children are stored
    contiguously, and a leaf contains a single point and is its own only child.
    """

    ids: np.ndarray
    points: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build a tree from one or more unit vectors. Duplicates are allowed."""
        ids, points = ids.copy(), points.copy()
        nodes, node_attrs = [(0, len(points), np.pi)], []
        for node, (begin, size, level_radius) in enumerate(nodes):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            span = slice(begin, begin + size)
            radius = safe_arccos(points[span] @ points[begin]).max()
            starts = np.arange(size)
            if size > _SMALL_NODE_SIZE and min(radius, level_radius) > _TOLERANCE:
                level_radius /= 2
                while level_radius >= radius:
                    level_radius /= 2
                assignments = _assign_to_centers(points[span], np.cos(level_radius))
                order = np.lexsort((assignments != np.arange(size), assignments))
                ids[span], points[span] = ids[span][order], points[span][order]
                starts = find_run_starts(assignments[order])
            node_attrs.append((radius, len(nodes), len(starts)))
            sizes = np.diff(starts, append=size).tolist()
            nodes += [
                (begin + start, n, level_radius)
                for start, n in zip(starts.tolist(), sizes)
            ]
        begins, sizes, _ = map(np.array, zip(*nodes))
        return cls(ids, points, begins, sizes, *map(np.array, zip(*node_attrs)))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        np.savez(sink := io.BytesIO(), **vars(self))
        return sink.getvalue()

    def widened(self, point_radii: np.ndarray) -> "CoverTree":
        """Return a copy in which point ``i`` covers a ball of angular radius ``point_radii[i]``."""
        padding = [
            point_radii[begin : begin + n].max()
            for begin, n in zip(self.begin, self.size)
        ]
        return replace(self, radius=self.radius + padding)

    def children(self, node: int) -> np.ndarray:
        return self.first_child[node] + np.arange(self.n_children[node])

    def spread(self, node_values: np.ndarray) -> np.ndarray:
        """For each point, sum ``node_values`` over all nodes that contain it."""
        deltas = np.zeros(len(self.ids) + 1, np.int64)
        np.add.at(deltas, self.begin, node_values)
        np.subtract.at(deltas, self.begin + self.size, node_values)
        return deltas.cumsum()[:-1]


def safe_arccos(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles, clipping to [-1, 1] to guard against rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))


def find_similar_node_pairs(
    tree_a: CoverTree, tree_b: CoverTree, min_cosine: float, wholes: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of node pairs whose points are all similar, covering each similar pair once.

    A node pair is pruned if its covering radii rule out any match, accepted if they guarantee that
    all points match, and split otherwise. Two points are compared by cosine similarity, and two
    widened leaves are accepted if they may contain a similar pair. A self-join yields each
    unordered pair once and may pair a node with itself. If ``wholes`` is false, only leaves are
    paired.
    """
    max_angle = np.arccos(min_cosine)
    stack = [(0, 0)]
    while stack:
        node_a, node_b = stack.pop()
        rows = tree_a.children(node_a)
        columns = tree_b.children(node_b)
        centers = tree_b.points[tree_b.begin[columns]].T
        for begin in range(0, len(rows), _BATCH_ROWS):
            batch = rows[begin : begin + _BATCH_ROWS]
            cosines = (tree_a.points[tree_a.begin[batch]] @ centers).ravel()
            search_radius = (
                max_angle + tree_a.radius[batch].max() + tree_b.radius[columns].max()
            )
            nearby = np.flatnonzero(
                cosines >= np.cos(min(search_radius, np.pi)) - _TOLERANCE
            )
            left, right = batch[nearby // len(columns)], columns[nearby % len(columns)]
            if tree_a is tree_b and node_a == node_b:
                nearby, left, right = (
                    array[left <= right] for array in (nearby, left, right)
                )

            angles = safe_arccos(cosines[nearby])
            radii = tree_a.radius[left] + tree_b.radius[right]
            may_match = angles - radii <= max_angle + _TOLERANCE
            leaves = (tree_a.size[left] == 1) & (tree_b.size[right] == 1)
            leaf_match = np.where(radii == 0, cosines[nearby] >= min_cosine, may_match)
            accept = np.where(
                leaves, leaf_match, wholes & (angles + radii < max_angle - _TOLERANCE)
            )
            split = may_match & ~accept & ~leaves
            stack += zip(left[split].tolist(), right[split].tolist())
            if accept.any():
                yield left[accept], right[accept]


def _assign_to_centers(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily pick separated centers, starting at point 0, and return each point's center."""
    assignments = np.arange(len(points))
    unassigned = np.arange(len(points))
    while len(unassigned):
        batch = unassigned[:_BATCH_ROWS]
        covers = np.triu(points[batch] @ points[batch].T >= min_cosine, 1)
        is_center = np.ones(len(batch), bool)
        for candidate in np.flatnonzero(covers.any(axis=1)):
            if is_center[candidate]:
                is_center &= ~covers[candidate]
        centers = batch[is_center]
        unassigned = np.concatenate([batch[~is_center], unassigned[_BATCH_ROWS:]])
        cosines = points[unassigned] @ points[centers].T
        covered = cosines.max(axis=1) >= min_cosine
        assignments[unassigned[covered]] = centers[cosines[covered].argmax(axis=1)]
        unassigned = unassigned[~covered]
    return assignments
