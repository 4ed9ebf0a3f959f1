"""Cover trees over unit vectors, and their dual traversal.

A tree is a list of levels.  Each level groups the points into nodes of at most the
level's radius around a centre point; the radius halves from level to level, and a
node's children share its points.  Two nodes hold no pair within distance ``t`` if
their centres are farther apart than ``t`` plus both covering radii, so the traversal
goes down only into the node pairs that pass this bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TOP_RADIUS, LEAST_RADIUS = 1.0, 0.1
# Slack for single-precision screening; pairs this close are computed in double precision.
SLACK = 1e-4


@dataclass
class Level:
    node: np.ndarray      # node of each point
    centre: np.ndarray    # centre point of each node
    radius: np.ndarray    # largest distance from the centre to the node's points


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def build(units: np.ndarray) -> list[Level]:
    """Nested levels with halving radii, down to single points or ``LEAST_RADIUS``."""
    gram = units.astype(np.float32)
    gram = gram @ gram.T
    levels, parent, radius = [], np.zeros(len(units), np.int64), TOP_RADIUS
    while True:
        node = np.full(len(units), -1)
        near = 1 - radius * radius / 2
        company = np.count_nonzero(gram >= near, axis=1) > 1
        centres = []
        for i in range(len(units)):
            if node[i] < 0:
                if company[i]:
                    node[(node < 0) & (gram[i] >= near) & (parent == parent[i])] = len(centres)
                node[i] = len(centres)
                centres.append(i)
        centre = np.array(centres, np.int64)
        reach = np.zeros(len(centre), np.float32)
        np.maximum.at(reach, node, _distance(gram[np.arange(len(units)), centre[node]]))
        reach[np.bincount(node) == 1] = 0
        levels.append(Level(node, centre, reach))
        if len(centre) == len(units) or radius / 2 < LEAST_RADIUS:
            return levels
        parent, radius = node, radius / 2


def _cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Cosine of each pair (i, j), a bounded number at a time."""
    step = 1 << 16
    parts = [np.einsum("ij,ij->i", a[i[k:k + step]], b[j[k:k + step]]) for k in range(0, len(i), step)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _below(above: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members of each upper node: ``members[start[k]:start[k] + size[k]]``; ``above`` is the
    upper node of each member, ``node`` the member's own number."""
    size = np.bincount(above)
    return node[np.argsort(above, kind="stable")], np.cumsum(size) - size, size


def _expand(pairs: tuple, below_a: tuple, below_b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members of each pair of nodes."""
    (i, j), (members_a, start_a, size_a), (members_b, start_b, size_b) = pairs, below_a, below_b
    each = size_a[i] * size_b[j]
    rank = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    i, j = np.repeat(i, each), np.repeat(j, each)
    return members_a[start_a[i] + rank // size_b[j]], members_b[start_b[j] + rank % size_b[j]]


def linked(a: np.ndarray, tree_a: list[Level], b: np.ndarray, tree_b: list[Level],
           least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the unit vectors with cosine >= ``least``."""
    reach = np.float32(np.sqrt(max(0.0, 2 - 2 * least)) + 10 * SLACK)
    small_a, small_b = a.astype(np.float32), b.astype(np.float32)
    top_a, top_b = tree_a[0], tree_b[0]
    allowed = np.add.outer(top_a.radius + reach, top_b.radius)
    allowed = 1 - allowed * allowed / 2
    near = small_a[top_a.centre] @ small_b[top_b.centre].T >= allowed
    some = np.flatnonzero(near.any(axis=1))
    i, j = np.nonzero(near[some])
    i = some[i]
    for depth in range(1, max(len(tree_a), len(tree_b))):
        level_a, level_b = tree_a[min(depth, len(tree_a) - 1)], tree_b[min(depth, len(tree_b) - 1)]
        i, j = _expand((i, j), _below(top_a.node[level_a.centre], np.arange(len(level_a.centre))),
                       _below(top_b.node[level_b.centre], np.arange(len(level_b.centre))))
        apart = _distance(_cosines(small_a, small_b, level_a.centre[i], level_b.centre[j]))
        keep = apart <= reach + level_a.radius[i] + level_b.radius[j]
        i, j, top_a, top_b = i[keep], j[keep], level_a, level_b
    i, j = _expand((i, j), _below(top_a.node, np.arange(len(a))), _below(top_b.node, np.arange(len(b))))
    cosine = _cosines(small_a, small_b, i, j)
    close = np.abs(cosine - least) < SLACK
    sure = cosine >= least
    sure[close] = _cosines(a, b, i[close], j[close]) >= least
    return i[sure], j[sure]
