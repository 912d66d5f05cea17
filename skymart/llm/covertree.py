"""A cover tree over the rows of a matrix, and a traversal of two trees at once that finds all close pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

LEAF = 256
FAN_OUT = 16


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; ``rows`` are their places in the matrix."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def net(points: np.ndarray, spacing: float, most: int) -> np.ndarray:
    """Places of up to ``most`` points, each over ``spacing`` from those before it, farthest first."""
    chosen = [0]
    gaps = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and gaps[far := int(gaps.argmax())] > spacing:
        chosen.append(far)
        np.minimum(gaps, np.linalg.norm(points - points[far], axis=1), out=gaps)
    return np.array(chosen)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors: the nearest centre of each point, and its distance."""
    cosines = points @ centres.T
    best = cosines.argmax(1)
    return best, np.sqrt(np.maximum(0, 2 - 2 * cosines[np.arange(len(points)), best]))


def tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree whose nodes have children spaced by half their radius, down to leaves of ``LEAF`` points.

    Where more than ``FAN_OUT`` children would be needed, points join the nearest one, and each node keeps
    the radius that its points really have.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(0)
    node = Node(centre, float(np.linalg.norm(own - centre, axis=1).max()), rows)
    if len(rows) > LEAF and node.radius > 0:
        best, _ = nearest(own, own[net(own, node.radius / 2, FAN_OUT)])
        parts = [rows[best == i] for i in np.unique(best)]
        node.children = [tree(points, part) for part in parts] if len(parts) > 1 else []
    return node


def close_nodes(a: Node, b: Node, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the pairs of leaves that may hold points within ``reach`` of each other."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + reach + 1e-5:
            continue
        if a.children and (not b.children or a.radius >= b.radius):
            pairs += [(child, b) for child in a.children]
        elif b.children:
            pairs += [(a, child) for child in b.children]
        else:
            yield a.rows, b.rows
