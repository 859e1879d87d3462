"""Brute-force reference implementations for verifying job output."""

import math
import re
import struct
from collections import Counter
from itertools import pairwise

import numpy as np

from placeweave.kernels.hexgrid import points_to_cells


def read_shape(geometry):
    """Parse a WKB polygon or multipolygon into a list of polygons, each a list of closed rings."""
    offset = 0

    def unpack(fmt):
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, geometry, offset - struct.calcsize(fmt))

    def parse_geometry():
        byte_order = "<" if unpack("B")[0] else ">"
        geom_type, count = unpack(f"{byte_order}II")
        if geom_type == 6:
            return [rings for _ in range(count) for rings in parse_geometry()]
        return [
            [
                [unpack(f"{byte_order}dd") for _ in range(*unpack(f"{byte_order}I"))]
                for _ in range(count)
            ]
        ]

    return parse_geometry() if geometry else []


def distance_to_edge(position, start, end):
    (x, y), (x1, y1), (x2, y2) = position, start, end
    length_sq = (x2 - x1) ** 2 + (y2 - y1) ** 2
    t = (
        min(max(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length_sq, 0), 1)
        if length_sq
        else 0
    )
    return math.hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1))


def locate_points(shape, positions):
    """Return per-point arrays: whether the shape covers it, whether it is on an edge, and nearest-edge distance."""
    x, y = np.array(positions, float).reshape(-1, 2).T[:, :, None]
    inside = np.zeros(len(x), bool)
    on_edge = np.zeros(len(x), bool)
    distance = np.full(len(x), np.inf)
    for rings in shape:
        x1, y1, x2, y2 = np.array(
            [(*start, *end) for ring in rings for start, end in pairwise(ring)], float
        ).T
        dx, dy = x2 - x1, y2 - y1
        cross_product = dx * (y - y1) - dy * (x - x1)
        inside |= (((y1 > y) != (y2 > y)) & ((cross_product > 0) == (dy > 0))).sum(
            axis=1
        ) % 2 == 1
        on_edge |= (
            (cross_product == 0) & ((x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0)
        ).any(axis=1)
        t = np.clip(
            ((x - x1) * dx + (y - y1) * dy) / np.maximum(dx * dx + dy * dy, 1e-300),
            0,
            1,
        )
        distance = np.minimum(
            distance, np.hypot(x - x1 - t * dx, y - y1 - t * dy).min(axis=1)
        )
    return inside | on_edge, on_edge, distance


def douglas_peucker(shape, tolerance):
    def simplify(line):
        distances = [
            distance_to_edge(vertex, line[0], line[-1]) for vertex in line[1:-1]
        ]
        if not distances or max(distances) <= tolerance:
            return [line[0], line[-1]]
        split_index = 1 + distances.index(max(distances))
        return simplify(line[: split_index + 1])[:-1] + simplify(line[split_index:])

    simplified = [[simplify(ring) for ring in rings] for rings in shape]
    return [
        [ring for ring in rings if len(ring) >= 4]
        for rings in simplified
        if len(rings[0]) >= 4
    ]


def index(positions, res):
    return points_to_cells(*np.array(positions, float).reshape(-1, 2).T, [res])[
        0
    ].tolist()


def parent(cell, res):
    bits = f"{cell:060b}"
    return int(f"{bits[:4]}{res:04b}{bits[8 : 15 + 3 * res]}".ljust(60, "1"), 2)


def cluster_positions(positions, threshold):
    """Return the cluster assigned to each position as ``(cell, res)``."""
    ancestor_paths = [
        [(parent(leaf, res), res) for res in range(1, 11)]
        for leaf in index(positions, 10)
    ]
    counts = Counter(cell for path in ancestor_paths for cell in path)
    return [
        next((cell for cell in path if counts[cell] <= threshold), path[-1])
        for path in ancestor_paths
    ]


def trigrams(text):
    words = re.findall(r"[^\W_]+", (text or "").replace("\0", "").lower())
    return frozenset(
        f"  {word} "[i : i + 3] for word in words for i in range(len(word) + 1)
    )


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right) if left and right else 0


def components(edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, labels = {}, {}
    for a, b in edges:
        adjacency.setdefault(a, []).append(b)
        adjacency.setdefault(b, []).append(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def distance_matrix(positions):
    """Return the pairwise Euclidean distance matrix."""
    dx, dy = np.moveaxis(np.array(positions)[:, None] - np.array(positions)[None], 2, 0)
    return np.sqrt(dx * dx + dy * dy)
