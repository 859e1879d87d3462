"""Vectorized Douglas-Peucker simplification of all rings in a batch, optionally preserving topology.

A span is the part of a ring between two retained vertices, and its chord is the segment joining them.
Each iteration processes all pending spans at once.
"""

import numpy as np

from placeweave.kernels.arrays import (
    cross,
    expand_ranges,
    floor,
    offsets,
    segment_distance,
    grid_square_key,
    segment_grid_keys,
)
from placeweave.kernels.wkb import Outlines

_TOUCH_TOLERANCE = 1e-12


def simplify(outlines: Outlines, tolerance: float) -> Outlines:
    """Simplify each ring independently. Rings may collapse or intersect as a result."""
    return outlines.keeping(_simplify_rings(outlines, tolerance))


def simplify_keeping_topology(outlines: Outlines, tolerance: float) -> Outlines:
    """Simplify rings so that none collapses, crosses another ring in its row, or changes containment.

    Chords cannot cross as long as no retained vertex lies between a chord and the span it replaces
    (Saalfeld, 1999), so spans are split until none encloses such a vertex.
    """
    outlines = outlines.without_repeats()
    keep_mask = _simplify_rings(outlines, tolerance)
    ring = outlines.vertex_ring()
    row = outlines.ring_row[ring]
    pending_rows = np.ones(outlines.rows, bool)
    while pending_rows.any():
        retained = np.flatnonzero(keep_mask & pending_rows[row])
        chords = np.flatnonzero(
            (np.diff(retained) > 1) & (np.diff(ring[retained]) == 0)
        )
        start = retained[chords]
        end = retained[chords + 1]
        needs_split = np.bincount(ring[retained])[ring[start]] < 4
        if not needs_split.any():
            needs_split = _encloses_kept_vertex(
                outlines.vertices, ring, row, start, end, retained, tolerance
            )
            pending_rows = (
                np.bincount(row[start[needs_split]], minlength=outlines.rows) > 0
            )
        _split_spans(
            outlines.vertices,
            keep_mask,
            start[needs_split],
            end[needs_split],
            tolerance,
            at_least_once=True,
        )
    return outlines.keeping(keep_mask)


def _simplify_rings(outlines: Outlines, tolerance: float) -> np.ndarray:
    keep_mask = np.zeros(len(outlines.vertices), bool)
    start = outlines.ring_starts[:-1]
    end = outlines.ring_starts[1:] - 1
    keep_mask[start] = keep_mask[end] = True
    _split_spans(outlines.vertices, keep_mask, start, end, tolerance)
    return keep_mask


def _split_spans(
    vertices: np.ndarray,
    keep_mask: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    tolerance: float,
    at_least_once: bool = False,
) -> None:
    """Split each span at its farthest vertex (the first on ties) until all are within the tolerance.

    Split vertices are set in ``keep_mask`` in place.
    """
    while (has_interior := end - start > 1).any():
        start = start[has_interior]
        end = end[has_interior]
        span, interior = expand_ranges(start + 1, end - 1)
        distance = segment_distance(
            vertices[interior], vertices[start][span], vertices[end][span]
        )
        max_distance = np.maximum.reduceat(distance, offsets(end - start - 1)[:-1])
        maxima = np.flatnonzero(distance == max_distance[span])
        farthest = interior[maxima[np.diff(span[maxima], prepend=-1) != 0]]
        needs_split = (max_distance > tolerance) | at_least_once
        split_index = farthest[needs_split]
        at_least_once = False
        keep_mask[split_index] = True
        start = np.concatenate([start[needs_split], split_index])
        end = np.concatenate([split_index, end[needs_split]])


def _encloses_kept_vertex(
    vertices: np.ndarray,
    ring: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    retained: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of spans with a retained vertex, other than their endpoints, on or between span and chord."""
    if not len(start):
        return np.zeros(0, bool)
    a, b = vertices[start], vertices[end]
    grid_size = max(8 * tolerance, 2 * np.abs(b - a).mean())
    keys = grid_square_key(
        row[retained],
        floor(vertices[retained].real / grid_size),
        floor(vertices[retained].imag / grid_size),
    )
    order = np.argsort(keys)
    span, chord_keys = segment_grid_keys(
        a / grid_size, b / grid_size, row[start], tolerance / grid_size + 1e-9
    )
    matches, position = expand_ranges(
        keys[order].searchsorted(chord_keys),
        keys[order].searchsorted(chord_keys, "right") - 1,
    )
    span = span[matches]
    candidate = retained[order[position]]
    point = vertices[candidate]
    is_endpoint = (ring[candidate] == ring[start][span]) & (
        (point == a[span]) | (point == b[span])
    )
    is_near = ~is_endpoint & (segment_distance(point, a[span], b[span]) <= tolerance)
    span, point = span[is_near], point[is_near]

    pair, index = expand_ranges(start[span], end[span])
    tail, point = vertices[index], point[pair]
    head = vertices[np.where(index == end[span][pair], start[span][pair], index + 1)]
    straddles_ray = (tail.imag > point.imag) != (head.imag > point.imag)
    crossings = straddles_ray & (
        (cross(head - tail, point - tail) > 0) == (head.imag > tail.imag)
    )
    encloses_vertex = np.zeros(len(start), bool)
    encloses_vertex[
        span[np.bincount(pair[crossings], minlength=len(span)) % 2 == 1]
    ] = True
    encloses_vertex[
        span[pair[segment_distance(point, tail, head) <= _TOUCH_TOLERANCE]]
    ] = True
    return encloses_vertex
