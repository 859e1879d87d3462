"""Index arithmetic and segment geometry shared by the other kernels."""

import numpy as np


def expand_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the inclusive ranges ``first[i]..last[i]`` into parallel arrays of ``i`` and value."""
    sizes = np.maximum(last - first + 1, 0)
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first - offsets(sizes)[:-1])[range_idx],
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups, followed by their total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def floor(values: np.ndarray) -> np.ndarray:
    return np.floor(values).astype(np.int64)


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the cross product of 2-D vectors stored as complex numbers; positive where ``b`` points left of ``a``."""
    return a.real * b.imag - a.imag * b.real


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.real + a.imag * b.imag


def envelopes(points: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Return the xmin, xmax, ymin and ymax of consecutive groups of points."""
    axes = (points.real, points.imag)
    return [
        ufunc.reduceat(axis, starts)
        for axis in axes
        for ufunc in (np.minimum, np.maximum)
    ]


def segment_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its segment; a zero-length segment is treated as a point."""
    direction, offset = end - start, point - start
    projection = dot(offset, direction)
    squared_length = dot(direction, direction)
    endpoint_offset = np.where(projection <= 0, offset, point - end)
    squared_distance = dot(endpoint_offset, endpoint_offset)
    projects_onto_segment = (projection > 0) & (projection < squared_length)
    np.divide(
        cross(direction, offset) ** 2,
        squared_length,
        out=squared_distance,
        where=projects_onto_segment,
    )
    return np.sqrt(squared_distance)


def grid_square_key(
    group: np.ndarray, column: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Hash a grid square. Keys may collide within a group, but never across groups."""
    return group << 44 | (column & 0x3FFFFF) << 22 | row & 0x3FFFFF


def segment_grid_keys(
    start: np.ndarray, end: np.ndarray, group: np.ndarray, margin: float = 1e-9
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each segment with the keys of all unit squares within ``margin`` of it. May return duplicate pairs."""
    num_steps = np.maximum(np.ceil(np.abs(end - start)), 1).astype(np.int64)
    segment_idx, step = expand_ranges(np.zeros_like(num_steps), num_steps - 1)
    stride = ((end - start) / num_steps)[segment_idx]
    midpoint = start[segment_idx] + stride * (step + 0.5)
    half_width = np.abs(stride.real) / 2 + margin
    half_height = np.abs(stride.imag) / 2 + margin
    subsegment_idx, column = expand_ranges(
        floor(midpoint.real - half_width), floor(midpoint.real + half_width)
    )
    strip_idx, row = expand_ranges(
        floor(midpoint.imag - half_height)[subsegment_idx],
        floor(midpoint.imag + half_height)[subsegment_idx],
    )
    segment_idx = segment_idx[subsegment_idx[strip_idx]]
    return segment_idx, grid_square_key(group[segment_idx], column[strip_idx], row)
