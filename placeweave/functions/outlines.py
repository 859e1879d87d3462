"""Measuring and reshaping polygon geometry held as WKB. Everything is planar, in degrees."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.kernels.arrays import envelopes, offsets
from placeweave.kernels.offset import grow
from placeweave.kernels.simplify import simplify, simplify_keeping_topology
from placeweave.kernels.wkb import (
    Outlines,
    iter_chunks,
    decode_outlines,
    encode_outlines,
    to_little_endian,
)

BBOX_COLUMNS = ("xmin", "xmax", "ymin", "ymax")
BBOX_FIELDS = "xmin double, xmax double, ymin double, ymax double"
EDGES_FIELD = "edges array<struct<x1 double, y1 double, x2 double, y2 double>>"
EDGES_PER_CHUNK = 32


def polygon_stats(geometry: Column | str = "geometry") -> Column:
    """``struct<polygons, holes, points, area, xmin, xmax, ymin, ymax>``; null where there is no polygon.

    ``points`` counts the vertices of all rings, closing ones included, and ``area`` has the holes subtracted.
    """

    def measure(outlines: Outlines) -> pa.Array:
        shells = outlines.shells()
        polygons, holes, points, area = (
            np.bincount(outlines.ring_row, per_ring, outlines.rows)
            for per_ring in (
                shells,
                ~shells,
                np.diff(outlines.ring_starts),
                np.abs(outlines.ring_areas()) * np.where(shells, 1, -1),
            )
        )
        boxes = np.zeros((4, outlines.rows))
        boxes[:, polygons > 0] = envelopes(
            outlines.vertices, offsets(points[polygons > 0])[:-1]
        )
        counts = [count.astype(np.int32) for count in (polygons, holes, points)]
        names = ["polygons", "holes", "points", "area", *BBOX_COLUMNS]
        return pa.StructArray.from_arrays(
            [*counts, area.astype(float), *boxes], names, mask=pa.array(polygons == 0)
        )

    return _map_outlines(
        measure,
        f"polygons int, holes int, points int, area double, {BBOX_FIELDS}",
        geometry,
    )


def simplify_geometry(geometry: Column | str, tolerance: float) -> Column:
    """Plain Douglas-Peucker. Small rings vanish and crossings are not repaired; null if nothing is left."""
    return _transform_geometry(simplify, geometry, tolerance)


def simplify_preserve_topology(geometry: Column | str, tolerance: float) -> Column:
    """Douglas-Peucker that keeps every ring and leaves the shape valid."""
    return _transform_geometry(simplify_keeping_topology, geometry, tolerance)


def buffer_geometry(geometry: Column | str, distance: float) -> Column:
    """The shape grown by ``distance``, with rounded corners, to within 2% of that distance."""
    if distance <= 0:
        raise ValueError(f"the buffer distance must be positive, not {distance}")
    return _transform_geometry(grow, geometry, distance)


def normalize_wkb(geometry: Column | str = "geometry") -> Column:
    """Any 2-D geometry as plain little-endian WKB; null if it cannot be read."""

    def swap_bytes(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                to_little_endian(value) if value else None
                for value in values.to_pylist()
            ],
            pa.binary(),
        )

    return apply_arrow_udf(swap_bytes, "binary", geometry)


def shells(geometry: Column | str = "geometry") -> Column:
    """For each polygon, its envelope and the ``lon`` and ``lat`` of its first vertex."""

    def list_shells(outlines: Outlines) -> pa.Array:
        starts = outlines.ring_starts[:-1][outlines.shells()]
        first = outlines.vertices[starts]
        fields = dict(
            zip(BBOX_COLUMNS, envelopes(outlines.vertices, starts)),
            lon=first.real,
            lat=first.imag,
        )
        return _group_into_lists(
            outlines.ring_row[outlines.shells()], outlines.rows, fields
        )

    return _map_outlines(
        list_shells, f"array<struct<{BBOX_FIELDS}, lon double, lat double>>", geometry
    )


def shell_vertices(geometry: Column | str = "geometry") -> Column:
    """The distinct points among the vertices of all shells."""

    def list_vertices(outlines: Outlines) -> pa.Array:
        ring = outlines.vertex_ring()
        on_shell = outlines.shells()[ring]
        row = outlines.ring_row[ring][on_shell]
        vertex = outlines.vertices[on_shell]
        order = np.lexsort((vertex, row))
        row, vertex = row[order], vertex[order]
        new = (np.diff(row, prepend=-1) != 0) | (np.diff(vertex, prepend=np.nan) != 0)
        return _group_into_lists(
            row[new], outlines.rows, {"lon": vertex[new].real, "lat": vertex[new].imag}
        )

    return _map_outlines(
        list_vertices, "array<struct<lon double, lat double>>", geometry
    )


def chunk_edges(geometry: Column | str = "geometry") -> Column:
    """All rings cut into short runs of edges, each with its envelope."""

    def list_runs(outlines: Outlines) -> pa.Array:
        first = outlines.edge_starts()
        ring = outlines.vertex_ring()[first]
        begins_run = (first - outlines.ring_starts[ring]) % EDGES_PER_CHUNK == 0
        starts = np.flatnonzero(begins_run)
        tail = outlines.vertices[first]
        head = outlines.vertices[first + 1]
        ends = {"x1": tail.real, "y1": tail.imag, "x2": head.real, "y2": head.imag}
        fields = dict(
            zip(
                BBOX_COLUMNS,
                envelopes(np.column_stack([tail, head]).ravel(), 2 * starts),
            )
        )
        fields["edges"] = _group_into_lists(
            np.cumsum(begins_run) - 1, len(starts), ends
        )
        return _group_into_lists(outlines.ring_row[ring[starts]], outlines.rows, fields)

    return _map_outlines(
        list_runs, f"array<struct<{BBOX_FIELDS}, {EDGES_FIELD}>>", geometry
    )


def _map_outlines(
    function: Callable[[Outlines], pa.Array], result_type: str, geometry: Column | str
) -> Column:
    def on_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(decode_outlines(values[rows].to_pylist()))
                for rows in iter_chunks(values)
            ]
        )

    on_batch.__name__ = function.__name__
    return apply_arrow_udf(on_batch, result_type, geometry)


def _transform_geometry(
    kernel: Callable[[Outlines, float], Outlines], geometry: Column | str, amount: float
) -> Column:
    def reshape(outlines: Outlines) -> pa.Array:
        return pa.array(encode_outlines(kernel(outlines, amount)), pa.binary())

    return _map_outlines(reshape, "binary", geometry)


def _group_into_lists(owner: np.ndarray, owners: int, fields: dict) -> pa.Array:
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        offsets(np.bincount(owner, minlength=owners)), elements
    )
