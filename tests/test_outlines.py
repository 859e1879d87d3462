"""Tests for polygon simplification and buffering."""

import random
from itertools import pairwise

import numpy as np
import pytest
from placeweave.kernels.simplify import simplify, simplify_keeping_topology
from placeweave.kernels.wkb import decode_outlines, encode_outlines
from placeweave.operators import area_shapes
from placeweave.queries.areas import (
    buffer_outlines,
    simplify_outlines,
    simplify_outlines_topology,
)
from tests.brute_force import distance_to_edge, douglas_peucker, read_shape
from tests.builders import (
    random_multipolygon,
    area,
    closed_ring,
    make_df,
    multipolygon,
    rows,
    square,
)

EDGE_CASE_SHAPES = {
    "tiny island": [[square(0, 0, 0.004)]],
    "repeated vertices": [
        [closed_ring((0, 0), (0, 0), (1, 0), (1, 0), (1, 1), (0.5, 1), (0, 1))]
    ],
    "lake in a shallow bulge": [
        [
            closed_ring((0, 0), (0.5, -0.009), (1, 0), (1, 1), (0, 1)),
            square(0.499, -0.006, 0.002),
        ]
    ],
    "island in a shallow bay": [
        [closed_ring((0, 0), (0.5, 0.009), (1, 0), (1, 1), (0, 1))],
        [square(0.499, 0.002, 0.002)],
    ],
    "hole touching its shell": [
        [
            closed_ring((0, 0), (0.5, -0.005), (1, 0), (1, 1), (0, 1)),
            closed_ring((0.5, -0.005), (0.6, 0.5), (0.4, 0.5)),
        ]
    ],
    "polygons touching twice": [
        [closed_ring((0, 0), (0.5, 0.004), (1, 0), (0.5, 1))],
        [closed_ring((0, 0), (0.5, -1), (1, 0), (0.5, -0.004))],
    ],
    "shores two distances apart": [
        [square(0, 0, 0.1)],
        [square(0.12, 0, 0.1)],
        [square(0, 0.12, 0.1)],
    ],
    "ring with a narrow mouth": [
        [
            closed_ring(
                (0, 0),
                (0.2, 0),
                (0.2, 0.2),
                (0.105, 0.2),
                (0.18, 0.02),
                (0.02, 0.02),
                (0.095, 0.2),
                (0, 0.2),
            )
        ]
    ],
    "slivers": [[closed_ring((n, 0), (n + 0.3, 1e-10), (n, 2e-10))] for n in range(6)],
    "nearly repeated vertices": [
        [closed_ring((n, 0), (n + 0.1, 0), (n + 0.1, 1e-14), (n, 0.03))]
        for n in range(12)
    ],
    "needle": [[closed_ring((0, 0), (0.3, 0.00001), (0, 0.00002))]],
    "dense straight sides": [
        [
            closed_ring(
                *((n / 4096, 0) for n in range(300)),
                *((0.1, n / 4096) for n in range(300)),
            )
        ]
    ],
}
SHAPES = EDGE_CASE_SHAPES | {
    f"archipelago of radius {radius} with {vertices} vertices": random_multipolygon(
        random.Random(vertices), 85, -5, radius, vertices
    )
    for radius in (0.01, 0.05, 0.3)
    for vertices in (12, 80, 600)
}


def apply_kernel(kernel, shape):
    """Run a kernel on a batch containing the shape and other rows, and return the shape's result as WKB."""
    batch = [
        multipolygon([[square(0, 0, 1)]]),
        None,
        multipolygon(shape, ">"),
        multipolygon([[square(0.5, 0, 0.003)]]),
    ]
    return encode_outlines(kernel(decode_outlines(batch), 0.01))[2]


@pytest.mark.parametrize("name", SHAPES)
def test_simplify_matches_recursive_douglas_peucker(name):
    assert read_shape(apply_kernel(simplify, SHAPES[name])) == douglas_peucker(
        SHAPES[name], 0.01
    )


def test_simplify_breaks_ties_by_earliest_vertex():
    ring = closed_ring((0, 0), (1, -1 / 64), (1.125, -1 / 64), (4, 0), (2, 1))
    assert read_shape(apply_kernel(simplify, [[ring]])) == [
        [closed_ring((0, 0), (1, -1 / 64), (4, 0), (2, 1))]
    ]


@pytest.mark.parametrize("name", SHAPES)
def test_topology_preserving_simplification_keeps_rings_valid_and_within_tolerance(
    jts, name
):
    geometry = apply_kernel(simplify_keeping_topology, SHAPES[name])
    assert jts(geometry).isValid()
    for before, after in zip(SHAPES[name], read_shape(geometry), strict=True):
        for ring, simplified_ring in zip(before, after, strict=True):
            assert len(simplified_ring) >= 4
            retained_indices = [
                ring.index(vertex) for vertex in simplified_ring[:-1]
            ] + [len(ring) - 1]
            assert retained_indices == sorted(set(retained_indices))
            assert all(
                distance_to_edge(vertex, ring[start], ring[end]) <= 0.01
                for start, end in pairwise(retained_indices)
                for vertex in ring[start:end]
            )


def test_shape_operators_keep_rows_with_null_geometry(spark):
    areas = make_df(
        spark,
        "major_areas",
        [area("big", square(0, 0, 1)), area("none"), area("tiny", square(0, 0, 0.004))],
    )
    simplified = area_shapes.simplify_douglas_peucker(areas).selectExpr(
        "id", "geometry IS NULL", "points_before", "points_after"
    )
    assert rows(simplified) == [
        ("big", False, 5, 5),
        ("none", True, None, None),
        ("tiny", True, 5, 0),
    ]
    assert rows(area_shapes.simplify_with_topology(areas).select("id", "rings")) == [
        ("big", 1),
        ("none", None),
        ("tiny", 1),
    ]
    assert rows(area_shapes.buffer_areas(areas).drop("geometry"))[:2] == [
        ("big", -0.01, 1.01, -0.01, 1.01),
        ("none", *[None] * 4),
    ]


def test_sample_outlines_stay_valid_and_simplify_to_bounded_vertex_count(
    spark, data_dir, jts
):
    topology_rows = simplify_outlines_topology(spark, data_dir).dropna().collect()
    baseline_vertex_count = (
        simplify_outlines(spark, data_dir).selectExpr("sum(points_after)").first()[0]
    )
    assert (
        sum(row.points_after - 8 * row.rings for row in topology_rows)
        <= 2 * baseline_vertex_count
    )
    for row in topology_rows + buffer_outlines(spark, data_dir).dropna().collect():
        assert jts(row.geometry).isValid(), row.id
