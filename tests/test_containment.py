"""Test the spatial join against a brute-force point-in-polygon reference."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from placeweave import sizing
from placeweave.operators import area_counts, borders
from placeweave.operators.area_shapes import (
    build_outline_variants,
    simplify_with_topology,
)
from placeweave.operators.containment import Outline, covering, on_boundary
from placeweave.queries import areas as area_queries
from tests.brute_force import douglas_peucker, locate_points, read_shape
from tests.builders import (
    random_multipolygon,
    area,
    closed_ring,
    make_df,
    multipolygon,
    make_place,
    explain_plan,
    rows,
    square,
)


def snap_to_grid(shape):
    """Snap vertices to a power-of-two grid so that each computed midpoint lies exactly on its edge."""
    return [
        [
            [(round(x * 2**20) / 2**20, round(y * 2**20) / 2**20) for x, y in ring]
            for ring in rings
        ]
        for rings in shape
    ]


RNG = random.Random(7)
SHAPES = {
    "continent": snap_to_grid(random_multipolygon(RNG, 0, 0, 40, 1500)),
    "county": snap_to_grid(random_multipolygon(RNG, 16, 2, 0.6, 900)),
    "block": snap_to_grid(random_multipolygon(RNG, 16, 2, 0.004, 400)),
    "on tile lines": [[square(0, 0, 16), square(2, 2, 2)]],
    "its neighbour": [[square(16, 0, 16)]],
    "both sides of the date line": [[square(178, 10, 2)], [square(-180, 10, 2)]],
    "polar": [
        [
            closed_ring(
                (-180, -90), (180, -90), (180, -80), (0, -70), (0, -70), (-180, -80)
            )
        ]
    ],
}


def make_test_positions():
    positions = [(RNG.uniform(-180, 180), RNG.uniform(-90, 90)) for _ in range(300)]
    for shape in SHAPES.values():
        edges = [edge for rings in shape for ring in rings for edge in pairwise(ring)]
        for (x1, y1), (x2, y2) in RNG.choices(edges, k=80):
            jitter = RNG.choice([1e-9, 1e-4, 0.01, 0.3])
            positions += [
                (x1, y1),
                ((x1 + x2) / 2, (y1 + y2) / 2),
                (x1 - jitter * RNG.random(), y1),
            ]
            positions += [
                (x1 + RNG.gauss(0, jitter), y1 + RNG.gauss(0, jitter)) for _ in range(3)
            ]
    return [
        (float(x), float(y)) for x, y in positions if abs(x) <= 180 and abs(y) <= 90
    ]


POSITIONS = make_test_positions()


@pytest.fixture(scope="module")
def places(spark):
    return make_df(
        spark,
        "raw_places",
        [
            make_place("nowhere"),
            *(make_place(str(n), *position) for n, position in enumerate(POSITIONS)),
        ],
    )


@pytest.fixture(scope="module")
def areas(spark):
    records = [
        area(name, geometry=multipolygon(shape, "<>"[n % 2]))
        for n, (name, shape) in enumerate(SHAPES.items())
    ]
    return make_df(spark, "major_areas", [area("undrawn"), *records])


def expected_match_mask(shape, margin=0.0):
    inside, _, distance = locate_points(shape, POSITIONS)
    return inside | (distance < margin)


BROADCAST_PLAN_JOINS = {"BroadcastHashJoin Inner": 1}
# Both sides of a shuffle join first look up their join key in a small broadcast table of skewed tiles.
SHUFFLE_PLAN_JOINS = {"SortMergeJoin Inner": 1, "BroadcastHashJoin LeftOuter": 2}


@pytest.mark.parametrize(
    ("broadcast", "joins"),
    [
        pytest.param(1 << 30, BROADCAST_PLAN_JOINS, id="all tiles fit"),
        pytest.param(
            200_000, BROADCAST_PLAN_JOINS | SHUFFLE_PLAN_JOINS, id="coarse tiles fit"
        ),
        pytest.param(1000, SHUFFLE_PLAN_JOINS, id="no tiles fit"),
    ],
)
def test_every_join_strategy_finds_each_pair_once(
    spark, areas, monkeypatch, broadcast, joins
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast)
    points = make_df(
        spark,
        "n int, lon double, lat double",
        [(n, *position) for n, position in enumerate([*POSITIONS, (None, None)])],
    )
    pairs = covering(points, areas.select("id", "geometry")).select(
        "id", "n", on_boundary()
    )
    assert Counter(re.findall(r"\w+Join \w+", explain_plan(pairs))) == joins
    assert rows(pairs) == sorted(
        (name, n, on_edge)
        for name, shape in SHAPES.items()
        for n, (inside, on_edge, _) in enumerate(zip(*locate_points(shape, POSITIONS)))
        if inside
    )


@pytest.mark.parametrize("margin", [0.01, 0.7])
def test_margin_matches_places_within_buffer_distance(places, areas, margin):
    expected = [
        (str(n), name)
        for name, shape in SHAPES.items()
        for n in expected_match_mask(shape, margin).nonzero()[0]
    ]
    assert rows(
        area_counts.join_places_to_areas(places, areas, Outline(margin=margin))
    ) == sorted(expected)


def test_self_intersecting_rings_on_tile_and_pixel_boundaries(spark):
    rng = random.Random(9)
    area_rows = []
    points = []
    expected = []
    for key in range(60):
        step = 2.0 ** rng.randrange(-13, 3)
        lattice = [
            (x * step / 2, y * step / 2) for x in range(-9, 10) for y in range(-9, 10)
        ]
        vertices = [(x * step, y * step) for x in range(-4, 5) for y in range(-4, 5)]
        shape = [
            [closed_ring(*rng.choices(vertices, k=rng.choice([3, 6, 40])))]
            for _ in range(rng.choice([1, 4]))
        ]
        area_rows.append((key, multipolygon(shape)))
        points += [(key, *position) for position in lattice]
        expected += [
            (key, *position, on_edge)
            for position, inside, on_edge, _ in zip(
                lattice, *locate_points(shape, lattice)
            )
            if inside
        ]
    areas = make_df(spark, "key int, geometry binary", area_rows)
    pairs = covering(
        make_df(spark, "key int, lon double, lat double", points), areas, on=["key"]
    )
    assert rows(pairs.select("key", "lon", "lat", on_boundary())) == sorted(expected)


def test_overlapping_polygons_in_one_area_are_treated_as_a_union(spark):
    overlapping = make_df(
        spark,
        "geometry binary",
        [(multipolygon([[square(0, 0, 2)], [square(1, 1, 2)]]),)],
    )
    points = make_df(
        spark, "lon double, lat double", [(1.5, 1.5), (1.0001, 1.0001), (2.5, 0.5)]
    )
    assert rows(covering(points, overlapping).select("lon")) == [(1.0001,), (1.5,)]


def test_counts_places_for_all_outline_variants_in_one_pass(places, areas):
    topology_shapes = {
        row.id: read_shape(row.geometry)
        for row in simplify_with_topology(areas).collect()
    }
    expected = [
        (
            name,
            expected_match_mask(shape).sum(),
            expected_match_mask(douglas_peucker(shape, 0.01), 0.01).sum(),
            expected_match_mask(topology_shapes[name]).sum(),
            expected_match_mask(topology_shapes[name], 0.01).sum(),
        )
        for name, shape in (SHAPES | {"undrawn": []}).items()
    ]
    assert rows(
        area_counts.count_places_per_outline(places, areas, build_outline_variants())
    ) == sorted(expected)
    assert rows(
        area_counts.count_in_division(places, areas, "county", build_outline_variants())
    ) == [expected[1]]


def test_tolerance_sweep(places, areas):
    tolerances, expected = [0.001, 0.01, 0.1, 3.0], []
    for name, shape in SHAPES.items():
        for tolerance in tolerances:
            simplified = douglas_peucker(shape, tolerance)
            exact = expected_match_mask(shape)
            approx = expected_match_mask(simplified)
            n_vertices = sum(len(ring) for rings in simplified for ring in rings)
            expected.append(
                (
                    name,
                    tolerance,
                    n_vertices,
                    exact.sum(),
                    (exact & ~approx).sum(),
                    (approx & ~exact).sum(),
                )
            )
    assert rows(area_counts.tolerance_sweep(places, areas, tolerances)) == sorted(
        expected
    )


def test_estimation_error_is_limited_to_places_near_boundary(places, areas):
    estimates = dict(
        area_counts.estimate_area_counts(
            area_counts.count_places_per_square(places, 0.02), areas
        ).collect()
    )
    assert estimates["undrawn"] == 0
    for name, shape in SHAPES.items():
        inside, _, distance = locate_points(shape, POSITIONS)
        assert (
            (inside & (distance > 0.02)).sum()
            <= estimates[name]
            <= (inside | (distance <= 0.02)).sum()
        )


def test_unknown_division_has_no_places(places, areas):
    assert area_counts.places_in_division(places, areas, "unknown").count() == 0
    assert rows(
        area_counts.count_in_division(places, areas, "unknown", {"exact": Outline()})
    ) == [("unknown", 0)]


def test_neighbours_include_touching_overlapping_and_contained_areas(spark):
    outlines = {
        "host": [square(0, 0, 10), square(2, 2, 2), square(6, 6, 2)],
        "enclave": [square(2, 2, 2)],
        "island in a lake": [square(6.5, 6.5, 1)],
        "inside": [square(1, 8, 0.001)],
        "corner": [square(10, 10, 1)],
        "crossing": [closed_ring((-1, 5), (30, 5), (30, 5.1), (-1, 5.1))],
        "nearly": [square(10.000001, 0, 1)],
    }
    records = [area(name, *rings, subtype="county") for name, rings in outlines.items()]
    records += [
        area("other kind", square(0, 0, 10), subtype="region"),
        area("undrawn", subtype="county"),
    ]
    pairs = borders.find_neighbours(make_df(spark, "major_areas", records)).drop(
        "subtype"
    )
    assert rows(pairs) == [
        ("corner", "host"),
        ("crossing", "host"),
        ("enclave", "host"),
        ("host", "inside"),
    ]


def test_shore_distance_uses_nearest_edge_of_any_land_area(spark, places):
    land = {"mainland": SHAPES["continent"], "far island": [[square(60, 0, 0.5)]]}
    records = [
        area(name, geometry=multipolygon(shape), division_id="d") | {"class": "land"}
        for name, shape in land.items()
    ]
    records += [
        area(name, square(-85, -85, 170), division_id=name) | {"class": "maritime"}
        for name in ("d", "landless")
    ]
    on_land, _, distance = locate_points(sum(land.values(), []), POSITIONS)
    offshore_indices = (
        expected_match_mask([[square(-85, -85, 170)]]) & ~on_land
    ).nonzero()[0]
    result = borders.find_offshore_places(
        places, make_df(spark, "major_areas", records)
    ).collect()
    assert {row[:2]: row.shore_distance for row in result} == pytest.approx(
        {("d", str(n)): distance[n] for n in offshore_indices}
    )


def test_simplified_outlines_approximate_exact_matches_on_sample_data(spark, data_dir):
    exact, simplified_buffered, topology, topology_buffered = (
        set(rows(query(spark, data_dir).select("place_id", "area_id")))
        for query in (
            area_queries.place_area_pairs,
            area_queries.covers_simplified_buffered,
            area_queries.covers_topology,
            area_queries.covers_topology_buffered,
        )
    )
    assert exact <= topology_buffered and topology <= topology_buffered
    assert len(exact & topology) > 0.9 * len(exact | topology)
    assert len(exact & simplified_buffered) > 0.9 * len(exact)
