"""Test adaptive clustering and its downstream operators against plain Python reference counts."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from placeweave.kernels.hexgrid import cell_boundaries, cell_centres
from placeweave.operators import cell_checks, cell_shapes, clustering
from placeweave.queries.cells import index_places
from tests.brute_force import (
    cluster_positions,
    index,
    locate_points,
    parent,
    read_shape,
)
from tests.builders import (
    random_multipolygon,
    area,
    make_df,
    multipolygon,
    sort_records,
    make_place,
    point,
    rows,
    random_skewed_positions,
    square,
)
from tests.test_hexgrid import all_cells

RNG = random.Random(3)
POSITIONS = random_skewed_positions(RNG, 1500, spreads=(0.001, 0.02, 0.5, 10)) + [
    (0.0, 0.0),
    (0.0, 90.0),
    (180.0, -90.0),
]
POSITIONS += [(RNG.uniform(-180, 180), RNG.uniform(-90, 90)) for _ in range(1500)]
RECORDS = [
    make_place(
        f"p{n:04}",
        *position,
        basic_category=RNG.choice(["bar", "Bar", "café", None]),
        confidence=RNG.choice([None, 0.2, 0.9]),
    )
    for n, position in enumerate(POSITIONS)
]


@pytest.fixture(scope="module")
def places(spark):
    return make_df(
        spark,
        "raw_places",
        [*RECORDS, make_place("nowhere"), make_place("off the globe", 200, 0)],
    )


def expected_cluster_members(threshold):
    members_by_cell = defaultdict(list)
    for n, cell in enumerate(cluster_positions(POSITIONS, threshold)):
        members_by_cell[cell].append(n)
    return members_by_cell


def compute_clusters(places, *thresholds):
    return clustering.adaptive_cells(
        clustering.count_places_per_leaf(places), thresholds
    )


def test_clusters_match_reference_for_multiple_thresholds(places):
    thresholds = (1, 7, 200, 100_000)
    expected = [
        (threshold, *cell, len(members))
        for threshold in thresholds
        for cell, members in expected_cluster_members(threshold).items()
    ]
    assert rows(compute_clusters(places, *thresholds, 7)) == sorted(expected)


def test_threshold_is_inclusive_and_leaf_cells_may_exceed_it(spark):
    colocated_places = make_df(
        spark, "raw_places", [make_place(str(n), 85, 5) for n in range(5)]
    )
    assert rows(compute_clusters(colocated_places, 4, 5).drop("cell")) == [
        (4, 10, 5),
        (5, 1, 5),
    ]


def test_index_places_returns_direct_and_parent_cells(spark, data_dir):
    indexed = index_places(spark, data_dir).collect()
    assert all(set(row[1:]) == {None} for row in indexed if row.lon is None)
    located_rows = [row for row in indexed if row.lon is not None]
    direct_cells = zip(
        *(
            index([(row.lon, row.lat) for row in located_rows], res)
            for res in (10, 5, 1)
        )
    )
    expected = [
        tuple(
            f"{cell:x}" for cell in (*cells, parent(cells[0], 5), parent(cells[0], 1))
        )
        for cells in direct_cells
    ]
    assert [row[3:] for row in located_rows] == expected
    assert any(row.cell_5 != row.parent_5 for row in located_rows)


def test_pyramid(places):
    leaves = index(POSITIONS, 10)
    place_counts, leaf_counts = (
        Counter((parent(leaf, res), res) for leaf in cells for res in range(1, 11))
        for cells in (leaves, set(leaves))
    )
    expected = [(*cell, place_counts[cell], leaf_counts[cell]) for cell in place_counts]
    assert rows(
        clustering.build_pyramid(clustering.count_places_per_leaf(places))
    ) == sorted(expected)


def test_cluster_assignment_includes_counts_per_resolution(places):
    leaves = index(POSITIONS, 10)
    counts = Counter(parent(leaf, res) for leaf in leaves for res in range(1, 11))
    expected = [
        (record["id"], leaf, *cell, [counts[parent(leaf, res)] for res in range(1, 11)])
        for record, leaf, cell in zip(RECORDS, leaves, cluster_positions(POSITIONS, 20))
    ]
    expected += [
        (name, None, None, None, None) for name in ("nowhere", "off the globe")
    ]
    assigned = clustering.assign_clusters(places, 20).select(
        "id", "leaf", "cell", "res", "level_counts"
    )
    assert rows(assigned) == sort_records(expected)


def test_category_profile(places):
    profiles = {
        row[:2]: row[2:] for row in clustering.profile_categories(places, 30).collect()
    }
    assert profiles.keys() == expected_cluster_members(30).keys()
    for cell, members in expected_cluster_members(30).items():
        categories = Counter(
            filter(None, (RECORDS[n]["basic_category"] for n in members))
        )
        top_category = min(
            categories.items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
        )
        centroid = [
            pytest.approx(fmean(POSITIONS[n][axis] for n in members)) for axis in (0, 1)
        ]
        assert profiles[cell] == (
            len(members),
            *centroid,
            len(categories),
            *top_category,
        )


def test_downsampling_keeps_highest_confidence_places_with_weights(places):
    expected = [
        (RECORDS[n]["id"], cell, rank, len(members) / min(len(members), 3))
        for (cell, _), members in expected_cluster_members(30).items()
        for rank, n in enumerate(
            sorted(members, key=lambda n: -(RECORDS[n]["confidence"] or 0))[:3], start=1
        )
    ]
    assert rows(clustering.downsample_clusters(places, 30, 3)) == sorted(expected)


def test_direct_indexing_and_cell_boundaries_can_differ_from_hierarchy(places):
    cells = {cell for cell, _ in expected_cluster_members(30)}
    pairs = [
        (n, cell)
        for res in range(1, 11)
        for n, cell in enumerate(index(POSITIONS, res))
        if cell in cells
    ]
    matched = cell_checks.join_places_to_cells(
        places, compute_clusters(places, 30)
    ).select("place_id", "cell")
    assert rows(matched) == sorted((RECORDS[n]["id"], cell) for n, cell in pairs)

    expected_mismatches = []
    for n, cell in pairs:
        vertices, valid_mask = cell_boundaries(np.array([cell]))
        ring = [
            (vertex.real, vertex.imag)
            for vertex in (*vertices[valid_mask], vertices[0, 0])
        ]
        if (
            np.ptp(vertices[valid_mask].real) <= 180
            and not locate_points([[ring]], [POSITIONS[n]])[0][0]
        ):
            expected_mismatches.append(
                (RECORDS[n]["id"], cell, point(*POSITIONS[n], srid=4326).hex().upper())
            )
    mismatches = cell_checks.find_boundary_mismatches(
        places, compute_clusters(places, 30)
    ).select("place_id", "cell", "place_geom")
    assert expected_mismatches and rows(mismatches) == sorted(expected_mismatches)


def test_detects_known_place_outside_its_cell_boundary(spark):
    remote_place = make_df(
        spark, "raw_places", [make_place("remote", -121.17995019937, -42.556629322693)]
    )
    (row,) = cell_checks.find_boundary_mismatches(
        remote_place, compute_clusters(remote_place, 5000)
    ).collect()
    assert (row.cell, row.res) == (0x81C6BFFFFFFFFFF, 1)
    assert (row.center_lon, row.center_lat) == pytest.approx(
        (-125.92680825765724, -40.077273919792724), abs=1e-11
    )


def test_coarsening_matches_reclustering(places):
    coarse = clustering.coarsen(compute_clusters(places, 5), 60).drop("merged_rows")
    assert rows(coarse) == sorted(
        (*cell, len(members)) for cell, members in expected_cluster_members(60).items()
    )


def test_drift_between_releases(spark):
    releases = {
        "a": POSITIONS[:400],
        "b": POSITIONS[100:700],
        "c": [],
        "d": POSITIONS[:30],
    }
    records = [
        make_place(None, *position, release_name=name)
        for name, positions in releases.items()
        for position in positions
    ]
    archive = make_df(
        spark,
        "old_places",
        [*records, *(make_place("nowhere", release_name=name) for name in "bc")],
    )
    a, b, _, d = (
        set(cluster_positions(positions, 20)) for positions in releases.values()
    )
    assert rows(cell_checks.compute_cluster_drift(archive, list(releases), 20)) == [
        ("a", len(a), 400, 400, True, None, None, None),
        ("b", len(b), 600, 601, False, len(a & b), len(b - a), len(a - b)),
        ("c", 0, None, 1, None, 0, 0, len(b)),
        ("d", len(d), 30, 30, True, 0, len(d), 0),
    ]


@pytest.mark.parametrize("res", [0, 3])
def test_cell_cover_has_every_cell_whose_centre_is_covered(spark, res):
    shapes = {
        "world": [[square(-180, -90, 180)], [square(0, -90, 180)]],
        "land": random_multipolygon(RNG, 10, 60, 25, 60),
    }
    areas = make_df(
        spark,
        "major_areas",
        [
            area("undrawn"),
            *(area(name, geometry=multipolygon(shapes[name])) for name in shapes),
        ],
    )
    grid = all_cells(res)
    centres = cell_centres(grid).view(float)
    expected = [
        (name, cell, res)
        for name, shape in shapes.items()
        for cell in grid[locate_points(shape, centres)[0]].tolist()
    ]
    assert rows(cell_shapes.cell_cover(areas, res)) == sorted(expected)


def test_cell_shapes(spark):
    shapes = cell_shapes.with_shapes(
        make_df(spark, "cell long", [(cell,) for cell in all_cells(1).tolist()])
    ).collect()
    assert Counter(row.vertices for row in shapes) == {6: 560, 7: 240, 8: 30, 10: 12}
    assert index([(row.center_lon, row.center_lat) for row in shapes], 1) == [
        row.cell for row in shapes
    ]
    for row in shapes:
        ((ring,),) = read_shape(row.outline)
        latitudes = [lat for _, lat in ring]
        assert (ring[0], len(ring), min(latitudes), max(latitudes)) == (
            ring[-1],
            row.vertices + 1,
            row.south,
            row.north,
        )
