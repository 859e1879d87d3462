"""Test the hex grid against published H3 values and for internal consistency."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placeweave.functions import cells
from placeweave.kernels import hexgrid
from placeweave.operators.cell_checks import with_cell_ids
from tests import brute_force
from tests.builders import make_df, rows

# (latitude, longitude, cell ID) values from public H3 examples.
KNOWN_CELLS = [
    (37.3615593, -122.0553238, "85283473fffffff"),
    (37.3615593, -122.0553238, "87283472bffffff"),
    (37.7752702151959, -122.418307270836, "8928308280fffff"),
    (40.689167, -74.044444, "8a2a1072b59ffff"),
    (48.864716, 2.349014, "851fb467fffffff"),
    (52.516262, 13.377704, "881f1d4887fffff"),
    (55.71290588, 37.79506683, "8f11aa6a38826f6"),
    (20, 123, "824b9ffffffffff"),
    (0, 0, "8075fffffffffff"),
    (0, 0, "8f754e64992d6d8"),
    (90, 0, "820327fffffffff"),
    (-90, 0, "82f297fffffffff"),
    (-42.556629322693, -121.17995019937, "81c6bffffffffff"),
]


def all_cells(res):
    paths = [(base, "") for base in range(122)]
    for _ in range(res):
        children = [
            (base, digits + digit) for base, digits in paths for digit in "0123456"
        ]
        paths = [
            (base, digits)
            for base, digits in children
            if base not in hexgrid.PENTAGONS or int(digits) != 1
        ]
    return np.array(
        [
            1 << 59 | res << 52 | base << 45 | int(digits.ljust(15, "7"), 8)
            for base, digits in paths
        ]
    )


@pytest.mark.parametrize(("lat", "lon", "cell"), KNOWN_CELLS)
def test_known_cells(lat, lon, cell):
    assert brute_force.index([(lon, lat)], int(cell[1], 16)) == [int(cell, 16)]


def test_known_centres_and_boundary():
    centres = hexgrid.cell_centres(np.array([0x85283473FFFFFFF, 0x81C6BFFFFFFFFFF]))
    assert centres == pytest.approx(
        [
            -121.97637597255124 + 37.34579337536848j,
            -125.92680825765724 - 40.077273919792724j,
        ],
        abs=1e-11,
    )
    points, mask = hexgrid.cell_boundaries(np.array([0x85283473FFFFFFF]))
    assert points[mask] == pytest.approx(
        [
            -122.02910130919 + 37.26319797461824j,
            -121.91508032705622 + 37.271355866731895j,
            -121.86222328902491 + 37.353926450852256j,
            -121.9235499963016 + 37.42834118609435j,
            -122.0377349642703 + 37.42012867767778j,
            -122.09042892904395 + 37.33755608435298j,
        ],
        abs=1e-11,
    )


@pytest.mark.parametrize("res", range(4))
def test_global_grid_topology_is_consistent(res):
    grid = all_cells(res)
    assert len(grid) == 2 + 120 * 7**res
    centres = hexgrid.cell_centres(grid)
    assert (hexgrid.points_to_cells(centres.real, centres.imag, [res])[0] == grid).all()

    edges = {
        (cell, other)
        for cell, neighbours in zip(
            grid.tolist(), hexgrid.neighbours(grid, res).tolist()
        )
        for other in neighbours
    }
    assert len(edges) == 6 * len(grid) - 12
    assert all(cell != other and (other, cell) in edges for cell, other in edges)

    points, mask = hexgrid.cell_boundaries(grid)
    corner_counts, distortion_vertex_counts = (
        np.unique(
            points[:, offset::2][mask[:, offset::2]].round(6), return_counts=True
        )[1]
        for offset in (0, 1)
    )
    assert set(corner_counts) == {3}
    assert set(distortion_vertex_counts) == ({2} if res % 2 else set())


@given(st.floats(-180, 180), st.floats(-90, 90), st.integers(0, 15))
def test_cell_centre_round_trip(lon, lat, res):
    cell = brute_force.index([(lon, lat)], res)
    (centre,) = hexgrid.cell_centres(np.array(cell))
    assert brute_force.index([(centre.real, centre.imag)], res) == cell
    assert abs(centre.imag - lat) < 13 / 7 ** (res / 2)


def test_cell_ids_keep_precision_with_null_inputs(spark):
    points = make_df(
        spark,
        "lon double, lat double",
        [(-74.044444, 40.689167), (None, None), (180.0, 0.0), (-180.0, 0.0)],
    )
    indexed = points.select(
        "lon", cells.point_to_cell(F.struct("lon", "lat"), 10).alias("cell")
    )
    actual = {
        row[0]: row[1:]
        for row in indexed.select(
            "*", cells.cell_ancestor("cell", 4), cells.cell_resolution("cell")
        ).collect()
    }
    assert actual[-74.044444] == (0x8A2A1072B59FFFF, 0x842A107FFFFFFFF, 10)
    assert actual[None] == (None, None, None)
    assert actual[180] == actual[-180]


def test_only_valid_cell_ids_are_parsed(spark):
    valid = [
        "8001fffffffffff",
        "81083ffffffffff",
        "8108bffffffffff",
        "82088ffffffffff",
        "8f754e64992d6d8",
    ]
    # Synthetic invalid IDs: truncated, upper case, trailing newline, base cell 122, a used digit set to 7, an unused
    # digit not set to 7, and a pentagon's deleted subsequence, both directly and under its centre child.
    invalid = [
        "",
        "85283473ffff",
        "85283473FFFFFFF",
        "85283473fffffff\n",
        "80f5fffffffffff",
        "86283473fffffff",
    ]
    invalid += [
        "84283473fffffff",
        "81087ffffffffff",
        "82080ffffffffff",
        "95283473fffffff",
    ]
    cell_strings = make_df(
        spark, "cell string, text string", [(text, text) for text in valid + invalid]
    )
    assert rows(with_cell_ids(cell_strings).where("cell IS NOT NULL")) == sorted(
        (int(text, 16), text) for text in valid
    )


@pytest.mark.parametrize("res", range(1, 11))
def test_boundary_outliers_include_all_points_outside_their_cell_polygon(res):
    rng = np.random.default_rng(res)
    polar_lats = rng.choice([-1, 1], 1000) * (90 - 10 ** rng.uniform(-4, 1, 1000))
    random_points = rng.uniform(-180, 180, 3000) + 1j * np.concatenate(
        [rng.uniform(-90, 90, 2000), polar_lats]
    )
    seeds = np.concatenate(
        [random_points, hexgrid.cell_centres(np.array(all_cells(0)))]
    )
    corners = hexgrid.cell_boundaries(
        hexgrid.points_to_cells(seeds.real, seeds.imag, [res])[0]
    )[0][:, ::2]
    offsets = rng.choice([-1j, 1j], (8, *corners.shape)) * 10 ** rng.uniform(
        -7, 0, (8, *corners.shape)
    )
    points = (
        corners
        + (np.roll(corners, 1, axis=1) - corners)
        * (rng.random(offsets.shape) + offsets)
    ).ravel()
    points = points[(np.abs(points.real) <= 180) & (np.abs(points.imag) <= 90)]

    cells, cell_indices = np.unique(
        hexgrid.points_to_cells(points.real, points.imag, [res])[0], return_inverse=True
    )
    vertices, mask = hexgrid.cell_boundaries(cells)
    ring = np.where(mask, vertices, np.roll(vertices, 1, axis=1))[cell_indices]
    start = ring - points[:, None]
    end = np.roll(ring, -1, axis=1) - points[:, None]
    is_left = ((end - start).conj() * -start).imag > 0
    crossings = ((start.imag > 0) != (end.imag > 0)) & (
        is_left == (end.imag > start.imag)
    )
    outside_indices = np.flatnonzero(
        (crossings.sum(axis=1) % 2 == 0) & (np.ptp(ring.real, axis=1) <= 180)
    )
    outliers = set(
        zip(*hexgrid.find_boundary_outliers(points.real, points.imag, [res]))
    )
    assert (
        len(outside_indices)
        and set(zip(outside_indices, cells[cell_indices[outside_indices]])) <= outliers
    )
