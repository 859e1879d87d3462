"""Test connected components, duplicates, density clusters and ancestry against brute-force results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from placeweave.kernels.hexgrid import cell_boundaries
from placeweave.operators import density, duplicates, hierarchy, similarity
from placeweave.operators.components import connected_components
from placeweave.operators.flatten import select_place_columns
from tests import brute_force
from tests.builders import (
    area,
    make_df,
    sort_records,
    make_place,
    rows,
    random_skewed_positions,
)


def test_connected_components_of_long_chains_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(5).sample(range(10**9), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:350]),
        *zip(nodes[350:], nodes[350:]),
    ]
    labels = dict(
        connected_components(make_df(spark, "a long, b long", edges)).collect()
    )
    min_node_by_label = {
        label: node for node, label in sorted(labels.items(), reverse=True)
    }
    assert {
        node: min_node_by_label[label] for node, label in labels.items()
    } == brute_force.components(edges)


def test_connected_components_of_empty_graph(spark):
    assert connected_components(make_df(spark, "a string, b string", [])).count() == 0


@pytest.mark.parametrize("rows_per_tile", [3, 10_000])
def test_duplicate_detection_matches_brute_force(spark, monkeypatch, rows_per_tile):
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", rows_per_tile)
    rng = random.Random(2)
    positions = random_skewed_positions(rng, 600, spreads=(0.0005, 0.003)) + [
        (-0.01 + 0.0009 * n, 0.0) for n in range(30)
    ]
    syllables = ["mol", "bra", "tir", " ", " Grill", "é"]
    names = [
        "".join(rng.choices(syllables, k=rng.randrange(6))) or None for _ in range(600)
    ] + ["Chain Store"] * 30
    keys = [f"p{n:03}" for n in rng.sample(range(1000), 630)]
    confidence = {key: rng.choice([None, 0.3, 0.8]) for key in keys}
    records = [
        make_place(key, *pos, name, confidence=confidence[key])
        for key, pos, name in zip(keys, positions, names)
    ]
    places = select_place_columns(
        make_df(
            spark,
            "raw_places",
            [*records, make_place("x", name="mol"), make_place("y", name="mol")],
        )
    )

    trigrams = [brute_force.trigrams(name) for name in names]
    matches = defaultdict(list)
    for a, b in np.argwhere(brute_force.distance_matrix(positions) <= 0.001):
        if (
            a != b
            and (score := brute_force.jaccard_similarity(trigrams[a], trigrams[b]))
            >= 0.6
        ):
            matches[keys[a]].append((-score, keys[b]))
    expected = [
        (key, len(candidates), min(candidates)[1], -min(candidates)[0])
        for key, candidates in matches.items()
    ]
    assert rows(duplicates.find_best_matches(places)) == sorted(expected)

    groups = brute_force.components(
        (key, other) for key, candidates in matches.items() for _, other in candidates
    )
    sizes = Counter(groups.values())
    canonical_ids = {
        groups[key]: key
        for key in sorted(
            groups, key=lambda key: (-(confidence[key] or 0), key), reverse=True
        )
    }
    expected = [
        (key, group, sizes[group], canonical_ids[group] == key)
        for key, group in groups.items()
    ]
    assert rows(duplicates.find_duplicate_groups(places)) == sorted(expected)


@pytest.mark.parametrize("spots_per_square", [5, 10_000])
def test_density_clusters_match_brute_force_dbscan(
    spark, monkeypatch, spots_per_square
):
    monkeypatch.setattr(density, "SPOTS_PER_SQUARE", spots_per_square)
    rng = random.Random(4)
    positions = random_skewed_positions(rng, 900, 0.0, 0.0, spreads=(0.004, 0.02))
    # Three dense diagonal lines: the second is just within the clustering radius of the first, the third just out of range.
    for offset in (0, 0.00499, 0.01001):
        positions += [
            (1 + n * 1e-4 + offset / 2**0.5, 1 + n * 1e-4 - offset / 2**0.5)
            for n in range(80)
        ]
    keys = [f"p{n:04}" for n in rng.sample(range(10_000), len(positions))]

    adjacency = brute_force.distance_matrix(positions) <= 0.005
    is_core = adjacency.sum(axis=1) >= 10
    labels = brute_force.components(
        (keys[a], keys[b])
        for a, b in np.argwhere(adjacency & is_core & is_core[:, None])
    )
    expected = []
    for n, key in enumerate(keys):
        label = min(
            (labels[keys[other]] for other in np.flatnonzero(adjacency[n] & is_core)),
            default=None,
        )
        expected.append(
            (key, "core" if is_core[n] else "border" if label else "noise", label)
        )
    assert len({label for _, _, label in expected[900:]}) == 2

    places = make_df(
        spark,
        "raw_places",
        [
            make_place("nowhere"),
            *(make_place(key, *pos) for key, pos in zip(keys, positions)),
        ],
    )
    assert rows(density.density_clusters(places, 0.005, 10)) == sort_records(expected)


def test_dense_regions_connect_across_antimeridian_and_around_pentagon(spark):
    rng = random.Random(6)
    positions = [
        ((x + rng.gauss(0, 0.05) + 180) % 360 - 180, y + rng.gauss(0, 0.04))
        for x, y in [(180, 10), (10.5362, 64.7)]
        for _ in range(700)
    ]
    counts = {
        cell: n
        for cell, n in Counter(brute_force.index(positions, 7)).items()
        if n >= 4
    }
    vertices = {
        cell: set(points[mask].round(7))
        for cell, points, mask in zip(counts, *cell_boundaries(np.array([*counts])))
    }
    regions = brute_force.components(
        (a, b) for a in counts for b in counts if vertices[a] & vertices[b]
    )
    sizes = Counter(regions.values())
    totals = Counter(regions[cell] for cell in Counter(counts).elements())
    expected = [
        (cell, counts[cell], region, sizes[region], totals[region])
        for cell, region in regions.items()
    ]
    places = make_df(
        spark,
        "raw_places",
        [make_place("nowhere"), *(make_place("p", *pos) for pos in positions)],
    )
    assert rows(density.find_dense_regions(places, 7, 4)) == sorted(expected)


def test_find_ancestors_handles_long_chains_multiple_paths_and_cycles(spark):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(16)]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("x", "z"),
        ("x", "x"),
        ("x", None),
        (None, "x"),
    ]
    areas = make_df(
        spark,
        "major_areas",
        [
            area("a", division_id=child, parent_division_id=parent)
            for child, parent in edges * 2
        ],
    )
    expected = [
        (f"c{node}", f"c{ancestor}", ancestor - node, ancestor < 16)
        for ancestor in range(17)
        for node in range(ancestor)
    ]
    expected += [
        (*pair, hops, True)
        for pair, hops in {"xy": 1, "xz": 1, "yz": 1, "yx": 2, "zx": 1, "zy": 2}.items()
    ]
    assert rows(hierarchy.find_ancestors(areas)) == sorted(expected)
