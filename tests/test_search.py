"""Compare window, nearest-neighbour and name searches with brute-force results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from placeweave import sizing
from placeweave.operators import name_search, nearest, similarity, windows
from placeweave.operators.flatten import flatten_places
from placeweave.operators.map_search import search_places
from tests import brute_force
from tests.builders import (
    area,
    closed_ring,
    make_df,
    sort_records,
    make_place,
    rows,
    random_skewed_positions,
    square,
)

RNG = random.Random(11)
WORDS = [
    "Café",
    "cafe",
    "Bakery",
    "bakeries",
    "Mol",
    "Molbra",
    "Сонши",
    "ケラキ",
    "𠀀𠀁",
    "7",
    "Grill",
    "&",
    "o\0ld",
]
POSITIONS = [
    (round(x, 4), round(y, 4))
    for x, y in random_skewed_positions(RNG, 1500, spreads=(0.001, 0.02, 0.5, 10))
]


def random_name():
    return " ".join(RNG.choices(WORDS, k=RNG.randrange(4))) or RNG.choice([None, ""])


def random_bbox():
    """Return a random bounding box whose edges pass exactly through place coordinates."""
    (x1, y1), (x2, y2) = RNG.choices(POSITIONS, k=2)
    return {
        "xmin": min(x1, x2),
        "xmax": max(x1, x2),
        "ymin": min(y1, y2),
        "ymax": max(y1, y2),
    }


PLACES = [
    make_place(
        f"p{n:04}",
        x,
        y,
        random_name(),
        basic_category=RNG.choice(["bar", "", None]),
        confidence=RNG.choice([None, 0.0, 0.7]),
    )
    | {"lon": x, "lat": y}
    for n, (x, y) in enumerate(POSITIONS)
]
BOXES = [random_bbox() for _ in range(150)] + [
    {"xmin": -1e300, "xmax": 1e300, "ymin": -1e300, "ymax": 1e300},
    {"xmin": 86.0, "xmax": 84.0, "ymin": 4.0, "ymax": 6.0},
    {"xmin": 84.0, "xmax": 86.0, "ymin": None, "ymax": 6.0},
    {"xmin": 80.0, "xmax": 85.0, "ymin": 0.0, "ymax": 16.0},
]
SEARCHES = [
    {
        "search_id": n,
        "term": random_name(),
        "category": RNG.choice(["bar", "", "zoo", None]),
        "lon": x,
        "lat": y,
    }
    | bbox
    for n, (bbox, (x, y)) in enumerate(
        zip(
            BOXES,
            [
                (None, 5.0),
                *random_skewed_positions(RNG, 200, spreads=(0.001, 0.05, 0.5)),
            ],
        )
    )
]


def bbox_contains(bbox, x, y):
    return (
        bbox["ymin"] is not None
        and bbox["xmin"] <= x <= bbox["xmax"]
        and bbox["ymin"] <= y <= bbox["ymax"]
    )


def places_in_bbox(bbox):
    return [
        record for record in PLACES if bbox_contains(bbox, record["lon"], record["lat"])
    ]


def top_k_by_name(key, text, candidates, k):
    query_trigrams = brute_force.trigrams(text)
    scores = [
        (
            -brute_force.jaccard_similarity(
                query_trigrams, brute_force.trigrams(p["names"]["primary"])
            ),
            p["id"],
        )
        for p in candidates
    ]
    return [
        (key, rank, place_id, -score)
        for rank, (score, place_id) in enumerate(sorted(scores)[:k], start=1)
        if -score >= 0.3
    ]


@pytest.fixture(scope="module")
def places(spark):
    return flatten_places(
        make_df(spark, "raw_places", [*PLACES, make_place("without position")])
    )


@pytest.fixture(scope="module")
def searches(spark):
    return make_df(spark, "map_searches", SEARCHES)


@pytest.mark.parametrize("positions_per_tile", [1, 20, 10_000])
def test_places_in_windows(places, searches, monkeypatch, positions_per_tile):
    monkeypatch.setattr(windows, "POSITIONS_PER_TILE", positions_per_tile)
    expected = []
    for search in SEARCHES:
        ranked = sorted(
            places_in_bbox(search),
            key=lambda p: (p["confidence"] is None, -(p["confidence"] or 0)),
        )
        expected.append(
            (search["search_id"], len(ranked), ranked[0]["id"] if ranked else None)
        )
    assert rows(windows.count_places_in_windows(places, searches)) == expected


def test_windows_preaggregate_within_dense_leaf_tile(spark, monkeypatch):
    monkeypatch.setattr(windows, "POSITIONS_PER_TILE", 64)
    rng = random.Random(3)
    clusters = [
        [(x + rng.random() * 5e-5, y + rng.random() * 5e-5) for _ in range(2000)]
        for x, y in ((85.0, -4.0), (-5.5e-5, 0.0))
    ]
    corners = [rng.sample(cluster, 2) for cluster in clusters for _ in range(40)] + [
        [cluster[0] for cluster in clusters]
    ]
    bboxes = [
        dict(zip(("xmin", "xmax", "ymin", "ymax"), sum(map(sorted, zip(*pair)), [])))
        for pair in corners
    ]
    positions = clusters[0] + clusters[1]
    points = make_df(
        spark,
        "lon double, lat double, places long",
        [(*position, 1) for position in positions],
    )
    searches_df = make_df(
        spark,
        "map_searches",
        [{"search_id": n} | bbox for n, bbox in enumerate(bboxes)],
    )
    partials = windows.compute_partial_aggregates(
        points, windows.build_search_windows(searches_df), {"places": F.sum}
    ).collect()

    totals = [0] * len(bboxes)
    for partial in partials:
        totals[partial.search_id] += partial.places
    assert totals == [
        sum(bbox_contains(bbox, *position) for position in positions) for bbox in bboxes
    ]
    assert len(partials) < 0.7 * sum(totals)


def test_areas_in_windows(spark, searches, monkeypatch):
    monkeypatch.setattr(windows, "POSITIONS_PER_TILE", 5)
    bboxes = [tuple(random_bbox().values()) for _ in range(400)]
    records = [
        area(str(n), closed_ring((x1, y1), (x2, y1), (x2, y2)))
        for n, (x1, x2, y1, y2) in enumerate(bboxes)
    ]
    expected = [
        (
            s["search_id"],
            sum(
                bbox_contains(
                    s, min(max(x1, s["xmin"]), x2), min(max(y1, s["ymax"]), y2)
                )
                for x1, x2, y1, y2 in bboxes
            ),
            sum(
                bbox_contains(s, x1, y1) and bbox_contains(s, x2, y2)
                for x1, x2, y1, y2 in bboxes
            ),
        )
        for s in SEARCHES
    ]
    assert (
        rows(
            windows.count_areas_in_windows(
                make_df(spark, "major_areas", [*records, area("undrawn")]), searches
            )
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 40])
def test_nearest_places(places, searches, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    expected = []
    for search in SEARCHES[1:]:
        offsets = [
            (p["lon"] - search["lon"], p["lat"] - search["lat"], p["id"])
            for p in PLACES
            if search["category"] in (None, p["basic_category"])
        ]
        closest = sorted(
            (math.sqrt(dx * dx + dy * dy), place_id) for dx, dy, place_id in offsets
        )[:5]
        expected += [
            (search["search_id"], rank, place_id, d)
            for rank, (d, place_id) in enumerate(closest, start=1)
            if d <= 0.1
        ]
    assert rows(nearest.find_nearest_places(places, searches, 5, 0.1)) == expected


@pytest.mark.parametrize(
    ("rows_per_tile", "chain_places"), [(0, 10_000), (8, 4), (10_000, 10_000)]
)
def test_similar_names_in_windows(
    places, searches, monkeypatch, rows_per_tile, chain_places
):
    monkeypatch.setattr(name_search, "CHAIN_PLACES", chain_places)
    monkeypatch.setattr(windows, "POSITIONS_PER_TILE", 3)
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", rows_per_tile)
    expected = [
        match
        for s in SEARCHES
        for match in top_k_by_name(s["search_id"], s["term"], places_in_bbox(s), 40)
    ]
    assert (
        rows(name_search.find_similar_names_in_windows(places, searches, 40))
        == expected
    )


def test_similar_names_without_spatial_filter(spark, places):
    texts = list(
        enumerate(["BAKERY, café!", "molbra molbra", "𠀀𠀁", "old", "!!", "", None])
    )
    matches = name_search.find_similar_names(
        places, make_df(spark, "pattern_id long, pattern_text string", texts), 300
    )
    assert rows(matches) == [
        match for key, text in texts for match in top_k_by_name(key, text, PLACES, 300)
    ]


@pytest.mark.parametrize("patterns_per_scan", [1, 5, 256])
def test_like_ilike_and_regex_patterns(spark, monkeypatch, patterns_per_scan):
    monkeypatch.setattr(name_search, "PATTERNS_PER_SCAN", patterns_per_scan)
    monkeypatch.setattr(name_search, "NAMES_PER_BLOCK", patterns_per_scan)
    names = ["Café", "CAFE", "100%", "a_b", "a\nb", "a😀b", "back\\slash", "", None]
    cases = [
        ("like", "a_b", ["a_b", "a\nb", "a😀b"]),
        ("like", "_😀_", ["a😀b"]),
        ("like", "a\\_b", ["a_b"]),
        ("like", "%\\%", ["100%"]),
        ("like", "%\\\\%", ["back\\slash"]),
        ("like", "\\C%", ["Café", "CAFE"]),
        ("like", "", [""]),
        ("like", "unfinished\\", []),
        ("like", None, []),
        ("ilike", "CAFÉ", ["Café"]),
        ("ilike", "caf_", ["Café", "CAFE"]),
        ("regex", "^b", ["back\\slash"]),
        ("regex", "[0-9]{3}", ["100%"]),
        ("regex", "(unclosed", []),
        ("fuzzy", "Café", []),
    ]
    patterns = make_df(
        spark, "name_patterns", [(n, *case[:2]) for n, case in enumerate(cases)]
    )
    places = make_df(spark, "id string, name string", [("p", name) for name in names])
    matches = name_search.match_patterns(places, patterns).drop("place_id")
    assert rows(matches) == sort_records(
        (n, name) for n, case in enumerate(cases) for name in case[2]
    )
    assert (
        name_search.match_patterns(places, patterns.where("kind = 'fuzzy'")).count()
        == 0
    )


def test_regex_with_repeated_group_matches_very_long_name(spark):
    names = [
        ("long", "ab " * 16_667 + "Cafe"),
        ("longer", "ab " * 20_000),
        ("short", "A Cafe"),
        ("bare", "Cafe"),
    ]
    patterns = make_df(spark, "name_patterns", [(1, "regex", "^([^ ]| )+Cafe")])
    matches = name_search.match_patterns(
        make_df(spark, "id string, name string", names), patterns
    )
    assert rows(matches.select("place_id")) == [("long",), ("short",)]


def test_searches_by_division_or_window_with_filters(spark, places, monkeypatch):
    monkeypatch.setattr(windows, "POSITIONS_PER_TILE", 20)
    areas = [
        area("land", square(84, 4, 1), division_id="d"),
        area("sea", square(84, 4, 2), division_id="d"),
    ]
    extents = {
        "d": {"xmin": 84, "xmax": 86, "ymin": 4, "ymax": 6},
        "unknown": {"ymin": None},
    }
    search_records = [
        s | {"division_id": [None, None, "d", None, "unknown"][s["search_id"] % 5]}
        for s in SEARCHES
    ]
    search_records[0]["country"] = "XA"
    expected = []
    for search in search_records:
        candidates = (
            []
            if "country" in search
            else places_in_bbox(extents.get(search["division_id"], search))
        )
        matches = [
            p for p in candidates if search["category"] in (None, p["basic_category"])
        ]
        matches.sort(key=lambda p: (p["confidence"] is None, -(p["confidence"] or 0)))
        expected.append(
            (search["search_id"], len(matches), matches[0]["id"] if matches else None)
        )
    result = search_places(
        places,
        make_df(spark, "major_areas", areas),
        make_df(spark, "map_searches", search_records),
    )
    assert rows(result) == expected
