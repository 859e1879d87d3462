"""Test queries on a small synthetic dataset against manually calculated results."""

import pyarrow.parquet as pq
import pytest

from placeweave.queries import areas, cells, declarations, loading, quality, searching
from placeweave.sources.tables import CURRENT_RELEASE as NOW
from tests.builders import area, make_df, sort_records, make_place, point, rows, square


def make_bbox(xmin, xmax, ymin, ymax):
    return {"xmin": xmin, "xmax": xmax, "ymin": ymin, "ymax": ymax}


def make_division(
    key, ring, subtype, level, division_id, parent_id, country="XA", **columns
):
    attributes = {
        "subtype": subtype,
        "admin_level": level,
        "division_id": division_id,
        "parent_division_id": parent_id,
    }
    defaults = {
        "class": "land",
        "country": country,
        "names": {"primary": key.title()},
        "bbox": make_bbox(-99, 99, -99, 99),
    }
    return area(key, *filter(None, [ring])) | attributes | defaults | columns


def make_sources(*datasets):
    return [{"dataset": dataset} for dataset in datasets]


XA = [{"country": "XA"}]
XB = [{"country": "XB"}, None, {"country": "XA", "locality": "Town"}]
INPUT_TABLES = {
    "raw_places": [
        make_place(
            "p1",
            1,
            1,
            "One",
            addresses=XA,
            basic_category="bar",
            confidence=0.5,
            websites=[None],
            phones=[],
        )
        | {"sources": make_sources("a", "a"), "bbox": make_bbox(1, 1, 1, 1)},
        make_place(
            "p2",
            3,
            3,
            "",
            addresses=XB,
            basic_category="bar",
            confidence=1.0,
            phones=["1"],
        )
        | {"sources": make_sources("a", "b"), "bbox": make_bbox(0, 2, 0, 9)},
        make_place(
            "p3",
            8,
            8,
            addresses=XA,
            basic_category="zoo",
            sources=make_sources(None, "b"),
            bbox=make_bbox(0, 9, 0, 9),
        ),
        make_place("p4", 50, 50, addresses=XA, basic_category="zoo"),
        make_place("p5"),
    ],
    "old_places": [
        *(
            make_place(place_id, 1, 1, "Old", release_name="r1")
            for place_id in ("gone", "moves", "same")
        ),
        make_place("moves", 2, 1, "Old", release_name="r2"),
        make_place("same", name="Old", geometry=point(1, 1, ">"), release_name="r2"),
        make_place("new", release_name="r2"),
    ],
    "major_areas": [
        make_division(
            "land", square(0, 0, 10), "country", 0, "c", None, sources=make_sources("a")
        ),
        make_division(
            "sea", square(-1, -1, 12), "country", 0, "c", None, **{"class": "maritime"}
        ),
        make_division("west", square(0, 0, 4), "region", 1, "w", "c", region="XA-1"),
    ],
    "local_areas": [
        make_division(
            "town",
            square(2, 2, 3),
            "locality",
            None,
            "t",
            "w",
            bbox=make_bbox(2, 4, 2, 5),
        ),
        make_division("lost", None, "locality", 3, "l", "nobody"),
        make_division("alien", None, "locality", None, "a", "w", "XB"),
        make_division("loop", None, "locality", None, "o", "o", "XB"),
    ],
    "stored_cells": [
        ("a", 1, 1, 5),
        ("b", 1, 2, 5),
        ("c", 2, 2, 5),
        ("d", 2, 5, 5),
        ("a", 1, 9, 9),
    ],
    "map_searches": [
        {"search_id": 1},
        {"search_id": 2, "division_id": "c"},
        {"search_id": 3, "country": "XA", "admin_level": 1} | make_bbox(0, 60, 0, 60),
        {"search_id": 4, "country": "xa"},
    ],
}
EXPECTED_RESULTS = {
    cells.cell_stats_by_resolution: [
        (5, 1, 2, 3, 2, 1, 2),
        (5, 2, 2, 7, 4, 2, 5),
        (9, 1, 1, 9, 9, 9, 9),
    ],
    cells.cell_cumulative_share: [
        (5, "a", 1, 0.1),
        (5, "b", 2, 0.5),
        (5, "c", 2, 0.5),
        (5, "d", 5, 1),
        (9, "a", 9, 1),
    ],
    searching.division_attribute_lookups: [
        (1, 7, 6, "alien"),
        (2, 2, 1, "land"),
        (3, 1, 1, "west"),
        (4, 0, 0, None),
    ],
    loading.release_diff: [
        ("r2", "gone", "removed", None, None, None),
        ("r2", "moves", "changed", True, False, False),
        ("r2", "new", "added", None, None, None),
    ],
    quality.category_coverage: [
        (NOW, None, 1, 0, 0, 0, 2),
        (NOW, "XA", 3, 3, 1, 2, 0),
        (NOW, "XB", 1, 1, 1, 1, 1),
        ("r1", None, 3, 0, 0, 0, 0),
        ("r2", None, 3, 0, 0, 0, 0),
    ],
    quality.source_attribution: [
        ("divisions", "a", 1, 1, 1, 1),
        ("places", "a", 3, 2, 2, 1),
        ("places", "b", 2, 2, 0, 1),
    ],
    quality.subtype_distribution: [
        ("XA", "country", "land", 1, 1, 0.2, 0, 0, 0),
        ("XA", "country", "maritime", 1, 1, 0.2, 0, 0, 0),
        ("XA", "locality", "land", 2, 2, 0.4, 3, 3, 1),
        ("XA", "region", "land", 1, 1, 0.2, 1, 1, 0),
        ("XB", "locality", "land", 2, 2, 1, None, None, 2),
    ],
    quality.hierarchy_completeness: [
        ("XA", "country", 2, 2, 0, 0, 0, 0),
        ("XA", "locality", 2, 0, 0, 1, 1, 0),
        ("XA", "region", 1, 0, 0, 0, 1, 0),
        ("XB", "locality", 2, 0, 1, 0, 1, 1),
    ],
    quality.parent_containment_audit: [
        ("town", "west", 4, 3),
        ("west", "land", 4, 0),
        ("west", "sea", 4, 0),
    ],
    quality.bbox_audit: [
        ("divisions", "town", "not_enclosing", 2, 5, 2, 5),
        ("places", "p2", "not_enclosing", 3, 3, 3, 3),
        ("places", "p4", "missing", 50, 50, 50, 50),
    ],
    quality.address_country_audit: [("p2", "XB", "XA"), ("p4", "XA", None)],
    areas.category_rollup: [
        *((level, None, None, None, 1, 1 / 3) for level in ("country", "region")),
        *((level, None, None, "zoo", 2, 2 / 3) for level in ("country", "region")),
        ("country", "XA", None, "bar", 2, 1),
        ("region", "XA", "XA-1", "bar", 2, 1),
        ("world", None, None, None, 1, 0.2),
        ("world", None, None, "bar", 2, 0.4),
        ("world", None, None, "zoo", 2, 0.4),
    ],
    areas.area_top_categories: [
        *((country, 1, 0, "bar", 2, 4 / 3) for country in ("land", "sea")),
        *((country, 2, 0, "zoo", 1, 2 / 3) for country in ("land", "sea")),
        ("town", 1, None, "bar", 1, 2),
        ("west", 1, 1, "bar", 2, 2),
    ],
    areas.reverse_geocode: [
        ("p1", "land", "west", None, None, None, None),
        ("p2", "land", "west", None, "town", None, "Town"),
        ("p3", "land", *[None] * 5),
        ("p4", *[None] * 6),
        ("p5", *[None] * 6),
    ],
    loading.import_then_lookup: [
        (1, 0, None),
        (2, 3, "p2"),
        (3, 3, "p1"),
        (4, 0, None),
    ],
    loading.sql_containment_view: [
        *(
            (area_id, area_id.title(), "locality", 0, 0, 0, 0, None)
            for area_id in ("alien", "loop", "lost")
        ),
        ("land", "Land", "country", 2, 1, 0, 1, 0.75),
        ("town", "Town", "locality", 1, 0, 0, 1, 1),
        ("west", "West", "region", 2, 1, 0, 1, 0.75),
    ],
    declarations.import_declared_themes: [
        ("p1", 1, point(1, 1), None, None, None, "XA"),
        ("p2", 1, point(3, 3), None, None, None, "XB"),
        ("p2", 3, point(3, 3), None, "Town", None, "XA"),
        ("p3", 1, point(8, 8), None, None, None, "XA"),
        ("p4", 1, point(50, 50), None, None, None, "XA"),
    ],
}


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("world")
    for table_name, records in INPUT_TABLES.items():
        pq.write_table(
            make_df(spark, table_name, records).toArrow(),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, world, query):
    assert rows(query(spark, world)) == sort_records(EXPECTED_RESULTS[query])


def test_null_rates(spark, world):
    rates = {row[:2]: row[2:] for row in rows(quality.release_null_rates(spark, world))}
    assert len(rates) == 3 * 13
    assert [
        rates[NOW, column]
        for column in ("id", "geometry", "name", "primary_region", "phones", "websites")
    ] == [
        (5, 0, 0, 0),
        (5, 1, 0, 0.2),
        (5, 3, 1, 0.6),
        (5, 5, 0, 1),
        (5, 3, 1, 0.6),
        (5, 4, 0, 0.8),
    ]
    assert rates["r2", "name"] == (3, 1, 0, 1 / 3)
