"""Round-trip tests for CSV files, the relational export and the spatial layout."""

import csv
import re

import pyarrow.parquet as pq
import pytest

from placeweave.operators.flatten import flatten_divisions, flatten_places
from placeweave.sources.csv_files import read_csv, write_csv
from placeweave.sources.layout import SpatialStore
from placeweave.sources.tables import read_areas, read_places
from tests.builders import make_df, sort_records, explain_plan, rows

# Synthetic edge cases for quoting and whitespace trimming.
TEXTS = [
    "a,b",
    '"',
    'say ""hi""',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    " outer ",
    " ",
    "#x",
    "ケ😀",
    "null",
]


def test_csv_round_trip(spark, tmp_path):
    schema = "first string, n int, value double, last string"
    records = [
        (text, n, 0.1**n / 3, text)
        for n, text in enumerate([*TEXTS, "x" * 50_000, None])
    ]
    write_csv(
        make_df(spark, schema, [*records, ("", -1, None, "")]).coalesce(1),
        str(tmp_path / "out"),
    )
    assert rows(read_csv(spark, str(tmp_path / "out"), schema)) == sort_records(
        [*records, (None, -1, None, None)]
    )


def test_csv_is_readable_by_standard_parser(spark, tmp_path):
    write_csv(
        make_df(spark, "n int, text string", enumerate([*TEXTS, "", None])).coalesce(1),
        str(tmp_path / "out"),
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [record["text"] for record in csv.DictReader(csv_file)] == [
            *TEXTS,
            "",
            "",
        ]
    assert csv_path.read_bytes().endswith(b"\n15,\n16,\n")


def test_spatial_layout_enables_data_skipping(spark, data_dir, tmp_path, settings):
    settings("parquet.block.row.count.limit", "50")
    store = SpatialStore(spark, tmp_path)
    store.write_places(flatten_places(read_places(spark, data_dir)))
    store.write_areas(flatten_divisions(read_areas(spark, data_dir)))
    assert store.places().count() == read_places(spark, data_dir).count()
    assert store.areas().count() == read_areas(spark, data_dir).count()

    assert re.search(
        r"PartitionFilters: .*category_bucket#\d+ = \d+",
        explain_plan(store.places(basic_category="bakery")),
    )
    assert re.search(
        r"PartitionFilters: .*admin_level#\d+ = 1",
        explain_plan(store.areas(admin_level=1)),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(lon,84.0\)",
        explain_plan(store.places((84.0, 86.0, 4.0, 6.0))),
    )

    overlaps_bbox = []
    for file in (tmp_path / "places_by_position").rglob("*.parquet"):
        footer = pq.read_metadata(file)
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            lon, lat = (
                row_group.column(footer.schema.names.index(axis)).statistics
                for axis in ("lon", "lat")
            )
            overlaps_bbox.append(
                lon.has_min_max
                and lon.min <= 86
                and lon.max >= 84
                and lat.min <= 6
                and lat.max >= 4
            )
    assert sum(overlaps_bbox) < len(overlaps_bbox) / 3
