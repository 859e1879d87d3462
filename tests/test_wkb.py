import math
import struct

import pytest
from pyspark.sql import functions as F

from placeweave.functions import points
from placeweave.functions.outlines import normalize_wkb, polygon_stats
from placeweave.kernels.wkb import to_little_endian
from placeweave.queries.loading import geometry_hex_export
from placeweave.sources.tables import read_areas, read_places
from tests.builders import make_df, multipolygon, point, polygon, square

SHAPE = [[square(0, 0, 4), square(1, 1, 1)], [square(9, -2, 1)[::-1]]]

# Each case is (geometry, (lon, lat), is_point, has_foreign_srid). The malformed inputs are synthetic.
CASES = [
    (point(1.5, -2.25), (1.5, -2.25), True, False),
    (point(1.5, -2.25, ">"), (1.5, -2.25), True, False),
    (point(180, -90, srid=4326), (180, -90), True, False),
    (point(-180, 90, ">", 4326), (-180, 90), True, False),
    (point(180.5, 0), (None, None), True, False),
    (point(math.nan, 0), (None, None), True, False),
    (point(1, 2, srid=3857), (None, None), False, True),
    (point(1, 2, ">", 3857), (None, None), False, True),
    (point(1, 2)[:13], (None, None), False, False),
    (point(1, 2) + b"\0", (None, None), False, False),
    (point(1, 2, srid=3857)[:7], (None, None), False, False),
    (polygon(square(0, 0, 1)), (None, None), False, False),
    (b"", (None, None), False, False),
    (None, (None, None), None, None),
]


def test_points_are_recognised_and_decoded(spark):
    df = points.with_position(
        make_df(spark, "geometry binary", [case[:1] for case in CASES])
    )
    actual = df.select(
        "geometry", F.struct("lon", "lat"), points.is_point(), points.has_foreign_srid()
    ).collect()
    assert [tuple(row) for row in actual] == CASES


def test_point_hex_is_always_little_endian(spark):
    encodings = [
        (point(-121.17995019937, -42.556629322693, byte_order, srid),)
        for byte_order in "<>"
        for srid in (None, 4326)
    ]
    actual = (
        make_df(spark, "geometry binary", encodings)
        .select(points.to_ewkb_hex(points.point_to_hex()))
        .distinct()
        .collect()
    )
    assert actual == [("0101000020E6100000FB4CD74D844B5EC0047B30A13F4745C0",)]


def test_to_little_endian_converts_mixed_and_big_endian_wkb():
    mixed_endian_wkb = (
        multipolygon(SHAPE, ">")[:9]
        + polygon(*SHAPE[0])
        + polygon(*SHAPE[1], order=">")
    )
    assert to_little_endian(mixed_endian_wkb) == multipolygon(SHAPE)
    assert to_little_endian(struct.pack(">BII4d", 0, 2, 2, 0, 1, 2, 3)) == struct.pack(
        "<BII4d", 1, 2, 2, 0, 1, 2, 3
    )


@pytest.mark.parametrize(
    "damaged",
    [
        multipolygon(SHAPE)[:-1],
        multipolygon(SHAPE) + b"\0",
        b"\2\1\0\0\0",
        b"\1\x63\0\0\0",
    ],
)
def test_to_little_endian_returns_none_for_malformed_wkb(damaged):
    assert to_little_endian(damaged) is None


def test_polygon_stats_ignore_byte_order_and_ring_orientation(spark):
    df = make_df(
        spark,
        "geometry binary",
        [(None,), (multipolygon(SHAPE),), (point(1, 2),), (multipolygon(SHAPE, ">"),)],
    )
    expected = (2, 1, 15, 16.0, 0, 10, -2, 4)
    assert [row[0] for row in df.coalesce(1).select(polygon_stats()).collect()] == [
        None,
        expected,
        None,
        expected,
    ]
    assert df.select(normalize_wkb()).distinct().count() == 3


def test_hex_export_matches_jts_wkb_writer(spark, data_root, jts):
    data_dir = str(data_root / "sf0.001")
    features_df = (
        read_places(spark, data_dir)
        .select("id", "geometry")
        .union(read_areas(spark, data_dir).select("id", "geometry"))
    )
    writer = spark._jvm.org.locationtech.jts.io.WKBWriter(2, 2)
    exported_rows = (
        geometry_hex_export(spark, data_dir).join(features_df, "id").collect()
    )
    assert len(exported_rows) == features_df.count()
    for row in exported_rows:
        jts_hex = row.geometry and bytes(writer.write(jts(row.geometry))).hex().upper()
        assert (row.wkb_hex, row.ewkb_hex) == (
            jts_hex,
            jts_hex and f"{jts_hex[:8]}20E6100000{jts_hex[10:]}",
        )
