"""Decoding and encoding of WKB point geometry."""

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.kernels.wkb import POINT_HEADERS, decode_points


def is_point(geometry: str = "geometry") -> Column:
    """Check whether the bytes are a complete 2-D WKB point, with either no SRID or SRID 4326."""
    conditions = (
        F.expr(
            f"length({geometry}) = {len(header) + 16} AND substr({geometry}, 1, {len(header)}) = X'{header.hex()}'"
        )
        for header in POINT_HEADERS
    )
    return reduce(or_, conditions)


def has_foreign_srid(geometry: str = "geometry") -> Column:
    """Check whether an EWKB header, in either byte order, specifies an SRID other than 4326."""
    header = F.hex(F.substring(geometry, 1, 9))
    return header.rlike(
        "^(01.{6}[2367ABEF].(?!E6100000)|00[2367ABEF].{7}(?!000010E6)).{8}"
    )


def position(geometry: Column | str = "geometry") -> Column:
    """Decode a point to ``struct<lon, lat>``; both fields are null if it is malformed or out of range."""

    def decode_position(values: pa.Array) -> pa.Array:
        lon, lat = decode_points(values)
        null_mask = ~((np.abs(lon) <= 180) & (np.abs(lat) <= 90))
        return pa.StructArray.from_arrays(
            [pa.array(lon, mask=null_mask), pa.array(lat, mask=null_mask)],
            ["lon", "lat"],
        )

    return apply_arrow_udf(decode_position, "lon double, lat double", geometry)


def get_position(df: DataFrame) -> Column:
    """Return each row's position from the ``lon`` and ``lat`` columns if present, otherwise from its geometry."""
    return F.struct("lon", "lat") if "lon" in df.columns else position()


def with_position(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` columns unless they already exist."""
    if "lon" in df.columns:
        return df
    return df.withColumn("position", position()).select(*df.columns, "position.*")


def filter_with_position(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` if needed, and keep the rows where both are non-null."""
    return with_position(df).where("lon IS NOT NULL AND lat IS NOT NULL")


def point_to_hex(geometry: str = "geometry") -> Column:
    """Encode a point as standard little-endian WKB in uppercase hex."""
    byte_swapped_xy = ", ".join(
        f"substr({geometry}, {-offset}, 1)" for offset in (*range(9, 17), *range(1, 9))
    )
    coordinates = f"if(substr({geometry}, 1, 1) = X'01', substr({geometry}, -16), concat({byte_swapped_xy}))"
    return F.expr(f"concat('0101000000', hex({coordinates}))")


def to_ewkb_hex(wkb_hex: Column | str) -> Column:
    """Convert standard little-endian WKB hex to EWKB hex with SRID 4326."""
    return F.overlay(wkb_hex, F.lit("20E6100000"), 9, 2)
