"""Conversions between hexagonal cells and polygons."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.cells import point_to_cell, centre, outline, cell_resolution
from placeweave.functions.outlines import polygon_stats, shells
from placeweave.operators.containment import covering
from placeweave.sizing import repartition_for_compute

# Every resolution-0 cell, including pentagons, contains a circle of this radius (in degrees) around its center.
_MIN_INRADIUS = 6.5
_SQUARES_PER_BLOCK = 8


def with_shapes(cells: DataFrame) -> DataFrame:
    """Add each cell's resolution, center, vertex count, latitude range and WKB outline."""
    geometry = outline("cell")
    return cells.withColumns(
        {"center": centre("cell"), "outline": geometry, "size": polygon_stats(geometry)}
    ).select(
        *cells.columns,
        cell_resolution("cell").alias("res"),
        F.col("center.lon").alias("center_lon"),
        F.col("center.lat").alias("center_lat"),
        F.expr("size.points - 1 AS vertices"),
        F.col("size.ymin").alias("south"),
        F.col("size.ymax").alias("north"),
        "outline",
    )


def cell_cover(areas: DataFrame, res: int) -> DataFrame:
    """Polyfill areas at resolution ``res``, returning one row per ``area_id`` and ``cell`` whose center it covers."""
    matches = covering(
        _find_candidate_cells(areas, res), areas.selectExpr("id AS area_id", "geometry")
    )
    return matches.select("area_id", "cell", F.lit(res).alias("res"))


def _find_candidate_cells(areas: DataFrame, res: int) -> DataFrame:
    """Return the distinct cells whose centers lie in or near a polygon's bounding box.

    Bounding boxes are sampled on a grid fine enough that each cell contains the midpoint of the square its
    center falls in. Only that square emits the cell, and overlapping areas share the same squares.
    """
    square_size = _MIN_INRADIUS / math.sqrt(7) ** res * math.sqrt(2)
    block_size = square_size * _SQUARES_PER_BLOCK
    blocks = (
        areas.select(shells().alias("shells"))
        .select(F.inline("shells"))
        .selectExpr(
            "*",
            f"explode(sequence(floor(xmin / {block_size}D), floor(xmax / {block_size}D))) AS block_x",
        )
        .selectExpr(
            "block_x",
            f"explode(sequence(floor(ymin / {block_size}D), floor(ymax / {block_size}D))) AS block_y",
        )
    )
    squares = (
        repartition_for_compute(
            blocks.distinct(), "block_y", "block_x", bytes_per_task=1 << 16
        )
        .selectExpr("*", f"explode(sequence(0, {_SQUARES_PER_BLOCK**2 - 1})) AS n")
        .selectExpr(
            f"block_x * {_SQUARES_PER_BLOCK} + n % {_SQUARES_PER_BLOCK} AS x",
            f"block_y * {_SQUARES_PER_BLOCK} + n div {_SQUARES_PER_BLOCK} AS y",
        )
    )
    cell = point_to_cell(
        F.expr(
            f"struct((x + 0.5D) * {square_size}D AS lon, (y + 0.5D) * {square_size}D AS lat)"
        ),
        res,
    )
    return (
        squares.withColumns({"cell": cell, "center": centre(cell)})
        .where(
            f"floor(center.lon / {square_size}D) = x AND floor(center.lat / {square_size}D) = y"
        )
        .select("cell", "center.*")
    )
