"""Validate clusterings against each other and against their source places."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions import planar
from placeweave.functions.cells import (
    cells_containing,
    centre,
    doubtful_cells,
    is_valid_cell,
    outline,
    parse_cell,
)
from placeweave.functions.evaluation import evaluate_once
from placeweave.functions.outlines import chunk_edges
from placeweave.functions.points import point_to_hex, get_position, to_ewkb_hex
from placeweave.operators.clustering import (
    RESOLUTIONS,
    adaptive_cells,
    count_places_per_leaf,
    with_ancestors,
)
from placeweave.operators.history import next_release
from placeweave.sizing import broadcast_if_small

# Worst case: a pentagon whose five sides are each split by an icosahedron edge.
_MAX_CELL_SIDES = 10


def with_cell_ids(df: DataFrame) -> DataFrame:
    """Parse the hex string in ``cell`` to a long, or null if it is not a valid cell id."""
    parsed = df.withColumn("cell", evaluate_once(parse_cell("cell")))
    return parsed.withColumn(
        "cell", evaluate_once(F.when(is_valid_cell("cell"), F.col("cell")))
    )


def count_overlaps(cells: DataFrame) -> DataFrame:
    """Count ancestor-descendant row pairs, cells that cover other cells, and null cells per threshold."""
    return (
        with_ancestors(cells)
        .groupBy("threshold", "ancestor")
        .agg(
            F.expr("count_if(ancestor <=> cell) AS own"),
            F.expr("count_if(ancestor != cell) AS below"),
        )
        .groupBy("threshold")
        .agg(
            F.expr("sum(own * below) AS overlapping_pairs"),
            F.expr("count_if(own * below > 0) AS covering_cells"),
            F.expr("sum(if(ancestor IS NULL, own, 0)) AS invalid_cells"),
        )
    )


def with_count_check(summary: DataFrame, places: DataFrame) -> DataFrame:
    """Reconcile ``total_places`` with the row count of ``places``. Places without a position cause a mismatch."""
    with_total = summary.withColumn("table_total", places.select(F.count("*")).scalar())
    return with_total.withColumn("counts_match", F.expr("total_places = table_total"))


def join_places_to_cells(places: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each place to the cells it indexes into at each cell's resolution.

    Child cells do not tile their parent exactly, so a place near an edge may match a different cell from the one it
    was counted in, multiple cells, or none.
    """
    cells = broadcast_if_small(cells)
    return _explode_to_cells(places, cells, cells_containing).join(cells, "cell")


def find_boundary_mismatches(places: DataFrame, cells: DataFrame) -> DataFrame:
    """Return places that index into a cell but fall outside its planar lon/lat outline.

    Cells that span the antimeridian or a pole have no planar outline and are skipped. Places that are clearly inside
    are filtered out before the join, and outlines are computed after it.
    """
    candidates = _explode_to_cells(places, cells, doubtful_cells).join(cells, "cell")
    with_edges = (
        candidates.withColumns(
            {"center": centre("cell"), "rings": chunk_edges(outline("cell"))}
        )
        .where("rings[0].xmax - rings[0].xmin <= 180")
        .selectExpr(
            "*",
            "center.lon AS center_lon",
            "center.lat AS center_lat",
            "rings[0].edges AS edges",
        )
    )
    # A point left of every edge is inside. The few others need a full point-in-polygon test, as outlines can be concave.
    is_right_of_any_edge = " OR ".join(
        f"{planar.orientation(f'get(edges, {side})')} < 0"
        for side in range(_MAX_CELL_SIDES)
    )
    is_outside = evaluate_once(F.expr(f"NOT {planar.ring_covers('edges')}"))
    mismatches = (
        with_edges.where(is_right_of_any_edge)
        .withColumn("is_outside", is_outside)
        .where("is_outside")
    )
    place_geom = to_ewkb_hex(point_to_hex()).alias("place_geom")
    return mismatches.select(
        *cells.columns, "place_id", "center_lon", "center_lat", place_geom
    ).distinct()


def compute_cluster_drift(
    archive: DataFrame, releases: Sequence[str], threshold: int
) -> DataFrame:
    """Cluster each release independently, reconcile its place counts, and compare its cells with the previous release."""
    cells = adaptive_cells(
        count_places_per_leaf(archive, ["release_name"]), [threshold], ["release_name"]
    )
    current_row = F.struct("release_name", "place_count", F.lit(False).alias("earlier"))
    next_release_row = F.struct(
        next_release(releases).alias("release_name"),
        F.lit(None).alias("place_count"),
        F.lit(True).alias("earlier"),
    )
    changes = (
        cells.select("cell", F.inline(F.array(current_row, next_release_row)))
        .groupBy("release_name", "cell")
        .agg(
            F.max("place_count").alias("place_count"), F.max("earlier").alias("earlier")
        )
        .groupBy("release_name")
        .agg(
            F.sum("place_count").alias("view_total"),
            F.expr("count_if(earlier AND place_count IS NOT NULL) AS kept_cells"),
            F.expr("count_if(NOT earlier) AS new_cells"),
            F.expr("count_if(place_count IS NULL) AS dropped_cells"),
        )
    )
    drift_cols = ["kept_cells", "new_cells", "dropped_cells"]
    has_predecessor = F.col("release_name").isin(list(releases[1:]))
    return (
        archive.groupBy("release_name")
        .agg(F.count("*").alias("table_total"))
        .join(changes, "release_name", "left")
        .fillna(0, drift_cols)
        .select(
            "release_name",
            F.expr("kept_cells + new_cells AS total_cells"),
            "view_total",
            "table_total",
            F.expr("view_total = table_total AS counts_match"),
            *(F.when(has_predecessor, F.col(name)).alias(name) for name in drift_cols),
        )
    )


def _explode_to_cells(
    places: DataFrame,
    cells: DataFrame,
    index_fn: Callable[[Column, Sequence[int]], Column],
) -> DataFrame:
    """Explode each place into one row per ``cell`` returned by ``index_fn`` at the resolutions present in ``cells``."""
    used_resolutions = cells.selectExpr(
        "collect_set(int(shiftright(cell, 52) & 15))"
    ).first()[0]
    point = get_position(places)
    resolutions = [
        res for res in RESOLUTIONS if res in used_resolutions
    ] or RESOLUTIONS[:1]
    indexed = places.withColumns(
        {"point": point, "cells": index_fn(point, resolutions)}
    )
    return indexed.selectExpr(
        "id AS place_id", "geometry", "point.*", "explode(cells) AS cell"
    )
