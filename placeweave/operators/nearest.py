"""Exact k-nearest-neighbour search using planar distance in degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions import planar
from placeweave.functions.points import filter_with_position
from placeweave.functions.tiles import FINEST_LEVEL, with_bbox_tiles, with_point_tiles
from placeweave.kernels.tiling import GRID_EXTENT, tile_width
from placeweave.operators.boxes import join_points_to_boxes
from placeweave.operators.ranking import top_k
from placeweave.scratch import materialize
from placeweave.sizing import prefilter_by_keys, prepare_for_skew_join


def knn_join(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    max_distance: float = GRID_EXTENT / 2,
    on: Sequence[str] = (),
    finest_level: int = FINEST_LEVEL,
) -> DataFrame:
    """Return each query's ``k`` nearest targets with ``distance`` and ``match_rank``. Ties go to the smaller id.

    Queries must be distinct rows with ``lon`` and ``lat``. Targets also need ``target_id`` and are read twice.
    """
    levels = [
        level
        for level in range(finest_level + 1)
        if tile_width(level) <= 3 * max_distance
    ] or [finest_level]
    search_boxes = _with_search_radius(
        queries, targets, k, max_distance, on, levels
    ).selectExpr(
        "* EXCEPT (lon, lat)",
        "struct(lon, lat) AS origin",
        f"{planar.bbox_around('radius')} AS box",
    )
    candidates = (
        join_points_to_boxes(targets, search_boxes, levels, on)
        .withColumn("distance", F.expr(planar.distance("origin", "struct(lon, lat)")))
        .where("distance <= radius")
        .selectExpr("* EXCEPT (lon, lat, origin, box, radius)", "origin.*")
    )
    return top_k(
        candidates, queries.columns, ["distance", "target_id"], k, "match_rank"
    )


def find_nearest_places(
    places: DataFrame, searches: DataFrame, k: int, max_distance: float
) -> DataFrame:
    """Return the ``k`` nearest places in each search's category. A null category matches every place."""
    points = filter_with_position(places).selectExpr(
        "id AS target_id", "lon", "lat", "basic_category"
    )
    # At most k places with the same category and position can appear in a result, so prune the rest.
    points = materialize(
        top_k(points, ["lon", "lat", "basic_category"], ["target_id"], k, "copy")
    )
    targets = points.selectExpr(
        "target_id",
        "lon",
        "lat",
        "stack(2, true, '', false, basic_category) AS (any_category, category)",
    )
    queries = filter_with_position(searches).selectExpr(
        "search_id",
        "lon",
        "lat",
        "category IS NULL AS any_category",
        "coalesce(category, '') AS category",
    )
    matches = knn_join(queries, targets, k, max_distance, ["any_category", "category"])
    return matches.selectExpr(
        "search_id", "match_rank", "target_id AS place_id", "distance"
    )


def _with_search_radius(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    max_distance: float,
    on: Sequence[str],
    levels: Sequence[int],
) -> DataFrame:
    """Add a ``radius`` large enough to contain ``k`` targets, capped at ``max_distance``.

    The bound comes from target counts in nearby tiles at every level, which keeps the radius small in dense areas.
    """
    join_keys = ["tile", *on]
    levels_sql = ", ".join(
        f"struct({level} AS level, {tile_width(level) / 2!r}D AS reach)"
        for level in levels
    )
    boxes = queries.selectExpr("*", f"inline(array({levels_sql}))").withColumn(
        "box", F.expr(planar.bbox_around("reach"))
    )
    query_tiles = with_bbox_tiles(boxes, "level", "box")
    target_tiles = with_point_tiles(targets, levels)
    target_tiles = prefilter_by_keys(target_tiles, query_tiles.select(*join_keys))
    tile_stats = target_tiles.groupBy(*join_keys).agg(
        F.count("*").alias("targets"), F.expr(f"{planar.points_bbox_agg()} AS extent")
    )
    farthest_sql = planar.farthest_corner_distance("extent")
    radius_sql = f"least(min(if(targets >= {k}, {farthest_sql}, NULL)), if(sum(targets) >= {k}, max({farthest_sql}), NULL))"
    return (
        query_tiles.join(prepare_for_skew_join(tile_stats), join_keys, "left")
        .groupBy(*queries.columns, "level")
        .agg(F.expr(radius_sql).alias("radius"))
        .groupBy(*queries.columns)
        .agg(F.least(F.min("radius"), F.lit(float(max_distance))).alias("radius"))
    )
