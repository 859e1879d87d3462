"""Spatial partitioning that cogroups map windows with nearby points, shuffling each point only once.

A *district* is a spatial partition of consecutive neighbouring tiles with a bounded point count, so districts
are smaller in dense areas. Each window is replicated to every district it overlaps.
"""

from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from placeweave.functions import planar
from placeweave.functions.outlines import BBOX_COLUMNS
from placeweave.functions.tiles import (
    FINEST_LEVEL,
    LEVEL_BITS,
    tile_ancestor,
    tile_level,
    tile_bbox,
    with_point_tiles,
)
from placeweave.kernels.tiling import KEY_BITS, GRID_EXTENT
from placeweave.operators.boxes import join_overlapping_boxes
from placeweave.scratch import materialize, materialize_with_metrics
from placeweave.sizing import join_strategy, broadcast_if_small, row_bytes
from placeweave.skew import cogroup_by_keys

POINTS_PER_TASK = 200_000
_LEVELS = range(2, FINEST_LEVEL + 1)
_BOX_LEVELS = range(1, 7)


def cogroup_by_spatial_partition(
    windows: DataFrame, points: DataFrame, points_per_tile: int
) -> PandasCogroupedOps:
    """Cogroup windows and points so that a ``window`` and any point inside it share exactly one group.

    A group has at most about ``2 * points_per_tile`` points, and either side may be empty. Points are scanned twice.
    """
    tiles = _build_partition_tiles(points, points_per_tile)
    tiles, metrics = materialize_with_metrics(
        tiles, points=F.sum("count"), size=F.sum(row_bytes(tiles))
    )
    lookup = tiles.drop("count").hint(join_strategy(metrics["size"] or 0))
    salt = F.when(
        F.col("shares") > 1, F.pmod(F.xxhash64(*points.columns), "shares")
    ).otherwise(0)
    keyed_points = with_point_tiles(points, _LEVELS).join(lookup, "tile")
    keyed_points = keyed_points.select("district", salt.alias("share"), *points.columns)

    tile_bounds = tiles.withColumn("square", F.expr(tile_bbox("tile")))
    districts = tile_bounds.groupBy("district", "shares").agg(
        F.expr(planar.bbox_union_agg("square")).alias("other_box")
    )
    # Out-of-bounds points are clamped to the grid's outermost tiles, so clamp the windows too.
    clamped_bbox = planar.make_bbox(
        *(
            f"least(greatest(window.{side}, {-GRID_EXTENT / 2}D), {GRID_EXTENT / 2 - 1}D)"
            for side in BBOX_COLUMNS
        )
    )
    keyed_windows = join_overlapping_boxes(
        windows.withColumn("box", F.expr(clamped_bbox)),
        materialize(districts),
        _BOX_LEVELS,
    )
    keyed_windows = keyed_windows.select(
        "district",
        F.expr("explode(sequence(0L, shares - 1)) AS share"),
        *windows.columns,
    )
    return cogroup_by_keys(
        keyed_windows,
        keyed_points,
        ["district", "share"],
        (metrics["points"] or 0) // POINTS_PER_TASK,
    )


def _build_partition_tiles(points: DataFrame, points_per_tile: int) -> DataFrame:
    """Return the coarsest tiles with at most ``points_per_tile`` points, each with its ``district``.

    A finest-level tile that still exceeds the limit is split into ``shares`` salt buckets.
    """
    tile_counts = materialize(
        with_point_tiles(points.select("lon", "lat"), _LEVELS).groupBy("tile").count()
    )
    is_oversized = F.col("count") > points_per_tile
    level = F.expr(tile_level("tile"))
    tile_counts = tile_counts.withColumn("parent", F.expr(tile_ancestor("tile")))
    child_tiles = tile_counts.join(
        broadcast_if_small(
            tile_counts.where(is_oversized).selectExpr("tile AS parent")
        ),
        "parent",
        "left_semi",
    )
    tiles = (
        tile_counts.where(level == _LEVELS[0])
        .unionByName(child_tiles)
        .where(~is_oversized | (level == FINEST_LEVEL))
    )

    # Z-order the tiles within each parent to preserve spatial locality.
    z_order = [
        F.expr(f"getbit(tile, {bit + axis})")
        for bit in reversed(range(LEVEL_BITS))
        for axis in (0, KEY_BITS)
    ]
    running_total = F.sum("count").over(Window.partitionBy("parent").orderBy(*z_order))
    run_id = F.when(is_oversized, -running_total).otherwise(
        F.ceil(running_total / points_per_tile)
    )
    district = F.min("tile").over(Window.partitionBy("parent", "run"))
    num_salts = F.ceil(F.col("count") / points_per_tile)
    return tiles.withColumn("run", run_id).select(
        "tile", "count", district.alias("district"), num_salts.alias("shares")
    )
