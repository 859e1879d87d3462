"""Point-to-box and box-to-box spatial joins, implemented as equi-joins.

Each bounding box is indexed by tiles of roughly its own size, so small boxes only match nearby candidates and large
boxes are replicated only a few times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placeweave.functions import planar
from placeweave.functions.tiles import (
    explode_tile_indices,
    explode_levels,
    tile_index,
    key,
    level_for_extent,
    point_to_tile,
    with_bbox_tiles,
    with_point_tiles,
)
from placeweave.sizing import broadcast_if_small

_STRIP_LEVELS = range(1, 8)
_SEGMENT_LEVEL = 3
_WINDOW_SIDES = """stack(4,
    'west', 0, window.xmin, window.xmin, window.ymin, window.ymax,
    'east', 0, window.xmax, window.xmax, window.ymin, window.ymax,
    'south', 1, window.ymin, window.ymin, window.xmin, window.xmax,
    'north', 1, window.ymax, window.ymax, window.xmin, window.xmax
) AS (side, axis, low, high, start, stop)"""
_BOX_SPANS = """stack(2,
    0, box.xmin, box.xmax, box.ymin, box.ymax,
    1, box.ymin, box.ymax, box.xmin, box.xmax
) AS (axis, low, high, start, stop)"""


def box_tiles(boxes: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``tile`` its ``box`` overlaps, at a single level chosen by box size."""
    with_level = boxes.selectExpr("*", f"{_box_level_sql('box', levels)} AS level")
    return with_bbox_tiles(with_level, "level", "box").drop("level")


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, levels: Sequence[int], on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every ``box`` that contains it."""
    tiled_boxes = box_tiles(boxes, levels)
    candidates = with_point_tiles(points, levels).join(
        broadcast_if_small(tiled_boxes), ["tile", *on]
    )
    return candidates.where(planar.bbox_contains_point("box")).drop("tile")


def join_overlapping_boxes(
    left: DataFrame, right: DataFrame, levels: Sequence[int], on: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each left ``box`` and right ``other_box`` that overlap or touch.

    Each pair is matched at the level of its larger box, in the tile containing the intersection's lower-left corner.
    """

    def explode_to_tiles(
        df: DataFrame, box_col: str, larger_sides_sql: str
    ) -> DataFrame:
        with_level = df.selectExpr("*", f"{_box_level_sql(box_col, levels)} AS own")
        exploded = with_level.selectExpr(
            "*", f"explode(sequence({levels[0]}, own)) AS level"
        )
        return with_bbox_tiles(
            exploded.selectExpr(
                "* EXCEPT (own)", f"explode({larger_sides_sql}) AS larger"
            ),
            "level",
            box_col,
        )

    candidates = explode_to_tiles(
        left, "box", "array(if(level = own, 'left', 'right'))"
    ).join(
        explode_to_tiles(
            right, "other_box", "if(level = own, array('left', 'right'), array('left'))"
        ),
        ["tile", "level", "larger", *on],
    )
    corner_tile = point_to_tile(
        "level",
        "greatest(box.xmin, other_box.xmin)",
        "greatest(box.ymin, other_box.ymin)",
    )
    return candidates.where(
        f"{planar.bboxes_intersect('box', 'other_box')} AND tile = {corner_tile}"
    ).drop("tile", "level", "larger")


def join_partial_overlaps(
    windows: DataFrame, boxes: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each ``window`` to every ``box`` that intersects it but is not contained in it.

    Such a box must cross a side of the window. Sides and boxes are therefore joined on strips (single tile
    columns or rows, split into segments), which avoids comparing boxes in the window's interior.
    A sort-merge join is forced because size estimates do not account for the exploded rows.
    """
    sides = windows.selectExpr("*", _WINDOW_SIDES).selectExpr(
        "*", f"{explode_levels(_STRIP_LEVELS)} AS level"
    )
    spans = boxes.selectExpr("*", _BOX_SPANS).selectExpr(
        "*", f"{level_for_extent('high - low', _STRIP_LEVELS, 2)} AS level"
    )
    # Deduplicate pairs by keeping only the first side that crosses the box and the first segment they share.
    first_crossing_side = """CASE WHEN box.xmin < window.xmin THEN 'west' WHEN box.xmax > window.xmax THEN 'east'
        WHEN box.ymin < window.ymin THEN 'south' WHEN box.ymax > window.ymax THEN 'north' END"""
    return (
        _explode_to_strips(sides)
        .withColumnRenamed("start", "side_start")
        .join(_explode_to_strips(spans).hint("merge"), ["lane", "stretch", *on])
        .where(
            f"{planar.bboxes_intersect('window', 'box')} AND side = {first_crossing_side}"
        )
        .where(f"stretch = {tile_index('greatest(side_start, start)', _SEGMENT_LEVEL)}")
        .select(*windows.columns, *boxes.drop(*on).columns)
    )


def _explode_to_strips(df: DataFrame) -> DataFrame:
    """Explode rows by strip (``lane``, from ``low`` to ``high``) and segment (``stretch``, from ``start`` to ``stop``)."""
    return (
        df.selectExpr("*", f"{explode_tile_indices('low', 'high', 'level')} AS lane")
        .selectExpr(
            "*", f"{explode_tile_indices('start', 'stop', _SEGMENT_LEVEL)} AS stretch"
        )
        .selectExpr(
            "* EXCEPT (axis, level, lane, low, high, stop)",
            f"{key('level', 'lane', 'axis')} AS lane",
        )
    )


def _box_level_sql(box_col: str, levels: Sequence[int]) -> str:
    return level_for_extent(
        f"greatest({box_col}.xmax - {box_col}.xmin, {box_col}.ymax - {box_col}.ymin)",
        levels,
    )
