"""Square tile grid used to turn spatial predicates into equi-joins.

Level 0 is a single 1024-degree tile and each level subdivides 8 by 8: tiles span 16 degrees at level 2, about 3.5 km
at level 5 and about 7 m at level 8. A tile key packs level, column and row into one long. Expressions are SQL strings.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from placeweave.functions import planar
from placeweave.kernels.tiling import (
    KEY_BITS,
    PIXELS_PER_SIDE,
    SPLIT_FACTOR,
    GRID_EXTENT,
    tile_width,
)

FINEST_LEVEL = 8
LEVEL_BITS = SPLIT_FACTOR.bit_length() - 1
_INDEX_MASK = (1 << KEY_BITS) - 1


def tile_index(coordinate: str, level: int | str) -> str:
    """Return the tile column for a longitude or row for a latitude. Out-of-range values are clamped to the grid."""
    half_extent = GRID_EXTENT / 2
    finest_index = f"floor(least(greatest({coordinate}, {-half_extent}D), {half_extent - 1}D) * {1 / tile_width(FINEST_LEVEL)}D)"
    return _coarsen_index(
        f"{finest_index} + {SPLIT_FACTOR**FINEST_LEVEL // 2}",
        f"{FINEST_LEVEL} - ({level})",
    )


def key(level: int | str, column: str, row: str) -> str:
    return f"(shiftleft(bigint({level}), {2 * KEY_BITS}) | shiftleft({column}, {KEY_BITS}) | {row})"


def point_to_tile(level: int | str, lon: str = "lon", lat: str = "lat") -> str:
    """Return the key of the tile that contains a point."""
    return key(level, tile_index(lon, level), tile_index(lat, level))


def tile_level(tile: str) -> str:
    return f"int(shiftright({tile}, {2 * KEY_BITS}))"


def tile_ancestor(tile: str, levels_up: str = "1") -> str:
    """Return the key of the ancestor ``levels_up`` levels above a tile."""
    return key(
        f"{tile_level(tile)} - {levels_up}",
        *(_coarsen_index(index, levels_up) for index in _column_and_row(tile)),
    )


def tile_bbox(tile: str) -> str:
    """Return the bounding box of a tile."""
    size = f"{GRID_EXTENT}D / shiftleft(1L, {LEVEL_BITS} * {tile_level(tile)})"
    bounds = (
        f"({index} + {offset}) * {size} - {GRID_EXTENT / 2}D"
        for index in _column_and_row(tile)
        for offset in (0, 1)
    )
    return planar.make_bbox(*bounds)


def pixel_index(level: str) -> str:
    """Return the point's row-major pixel index in the raster of its tile at ``level``."""
    shift_bits = f"{LEVEL_BITS} * ({FINEST_LEVEL} - {level}) - {PIXELS_PER_SIDE.bit_length() - 1}"
    x, y = (
        f"(shiftright({tile_index(axis, FINEST_LEVEL)}, {shift_bits}) & {PIXELS_PER_SIDE - 1})"
        for axis in ("lon", "lat")
    )
    return f"int({y} * {PIXELS_PER_SIDE} + {x})"


def level_for_extent(extent: str, levels: Sequence[int], max_tiles: int = 3) -> str:
    """Return the finest of ``levels`` at which ``extent`` is at most ``max_tiles`` tiles long, else the coarsest."""
    cases = " ".join(
        f"WHEN {extent} <= {max_tiles * tile_width(level)!r}D THEN {level}"
        for level in reversed(levels)
    )
    return f"CASE {cases} ELSE {levels[0]} END"


def explode_levels(levels: Iterable[int]) -> str:
    """Return an ``explode`` expression that emits one row per level."""
    return f"explode(array({', '.join(map(str, levels))}))"


def explode_tile_indices(min_coord: str, max_coord: str, level: int | str) -> str:
    """Return an ``explode`` expression that emits each tile column or row index between two coordinates."""
    return f"explode(sequence({tile_index(min_coord, level)}, {tile_index(max_coord, level)}))"


def with_point_tiles(df: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Explode each point into one row per level, with the ``tile`` that contains it."""
    column, row = (
        _coarsen_index(index, f"{FINEST_LEVEL} - tile_level")
        for index in ("finest_column", "finest_row")
    )
    return (
        df.selectExpr(
            "*",
            f"{tile_index('lon', FINEST_LEVEL)} AS finest_column",
            f"{tile_index('lat', FINEST_LEVEL)} AS finest_row",
        )
        .selectExpr("*", f"{explode_levels(levels)} AS tile_level")
        .selectExpr(
            "* EXCEPT (finest_column, finest_row, tile_level)",
            f"{key('tile_level', column, row)} AS tile",
        )
    )


def with_bbox_tiles(df: DataFrame, level: int | str, bbox: str) -> DataFrame:
    """Explode each row into one row per ``tile`` at ``level`` that overlaps the struct column ``bbox``."""
    return (
        df.selectExpr(
            "*",
            f"{explode_tile_indices(f'{bbox}.xmin', f'{bbox}.xmax', level)} AS tile_column",
        )
        .selectExpr(
            "*",
            f"{explode_tile_indices(f'{bbox}.ymin', f'{bbox}.ymax', level)} AS tile_row",
        )
        .selectExpr(
            "* EXCEPT (tile_column, tile_row)",
            f"{key(level, 'tile_column', 'tile_row')} AS tile",
        )
    )


def _column_and_row(tile: str) -> tuple[str, str]:
    return (
        f"(shiftright({tile}, {KEY_BITS}) & {_INDEX_MASK})",
        f"({tile} & {_INDEX_MASK})",
    )


def _coarsen_index(index: str, levels_up: str) -> str:
    return f"shiftright({index}, {LEVEL_BITS} * ({levels_up}))"
