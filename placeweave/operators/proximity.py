"""Join keys for pairs of points within a fixed distance.

The plane is divided into square tiles just over twice that distance wide. One side of the join is keyed by its own
tile and the other is exploded to the four tiles its radius can overlap, so every nearby pair shares exactly one key.
"""

from pyspark.sql import DataFrame


def square_key_sql(tile_x: str, tile_y: str) -> str:
    return f"(shiftleft({tile_x}, 32) + {tile_y})"


def with_grid_tile(df: DataFrame, point_col: str, radius: float) -> DataFrame:
    """Add the ``tile`` containing the point in the struct column ``point_col``."""
    x, y = _grid_coordinates_sql(point_col, radius)
    return df.selectExpr("*", f"{square_key_sql(f'floor({x})', f'floor({y})')} AS tile")


def explode_to_nearby_tiles(df: DataFrame, point_col: str, radius: float) -> DataFrame:
    """Explode each row to every ``tile`` that could contain a point within ``radius`` of ``point_col``."""
    x, y = _grid_coordinates_sql(point_col, radius)
    west = f"floor({x} - 0.5D)"
    south = f"floor({y} - 0.5D)"
    tile_keys = (
        square_key_sql(f"{west} + {dx}", f"{south} + {dy}")
        for dx in (0, 1)
        for dy in (0, 1)
    )
    return df.selectExpr("*", f"explode(array({', '.join(tile_keys)})) AS tile")


def _grid_coordinates_sql(point_col: str, radius: float) -> tuple[str, str]:
    width = 2.001 * radius
    return f"{point_col}.lon / {width!r}D", f"{point_col}.lat / {width!r}D"
