"""Functions for H3 cell ids stored as longs.

An id holds the resolution in bits 52-55, the base cell in bits 45-51, and then fifteen 3-bit digits, with unused
digits set to 7. Hierarchy traversal uses bit arithmetic in the JVM; only the projection between coordinates and
cells needs NumPy.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.kernels.arrays import offsets
from placeweave.kernels.hexgrid import (
    HOME_FACES,
    PENTAGONS,
    cell_boundaries,
    points_to_cells,
    cell_centres,
    neighbours,
    find_boundary_outliers,
)
from placeweave.kernels.wkb import encode_polygon

# Placeholder for null ids during batch computation.
_CELL_ID_TEMPLATE = 0x8001FFFFFFFFFFF


def point_to_cell(point: Column, res: int) -> Column:
    """Return the cell at resolution ``res`` that contains a ``struct<lon, lat>``."""

    def index_point(points: pa.Array) -> pa.Array:
        (cells,), null_mask = _index_points(points, [res])
        return pa.array(cells, mask=null_mask)

    _check_resolutions([res])
    return apply_arrow_udf(index_point, "long", point)


def cells_containing(point: Column, resolutions: Sequence[int]) -> Column:
    """Return the cell that contains the point at each resolution, in the given order.

    Children do not tile their parent exactly, so these cells are not necessarily ancestors of one another.
    """

    def index_point(points: pa.Array) -> pa.Array:
        cells, null_mask = _index_points(points, resolutions)
        return _matrix_to_list_array(np.column_stack(cells), null_mask)

    _check_resolutions(resolutions)
    return apply_arrow_udf(index_point, "array<long>", point)


def doubtful_cells(point: Column, resolutions: Sequence[int]) -> Column:
    """Return the ``cells_containing`` cells whose ``outline`` may not cover the point. Empty for most points."""

    def find_outlier_cells(points: pa.Array) -> pa.Array:
        lon, lat = (axis.to_numpy(zero_copy_only=False) for axis in points.flatten())
        valid_idx = np.flatnonzero(np.isfinite(lon + lat))
        row_idx, cells = find_boundary_outliers(
            lon[valid_idx], lat[valid_idx], list(resolutions)
        )
        list_offsets = offsets(np.bincount(valid_idx[row_idx], minlength=len(points)))
        return pa.ListArray.from_arrays(
            list_offsets, cells[np.argsort(row_idx, kind="stable")]
        )

    _check_resolutions(resolutions)
    return apply_arrow_udf(find_outlier_cells, "array<long>", point)


def centre(cell: Column | str) -> Column:
    """Return a cell's centre as ``struct<lon, lat>``."""

    def cell_centre(cells: pa.Array) -> pa.Array:
        centres = cell_centres(cells.fill_null(_CELL_ID_TEMPLATE).to_numpy())
        return pa.StructArray.from_arrays(
            [centres.real, centres.imag], ["lon", "lat"], mask=cells.is_null()
        )

    return apply_arrow_udf(cell_centre, "lon double, lat double", cell)


def outline(cell: Column | str) -> Column:
    """Return a cell's boundary as a counter-clockwise WKB polygon, with longitudes from -180 to 180."""

    def cell_outline(cells: pa.Array) -> pa.Array:
        rings = (
            vertices[valid_mask]
            for vertices, valid_mask in zip(
                *cell_boundaries(cells.fill_null(_CELL_ID_TEMPLATE).to_numpy())
            )
        )
        polygons = [encode_polygon([np.append(ring, ring[0])]) for ring in rings]
        return pa.array(
            polygons, pa.binary(), mask=cells.is_null().to_numpy(zero_copy_only=False)
        )

    return apply_arrow_udf(cell_outline, "binary", cell)


def adjacent(cell: Column | str, res: int) -> Column:
    """Return the cells that share an edge with a cell of resolution ``res``."""

    def cell_neighbours(cells: pa.Array) -> pa.Array:
        null_mask = cells.is_null().to_numpy(zero_copy_only=False)
        return _matrix_to_list_array(
            neighbours(cells.fill_null(_CELL_ID_TEMPLATE).to_numpy(), res), null_mask
        )

    return F.array_distinct(apply_arrow_udf(cell_neighbours, "array<long>", cell))


def cell_resolution(cell: str) -> Column:
    return F.expr(resolution_sql(cell))


def cell_ancestor(cell: str, res: int | str) -> Column:
    """Return the cell's ancestor at ``res`` (an int or SQL expression), or the cell itself at its own resolution."""
    return F.expr(ancestor_sql(cell, res))


def cell_digit(cell: str, res: int | str) -> Column:
    """Return the digit (0 to 6) that identifies the cell's ancestor at ``res`` within its parent."""
    return F.expr(f"int(shiftright({cell}, {_unused_bits_sql(res)}) & 7)")


def resolution_sql(cell: str) -> str:
    """Return the SQL expression for a cell's resolution."""
    return f"int(shiftright({cell}, 52) & 15)"


def ancestor_sql(cell: str, res: int | str) -> str:
    """Return the SQL expression for ``cell_ancestor``."""
    return f"(({cell} & {~(15 << 52)}L) | shiftleft(bigint({res}), 52) | {_unused_digits_mask_sql(res)})"


def child_sql(cell: str, digit: int) -> str:
    """Return the SQL expression for the cell's child with the given ``digit``."""
    return f"({cell} + {1 << 52}L - shiftleft({7 - digit}L, {_unused_bits_sql(f'{resolution_sql(cell)} + 1')}))"


def cell_to_string(cell: Column | str) -> Column:
    """Format a cell id as 15 lowercase hex digits."""
    return F.lower(F.hex(cell))


def parse_cell(text: str) -> Column:
    """Parse an id from 15 lowercase hex digits; null if malformed. It may still be invalid; see ``is_valid_cell``."""
    return F.expr(
        f"if({text} RLIKE r'\\A8[0-9a-f]{{14}}\\z', bigint(conv({text}, 16, 10)), NULL)"
    )


def is_valid_cell(cell: str) -> Column:
    """Validate a cell id: known base cell, no 7 among the used digits, and no leading nonzero digit 1 on a pentagon."""
    res = resolution_sql(cell)
    base_cell = f"(shiftright({cell}, 45) & 127)"
    digits = f"shiftright({cell} & {(1 << 45) - 1}L, {_unused_bits_sql(res)})"
    low_bit_mask = int("1" * 15, 8)
    has_seven = f"({digits} & shiftright({digits}, 1) & shiftright({digits}, 2) & {low_bit_mask}L) != 0"
    has_leading_one = f"({digits} & {low_bit_mask}L) > ({digits} & {6 * low_bit_mask}L)"
    is_valid = F.expr(
        f"""shiftright({cell}, 56) = 8 AND {base_cell} < {len(HOME_FACES)}
        AND ({cell} & {_unused_digits_mask_sql(res)}) = {_unused_digits_mask_sql(res)}
        AND NOT {has_seven} AND NOT ({base_cell} IN {PENTAGONS} AND {has_leading_one})"""
    )
    return F.coalesce(is_valid, F.lit(False))


def _unused_bits_sql(res: int | str) -> str:
    return f"3 * (15 - ({res}))"


def _unused_digits_mask_sql(res: int | str) -> str:
    return f"(shiftleft(1L, {_unused_bits_sql(res)}) - 1)"


def _check_resolutions(resolutions: Sequence[int]) -> None:
    if not all(0 <= res <= 15 for res in resolutions):
        raise ValueError(f"H3 resolutions run from 0 to 15, not {list(resolutions)}")


def _index_points(
    points: pa.Array, resolutions: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    lon, lat = (axis.to_numpy(zero_copy_only=False) for axis in points.flatten())
    null_mask = ~np.isfinite(lon + lat)
    return (
        points_to_cells(
            np.where(null_mask, 0, lon), np.where(null_mask, 0, lat), list(resolutions)
        ),
        null_mask,
    )


def _matrix_to_list_array(matrix: np.ndarray, null_mask: np.ndarray) -> pa.Array:
    list_offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        list_offsets, matrix.ravel(), mask=pa.array(null_mask)
    )
