"""Index outlines by square tile, so that a point-in-polygon test only needs the edges near the point.

Level 0 is a single 1024-degree tile centred on the origin, and each level subdivides a tile 8 by 8. Tile widths
are powers of two, so coordinates map to tiles without rounding error.

A tile that intersects a polygon's boundary stores the nearby edges, unclipped. A ray cast east from a point in
the tile also crosses omitted edges; these are represented by vertical sentinel edges far to the east.
Ray casting against the tile's edges therefore gives exactly the same parity as against the whole polygon.
Most points skip ray casting: a small raster stores the result for every pixel that no edge intersects.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placeweave.kernels.arrays import (
    cross,
    envelopes,
    expand_ranges,
    floor,
    offsets,
    segment_distance,
)
from placeweave.kernels.wkb import Outlines, iter_chunks

GRID_EXTENT = 1024.0
SPLIT_FACTOR = 8
KEY_BITS = 28
OUTLINE_LEVELS = range(2, 7)
# A tile is subdivided if it has more edges than this, or is much larger than its polygons.
EDGES_PER_TILE = 128
# Raster resolution of a tile, and the number of latitude bands its edges are bucketed into.
PIXELS_PER_SIDE = 16
BANDS_PER_TILE = 8
# A pixel is one byte with two bits per outline. All bits are set if an edge intersects it.
MAX_OUTLINES = 4
UNDECIDED = 255

_FAR_DISTANCE = 1e6
_EPSILON = 1e-9
# The owner field is encoded as polygon index * MAX_OUTLINES + outline index.
_EDGE_RECORD = np.dtype([("low", "<c16"), ("high", "<c16"), ("owner", "<i4")])


def tile_width(level: int) -> float:
    """Return the tile width in degrees at the given level."""
    return GRID_EXTENT / SPLIT_FACTOR**level


class _Edges(NamedTuple):
    """Polygon edges, each oriented from its lower to its upper endpoint."""

    low: np.ndarray
    high: np.ndarray
    margin: np.ndarray


class _Tiles(NamedTuple):
    """The tiles of one level. A piece is a (tile, polygon) pair, and an entry is a (piece, edge) pair."""

    level: int
    area: np.ndarray
    column: np.ndarray
    row: np.ndarray
    inside: np.ndarray
    piece_tile: np.ndarray
    piece_polygon: np.ndarray
    piece_odd: (
        np.ndarray
    )  # crossing parity of the omitted edges east of the tile, at its southern latitude
    entry_piece: np.ndarray
    entry_edge: np.ndarray

    def where(self, tile_mask: np.ndarray) -> "_Tiles":
        piece_mask = tile_mask[self.piece_tile]
        entry_mask = piece_mask[self.entry_piece]
        return _Tiles(
            self.level,
            *(
                values[tile_mask]
                for values in (self.area, self.column, self.row, self.inside)
            ),
            _ranks(tile_mask)[self.piece_tile[piece_mask]],
            self.piece_polygon[piece_mask],
            self.piece_odd[piece_mask],
            _ranks(piece_mask)[self.entry_piece[entry_mask]],
            self.entry_edge[entry_mask],
        )

    def entry_corners(self) -> np.ndarray:
        """Return the south-west corner of each entry's tile."""
        corner = (self.column + 1j * self.row) * tile_width(self.level) - (
            1 + 1j
        ) * GRID_EXTENT / 2
        return corner[self.piece_tile][self.entry_piece]


def tile_outlines(
    outlines: Outlines, margins: list[float]
) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """Tile areas that have one outline per margin, stored in consecutive rows.

    Yields, per level, the area index of each tile and the columns tile, inside, raster and bands.
    ``inside`` has bit ``2 * v`` set where outline ``v`` covers the whole tile.
    """
    shells = outlines.shells()
    polygon_area, variant = np.divmod(outlines.ring_row[shells], len(margins))
    margin = np.take(margins, variant)
    edge_starts = outlines.edge_starts()
    edge_polygon = _ranks(shells)[outlines.vertex_ring()[edge_starts]]
    start = outlines.vertices[edge_starts]
    end = outlines.vertices[edge_starts + 1]
    is_upward = start.imag <= end.imag
    edges = _Edges(
        np.where(is_upward, start, end),
        np.where(is_upward, end, start),
        margin[edge_polygon] + _EPSILON,
    )
    xmin, xmax, ymin, ymax = envelopes(
        outlines.vertices, outlines.ring_starts[:-1][shells]
    )
    extent = np.maximum(xmax - xmin, ymax - ymin) + 2 * margin

    areas = np.arange(outlines.rows // len(margins))
    polygons = np.arange(len(variant))
    tiles = _Tiles(
        level=0,
        area=areas,
        column=np.zeros_like(areas),
        row=np.zeros_like(areas),
        inside=np.zeros_like(areas),
        piece_tile=polygon_area,
        piece_polygon=polygons,
        piece_odd=np.zeros_like(polygons, bool),
        entry_piece=edge_polygon,
        entry_edge=np.arange(len(edge_starts)),
    )
    while len(tiles.area):
        tiles = _subdivide_tiles(tiles, edges, variant)
        if tiles.level not in OUTLINE_LEVELS:
            continue
        size = tile_width(tiles.level)
        too_many_edges = (
            np.bincount(tiles.piece_tile[tiles.entry_piece], minlength=len(tiles.area))
            > EDGES_PER_TILE
        )
        max_extent = np.zeros(len(tiles.area))
        np.maximum.at(max_extent, tiles.piece_tile, extent[tiles.piece_polygon])
        oversized = (tiles.inside == 0) & (size > 3 * max_extent)
        needs_split = (too_many_edges & (size > 2 * max(margins)) | oversized) & (
            tiles.level < OUTLINE_LEVELS[-1]
        )
        leaves = tiles.where(~needs_split)
        tiles = tiles.where(needs_split)
        key = pa.array(
            leaves.level << 2 * KEY_BITS | leaves.column << KEY_BITS | leaves.row
        )
        inside = pa.array(leaves.inside, pa.int32())
        yield leaves.area, [
            key,
            inside,
            _build_rasters(leaves, edges, variant),
            _build_bands(leaves, edges, variant, margin),
        ]


def locate_points(
    points: np.ndarray, bands: pa.Array, margins: list[float]
) -> np.ndarray:
    """Test each point against the edges in its band and return a bitmask, or 0 for a null band.

    For outline ``v``, bit ``2 * v`` is set if the point is inside a polygon, and the next bit if it is on an edge
    or within the margin of one. Bands are processed in chunks, as a whole batch may lie on a detailed boundary.
    """
    return np.concatenate(
        [_locate(points[rows], bands[rows], margins) for rows in iter_chunks(bands)]
    )


def _locate(points: np.ndarray, bands: pa.Array, margins: list[float]) -> np.ndarray:
    valid_rows = np.flatnonzero(bands.is_valid())
    _, offset_buffer, data_buffer = (
        bands.take(valid_rows).cast(pa.large_binary()).buffers()
    )
    row = np.repeat(
        valid_rows,
        np.diff(np.frombuffer(offset_buffer, np.int64, len(valid_rows) + 1))
        // _EDGE_RECORD.itemsize,
    )
    edges = np.frombuffer(data_buffer, _EDGE_RECORD, len(row))
    point = points[row]
    low = edges["low"]
    high = edges["high"]
    variant = edges["owner"] % MAX_OUTLINES

    crosses_ray = (
        (low.imag <= point.imag)
        & (point.imag < high.imag)
        & (cross(high - low, point - low) > 0)
    )
    within_margin = segment_distance(point, low, high) <= np.take(margins, variant)
    piece_starts = np.flatnonzero(
        np.diff(row, prepend=-1) | np.diff(edges["owner"], prepend=-1)
    )
    flags = np.logical_xor.reduceat(
        crosses_ray, piece_starts
    ) + 2 * np.logical_or.reduceat(within_margin, piece_starts)
    hits = np.zeros(len(points), np.int64)
    np.bitwise_or.at(hits, row[piece_starts], flags << 2 * variant[piece_starts])
    return hits


def _subdivide_tiles(tiles: _Tiles, edges: _Edges, variant: np.ndarray) -> _Tiles:
    """Subdivide every tile, keeping the children that intersect an edge or are covered by a polygon."""
    num_children = SPLIT_FACTOR * SPLIT_FACTOR
    parity, has_edges, first_child, last_child, entry = _overlay_grid(
        tiles, edges, SPLIT_FACTOR
    )
    range_index, entry_child = expand_ranges(first_child, last_child)
    child_tile = (
        tiles.piece_tile[:, None] * num_children + np.arange(num_children)
    ).ravel()
    inside = np.repeat(tiles.inside, num_children)
    covered = np.flatnonzero(parity & ~has_edges)
    np.bitwise_or.at(
        inside,
        child_tile[covered],
        1 << 2 * variant[tiles.piece_polygon[covered // num_children]],
    )
    keep_mask = inside != 0
    keep_mask[child_tile[has_edges]] = True
    parent, child_index = np.divmod(np.flatnonzero(keep_mask), num_children)
    return _Tiles(
        tiles.level + 1,
        tiles.area[parent],
        tiles.column[parent] * SPLIT_FACTOR + child_index % SPLIT_FACTOR,
        tiles.row[parent] * SPLIT_FACTOR + child_index // SPLIT_FACTOR,
        inside[keep_mask],
        _ranks(keep_mask)[child_tile[has_edges]],
        tiles.piece_polygon[np.flatnonzero(has_edges) // num_children],
        parity[has_edges],
        _ranks(has_edges)[entry_child],
        tiles.entry_edge[entry[range_index]],
    )


def _overlay_grid(
    tiles: _Tiles, edges: _Edges, divisions: int
) -> tuple[np.ndarray, ...]:
    """Overlay a grid of ``divisions`` by ``divisions`` squares on every piece.

    Returns each square's crossing parity and whether an edge intersects it, followed by the first square,
    last square and entry index for each grid row that an entry intersects.
    """
    size = tile_width(tiles.level) / divisions
    corner = tiles.entry_corners()
    low, high, margin = (values[tiles.entry_edge] for values in edges)

    # Expand each edge to the grid rows it intersects, and compute its column range in each row.
    entry, row = expand_ranges(
        np.maximum(floor((low.imag - margin - corner.imag) / size), 0),
        np.minimum(floor((high.imag + margin - corner.imag) / size), divisions - 1),
    )
    low = low[entry]
    high = high[entry]
    margin = margin[entry]
    corner = corner[entry]
    south = corner.imag + row * size
    dy = np.maximum(high.imag - low.imag, 1e-100)
    start_dx = np.clip((south - margin - low.imag) / dy, 0, 1) * (high.real - low.real)
    end_dx = np.clip((south + size + margin - low.imag) / dy, 0, 1) * (
        high.real - low.real
    )
    west = np.clip(
        floor((low.real - corner.real + np.minimum(start_dx, end_dx) - margin) / size),
        0,
        divisions,
    )
    east = np.minimum(
        floor((low.real - corner.real + np.maximum(start_dx, end_dx) + margin) / size),
        divisions - 1,
    )
    scanline = tiles.entry_piece[entry] * divisions + row

    # Each grid row is one bitmask. A square's parity is the piece's parity at that latitude, flipped by every
    # edge of the piece that passes east of the square.
    piece, flip_lat = _parity_flips(tiles, edges)
    first_row = (
        -floor(-flip_lat / size)
        + int(GRID_EXTENT / 2 / size)
        - tiles.row[tiles.piece_tile[piece]] * divisions
    )
    flips = np.zeros((len(tiles.piece_tile), divisions + 1), np.int64)
    flips[tiles.piece_odd, 0] = -1
    np.bitwise_xor.at(flips, (piece, first_row), -1)
    parity = np.bitwise_xor.accumulate(flips[:, :divisions], axis=1).ravel()
    crosses_scanline = (low.imag <= south) & (south < high.imag)
    np.bitwise_xor.at(
        parity, scanline[crosses_scanline], (1 << west[crosses_scanline]) - 1
    )
    has_edges = np.zeros_like(parity)
    np.bitwise_or.at(
        has_edges, scanline, (1 << np.maximum(east + 1, west)) - (1 << west)
    )
    parity, has_edges = (
        np.unpackbits(
            masks.astype(f"<u{divisions // 8}").view(np.uint8), bitorder="little"
        ).view(bool)
        for masks in (parity, has_edges)
    )
    return (
        parity,
        has_edges,
        scanline * divisions + west,
        scanline * divisions + east,
        entry,
    )


def _parity_flips(tiles: _Tiles, edges: _Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece indices and latitudes at which the crossing parity of the omitted edges flips.

    A flip occurs where a retained edge joins an omitted edge at a vertex due east of the tile.
    """
    size = tile_width(tiles.level)
    corner = tiles.entry_corners()
    candidates = []
    for vertex in (edges.low[tiles.entry_edge], edges.high[tiles.entry_edge]):
        due_east = (
            (vertex.real > corner.real + size)
            & (vertex.imag > corner.imag)
            & (vertex.imag < corner.imag + size)
        )
        candidates.append(tiles.entry_piece[due_east] + 1j * vertex.imag[due_east])
    flips, counts = np.unique(np.concatenate(candidates), return_counts=True)
    flips = flips[counts % 2 == 1]
    return flips.real.astype(np.int64), flips.imag


def _build_rasters(tiles: _Tiles, edges: _Edges, variant: np.ndarray) -> pa.Array:
    """Rasterize each tile that has edges: one byte of coverage bits or ``UNDECIDED`` per pixel, eight per int64."""
    parity, has_edges = (
        mask.reshape(-1, PIXELS_PER_SIDE * PIXELS_PER_SIDE)
        for mask in _overlay_grid(tiles, edges, PIXELS_PER_SIDE)[:2]
    )
    bits = (1 << 2 * variant[tiles.piece_polygon]).astype(np.uint8)
    pixels = (
        parity * bits[:, None]
        | has_edges * np.uint8(UNDECIDED)
        | tiles.inside[tiles.piece_tile, None].astype(np.uint8)
    )
    order = np.argsort(tiles.piece_tile, kind="stable")
    piece_counts = np.bincount(tiles.piece_tile, minlength=len(tiles.area))
    merged = np.bitwise_or.reduceat(
        pixels.view("<i8")[order], offsets(piece_counts[piece_counts > 0])[:-1]
    )
    return pa.ListArray.from_arrays(
        offsets(piece_counts > 0) * merged.shape[1], merged.ravel()
    )


def _build_bands(
    tiles: _Tiles, edges: _Edges, variant: np.ndarray, margin: np.ndarray
) -> pa.Array:
    """Bucket each tile's edges by latitude band, as packed records. Tiles without edges have no bands."""
    flip_piece, flip_lat = _parity_flips(tiles, edges)
    odd_piece = np.flatnonzero(tiles.piece_odd)
    sentinel_low = _FAR_DISTANCE + 1j * np.concatenate(
        [flip_lat, np.full(len(odd_piece), -_FAR_DISTANCE)]
    )
    low = np.concatenate([edges.low[tiles.entry_edge], sentinel_low])
    high = np.concatenate(
        [
            edges.high[tiles.entry_edge],
            np.full(len(sentinel_low), _FAR_DISTANCE + 1j * _FAR_DISTANCE),
        ]
    )
    piece = np.concatenate([tiles.entry_piece, flip_piece, odd_piece])
    tile = tiles.piece_tile[piece]
    polygon = tiles.piece_polygon[piece]
    size = tile_width(tiles.level)

    south = tiles.row[tile] * size - GRID_EXTENT / 2
    padding = margin[polygon] + _EPSILON
    edge, band = expand_ranges(
        np.maximum(floor((low.imag - padding - south) * (BANDS_PER_TILE / size)), 0),
        np.minimum(
            floor((high.imag + padding - south) * (BANDS_PER_TILE / size)),
            BANDS_PER_TILE - 1,
        ),
    )
    has_edges = np.bincount(tiles.piece_tile, minlength=len(tiles.area)) > 0
    band += (_ranks(has_edges)[tile] * BANDS_PER_TILE)[edge]
    edge = edge[np.argsort(band * len(variant) + polygon[edge], kind="stable")]
    records = np.rec.fromarrays(
        [low, high, (polygon * MAX_OUTLINES + variant[polygon])], _EDGE_RECORD
    ).take(edge)
    byte_offsets = (
        offsets(np.bincount(band, minlength=has_edges.sum() * BANDS_PER_TILE))
        * _EDGE_RECORD.itemsize
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.view(np.uint8))]
    packed = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        offsets(has_edges) * BANDS_PER_TILE, packed.cast(pa.binary())
    )


def _ranks(mask: np.ndarray) -> np.ndarray:
    """Return the new index of each selected element after filtering by ``mask``."""
    return np.cumsum(mask) - 1
