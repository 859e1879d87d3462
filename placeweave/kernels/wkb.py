"""Convert between well-known binary (WKB) and coordinate arrays."""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeweave.kernels.arrays import cross, offsets

POINT, LINE, POLYGON, MULTIPOINT, MULTILINE, MULTIPOLYGON, COLLECTION = range(1, 8)
SRID_FLAG = 0x20000000
SRID = 4326

# Supported point headers: either byte order, without an SRID or with SRID 4326.
POINT_HEADERS = tuple(
    bytes.fromhex(text)
    for text in ("0101000000", "0000000001", "0101000020E6100000", "0020000001000010E6")
)

# Process outlines in chunks of about 65,000 vertices, which keeps the temporary arrays in cache.
CHUNK_BYTES = 1 << 20


class Outlines(NamedTuple):
    """The polygons of a batch of rows. Rings are closed, and the first ring of a polygon is its shell."""

    vertices: np.ndarray  # x + iy
    ring_starts: np.ndarray
    ring_polygon: np.ndarray
    ring_row: np.ndarray
    rows: int

    def vertex_ring(self) -> np.ndarray:
        """Return the ring index of each vertex."""
        return np.repeat(np.arange(len(self.ring_row)), np.diff(self.ring_starts))

    def shells(self) -> np.ndarray:
        """Return a mask of the rings that are shells (exterior rings)."""
        return np.diff(self.ring_polygon, prepend=-1) != 0

    def edge_starts(self) -> np.ndarray:
        """Return the index of each edge's start vertex: every vertex except the last of each ring."""
        return np.delete(np.arange(len(self.vertices)), self.ring_starts[1:] - 1)

    def ring_areas(self) -> np.ndarray:
        """Return the signed area of each ring, positive for counter-clockwise rings."""
        ring = self.vertex_ring()
        relative = self.vertices - self.vertices[self.ring_starts[ring]]
        return (
            np.bincount(
                ring[:-1], cross(relative[:-1], relative[1:]), len(self.ring_row)
            )
            / 2
        )

    def keeping(self, keep_mask: np.ndarray) -> "Outlines":
        """Filter vertices by mask, dropping rings left with fewer than four and the holes of dropped shells."""
        ring, shells = self.vertex_ring(), self.shells()
        sizes = np.bincount(ring[keep_mask], minlength=len(self.ring_row))
        is_valid = (sizes >= 4) & (sizes >= 4)[shells][np.cumsum(shells) - 1]
        vertices = self.vertices[keep_mask & is_valid[ring]]
        return Outlines(
            vertices,
            offsets(sizes[is_valid]),
            self.ring_polygon[is_valid],
            self.ring_row[is_valid],
            self.rows,
        )

    def without_repeats(self) -> "Outlines":
        """Remove consecutive duplicate vertices."""
        keep_mask = np.diff(self.vertices, prepend=np.nan) != 0
        keep_mask[self.ring_starts[:-1]] = True
        return self.keeping(keep_mask)


def decode_points(geometry: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode well-formed 2-D points into x and y arrays, with NaN for any other value."""
    coordinates = np.full((len(geometry), 2), np.nan)
    sizes = _byte_lengths(geometry)
    for header in POINT_HEADERS:
        size = len(header) + 16
        has_header = (
            pc.starts_with(geometry, header)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        rows = np.flatnonzero(has_header & (sizes == size))
        if len(rows):
            data_buffer = geometry.take(rows).buffers()[2]
            dtype = "<f8" if header[0] else ">f8"
            coordinates[rows] = np.ndarray(
                (len(rows), 2), dtype, data_buffer, len(header), (size, 8)
            )
    return coordinates[:, 0], coordinates[:, 1]


def iter_chunks(geometry: pa.Array, bytes_per_row: int = 0) -> Iterator[slice]:
    """Split a batch into row slices of about ``CHUNK_BYTES``, counting each row's geometry plus ``bytes_per_row``."""
    split_indices = (
        np.flatnonzero(
            np.diff(
                offsets(_byte_lengths(geometry) + bytes_per_row)[:-1] // CHUNK_BYTES
            )
        )
        + 1
    )
    bounds = [0, *split_indices.tolist(), len(geometry)]
    return map(slice, bounds, bounds[1:])


def decode_outlines(values: Sequence[bytes | None]) -> Outlines:
    """Decode the polygons in each WKB value. Nulls, points and lines produce no polygons."""
    rings, ring_polygon, ring_row = [], [], []
    for row, value in enumerate(values):
        for geom_type, _, coord_arrays in (
            _iter_parts(value) if value is not None else ()
        ):
            if geom_type == POLYGON:
                coord_arrays = [coords for coords in coord_arrays if len(coords)]
                ring_polygon += [len(rings)] * len(coord_arrays)
                ring_row += [row] * len(coord_arrays)
                rings += coord_arrays
    vertices = np.concatenate([np.empty(0), *rings], dtype=np.float64).view(
        np.complex128
    )
    starts = offsets(np.array([len(ring) // 2 for ring in rings], np.int64))
    return Outlines(
        vertices,
        starts,
        np.array(ring_polygon, np.int64),
        np.array(ring_row, np.int64),
        len(values),
    )


def encode_outlines(outlines: Outlines) -> list[bytes | None]:
    """Encode each row as a little-endian WKB MultiPolygon, or None if it has no polygons."""
    rows = [[] for _ in range(outlines.rows)]
    rings = np.split(outlines.vertices, outlines.ring_starts[1:-1])
    for row, is_shell, ring in zip(
        outlines.ring_row.tolist(), outlines.shells().tolist(), rings
    ):
        if is_shell:
            rows[row].append([])
        rows[row][-1].append(ring)
    return [
        (
            struct.pack("<BII", 1, MULTIPOLYGON, len(row))
            + b"".join(map(encode_polygon, row))
            if row
            else None
        )
        for row in rows
    ]


def encode_polygon(rings: Sequence[np.ndarray]) -> bytes:
    body = b"".join(
        struct.pack("<I", len(ring)) + ring.astype("<c16").tobytes() for ring in rings
    )
    return struct.pack("<BII", 1, POLYGON, len(rings)) + body


def to_little_endian(value: bytes) -> bytes | None:
    """Re-encode a geometry as plain little-endian WKB. Return None if it is not a 2-D geometry in SRID 4326."""
    chunks = []
    try:
        for geom_type, count, coord_arrays in _iter_parts(value):
            chunks.append(
                struct.pack("<BI", 1, geom_type)
                if geom_type == POINT
                else struct.pack("<BII", 1, geom_type, count)
            )
            for coords in coord_arrays:
                if geom_type == POLYGON:
                    chunks.append(struct.pack("<I", len(coords) // 2))
                chunks.append(coords.astype("<f8").tobytes())
    except (ValueError, struct.error):
        return None
    return b"".join(chunks)


def _byte_lengths(geometry: pa.Array) -> np.ndarray:
    return pc.binary_length(geometry).fill_null(0).to_numpy()


def _iter_parts(value: bytes) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Yield the type, element count and coordinate arrays of a geometry and each nested geometry."""
    offset, pending = 0, 1

    def read_uint32() -> int:
        nonlocal offset
        offset += 4
        return struct.unpack_from(byte_order + "I", value, offset - 4)[0]

    def read_coordinates(num_points: int) -> np.ndarray:
        nonlocal offset
        offset += 16 * num_points
        return np.frombuffer(
            value, byte_order + "f8", 2 * num_points, offset - 16 * num_points
        )

    while pending:
        byte_order = {b"\0": ">", b"\1": "<"}.get(value[offset : offset + 1])
        if byte_order is None:
            raise ValueError("WKB without a byte order mark")
        offset, pending = offset + 1, pending - 1
        geom_type = read_uint32()
        if geom_type & SRID_FLAG and read_uint32() == SRID:
            geom_type ^= SRID_FLAG
        if not POINT <= geom_type <= COLLECTION:
            raise ValueError(
                f"WKB type {geom_type:#x} is no 2-D geometry in SRID {SRID}"
            )
        count = 1 if geom_type == POINT else read_uint32()
        if geom_type == POLYGON:
            yield geom_type, count, [
                read_coordinates(read_uint32()) for _ in range(count)
            ]
        elif geom_type in (POINT, LINE):
            yield geom_type, count, [read_coordinates(count)]
        else:
            pending += count
            yield geom_type, count, []
    if offset != len(value):
        raise ValueError("bytes left over after the WKB geometry")
