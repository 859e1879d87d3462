"""Test the peak memory usage per batch of the containment join."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from placeweave.kernels.tiling import tile_outlines, locate_points
from placeweave.kernels.wkb import decode_outlines
from tests.builders import polygon, square, random_ring


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_locating_points_near_complex_boundary_uses_bounded_memory():
    ring = random_ring(random.Random(1), 85.01, 5.01, 0.005, 400)
    tiles = tile_outlines(decode_outlines([polygon(ring)]), [0.01])
    largest_band = max(
        (band for _, columns in tiles for band in columns[-1].flatten().to_pylist()),
        key=len,
    )
    points = np.full(6000, 85.01 + 5.01j)
    bands = pa.array([largest_band, largest_band, None] * 2000)
    hits, peak_bytes = measure_peak_memory(lambda: locate_points(points, bands, [0.01]))
    assert hits.tolist() == [3, 3, 0] * 2000
    assert peak_bytes < 20 << 20


def test_buffering_small_polygons_does_not_materialize_every_buffer_pixel():
    outlines = decode_outlines([polygon(square(n / 10, 5, 0.015)) for n in range(1000)])
    tiled_areas, peak_bytes = measure_peak_memory(
        lambda: {area for areas, _ in tile_outlines(outlines, [0.01]) for area in areas}
    )
    assert tiled_areas == set(range(1000))
    assert peak_bytes < 30 << 20
