"""The point-in-polygon spatial join used by most jobs.

Outlines are tiled once, with finer tiles where they are more detailed, and points are equi-joined on the tile
key. An area's tiles never overlap, so each point-area pair is emitted once and needs no deduplication.
Containment is planar; it includes boundaries and excludes the interiors of holes.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave.functions import planar
from placeweave.functions.evaluation import apply_arrow_udf, evaluate_once
from placeweave.functions.points import filter_with_position
from placeweave.functions.tiles import (
    tile_level,
    pixel_index,
    tile_bbox,
    with_point_tiles,
)
from placeweave.kernels.tiling import (
    BANDS_PER_TILE,
    MAX_OUTLINES,
    OUTLINE_LEVELS,
    PIXELS_PER_SIDE,
    UNDECIDED,
    tile_outlines,
    locate_points,
)
from placeweave.kernels.wkb import iter_chunks, decode_outlines
from placeweave.scratch import materialize, materialize_with_metrics
from placeweave.sizing import join_strategy, row_bytes, repartition_for_compute
from placeweave.skew import salted_join

# In a shuffle join, a tile with more points than this is salted: it is replicated and its points are split up.
POINTS_PER_SHARE = 250_000
# Per-area overhead added when chunking batches, since even an outline with few vertices produces several tiles.
_BYTES_PER_AREA = 2048
_TILE_FIELDS = "tile long, inside int, raster array<long>, bands array<binary>"


@dataclass(frozen=True)
class Outline:
    """A geometry variant of an area: a WKB expression over its row, buffered by ``margin`` degrees.

    No buffered polygon is built. A point matches if it is covered or within the margin of an edge.
    """

    geometry: Column | str = "geometry"
    margin: float = 0.0


def is_covered(outline_index: int = 0) -> Column:
    """Return whether the outline at the given index matched. Applies to the output of ``covering``."""
    return F.expr(f"(hits & {3 << 2 * outline_index}) != 0")


def on_boundary(outline_index: int = 0) -> Column:
    """Return whether the point lies on an edge of the given outline or within its margin.

    Applies to the output of ``covering``.
    """
    return F.expr(f"(hits & {2 << 2 * outline_index}) != 0")


def covering(
    points: DataFrame,
    areas: DataFrame,
    outlines: Sequence[Outline] = (Outline(),),
    on: Sequence[str] = (),
    carry: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join points to the areas that cover them, returning the columns of both sides and the ``hits`` bitmask.

    ``points`` requires ``lon`` and ``lat``, and ``areas`` requires ``geometry``. Up to four outlines per area can
    be tested in one pass. ``on`` lists additional join keys, and ``carry`` lists the area columns to keep, by
    default all except the geometry. If a ``weight`` column is given, otherwise identical points may be aggregated
    into one row with their weights summed.
    """
    return OutlineIndex(areas, outlines, carry).covering(points, on, weight)


class OutlineIndex:
    """A materialized tile index of areas, for large or repeated joins.

    The size of each level is measured during materialization. As many levels as fit are broadcast, coarsest first
    because their few keys are the hottest. The remaining levels use a shuffle join that salts skewed tiles.
    """

    def __init__(
        self,
        areas: DataFrame,
        outlines: Sequence[Outline] = (Outline(),),
        carry: Sequence[str] | None = None,
    ):
        tiles = build_outline_tiles(areas, outlines, carry)
        level = F.expr(tile_level("tile"))
        row_size = row_bytes(tiles)
        tiles, metrics = materialize_with_metrics(
            tiles,
            extent=F.expr(planar.bbox_union_agg(tile_bbox("tile"))),
            **{
                f"bytes_{n}": F.sum(F.when(level == n, row_size))
                for n in OUTLINE_LEVELS
            },
        )
        bytes_by_level = {
            n: metrics[f"bytes_{n}"] for n in OUTLINE_LEVELS if metrics[f"bytes_{n}"]
        }
        self._levels_by_strategy = defaultdict(list)
        for n, cumulative_bytes in zip(
            bytes_by_level, accumulate(bytes_by_level.values())
        ):
            self._levels_by_strategy[join_strategy(cumulative_bytes)].append(n)
        self._tiles = tiles
        self._outlines = outlines
        self._extent = metrics["extent"]

    def covering(
        self, points: DataFrame, on: Sequence[str] = (), weight: str | None = None
    ) -> DataFrame:
        """Join points to the indexed areas, as in the ``covering`` function. Supports streaming ``points``."""
        xmin, xmax, ymin, ymax = self._extent
        # Literal bounds allow predicate pushdown when the source table stores lon and lat.
        points = points.where(
            F.col("lon").between(xmin, xmax) & F.col("lat").between(ymin, ymax)
        )
        if "merge" in self._levels_by_strategy and not points.isStreaming:
            points = materialize(points)
        matches = []
        for strategy, levels in (
            self._levels_by_strategy or {"broadcast": list(OUTLINE_LEVELS)}
        ).items():
            tiles = self._tiles.where(F.expr(tile_level("tile")).isin(levels))
            probes = points
            if weight and strategy != "broadcast":
                probes = points.groupBy(*points.drop(weight).columns).agg(
                    F.sum(weight).alias(weight)
                )
            tiled_points = with_point_tiles(filter_with_position(probes), levels)
            join_keys = ["tile", *on]
            if strategy == "broadcast" or points.isStreaming:
                candidates = tiled_points.join(tiles.hint(strategy), join_keys)
            else:
                candidates = salted_join(
                    tiled_points,
                    tiles,
                    join_keys,
                    spread_by=["lon", "lat"],
                    rows_per_share=POINTS_PER_SHARE,
                    strategy=strategy,
                )
            matches.append(_resolve_containment(candidates, self._outlines))
        return reduce(DataFrame.union, matches)


def build_outline_tiles(
    areas: DataFrame, outlines: Sequence[Outline], carry: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per area and tile intersected by any of the area's outlines."""
    if not 1 <= len(outlines) <= MAX_OUTLINES:
        raise ValueError(
            f"one join tests 1 to {MAX_OUTLINES} outlines per area, not {len(outlines)}"
        )
    carry_schema = (
        areas.drop("geometry") if carry is None else areas.select(*carry)
    ).schema
    schema = StructType(carry_schema.fields + StructType.fromDDL(_TILE_FIELDS).fields)
    # Outlines that differ only in margin share a geometry column so that it is computed once.
    shapes = {id(outline.geometry): outline.geometry for outline in outlines}
    shape_columns = [
        f"shape_{list(shapes).index(id(outline.geometry))}" for outline in outlines
    ]
    output_columns, carry = schema.names, carry_schema.names
    margins = [float(outline.margin) for outline in outlines]

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[chunk] for chunk in iter_chunks(batch["shape_0"], _BYTES_PER_AREA)
            ):
                wkbs = [
                    shape
                    for row in zip(*(rows[name].to_pylist() for name in shape_columns))
                    for shape in row
                ]
                for area_indices, tile_arrays in tile_outlines(
                    decode_outlines(wkbs), margins
                ):
                    yield pa.RecordBatch.from_arrays(
                        [rows[name].take(area_indices) for name in carry] + tile_arrays,
                        output_columns,
                    )

    # Any uniform partitioning works, and the trailing vertices are cheap to hash.
    partitioned = repartition_for_compute(
        areas.where("geometry IS NOT NULL"), F.substring("geometry", -64, 64), *carry
    )
    geometries = partitioned.select(*carry, *shapes.values()).toDF(
        *carry, *dict.fromkeys(shape_columns)
    )
    return geometries.mapInArrow(tile_batches, schema)


def _resolve_containment(
    candidates: DataFrame, outlines: Sequence[Outline]
) -> DataFrame:
    """Look up each point in its tile's raster, falling back to ray casting only for undecided pixels.

    Edge crossings are counted in NumPy because Spark interprets array lambdas, which is many times slower.
    """
    margins = [float(outline.margin) for outline in outlines]

    def compute_hits(lon: pa.Array, lat: pa.Array, bands: pa.Array) -> pa.Array:
        return pa.array(
            locate_points(lon.to_numpy() + 1j * lat.to_numpy(), bands, margins),
            pa.int32(),
        )

    raster_lookup_sql = "coalesce(int(shiftright(get(raster, shiftright(pixel, 3)), 8 * (pixel & 7)) & 255), inside)"
    band_sql = f"if(known = {UNDECIDED}, bands[int(pixel div {PIXELS_PER_SIDE * PIXELS_PER_SIDE // BANDS_PER_TILE})], NULL)"
    return (
        candidates.withColumn("pixel", F.expr(pixel_index(tile_level("tile"))))
        .withColumn("known", evaluate_once(F.expr(raster_lookup_sql)))
        .where("known != 0")
        .withColumn("band", evaluate_once(F.expr(band_sql)))
        .withColumn("hits", apply_arrow_udf(compute_hits, "int", "lon", "lat", "band"))
        .selectExpr(
            "* EXCEPT (tile, inside, raster, bands, pixel, known, band, hits)",
            f"if(known = {UNDECIDED}, inside | hits, known) AS hits",
        )
        .where("hits != 0")
    )
