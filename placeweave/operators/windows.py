"""Spatial range aggregation over many map windows, without joining each window to every point inside it.

Searches cluster where places are dense, so such a join grows quadratically. Instead, each window gets one partial
aggregate per spatial partition that it overlaps, and window-point pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave.functions import planar
from placeweave.functions.outlines import BBOX_COLUMNS, polygon_stats
from placeweave.functions.points import filter_with_position
from placeweave.kernels.arrays import expand_ranges, offsets
from placeweave.operators.boxes import join_partial_overlaps
from placeweave.operators.districts import cogroup_by_spatial_partition
from placeweave.operators.ranking import CONFIDENCE_ORDER
from placeweave.scratch import materialize

# A tile with more positions than this is split into its child tiles.
POSITIONS_PER_TILE = 32_768


def build_search_windows(searches: DataFrame, name: str = "window") -> DataFrame:
    """Keep searches with non-null, correctly ordered bounds and add those bounds as a bounding box struct."""
    return searches.where("xmin <= xmax AND ymin <= ymax").withColumn(
        name, F.expr(planar.make_bbox())
    )


def count_places_in_windows(places: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the number of ``places`` in each search window and the id of the highest-confidence one."""
    points = filter_with_position(places).selectExpr(
        "lon", "lat", "1L AS places", f"{CONFIDENCE_ORDER} AS best"
    )
    partials = compute_partial_aggregates(
        points, build_search_windows(searches), {"places": F.sum, "best": F.min}
    )
    return (
        partials.unionByName(
            searches.selectExpr("search_id", "0L AS places"), allowMissingColumns=True
        )
        .groupBy("search_id")
        .agg(F.sum("places").alias("places"), F.expr("min(best).id AS best_place_id"))
    )


def count_areas_in_windows(areas: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the area envelopes ``overlapping`` each search window and those ``contained`` in it.

    Envelopes are counted by their lower-left corner, then the counts are corrected for partial overlaps.
    """
    stats = (
        areas.select(polygon_stats().alias("size"))
        .where("size IS NOT NULL")
        .select("size.*")
    )
    envelopes = materialize(
        stats.groupBy(F.expr(planar.make_bbox()).alias("box")).agg(
            F.count("*").alias("areas")
        )
    )
    corners = envelopes.selectExpr("box.xmin AS lon", "box.ymin AS lat", "areas")
    windows = build_search_windows(searches)
    corner_counts = compute_partial_aggregates(corners, windows, {"areas": F.sum})
    already_counted = (
        f"if({planar.bbox_contains_point('window', 'box.xmin', 'box.ymin')}, areas, 0)"
    )
    partial_overlaps = join_partial_overlaps(
        windows.select("search_id", "window"), envelopes
    )
    return (
        searches.selectExpr("search_id", "0L AS overlapping", "0L AS contained")
        .union(corner_counts.select("search_id", "areas", "areas"))
        .union(
            partial_overlaps.selectExpr(
                "search_id", f"areas - {already_counted}", f"-{already_counted}"
            )
        )
        .groupBy("search_id")
        .agg(
            F.sum("overlapping").alias("overlapping"),
            F.sum("contained").alias("contained"),
        )
    )


def compute_partial_aggregates(
    points: DataFrame,
    windows: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    on: Sequence[str] = (),
    least: int = 1,
) -> DataFrame:
    """Return partial aggregates per ``search_id`` that together cover every point in its ``window`` exactly once.

    ``aggregations`` maps each value column of ``points`` to the function that merges its partial aggregates: ``F.sum``
    or ``F.min``. Points must also match the window on the join keys in ``on``; a null window key matches any value.
    If all aggregations are ``F.min``, each partition can return up to ``least`` of its smallest values, one per row.
    """
    is_sum = {name: agg_func is F.sum for name, agg_func in aggregations.items()}
    if not set(aggregations.values()) <= ({F.sum, F.min} if least == 1 else {F.min}):
        raise ValueError(
            "shares are merged by sum or min, and only minima can be listed"
        )

    def aggregate_partition(window_table: pa.Table, point_table: pa.Table) -> pa.Table:
        if len(window_table) and len(point_table):
            return _shares(window_table, point_table.sort_by("lon"), is_sum, on, least)
        return pa.table(
            {"search_id": window_table["search_id"][:0]}
            | {name: point_table[name][:0] for name in is_sum}
        )

    schema = StructType(
        [windows.schema["search_id"], *(points.schema[name] for name in aggregations)]
    ).toNullable()
    windows, points = windows.select("search_id", "window", *on), points.select(
        "lon", "lat", *on, *aggregations
    )
    windows = windows.withColumn(
        "search_id", F.col("search_id").cast(schema["search_id"].dataType)
    )
    points = points.withColumns(
        {name: F.col(name).cast(schema[name].dataType) for name in aggregations}
    )
    return cogroup_by_spatial_partition(
        windows, points, POSITIONS_PER_TILE
    ).applyInArrow(aggregate_partition, schema)


def _shares(
    windows: pa.Table,
    points: pa.Table,
    is_sum: Mapping[str, bool],
    on: Sequence[str],
    least: int,
) -> pa.Table:
    """Compute the partial aggregates for one spatial partition. ``points`` must be sorted by ``lon``."""
    sort_indices = {
        name: _argsort_like_spark(points.select([name]))
        for name in is_sum
        if not is_sum[name]
    }
    values = {
        name: (
            points[name].fill_null(0).to_numpy()
            if is_sum[name]
            else sort_indices[name].argsort()
        )
        for name in is_sum
    }
    query_ids, query_matches = _deduplicate_windows(windows, points, on)
    chunks_by_column = {name: [] for name in is_sum}
    sizes = []
    for point_indices in query_matches:
        size = min(len(point_indices), least)
        sizes.append(size)
        for name, chunks in chunks_by_column.items():
            chunk = values[name][point_indices]
            if len(chunk) > size:
                chunk = (
                    chunk.sum(keepdims=True)
                    if is_sum[name]
                    else np.partition(chunk, size - 1)[:size].copy()
                )
            chunks.append(chunk)
    starts = offsets(sizes)
    window_indices, partial_indices = expand_ranges(
        starts[query_ids], starts[query_ids + 1] - 1
    )
    partials = {
        name: np.concatenate(chunks)[partial_indices]
        for name, chunks in chunks_by_column.items()
    }
    minima = {
        name: points[name].take(order[partials[name]])
        for name, order in sort_indices.items()
    }
    return pa.table(
        {"search_id": windows["search_id"].take(window_indices)} | partials | minima
    )


def _deduplicate_windows(
    windows: pa.Table, points: pa.Table, on: Sequence[str]
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Reduce windows to distinct range queries; return each window's query id and each query's point indices.

    ``points`` must be sorted by ``lon``. Bounds are converted to ranks among the points, so all windows that enclose
    the partition and have the same filters map to one query.
    """
    xmin, xmax, ymin, ymax = (
        pc.struct_field(windows["window"], side).to_numpy() for side in BBOX_COLUMNS
    )
    lon, (lat, lat_ranks) = points["lon"].to_numpy(), np.unique(
        points["lat"].to_numpy(), return_inverse=True
    )
    lon_bounds = lon.searchsorted(xmin), lon.searchsorted(xmax, "right")
    bounds = *lon_bounds, lat.searchsorted(ymin), lat.searchsorted(ymax, "right")
    wildcard = -1
    no_match = -2
    point_codes = []
    window_codes = []
    for name in on:
        categories = pc.unique(points[name])
        point_codes.append(pc.index_in(points[name], categories).to_numpy())
        window_codes.append(
            pc.if_else(
                windows[name].is_null(),
                wildcard,
                pc.index_in(windows[name], categories).fill_null(no_match),
            )
        )
    queries, query_ids = np.unique(
        np.column_stack([*window_codes, *bounds]), axis=0, return_inverse=True
    )

    def iter_matching_indices() -> Iterator[np.ndarray]:
        for filters, query_group in groupby(
            queries.tolist(), lambda query: query[: len(on)]
        ):
            mask = np.ones(len(points), bool)
            for codes, code in zip(point_codes, filters):
                if code != wildcard:
                    mask &= codes == code
            indices = np.flatnonzero(mask)
            ranks = lat_ranks[indices]
            for *_, west, east, south, north in query_group:
                lon_slice = slice(*indices.searchsorted((west, east)))
                yield indices[lon_slice].compress(
                    (south <= ranks[lon_slice]) & (ranks[lon_slice] < north)
                )

    return query_ids.ravel(), iter_matching_indices()


def _argsort_like_spark(values: pa.Table) -> np.ndarray:
    """Return the indices that sort a column of scalars or flat structs in Spark's sort order."""
    fields = values.flatten()
    sort_keys = [(index, "ascending") for index in range(fields.num_columns)]
    return pc.sort_indices(fields, sort_keys, null_placement="at_start").to_numpy()
