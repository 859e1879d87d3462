"""Density-based clustering of built-up areas: DBSCAN over places, and connected regions of dense H3 cells.

DBSCAN uses a grid (Gunawan, 2013) with squares small enough that all places in a square are neighbours. A square
with enough places therefore needs no distance checks, and clusters are connected components of squares. Places
are deduplicated by position, and points are compared pairwise only when one of the two squares has few of them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions import planar
from placeweave.functions.cells import adjacent, point_to_cell
from placeweave.functions.points import filter_with_position, get_position
from placeweave.operators.components import connected_components
from placeweave.operators.proximity import (
    with_grid_tile,
    explode_to_nearby_tiles,
    square_key_sql,
)
from placeweave.scratch import materialize, materialize_with_metrics, release
from placeweave.skew import salted_join, with_group_totals

# Two squares are compared point by point only if one of them has at most this many distinct points.
SPOTS_PER_SQUARE = 128
# Side length of a square as a fraction of the radius; just under 1 / sqrt(2).
_SQUARE_SIDE = 0.7
# Each refinement subdivides boxes 4 x 4. After this many, they are narrower than the coordinate precision.
_REFINEMENTS = 22
_POINT_COLUMNS = ("lon", "lat", "first_id")


def density_clusters(places: DataFrame, radius: float, min_places: int) -> DataFrame:
    """Return each place's DBSCAN ``role`` (core, border or noise) and ``cluster_id``.

    The cluster id is the smallest id among its core places. A border place near several clusters takes the smallest.
    """
    positions = filter_with_position(places).select("id", "lon", "lat")
    distinct_points = materialize(
        positions.groupBy("lon", "lat")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("square", F.expr(square_key_sql(*_grid_coordinates_sql(radius))))
    )
    cores, non_cores = _split_core_points(distinct_points, radius, min_places)
    cores = _assign_cluster_ids(cores, radius)
    non_core_labels = (
        _join_within_radius(non_cores, cores, radius)
        .select(*_POINT_COLUMNS, "other.cluster_id")
        .unionByName(non_cores, allowMissingColumns=True)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    labels = cores.selectExpr("lon", "lat", "'core' AS role", "cluster_id").union(
        non_core_labels.selectExpr(
            "lon", "lat", "if(cluster_id IS NULL, 'noise', 'border')", "cluster_id"
        )
    )
    key_counts = distinct_points.withColumnRenamed("copies", "count")
    labelled = salted_join(
        positions, labels, ["lon", "lat"], sizes=key_counts, spread_by=["id"]
    )
    return labelled.selectExpr("id AS place_id", "role", "cluster_id")


def find_dense_regions(places: DataFrame, res: int, min_places: int) -> DataFrame:
    """Group adjacent cells that each have at least ``min_places`` places into connected regions."""
    dense_cells = materialize(
        places.select(point_to_cell(get_position(places), res).alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias("place_count"))
        .where(f"cell IS NOT NULL AND place_count >= {min_places}")
    )
    edges = (
        dense_cells.withColumn("around", adjacent("cell", res))
        .selectExpr("cell AS a", "explode(array_append(around, cell)) AS b")
        .join(dense_cells.selectExpr("cell AS b"), "b", "left_semi")
    )
    labelled = dense_cells.join(
        connected_components(edges).withColumnRenamed("node", "cell"), "cell"
    )
    totals = (
        F.min("cell").alias("region_id"),
        F.count("*").alias("region_cells"),
        F.sum("place_count").alias("region_places"),
    )
    return with_group_totals(labelled, "component", *totals, spread_by=["cell"]).drop(
        "component"
    )


def _split_core_points(
    points: DataFrame, radius: float, min_places: int
) -> tuple[DataFrame, DataFrame]:
    """Split points into core and non-core. Neighbours are counted only for points in sparse squares."""
    dense_squares = materialize(
        points.groupBy("square")
        .agg(F.sum("copies").alias("places"))
        .where(f"places >= {min_places}")
    )
    sparse_points = materialize(
        _join_within_radius(
            points.join(dense_squares, "square", "left_anti"),
            points.select("lon", "lat", "copies"),
            radius,
        )
        .groupBy(*points.columns)
        .agg((F.sum("other.copies") >= min_places).alias("is_core"))
    )
    cores = points.join(dense_squares, "square", "left_semi").unionByName(
        sparse_points.where("is_core").drop("is_core")
    )
    return materialize(cores), sparse_points.where("NOT is_core").select(
        *_POINT_COLUMNS
    )


def _assign_cluster_ids(cores: DataFrame, radius: float) -> DataFrame:
    """Return the position and ``cluster_id`` of every core point."""
    labels = connected_components(
        _find_linked_squares(cores, radius)
    ).withColumnRenamed("node", "square")
    squares = materialize(
        cores.groupBy("square").agg(
            F.min("first_id").alias("first_id"), F.count("*").alias("count")
        )
    )
    cluster_id = F.min("first_id").alias("cluster_id")
    square_clusters = with_group_totals(
        squares.join(labels, "square"), "component", cluster_id, spread_by=["square"]
    )
    labelled = salted_join(
        cores,
        square_clusters.select("square", "cluster_id"),
        ["square"],
        sizes=squares,
        spread_by=["first_id"],
    )
    return materialize(labelled.select("lon", "lat", "cluster_id"))


def _join_within_radius(
    probes: DataFrame, targets: DataFrame, radius: float
) -> DataFrame:
    """Join each probe to every target within the radius, as the struct ``other``. Self-matches are included."""
    tiled_targets = with_grid_tile(
        targets.selectExpr("struct(*) AS other"), "other", radius
    )
    pairs = tiled_targets.join(
        explode_to_nearby_tiles(probes, "struct(lon, lat)", radius), "tile"
    )
    return pairs.where(f"{planar.distance('struct(lon, lat)', 'other')} <= {radius!r}D")


def _find_linked_squares(cores: DataFrame, radius: float) -> DataFrame:
    """Return the pairs of squares ``(a, b)`` with core points within the radius of each other, including self-pairs.

    Most pairs are resolved by their extreme points or their bounding-box distance. Of the rest, pairs with few
    points are compared point by point, and the others are subdivided into smaller parts and checked again.
    """
    offsets_sql = ", ".join(
        square_key_sql(f"{x}L", f"{y}L")
        for x in range(3)
        for y in range(-2, 3)
        if (x, y) >= (0, 0)
    )
    candidates = (
        cores.selectExpr("square AS a")
        .distinct()
        .selectExpr("a", f"explode(array({offsets_sql})) AS step")
        .selectExpr("a", "a + step AS b", "a AS a_whole", "a + step AS b_whole")
    )
    sample_distances = [
        planar.distance(f"a_samples[{i}]", f"b_samples[{j}]")
        for i in range(4)
        for j in range(4)
    ]
    edges_by_depth = []
    for depth in range(_REFINEMENTS + 1):
        indexed_cores = cores.withColumns(
            {"whole": _part(radius, max(depth - 1, 0)), "part": _part(radius, depth)}
        )
        parts = _summarize_parts(indexed_cores)
        pairs = candidates
        for side in "ab":
            pairs = pairs.join(
                parts.toDF(*(f"{side}_{name}" for name in parts.columns)),
                f"{side}_whole",
            )
        pairs = pairs.where(
            f"{planar.bbox_distance('a_box', 'b_box')} <= {radius!r}D"
        ).selectExpr(
            *("a", "b", "a_part", "b_part", "b_box"),
            f"least({', '.join(sample_distances)}) <= {radius!r}D AS is_linked",
            f"least(a_spots, b_spots) > {SPOTS_PER_SQUARE} AND {depth < _REFINEMENTS} AS is_crowded",
        )
        pairs, metrics = materialize_with_metrics(
            pairs, crowded=F.expr("count_if(is_crowded AND NOT is_linked)")
        )
        linked = pairs.where("is_linked").select("a", "b")
        unlinked = (
            pairs.join(linked, ["a", "b"], "left_anti")
            if depth
            else pairs.where("NOT is_linked")
        )
        edges = linked.union(
            _filter_pairs_by_point_distance(
                unlinked.where("NOT is_crowded"), indexed_cores, radius
            )
        )
        if not metrics["crowded"]:
            break
        edges_by_depth.append(materialize(edges))
        to_release = (pairs, candidates, cores) if depth else (pairs,)
        dense_pairs = unlinked.where("is_crowded")
        candidates = materialize(
            dense_pairs.selectExpr("a", "b", "a_part AS a_whole", "b_part AS b_whole")
        )
        cores = materialize(
            cores.join(
                candidates.selectExpr("explode(array(a, b)) AS square"),
                "square",
                "left_semi",
            )
        )
        release(*to_release)
    return reduce(DataFrame.union, edges_by_depth, edges)


def _summarize_parts(indexed_cores: DataFrame) -> DataFrame:
    """Return each part's point count, bounding box and ``samples``, its extreme point in each diagonal direction."""
    corners = (f"{x}lon + {y}lat" for x in "+-" for y in "+-")
    samples_sql = ", ".join(
        f"struct(max_by(lon, {corner}) AS lon, max_by(lat, {corner}) AS lat)"
        for corner in corners
    )
    return indexed_cores.groupBy("whole", "part").agg(
        F.count("*").alias("spots"),
        F.expr(f"{planar.points_bbox_agg()} AS box"),
        F.expr(f"array({samples_sql}) AS samples"),
    )


def _filter_pairs_by_point_distance(
    pairs: DataFrame, indexed_cores: DataFrame, radius: float
) -> DataFrame:
    candidates = pairs.join(
        indexed_cores.selectExpr("part AS a_part", "lon", "lat"), "a_part"
    ).where(
        f"{planar.bbox_distance(planar.make_bbox('lon', 'lon', 'lat', 'lat'), 'b_box')} <= {radius!r}D"
    )
    within_radius = F.expr(
        f"part = b_part AND {planar.distance('struct(lon, lat)', 'other')} <= {radius!r}D"
    )
    return candidates.join(
        indexed_cores.selectExpr("part", "struct(lon, lat) AS other"),
        within_radius,
        "left_semi",
    ).select("a", "b")


def _grid_coordinates_sql(radius: float, depth: int = 0) -> list[str]:
    return [
        f"floor({axis} / {radius * _SQUARE_SIDE!r}D * {4**depth}D)"
        for axis in ("lon", "lat")
    ]


def _part(radius: float, depth: int) -> Column:
    """Return the key of the grid subdivision that contains a point after ``depth`` refinements."""
    return F.expr(
        f"struct({', '.join(_grid_coordinates_sql(radius, depth))})"
        if depth
        else "square"
    )
