"""Boundary operators: area adjacency and distance to shore.

Outlines are split into short chunks of consecutive edges. Chunks are joined on their bounding boxes first, and edges
are fetched only for the resulting candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions import planar
from placeweave.functions.outlines import chunk_edges, shells
from placeweave.functions.points import filter_with_position
from placeweave.operators.boxes import join_overlapping_boxes
from placeweave.operators.containment import covering
from placeweave.operators.nearest import knn_join
from placeweave.scratch import materialize
from placeweave.sizing import prepare_for_skew_join, repartition_for_compute

_RUN_LEVELS = range(2, 6)


def find_neighbours(areas: DataFrame) -> DataFrame:
    """Return pairs of areas of the same ``subtype`` that share at least one point, with the smaller id first.

    Either their edges intersect, or one contains a polygon of the other, which testing any single vertex detects.
    """
    areas = areas.where("subtype IS NOT NULL AND geometry IS NOT NULL").select(
        "id", "subtype", "geometry"
    )
    chunks = _runs(areas)
    other_chunks = chunks.selectExpr(
        "run AS other_run", "subtype", "box AS other_box", "edges AS other_edges"
    )
    edge_matches = (
        join_overlapping_boxes(
            chunks.drop("edges"),
            other_chunks.drop("other_edges"),
            _RUN_LEVELS,
            ["subtype"],
        )
        .where("run.id < other_run.id")
        .join(chunks.select("run", "edges"), "run")
        .join(other_chunks.select("other_run", "other_edges"), "other_run")
        .selectExpr("*", "explode(edges) AS edge")
        .where(planar.bboxes_intersect(planar.edge_bbox("edge"), "other_box"))
        .selectExpr("*", "explode(other_edges) AS other_edge")
        .where(planar.edges_intersect("edge", "other_edge"))
        .selectExpr("run.id", "other_run.id AS other_id", "subtype")
    )
    vertices = areas.select("id", "subtype", shells().alias("shells")).select(
        "id", "subtype", F.inline("shells")
    )
    vertex_matches = covering(
        vertices, areas.withColumnRenamed("id", "other_id"), on=["subtype"]
    )
    return (
        edge_matches.union(
            vertex_matches.where("id != other_id").select(edge_matches.columns)
        )
        .selectExpr(
            "least(id, other_id) AS area_id",
            "greatest(id, other_id) AS neighbour_id",
            "subtype",
        )
        .distinct()
    )


def find_offshore_places(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Return places inside a division's maritime areas but outside its land areas, with their ``shore_distance``."""
    areas = areas.where(
        "geometry IS NOT NULL AND class IN ('land', 'maritime')"
    ).selectExpr("id", "division_id", "class = 'land' AS is_land", "geometry")
    coastal_flags = areas.groupBy("division_id").agg(
        F.expr("any(is_land) AND NOT every(is_land) AS has_both")
    )
    areas = areas.join(
        prepare_for_skew_join(coastal_flags.where("has_both")),
        "division_id",
        "left_semi",
    )
    offshore_places = (
        covering(
            filter_with_position(places).selectExpr("id AS place_id", "lon", "lat"),
            areas,
        )
        .groupBy("division_id", "place_id", "lon", "lat")
        .agg(F.bool_or("is_land").alias("is_ashore"))
        .where("NOT is_ashore")
        .drop("is_ashore")
    )

    # The nearest chunk start gives an upper bound on the distance, so only chunks within that radius need checking.
    chunks = _runs(areas.where("is_land").drop("is_land"))
    chunk_starts = chunks.selectExpr(
        "division_id",
        "run.number AS target_id",
        "edges[0].x1 AS lon",
        "edges[0].y1 AS lat",
    )
    nearest_starts = knn_join(
        materialize(offshore_places),
        chunk_starts,
        1,
        on=["division_id"],
        finest_level=_RUN_LEVELS[-1],
    )
    search_boxes = nearest_starts.selectExpr(
        *offshore_places.columns, f"{planar.bbox_around('distance')} AS other_box"
    )
    return (
        join_overlapping_boxes(
            chunks.drop("edges"),
            materialize(search_boxes),
            _RUN_LEVELS,
            ["division_id"],
        )
        .join(chunks.select("run", "edges"), "run")
        .selectExpr("*", "explode(edges) AS edge")
        .groupBy("division_id", "place_id")
        .agg(F.expr(f"min({planar.edge_distance('edge')}) AS shore_distance"))
    )


def _runs(areas: DataFrame) -> DataFrame:
    """Materialize one row per edge chunk, keyed by ``run`` (area id, chunk number), with its ``box`` and ``edges``."""
    passthrough_cols = areas.drop("id", "geometry").columns
    chunks = (
        repartition_for_compute(areas, "id")
        .withColumn("runs", chunk_edges())
        .selectExpr("*", "posexplode(runs) AS (number, found)")
    )
    flattened = chunks.selectExpr(
        "struct(id, number) AS run", *passthrough_cols, "found.*"
    )
    return materialize(
        flattened.selectExpr(
            "run", *passthrough_cols, f"{planar.make_bbox()} AS box", "edges"
        )
    )
