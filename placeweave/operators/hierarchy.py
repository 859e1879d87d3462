"""Transitive closure, referential integrity and geometric consistency of the declared division hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.outlines import shell_vertices
from placeweave.operators.containment import covering
from placeweave.scratch import materialize, materialize_with_metrics, release
from placeweave.sizing import prepare_for_skew_join, repartition_for_compute
from placeweave.skew import salted_join


def find_ancestors(areas: DataFrame) -> DataFrame:
    """Return all ancestors of each division with their shortest-path distance.

    Each iteration doubles the maximum path length, so a chain of n edges takes log n iterations and cycles terminate.
    """
    edges = areas.where("division_id != parent_division_id")
    paths = edges.selectExpr(
        "division_id", "parent_division_id AS ancestor_id", "1 AS distance"
    ).distinct()
    search_depth = max_distance = 1
    while max_distance == search_depth:
        frontier = paths.where(F.col("distance") == search_depth).selectExpr(
            "division_id", "ancestor_id AS via"
        )
        suffixes = paths.withColumnRenamed("division_id", "via")
        extended_paths = salted_join(
            frontier, suffixes, ["via"], spread_by=["division_id"]
        ).where("division_id != ancestor_id")
        shortest_paths = (
            paths.union(
                extended_paths.select(
                    "division_id", "ancestor_id", F.col("distance") + search_depth
                )
            )
            .groupBy("division_id", "ancestor_id")
            .agg(F.min("distance").alias("distance"))
        )
        next_paths, metrics = materialize_with_metrics(
            shortest_paths, longest=F.max("distance")
        )
        release(paths)
        paths = next_paths
        search_depth = 2 * search_depth
        max_distance = metrics["longest"]
    known_divisions = areas.selectExpr(
        "division_id AS ancestor_id", "true AS known"
    ).distinct()
    flagged_paths = salted_join(
        paths, known_divisions, ["ancestor_id"], "left", spread_by=["division_id"]
    )
    return flagged_paths.selectExpr(
        *paths.columns, "known IS NOT NULL AS ancestor_known"
    )


def summarize_parent_links(areas: DataFrame) -> DataFrame:
    """Count areas per country and subtype whose parent is missing, self-referencing, unknown, linked or foreign."""
    parents = areas.selectExpr(
        "division_id AS parent_division_id", "true AS is_known"
    ).distinct()
    parent_countries = areas.selectExpr(
        "division_id AS parent_division_id", "country", "true AS is_home"
    ).distinct()
    child_counts = areas.groupBy(
        "country",
        "subtype",
        "parent_division_id",
        F.expr("parent_division_id <=> division_id AS is_own"),
    ).count()
    status_sql = """CASE WHEN parent_division_id IS NULL THEN 'no_parent' WHEN is_own THEN 'own_parent'
        WHEN is_known THEN 'linked' ELSE 'unknown_parent' END"""
    conditions = {
        name: f"status = '{name}'"
        for name in ("no_parent", "own_parent", "unknown_parent", "linked")
    }
    conditions["foreign_parent"] = (
        "status = 'linked' AND country IS NOT NULL AND is_home IS NULL"
    )
    return (
        child_counts.join(parents, "parent_division_id", "left")
        .join(parent_countries, ["parent_division_id", "country"], "left")
        .withColumn("status", F.expr(status_sql))
        .groupBy("country", "subtype")
        .agg(
            F.sum("count").alias("areas"),
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
        )
    )


def vertices_outside_parent(areas: DataFrame) -> DataFrame:
    """Count each area's distinct shell vertices and how many fall outside each area of its parent division."""
    polygons = areas.where("geometry IS NOT NULL")
    children = polygons.selectExpr(
        "id AS area_id", "parent_division_id AS link", "geometry"
    ).where("link IS NOT NULL")
    parents = polygons.selectExpr(
        "id AS parent_area_id", "division_id AS link", "geometry"
    )
    parents = parents.join(
        prepare_for_skew_join(children.select("link").distinct()), "link", "left_semi"
    )
    children = materialize(
        repartition_for_compute(children, "area_id").select(
            "area_id", "link", shell_vertices().alias("points")
        )
    )
    covered_counts = (
        covering(
            children.select("area_id", "link", F.inline("points")), parents, on=["link"]
        )
        .groupBy("area_id", "parent_area_id")
        .count()
    )
    return (
        children.selectExpr("area_id", "link", "size(points) AS vertices")
        .join(parents, "link")
        .where("area_id != parent_area_id")
        .join(covered_counts, ["area_id", "parent_area_id"], "left")
        .selectExpr(
            "area_id",
            "parent_area_id",
            "vertices",
            "int(vertices - coalesce(count, 0)) AS outside_vertices",
        )
    )
