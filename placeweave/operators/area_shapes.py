"""Measure, simplify and buffer area outlines, and select large, complex areas for analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.outlines import (
    buffer_geometry,
    polygon_stats,
    simplify_geometry,
    simplify_preserve_topology,
)
from placeweave.operators.containment import Outline
from placeweave.sizing import repartition_for_compute

# Default simplification tolerance and buffer distance, in degrees (about 1 km).
TOLERANCE = 0.01
MIN_COMPLEX_POINTS = 1000
SHAPES = ("exact", "simplified_buffered", "topology", "topology_buffered")


def build_outline_variants(
    tolerance: float = TOLERANCE, distance: float = TOLERANCE
) -> dict[str, Outline]:
    """Return the exact outline and its three approximations, keyed by the names in ``SHAPES``."""
    simplified = simplify_geometry("geometry", tolerance)
    topology_preserved = simplify_preserve_topology("geometry", tolerance)
    return dict(
        zip(
            SHAPES,
            (
                Outline(),
                Outline(simplified, distance),
                Outline(topology_preserved),
                Outline(topology_preserved, distance),
            ),
        )
    )


def with_measures(
    divisions: DataFrame, min_points: int = MIN_COMPLEX_POINTS
) -> DataFrame:
    """Add size, complexity and bounding box columns, and flag boundary relations with over ``min_points`` vertices."""
    with_stats = divisions
    if "points" not in divisions.columns:
        with_stats = divisions.withColumn("size", polygon_stats()).select(
            *divisions.columns, "size.*"
        )
    return with_stats.withColumn(
        "is_complex_relation",
        F.expr(f"(osm_id LIKE 'r%' AND points > {min_points}) IS TRUE"),
    )


def get_largest_relations(
    divisions: DataFrame, k: int, min_points: int = MIN_COMPLEX_POINTS
) -> DataFrame:
    """Return the top ``k`` complex boundary relations by area, with their rank in ``case_rank``."""
    relations = with_measures(divisions.where("osm_id LIKE 'r%'"), min_points).where(
        "is_complex_relation"
    )
    sort_keys = (F.desc("area"), "id")
    largest = (
        relations.select("id", "osm_id", "class", "name", "points", "area")
        .orderBy(*sort_keys)
        .limit(k)
    )
    return largest.withColumn(
        "case_rank", F.row_number().over(Window.orderBy(*sort_keys))
    )


def get_most_detailed_area_id(divisions: DataFrame) -> str | None:
    """Return the id of the area with the most vertices (smallest id on ties), or None if no area has an outline."""
    stats = divisions.select("id", polygon_stats().alias("size")).where(
        "size IS NOT NULL"
    )
    return stats.selectExpr("min(struct(-size.points, id)).id").first()[0]


def simplify_douglas_peucker(
    areas: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Simplify each outline with standard Douglas-Peucker and report vertex counts before and after."""
    return _transform_outlines(areas, simplify_geometry("geometry", tolerance)).drop(
        "rings"
    )


def simplify_with_topology(areas: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Simplify each outline without dropping or crossing rings, and report ring and vertex counts."""
    return _transform_outlines(areas, simplify_preserve_topology("geometry", tolerance))


def buffer_areas(areas: DataFrame, distance: float = TOLERANCE) -> DataFrame:
    """Buffer each outline by ``distance`` and add the buffer's exact bounding box."""
    buffered = repartition_for_compute(areas, "id").select(
        "id",
        buffer_geometry("geometry", distance).alias("geometry"),
        polygon_stats().alias("size"),
    )
    offsets = {"xmin": -distance, "xmax": distance, "ymin": -distance, "ymax": distance}
    bbox_cols = (
        (F.col("size")[bound] + offset).alias(bound)
        for bound, offset in offsets.items()
    )
    return buffered.select("id", "geometry", *bbox_cols)


def _transform_outlines(areas: DataFrame, geometry: Column) -> DataFrame:
    transformed = repartition_for_compute(areas, "id").select(
        "id",
        geometry.alias("geometry"),
        polygon_stats().alias("before"),
        polygon_stats(geometry).alias("after"),
    )
    return transformed.selectExpr(
        "id",
        "geometry",
        "after.polygons + after.holes AS rings",
        "before.points AS points_before",
        "if(before IS NULL, NULL, coalesce(after.points, 0)) AS points_after",
    )
