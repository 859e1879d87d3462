"""Spatial joins and place counts per area, using exact or simplified outlines."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.outlines import polygon_stats, simplify_geometry
from placeweave.functions.points import filter_with_position
from placeweave.kernels.tiling import MAX_OUTLINES
from placeweave.operators.containment import Outline, is_covered, covering, on_boundary
from placeweave.scratch import materialize
from placeweave.sizing import repartition_for_compute


def join_places_to_areas(
    places: DataFrame,
    areas: DataFrame,
    outline: Outline = Outline(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join places to the areas covering them, returning ``place_id``, ``area_id`` and the area columns in ``keep``."""
    points = filter_with_position(places).selectExpr("id AS place_id", "lon", "lat")
    matches = covering(
        points, areas.selectExpr("id AS area_id", "geometry", *keep), [outline]
    )
    return matches.select("place_id", "area_id", *keep)


def places_in_division(
    places: DataFrame, areas: DataFrame, area_id: str, outline: Outline = Outline()
) -> DataFrame:
    """Return the places covered by one area, with coordinates and ``area_id``. An unknown id returns no rows."""
    area = areas.where(F.col("id") == area_id).selectExpr("id AS area_id", "geometry")
    return covering(filter_with_position(places), area, [outline]).drop("hits")


def count_in_division(
    places: DataFrame, areas: DataFrame, area_id: str, outlines: Mapping[str, Outline]
) -> DataFrame:
    """Return one row with a ``NAME_total`` place count for each outline of an area. An unknown id returns zeros."""
    area = areas.where(F.col("id") == area_id).select("geometry")
    count_exprs = (
        F.count_if(is_covered(variant)).alias(f"{name}_total")
        for variant, name in enumerate(outlines)
    )
    matches = covering(
        filter_with_position(places).select("lon", "lat"), area, list(outlines.values())
    )
    return matches.agg(F.lit(area_id).cast("string").alias("area_id"), *count_exprs)


def count_places_per_area(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the places covered by each area (``total``) and those exactly on its boundary (``on_boundary``)."""
    return _count_matches_per_area(
        to_weighted_points(places),
        areas,
        [Outline()],
        {"total": is_covered(), "on_boundary": on_boundary()},
    )


def count_places_per_outline(
    places: DataFrame, areas: DataFrame, outlines: Mapping[str, Outline]
) -> DataFrame:
    """Count the places covered by each outline of each area, as ``NAME_total``, in a single pass over the places."""
    conditions = {
        f"{name}_total": is_covered(variant) for variant, name in enumerate(outlines)
    }
    return _count_matches_per_area(
        to_weighted_points(places), areas, list(outlines.values()), conditions
    )


def tolerance_sweep(
    places: DataFrame, areas: DataFrame, tolerances: Sequence[float]
) -> DataFrame:
    """Count remaining vertices and places lost or gained after standard Douglas-Peucker, per area and ``tolerance``."""
    points = to_weighted_points(places)
    areas = repartition_for_compute(
        areas.where("geometry IS NOT NULL").select("id", "geometry"), "id"
    )
    return reduce(
        DataFrame.union,
        (
            _evaluate_tolerances(points, areas, batch)
            for batch in batched(tolerances, MAX_OUTLINES - 1)
        ),
    )


def to_weighted_points(places: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each position with a ``place_count`` weight of 1, which ``covering`` sums only when it needs a shuffle."""
    return filter_with_position(places).selectExpr(
        *keep, "lon", "lat", "1L AS place_count"
    )


def count_places_per_square(places: DataFrame, max_error: float) -> DataFrame:
    """Snap each place to a grid square center within ``max_error`` and return the ``place_count`` per square."""
    square_size = max_error * 1.25
    centers = {
        axis: (F.floor(F.col(axis) / square_size) + 0.5) * square_size
        for axis in ("lon", "lat")
    }
    return (
        filter_with_position(places)
        .withColumns(centers)
        .groupBy("lon", "lat")
        .agg(F.count("*").alias("place_count"))
    )


def estimate_area_counts(grid_counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate each area's place count by summing the grid squares whose centers it covers."""
    return _count_matches_per_area(
        grid_counts, areas, [Outline()], {"estimate": is_covered()}
    )


def _evaluate_tolerances(
    points: DataFrame, areas: DataFrame, tolerances: Sequence[float]
) -> DataFrame:
    variants = dict(enumerate(tolerances, start=1))
    areas = materialize(
        areas.withColumns(
            {
                f"reduced_{n}": simplify_geometry("geometry", tol)
                for n, tol in variants.items()
            }
        )
    )
    conditions = {"exact_total": is_covered()}
    for n in variants:
        conditions[f"lost_{n}"] = is_covered() & ~is_covered(n)
        conditions[f"gained_{n}"] = is_covered(n) & ~is_covered()
    totals = _count_matches_per_area(
        points,
        areas,
        [Outline(), *(Outline(f"reduced_{n}") for n in variants)],
        conditions,
    )
    stats = areas.select(
        F.col("id").alias("area_id"),
        *(polygon_stats(f"reduced_{n}").alias(f"size_{n}") for n in variants),
    )
    stack_rows = (
        f"{tol!r}D, coalesce(size_{n}.points, 0), exact_total, lost_{n}, gained_{n}"
        for n, tol in variants.items()
    )
    return totals.join(stats, "area_id").selectExpr(
        "area_id",
        f"stack({len(variants)}, {', '.join(stack_rows)}) AS (tolerance, points_after, exact_total, lost, gained)",
    )


def _count_matches_per_area(
    points: DataFrame,
    areas: DataFrame,
    outlines: Sequence[Outline],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Sum ``place_count`` per area over the matches satisfying each named condition, defaulting to 0."""
    areas = areas.withColumnRenamed("id", "area_id")
    match_counts = (
        covering(points, areas, outlines, carry=["area_id"], weight="place_count")
        .groupBy("area_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("place_count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        areas.select("area_id")
        .join(match_counts, "area_id", "left")
        .fillna(0, list(conditions))
    )
