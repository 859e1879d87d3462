"""Reverse geocoding of places and category statistics per area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.outlines import polygon_stats
from placeweave.functions.points import filter_with_position, with_position
from placeweave.operators.area_counts import to_weighted_points
from placeweave.operators.containment import covering
from placeweave.operators.ranking import top_k

ADDRESS_SUBTYPES = ("country", "region", "county", "locality", "neighborhood")


def get_country_outlines(areas: DataFrame) -> DataFrame:
    """Return the country and dependency geometries used to look up a point's ``country``."""
    return areas.where(
        "subtype IN ('country', 'dependency') AND country IS NOT NULL"
    ).select("country", "geometry")


def reverse_geocode(
    places: DataFrame, divisions: DataFrame, subtypes: Sequence[str] = ADDRESS_SUBTYPES
) -> DataFrame:
    """Return each place's smallest covering area per subtype as ``SUBTYPE_area_id`` and ``SUBTYPE_name``."""
    areas = divisions.where(F.col("subtype").isin(*subtypes)).withColumn(
        "size", polygon_stats()
    )
    candidates = areas.selectExpr(
        "subtype", "struct(size.area, id, name) AS area", "geometry"
    )
    min_area_exprs = (
        F.min(F.when(F.col("subtype") == subtype, F.col("area"))).alias(subtype)
        for subtype in subtypes
    )
    geocoded = _aggregate_per_place(
        with_position(places).selectExpr("id AS place_id", "lon", "lat"),
        candidates,
        *min_area_exprs,
    )
    return geocoded.select(
        "place_id",
        *(F.col(subtype)["id"].alias(f"{subtype}_area_id") for subtype in subtypes),
        *(F.col(subtype)["name"].alias(f"{subtype}_name") for subtype in subtypes),
    )


def find_country_mismatches(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Return places whose ``primary_country`` matches none of the countries covering their position."""
    places_with_country = filter_with_position(
        places.where("primary_country IS NOT NULL")
    )
    country_checks = _aggregate_per_place(
        places_with_country.selectExpr(
            "id AS place_id", "primary_country AS address_country", "lon", "lat"
        ),
        get_country_outlines(areas),
        F.min("country").alias("located_country"),
        F.expr("any(country <=> address_country) AS agrees"),
    )
    return country_checks.where("NOT agrees").drop("agrees")


def category_rollup(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Count places per category at region, country and world level, based on the region area covering each place."""
    regions = areas.where("subtype = 'region'").selectExpr(
        "struct(id, country, region) AS area", "geometry"
    )
    points = with_position(places).select("id", "basic_category", "lon", "lat")
    levels_sql = """stack(3,
        'region', country, region,
        'country', country, NULL,
        'world', NULL, NULL
    ) AS (level, country, region)"""
    return (
        _aggregate_per_place(points, regions, F.min("area").alias("area"))
        .groupBy("area.country", "area.region", "basic_category")
        .count()
        .selectExpr(levels_sql, "basic_category", "count")
        .groupBy("level", "country", "region", "basic_category")
        .agg(F.sum("count").alias("places"))
        .withColumn(
            "share",
            F.col("places")
            / F.sum("places").over(Window.partitionBy("level", "country", "region")),
        )
    )


def count_categories_per_area(
    places: DataFrame, areas: DataFrame, *extra_cols: str
) -> DataFrame:
    """Count covered ``places`` per area and category, with their ``share`` of the area's categorized places."""
    counts = (
        covering(
            _get_categorized_points(places),
            areas.selectExpr("id AS area_id", "geometry", *extra_cols),
            weight="place_count",
        )
        .groupBy("area_id", *extra_cols, "basic_category")
        .agg(F.sum("place_count").alias("places"))
    )
    return counts.withColumn(
        "share", F.col("places") / F.sum("places").over(Window.partitionBy("area_id"))
    )


def top_categories(places: DataFrame, areas: DataFrame, k: int) -> DataFrame:
    """Return each area's ``k`` most frequent categories. ``lift`` is the area share divided by the global share."""
    global_stats = (
        _get_categorized_points(places)
        .groupBy("basic_category")
        .agg(F.sum("place_count").alias("count"))
    )
    global_stats = global_stats.select(
        "basic_category",
        (F.col("count") / global_stats.select(F.sum("count")).scalar()).alias(
            "world_share"
        ),
    )
    counts = count_categories_per_area(places, areas, "admin_level")
    return (
        top_k(
            counts,
            ["area_id"],
            [F.desc("places"), "basic_category"],
            k,
            "category_rank",
        )
        .join(global_stats, "basic_category")
        .withColumn("lift", F.col("share") / F.col("world_share"))
        .select(
            "area_id",
            "category_rank",
            "admin_level",
            "basic_category",
            "places",
            "lift",
        )
    )


def _get_categorized_points(places: DataFrame) -> DataFrame:
    return to_weighted_points(
        places.where("basic_category IS NOT NULL"), ["basic_category"]
    )


def _aggregate_per_place(
    points: DataFrame, areas: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate over the areas that cover each point. Unmatched points are kept with null area columns."""
    place_keys = points.drop("lon", "lat")
    matches = covering(filter_with_position(points), areas).unionByName(
        place_keys, allowMissingColumns=True
    )
    return matches.groupBy(*place_keys.columns).agg(*agg_exprs)
