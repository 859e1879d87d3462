"""Profiling queries and data quality checks for the published data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.outlines import BBOX_COLUMNS, polygon_stats
from placeweave.functions.points import filter_with_position
from placeweave.operators import duplicates, geocoding, hierarchy, name_stats, profiling
from placeweave.operators.flatten import (
    flatten_divisions,
    flatten_places,
    select_place_columns,
)
from placeweave.scratch import new_scratch_path
from placeweave.sources.store import StoredTable
from placeweave.sources.tables import read_all_releases, read_areas, read_places


def release_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of null or empty values in each places column, per release."""
    return profiling.null_rates(
        select_place_columns(read_all_releases(spark, data_dir), "release_name"),
        ["release_name"],
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure place category completeness per release and country."""
    return profiling.category_coverage(
        select_place_columns(read_all_releases(spark, data_dir), "release_name")
    )


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's contribution per theme from the ``sources`` JSON that the import stores."""
    places = flatten_places(read_places(spark, data_dir)).selectExpr(
        "'places' AS theme", "sources"
    )
    divisions = flatten_divisions(read_areas(spark, data_dir)).selectExpr(
        "'divisions' AS theme", "sources"
    )
    return profiling.source_attribution(places.union(divisions))


def subtype_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of areas by subtype and class for each country."""
    return profiling.subtype_distribution(read_areas(spark, data_dir))


def hierarchy_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count areas that reference an existing parent, per country and subtype."""
    return hierarchy.summarize_parent_links(read_areas(spark, data_dir))


def division_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each division."""
    return hierarchy.find_ancestors(read_areas(spark, data_dir))


def parent_containment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices of each outline that fall outside its declared parent."""
    return hierarchy.vertices_outside_parent(read_areas(spark, data_dir))


def bbox_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places and areas that a filter on their declared bounding box would miss."""
    places = filter_with_position(read_places(spark, data_dir)).select(
        F.lit("places"), "id", "bbox", "lon", "lon", "lat", "lat"
    )
    areas = (
        read_areas(spark, data_dir)
        .withColumn("size", polygon_stats())
        .where("size IS NOT NULL")
    )
    extents = areas.select(
        F.lit("divisions").alias("theme"),
        "id",
        "bbox",
        *(f"size.{bound}" for bound in BBOX_COLUMNS),
    )
    return profiling.find_invalid_bboxes(extents.union(places)).select(
        "theme", "id", "problem", *BBOX_COLUMNS
    )


def address_country_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places whose address country differs from the country at their coordinates."""
    return geocoding.find_country_mismatches(
        select_place_columns(read_places(spark, data_dir)), read_areas(spark, data_dir)
    )


def duplicate_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely duplicate of each place by proximity and name similarity."""
    return duplicates.find_best_matches(
        select_place_columns(read_places(spark, data_dir))
    )


def duplicate_place_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate place records and identify the canonical record in each group."""
    return duplicates.find_duplicate_groups(
        select_place_columns(read_places(spark, data_dir))
    )


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct place name counts per country and globally from stored per-country sketches."""
    sketches = StoredTable(spark, new_scratch_path(spark, "name-sketches"))
    sketches.replace(
        name_stats.build_name_sketches(
            select_place_columns(read_places(spark, data_dir))
        )
    )
    return name_stats.estimate_distinct_names(sketches.read())


def frequent_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by at least 0.1% of places, typically chains and placeholders."""
    frequent_names = name_stats.find_frequent_names(
        select_place_columns(read_places(spark, data_dir)), min_share=0.001
    )
    return frequent_names.withColumnRenamed("places", "estimate")
