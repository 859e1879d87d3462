"""Queries for division boundaries and point-in-polygon joins with places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators import area_counts, area_shapes, borders, geocoding
from placeweave.operators.containment import Outline
from placeweave.operators.flatten import flatten_divisions, flatten_places
from placeweave.plans.containment_study import ContainmentStudy
from placeweave.scratch import new_scratch_path
from placeweave.sources.store import StoredTable
from placeweave.sources.tables import read_areas, read_places, read_table


def area_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, complexity and bounding box of each outline."""
    divisions = flatten_divisions(read_areas(spark, data_dir)).select(
        "id", "osm_id", "geometry"
    )
    return area_shapes.with_measures(divisions).drop("osm_id", "geometry")


def simplify_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each outline with the standard Douglas-Peucker algorithm."""
    return area_shapes.simplify_douglas_peucker(read_areas(spark, data_dir))


def simplify_outlines_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each outline while preserving its islands, holes and validity."""
    return area_shapes.simplify_with_topology(read_areas(spark, data_dir))


def buffer_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each outline by about one kilometre."""
    return area_shapes.buffer_areas(read_areas(spark, data_dir))


def generate_division_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the largest complex boundary relations to the containment study's case file."""
    return _create_study(spark).choose_cases(
        flatten_divisions(read_areas(spark, data_dir))
    )


def containment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per study case using the exact outline and three cheaper approximations."""
    study = _create_study(spark)
    divisions = flatten_divisions(read_areas(spark, data_dir))
    study.choose_cases(divisions)
    results = study.run(read_places(spark, data_dir), divisions)
    return results.select(
        "area_id", *(f"{shape}_total" for shape in area_shapes.SHAPES)
    )


def containment_study_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load progress from interrupted studies and count places for the cases missing from the latest run."""
    study = _create_study(spark)
    divisions = flatten_divisions(read_areas(spark, data_dir))
    study.choose_cases(divisions)
    study.record(read_table(spark, data_dir, "study_progress"))
    new_results = study.resume(
        read_places(spark, data_dir), divisions, shapes=["exact"]
    )
    return new_results.selectExpr("area_id", "results_file", "exact_total AS total")


def places_in_division(
    spark: SparkSession, data_dir: str, area_id: str | None = None
) -> DataFrame:
    """Return the places covered by an area, defaulting to the area with the most vertices."""
    divisions = flatten_divisions(read_areas(spark, data_dir))
    places = flatten_places(read_places(spark, data_dir))
    matches = area_counts.places_in_division(
        places, divisions, area_id or area_shapes.get_most_detailed_area_id(divisions)
    )
    return matches.selectExpr(
        "id AS place_id",
        "area_id",
        "lon",
        "lat",
        "name",
        "primary_country",
        "basic_category",
        "confidence",
    )


def count_in_division(
    spark: SparkSession, data_dir: str, area_id: str | None = None
) -> DataFrame:
    """Count places in each of an area's four outline variants, defaulting to the area with the most vertices."""
    divisions = flatten_divisions(read_areas(spark, data_dir))
    area_id = area_id or area_shapes.get_most_detailed_area_id(divisions)
    return area_counts.count_in_division(
        read_places(spark, data_dir),
        divisions,
        area_id,
        area_shapes.build_outline_variants(),
    )


def place_area_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each place to every area that covers it and return the stored result."""
    return _write_and_read_back(
        area_counts.join_places_to_areas(
            read_places(spark, data_dir), read_areas(spark, data_dir)
        ),
        "pairs",
    )


def area_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places covered by each area and those exactly on its boundary."""
    return area_counts.count_places_per_area(
        read_places(spark, data_dir), read_areas(spark, data_dir)
    )


def shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per area for all four outline variants. Small areas lose the most to simplification."""
    outlines = area_shapes.build_outline_variants()
    return area_counts.count_places_per_outline(
        read_places(spark, data_dir), read_areas(spark, data_dir), outlines
    )


def approx_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate places per area from stored grid counts. Errors occur only within 0.02 degrees of the boundary."""
    grid_counts = _write_and_read_back(
        area_counts.count_places_per_square(
            read_places(spark, data_dir), max_error=0.02
        ),
        "square-counts",
    )
    return area_counts.estimate_area_counts(grid_counts, read_areas(spark, data_dir))


def covers_simplified_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join places to outlines simplified with Douglas-Peucker and then buffered."""
    outline = area_shapes.build_outline_variants()["simplified_buffered"]
    return area_counts.join_places_to_areas(
        read_places(spark, data_dir), read_areas(spark, data_dir), outline
    )


def covers_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join places to outlines stored after topology-preserving simplification."""
    return _join_stored_outlines(spark, data_dir, margin=0)


def covers_topology_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``covers_topology``, but buffer the outlines by the tolerance to avoid false negatives."""
    return _join_stored_outlines(spark, data_dir, margin=area_shapes.TOLERANCE)


def simplify_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained vertices and lost or gained places per area at three simplification tolerances."""
    sweep = area_counts.tolerance_sweep(
        read_places(spark, data_dir), read_areas(spark, data_dir), [0.001, 0.01, 0.1]
    )
    return sweep.selectExpr(
        "area_id",
        "int(round(tolerance * 1000)) AS tolerance_milli",
        "* EXCEPT (area_id, tolerance)",
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up place counts per category to region, country and global level, based on coordinates."""
    return geocoding.category_rollup(
        read_places(spark, data_dir), read_areas(spark, data_dir)
    )


def area_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories per area and how over-represented each is."""
    return geocoding.top_categories(
        read_places(spark, data_dir), read_areas(spark, data_dir), k=3
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode places to country, region, county, locality and neighborhood, and return the stored result."""
    enriched = geocoding.reverse_geocode(
        read_places(spark, data_dir), flatten_divisions(read_areas(spark, data_dir))
    )
    id_columns = (f"{subtype}_area_id" for subtype in geocoding.ADDRESS_SUBTYPES)
    return _write_and_read_back(
        enriched.select("place_id", *id_columns, "locality_name"), "geocoded"
    )


def offshore_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places covered only by a division's maritime area, with the distance to its land area."""
    return borders.find_offshore_places(
        read_places(spark, data_dir), read_areas(spark, data_dir)
    )


def area_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent or overlapping land areas of the same subtype."""
    return borders.find_neighbours(
        read_areas(spark, data_dir).where(F.col("class") == "land")
    )


def _create_study(spark: SparkSession) -> ContainmentStudy:
    return ContainmentStudy(spark, new_scratch_path(spark, "containment-study"))


def _write_and_read_back(rows: DataFrame, label: str) -> DataFrame:
    table = StoredTable(rows.sparkSession, new_scratch_path(rows.sparkSession, label))
    table.replace(rows)
    return table.read()


def _join_stored_outlines(
    spark: SparkSession, data_dir: str, margin: float
) -> DataFrame:
    outlines = _write_and_read_back(
        simplify_outlines_topology(spark, data_dir), "outlines"
    )
    outlines = outlines.withColumnRenamed("points_after", "outline_points")
    places = read_places(spark, data_dir)
    return area_counts.join_places_to_areas(
        places, outlines, Outline(margin=margin), keep=["outline_points"]
    )
