"""Batch queries for map searches and saved name lookups."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.learning.meaning import semantic_search, build_word_vectors
from placeweave.operators import lookups, name_search, nearest, windows
from placeweave.operators.flatten import flatten_divisions, flatten_places
from placeweave.scratch import materialize
from placeweave.sources.tables import read_areas, read_places, read_table


def place_attribute_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up places matching each search's category, country and region."""
    return lookups.lookup_places(
        flatten_places(read_places(spark, data_dir)), _read_searches(spark, data_dir)
    )


def division_attribute_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up areas matching each search's division, country, region and admin level."""
    return lookups.lookup_divisions(
        flatten_divisions(read_areas(spark, data_dir)), _read_searches(spark, data_dir)
    )


def places_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place count and highest-confidence place for each search window."""
    return windows.count_places_in_windows(
        read_places(spark, data_dir), _read_searches(spark, data_dir)
    )


def areas_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count areas whose bounding box intersects or lies within each search window."""
    return windows.count_areas_in_windows(
        read_areas(spark, data_dir), _read_searches(spark, data_dir)
    )


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, find the five nearest places in the requested category within 0.1 degrees."""
    return nearest.find_nearest_places(
        read_places(spark, data_dir),
        _read_searches(spark, data_dir),
        k=5,
        max_distance=0.1,
    )


def name_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places whose name matches each saved wildcard pattern or regular expression."""
    places = flatten_places(read_places(spark, data_dir))
    return name_search.match_patterns(
        places, read_table(spark, data_dir, "name_patterns")
    )


def name_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten places by name similarity for each saved fuzzy pattern, regardless of location."""
    fuzzy_patterns = read_table(spark, data_dir, "name_patterns").where(
        "kind = 'fuzzy'"
    )
    return name_search.find_similar_names(
        flatten_places(read_places(spark, data_dir)), fuzzy_patterns, k=10
    )


def name_search_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five places in each search window by name similarity to the search term."""
    places = flatten_places(read_places(spark, data_dir))
    return name_search.find_similar_names_in_windows(
        places, _read_searches(spark, data_dir), k=5
    )


def name_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five places per search by semantic similarity, using word vectors trained on the places."""
    places = flatten_places(read_places(spark, data_dir))
    return semantic_search(
        places,
        _read_searches(spark, data_dir),
        materialize(build_word_vectors(places)),
        k=5,
    )


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_searches")
