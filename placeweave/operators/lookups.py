"""Batch attribute lookups, where a null filter matches any value.

The table is pre-aggregated for every combination of set and unset filters, so each search equi-joins to at most
one aggregate row regardless of how many source rows it matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.ranking import CONFIDENCE_ORDER
from placeweave.sizing import prepare_for_skew_join


def lookup_places(places: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the match count and highest-confidence place for each search by category, country and region."""
    filter_cols = ["category", "country", "region"]
    agg_exprs = (F.sum("matches").alias("matches"), F.min("best").alias("best"))
    candidates = places.selectExpr(
        "basic_category AS category",
        "primary_country AS country",
        "primary_region AS region",
        "1L AS matches",
        f"{CONFIDENCE_ORDER} AS best",
    )
    results = (
        _explode_filter_combinations(
            candidates.groupBy(*filter_cols).agg(*agg_exprs), filter_cols
        )
        .groupBy("asked")
        .agg(*agg_exprs)
    )
    return _join_search_results(searches, results, filter_cols).selectExpr(
        "search_id", "coalesce(matches, 0) AS matches", "best.id AS best_place_id"
    )


def lookup_divisions(divisions: DataFrame, searches: DataFrame) -> DataFrame:
    """Return area and division counts and the lowest area id for each search by division, country, region and level."""
    filter_cols = ["division_id", "country", "region", "admin_level"]
    area_stats = divisions.groupBy(*filter_cols).agg(
        F.count("*").alias("areas"), F.min("id").alias("first_area_id")
    )
    results = (
        _explode_filter_combinations(area_stats, filter_cols)
        .groupBy("asked")
        .agg(
            F.sum("areas").alias("areas"),
            F.count_distinct("division_id").alias("divisions"),
            F.min("first_area_id").alias("first_area_id"),
        )
    )
    return (
        _join_search_results(searches, results, filter_cols)
        .drop("asked")
        .fillna(0, ["areas", "divisions"])
    )


def _explode_filter_combinations(
    df: DataFrame, filter_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into every filter combination it matches, stored in the struct join key ``asked``."""
    is_set_sql = {
        name: f"bit_get(combination, {bit}) = 1" for bit, name in enumerate(filter_cols)
    }
    key_fields_sql = ", ".join(
        f"if({is_set_sql[name]}, {name}, NULL) AS {name}" for name in filter_cols
    )
    return (
        df.selectExpr(
            "*", f"explode(sequence(0, {2 ** len(filter_cols) - 1})) AS combination"
        )
        .where(
            " AND ".join(
                f"NOT ({is_set_sql[name]} AND {name} IS NULL)" for name in filter_cols
            )
        )
        .selectExpr("*", f"struct({key_fields_sql}) AS asked")
    )


def _join_search_results(
    searches: DataFrame, results: DataFrame, filter_cols: Sequence[str]
) -> DataFrame:
    return searches.select("search_id", F.struct(*filter_cols).alias("asked")).join(
        prepare_for_skew_join(results), "asked", "left"
    )
