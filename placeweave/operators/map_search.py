"""Map searches that combine a division or a search window with attribute filters."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.points import filter_with_position
from placeweave.operators.containment import covering
from placeweave.operators.ranking import CONFIDENCE_ORDER
from placeweave.operators.windows import (
    build_search_windows,
    compute_partial_aggregates,
)
from placeweave.skew import salted_join

PLACES_PER_TASK = 200_000
_FILTERS = {
    "category": "basic_category",
    "country": "primary_country",
    "region": "primary_region",
}


def search_places(
    places: DataFrame, divisions: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the number of ``matches`` and the highest-confidence place for each search.

    A match lies in an area of the search's ``division_id`` (or in its window, if that is null) and satisfies every
    non-null filter. Places are pre-aggregated per division or spatial partition, so a search is never joined to the
    individual places it counts.
    """
    points = filter_with_position(places).selectExpr(
        "lon", "lat", "1L AS matches", "id", "confidence", *_FILTERS.values()
    )
    queries = searches.withColumn("filters", F.array(*_FILTERS))
    division_queries = queries.where("division_id IS NOT NULL")
    window_queries = build_search_windows(queries.where("division_id IS NULL"))
    agg_exprs = F.sum("matches").alias("matches"), F.min("best").alias("best")

    queried_divisions = divisions.join(
        division_queries.select("division_id").distinct(), "division_id", "left_semi"
    )
    covered = covering(
        points, queried_divisions.select("division_id", "geometry")
    ).drop("lon", "lat", "hits")
    # Partitioning by place id keeps a place's rows adjacent, so they compress to little more than one row.
    num_partitions = max(
        places.count() // PLACES_PER_TASK,
        places.sparkSession.sparkContext.defaultParallelism,
    )
    covered = (
        covered.repartition(num_partitions, "id")
        .distinct()
        .withColumn("best", F.expr(CONFIDENCE_ORDER))
    )
    division_totals = covered.groupBy("division_id", *_FILTERS.values()).agg(*agg_exprs)
    division_totals = (
        division_totals.withColumn("filters", _explode_matching_filters())
        .groupBy("division_id", "filters")
        .agg(*agg_exprs)
    )
    division_results = salted_join(
        division_queries,
        division_totals,
        ["division_id", "filters"],
        spread_by=["search_id"],
    )

    window_queries = window_queries.select(
        "search_id", "window", *_FILTERS
    ).withColumnsRenamed(_FILTERS)
    scored_points = points.withColumn("best", F.expr(CONFIDENCE_ORDER))
    window_results = compute_partial_aggregates(
        scored_points,
        window_queries,
        {"matches": F.sum, "best": F.min},
        on=list(_FILTERS.values()),
    )
    return (
        window_results.union(division_results.select(*window_results.columns))
        .unionByName(
            searches.selectExpr("search_id", "0L AS matches"), allowMissingColumns=True
        )
        .groupBy("search_id")
        .agg(*agg_exprs)
        .selectExpr("search_id", "matches", "best.id AS best_place_id")
    )


def _explode_matching_filters() -> Column:
    """Generate one row for each combination of set and unset filters that matches the place."""
    combinations = product(
        *((F.col(name), F.lit(None).cast("string")) for name in _FILTERS.values())
    )
    return F.explode(
        F.array_distinct(
            F.array(*(F.array(*combination) for combination in combinations))
        )
    )
