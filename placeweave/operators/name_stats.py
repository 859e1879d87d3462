"""Cardinality and frequency statistics for place names, ignoring case and leading or trailing spaces."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import evaluate_once
from placeweave.functions.text import normalize_name

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_name_sketches(places: DataFrame) -> DataFrame:
    """Count named ``places`` per country and build a mergeable HyperLogLog ``sketch`` of their names."""
    return (
        _normalize_names(places)
        .groupBy(F.col("primary_country").alias("country"))
        .agg(
            F.count("*").alias("places"),
            F.hll_sketch_agg("name", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_names(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct names per country, and merge the sketches for a global estimate."""
    country_sketches = sketches.selectExpr(
        "'country' AS level", "country", "places", "sketch"
    )
    global_sketch = sketches.selectExpr(
        "'world'", "NULL", "coalesce(sum(places), 0)", "hll_union_agg(sketch)"
    )
    return country_sketches.union(global_sketch).selectExpr(
        "* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS distinct_names"
    )


def find_frequent_names(places: DataFrame, min_share: float) -> DataFrame:
    """Return names used by at least ``min_share`` of the ``named_places``, with their exact count in ``places``.

    A frequent-items sketch with error below ``min_share / 2`` selects at most ``2 / min_share`` candidates, and a
    second pass counts only those. The long tail of rare names is never shuffled.
    """
    named_places = _normalize_names(places)
    max_candidates = math.ceil(2 / min_share)
    candidates = named_places.selectExpr(
        f"approx_top_k(name, {max_candidates}, {3 * max_candidates}).item AS names",
        "count(*) AS named_places",
    )
    return (
        named_places.join(
            F.broadcast(
                candidates.selectExpr("explode(names) AS name", "named_places")
            ),
            "name",
        )
        .groupBy("name")
        .agg(F.count("*").alias("places"), F.max("named_places").alias("named_places"))
        .where(F.col("places") / F.col("named_places") >= min_share)
    )


def _normalize_names(places: DataFrame) -> DataFrame:
    return places.withColumn("name", evaluate_once(normalize_name("name"))).where(
        "name IS NOT NULL"
    )
