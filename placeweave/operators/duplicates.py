"""Duplicate place detection by spatial proximity and name similarity.

Places with the same position and normalized name form one *listing*, identified by its smallest id; the rest are
exact duplicates. Only listings are compared, so exact duplicates add no matching cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions import planar
from placeweave.functions.points import filter_with_position
from placeweave.functions.text import normalize_words
from placeweave.operators.components import connected_components, spanning_forest
from placeweave.operators.proximity import with_grid_tile, explode_to_nearby_tiles
from placeweave.operators.ranking import CONFIDENCE_ORDER
from placeweave.operators.similarity import (
    SKETCH_COLUMNS,
    spatial_similarity_join,
    with_trigrams,
)
from placeweave.scratch import materialize
from placeweave.sizing import prefilter_by_keys
from placeweave.skew import salted_join

MAX_DISTANCE = 0.001
MIN_SIMILARITY = 0.6

_LISTING_COLUMNS = ["lon", "lat", "words"]


def find_best_matches(
    places: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_score: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the match count and most similar match of each matched place, breaking ties by smallest id."""
    listings, exact_duplicates = _split_exact_duplicates(places)
    symmetric_pairs_sql = """stack(2,
        probe_id, target_members, struct(-similarity AS distance, target_id AS id),
        target_id, probe_members, struct(-similarity AS distance, probe_id AS id)
    ) AS (listing, matches, best)"""
    per_listing = materialize(
        _match_listings(listings, max_distance, min_score)
        .selectExpr(symmetric_pairs_sql)
        .union(
            exact_duplicates.selectExpr("listing", "1L", "struct(-1D AS distance, id)")
        )
        .groupBy("listing")
        .agg(F.sum("matches").alias("matches"), F.min("best").alias("best"))
    )
    per_duplicate = salted_join(
        exact_duplicates, per_listing, ["listing"], spread_by=["id"]
    ).selectExpr("id", "matches", "least(best, struct(-1D AS distance, listing AS id))")
    return per_listing.union(per_duplicate).selectExpr(
        "listing AS place_id",
        "matches",
        "best.id AS best_match_id",
        "-best.distance AS similarity",
    )


def find_duplicate_groups(
    places: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_score: float = MIN_SIMILARITY,
) -> DataFrame:
    """Group transitive matches under their smallest id and flag the highest-confidence record as ``is_kept``."""
    listings, exact_duplicates = _split_exact_duplicates(places)
    edges = _match_listings(listings, max_distance, min_score).selectExpr(
        "probe_id AS a", "target_id AS b"
    )
    forest = spanning_forest(edges).union(exact_duplicates.select("listing", "listing"))
    labels = connected_components(forest).withColumnRenamed("node", "listing")
    groups = materialize(
        listings.join(labels, "listing")
        .groupBy("component")
        .agg(
            F.min("listing").alias("group_id"),
            F.sum("members").alias("group_size"),
            F.min("trusted").alias("kept"),
        )
    )
    members = labels.union(
        salted_join(exact_duplicates, labels, ["listing"], spread_by=["id"]).select(
            "id", "component"
        )
    )
    key_counts = groups.withColumnRenamed("group_size", "count")
    return salted_join(
        members, groups, ["component"], sizes=key_counts, spread_by=["listing"]
    ).selectExpr(
        "listing AS place_id", "group_id", "group_size", "listing = kept.id AS is_kept"
    )


def _split_exact_duplicates(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    points = filter_with_position(places).select(
        "id", "confidence", "lon", "lat", "name"
    )
    listings = materialize(
        points.withColumn("words", normalize_words("name"))
        .groupBy(*_LISTING_COLUMNS)
        .agg(
            F.min("id").alias("listing"),
            F.count("*").alias("members"),
            F.expr(f"min({CONFIDENCE_ORDER}) AS trusted"),
        )
        .transform(with_trigrams)
    )
    duplicated = listings.where("members > 1")
    candidates = prefilter_by_keys(points, duplicated.select("lon", "lat")).withColumn(
        "words", normalize_words("name")
    )
    key_counts = duplicated.withColumnRenamed("members", "count")
    members = salted_join(
        candidates, duplicated, _LISTING_COLUMNS, sizes=key_counts, spread_by=["id"]
    )
    return listings, materialize(members.where("id != listing").select("id", "listing"))


def _match_listings(
    listings: DataFrame, max_distance: float, min_score: float
) -> DataFrame:
    probes, targets = (
        listings.selectExpr(
            f"listing AS {side}_id",
            f"members AS {side}_members",
            f"struct(lon, lat) AS {side}_point",
            "grams",
            *SKETCH_COLUMNS,
        )
        for side in ("probe", "target")
    )
    return spatial_similarity_join(
        probes,
        targets,
        lambda df: explode_to_nearby_tiles(df, "probe_point", max_distance),
        lambda df: with_grid_tile(df, "target_point", max_distance),
        f"{planar.distance('probe_point', 'target_point')} <= {max_distance!r}D",
        min_score,
        one_way=True,
    )
