"""Exact similarity joins using the Jaccard index of two strings' trigram sets.

Two filters prune candidates without false negatives. A bitmap filter on a 128-bit sketch of each set rejects most
pairs in the join condition (Sandes, Teodoro and Melo, 2017). In dense tiles, a prefix filter joins each probe only on
its rarest trigrams, keeping enough that any match must share one (Chaudhuri, Ganti and Kaushik, 2006).

Each candidate pair is generated once and verified in the same join, so pairs never need to be shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import evaluate_once
from placeweave.functions.trigrams import jaccard, trigram_set
from placeweave.scratch import materialize, materialize_with_count
from placeweave.skew import salted_join

# A tile skips prefix filtering only if one side of the join has at most this many rows in it.
ROWS_PER_TILE = 1024
# Targets with the same (tile, trigram) join key are salted into one task per this many rows.
ROWS_PER_TASK = 4096
SKETCH_COLUMNS = ("size", "low", "high")

_EPSILON = 1e-9


def with_trigrams(rows: DataFrame) -> DataFrame:
    """Add the ``trigram_set`` fields computed from the ``words`` column, dropping rows that have no words."""
    return (
        rows.withColumn("found", trigram_set("words"))
        .select(*rows.columns, "found.*")
        .where("size > 0")
    )


def similarity_join(
    probes: DataFrame, targets: DataFrame, min_score: float
) -> DataFrame:
    """Return ``probe_id``, ``target_id`` and ``similarity`` for a small probe set by counting shared trigrams."""
    probes, targets = (
        df.withColumn("gram", F.explode("grams")).drop("grams")
        for df in _prefix_sketch_columns(probes, targets)
    )
    sizes = F.col("probe_size"), F.col("target_size")
    return (
        targets.join(probes, "gram")
        .where(_sketch_prefilter(min_score))
        .groupBy("probe_id", "target_id", *sizes)
        .agg(jaccard(F.count("*"), *sizes).alias("similarity"))
        .where(F.col("similarity") >= min_score)
        .select("probe_id", "target_id", "similarity")
    )


def spatial_similarity_join(
    probes: DataFrame,
    targets: DataFrame,
    assign_probe_tiles: Callable[[DataFrame], DataFrame],
    assign_target_tiles: Callable[[DataFrame], DataFrame],
    spatial_predicate: str,
    min_score: float,
    one_way: bool = False,
) -> DataFrame:
    """Return pairs that satisfy the SQL ``spatial_predicate`` and score at least ``min_score``, which must be positive.

    Both inputs must come from ``with_trigrams`` and be keyed by ``probe_id`` or ``target_id``; they are scanned several
    times. The two callables add a ``tile`` column such that every nearby pair shares exactly one tile. For a self-join,
    ``one_way`` returns each pair once. The result has the remaining columns of both inputs plus ``similarity``.
    """
    probes, targets = _prefix_sketch_columns(probes, targets)
    condition = _sketch_prefilter(min_score) & F.expr(spatial_predicate)
    min_overlap_ratio = min_score
    if one_way:
        # Using the smaller set as the probe raises the fraction of its trigrams that a match must share.
        condition &= F.expr(
            "probe_size < target_size OR probe_size = target_size AND probe_id < target_id"
        )
        min_overlap_ratio = 2 * min_score / (1 + min_score)

    score = jaccard(
        F.size(F.array_intersect("grams", "probe_grams")),
        F.col("probe_size"),
        F.col("target_size"),
    )
    probes = probes.withColumnRenamed("grams", "probe_grams")
    return (
        _generate_candidate_pairs(
            assign_probe_tiles(probes),
            assign_target_tiles(targets),
            condition,
            min_overlap_ratio,
        )
        .withColumn("similarity", evaluate_once(score))
        .where(F.col("similarity") >= min_score)
        .drop(
            "tile",
            "grams",
            "probe_grams",
            *(
                f"{side}_{name}"
                for side in ("probe", "target")
                for name in SKETCH_COLUMNS
            ),
        )
    )


def _prefix_sketch_columns(
    probes: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        probes.withColumnsRenamed({name: f"probe_{name}" for name in SKETCH_COLUMNS}),
        targets.withColumnsRenamed({name: f"target_{name}" for name in SKETCH_COLUMNS}),
    )


def _sketch_prefilter(min_score: float) -> Column:
    """Prune pairs by size difference and sketch Hamming distance, both lower bounds on the symmetric difference."""
    max_distance = (
        F.expr("probe_size + target_size") * ((1 - min_score) / (1 + min_score))
        + _EPSILON
    )
    hamming_distance = F.expr(
        "bit_count(probe_low ^ target_low) + bit_count(probe_high ^ target_high)"
    )
    return (
        F.greatest(hamming_distance, F.expr("abs(probe_size - target_size)"))
        <= max_distance
    )


def _generate_candidate_pairs(
    probes: DataFrame, targets: DataFrame, condition: Column, min_overlap_ratio: float
) -> DataFrame:
    def find_dense_tiles(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("tile")
            .count()
            .where(F.col("count") > ROWS_PER_TILE)
            .select("tile")
        )

    dense_probe_tiles, num_dense_probe_tiles = materialize_with_count(
        find_dense_tiles(probes)
    )
    if not num_dense_probe_tiles:
        return targets.join(probes, "tile").where(condition)
    dense_tiles = materialize(
        find_dense_tiles(targets.join(dense_probe_tiles, "tile", "left_semi"))
    )
    sparse_pairs = targets.join(dense_tiles, "tile", "left_anti").join(
        probes.join(dense_tiles, "tile", "left_anti"), "tile"
    )

    join_keys = ["tile", "gram"]
    # Rows in a dense tile tend to come from one file, so repartition before exploding them.
    dense_targets = targets.join(dense_tiles, "tile", "left_semi").repartition(
        "target_id"
    )
    postings = dense_targets.withColumn("gram", F.explode("grams"))
    frequencies = materialize(postings.groupBy(*join_keys).count())
    prefixes = _explode_prefix_trigrams(
        probes.join(dense_tiles, "tile", "left_semi"), frequencies, min_overlap_ratio
    )
    candidates = salted_join(
        postings,
        prefixes,
        join_keys,
        sizes=frequencies,
        spread_by=["target_id"],
        rows_per_share=ROWS_PER_TASK,
    )
    deduped_pairs = candidates.where(
        condition & ~F.arrays_overlap("rarer_grams", "grams")
    ).drop("gram", "rarer_grams")
    return deduped_pairs.unionByName(sparse_pairs.where(condition))


def _explode_prefix_trigrams(
    probes: DataFrame, frequencies: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Explode each probe into one row per prefix ``gram``, with the trigrams ranked before it in ``rarer_grams``.

    A match shares at least ``min_overlap_ratio`` of a probe's trigrams. If that is n trigrams, n - 1 can be skipped.
    """
    probe_trigrams = probes.select(
        "probe_id", "tile", F.explode("probe_grams").alias("gram")
    )
    trigram_counts = salted_join(
        probe_trigrams, frequencies, ["tile", "gram"], spread_by=["probe_id"]
    )
    ranked = trigram_counts.groupBy("probe_id", "tile").agg(
        F.expr("sort_array(collect_list((count, gram))).gram AS ranked")
    )
    prefix_length = (
        F.size("ranked")
        + 1
        - F.ceil(F.col("probe_size") * min_overlap_ratio - _EPSILON).cast("int")
    )
    prefix_trigrams = F.posexplode(
        F.slice("ranked", 1, F.greatest(prefix_length, F.lit(0)))
    ).alias("rank", "gram")
    exploded = probes.join(ranked, ["probe_id", "tile"]).select("*", prefix_trigrams)
    return exploded.withColumn("rarer_grams", F.slice("ranked", 1, F.col("rank"))).drop(
        "ranked", "rank"
    )
