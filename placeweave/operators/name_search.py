"""Search places by name using wildcards, regular expressions and fuzzy matching."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave.functions import planar
from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.functions.outlines import BBOX_COLUMNS
from placeweave.functions.points import filter_with_position
from placeweave.functions.text import normalize_words
from placeweave.functions.tiles import with_point_tiles
from placeweave.functions.trigrams import jaccard, trigrams_of
from placeweave.kernels.arrays import offsets
from placeweave.operators.boxes import box_tiles
from placeweave.operators.districts import cogroup_by_spatial_partition
from placeweave.operators.ranking import top_k
from placeweave.operators.similarity import (
    similarity_join,
    spatial_similarity_join,
    with_trigrams,
)
from placeweave.operators.windows import (
    build_search_windows,
    compute_partial_aggregates,
)
from placeweave.scratch import materialize, materialize_with_metrics
from placeweave.sizing import join_strategy, row_bytes, ensure_min_partitions
from placeweave.skew import cogroup_block_pairs, salted_join

MIN_SIMILARITY = 0.3
PATTERNS_PER_SCAN = 256
NAMES_PER_BLOCK = 16_384
NAMES_PER_TILE = 32_768
# A normalized name shared by more places than this is treated as a chain and scored once rather than per branch.
CHAIN_PLACES = 256
_WINDOW_LEVELS = range(2, 7)


def match_patterns(places: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per saved ``like``, ``ilike`` or ``regex`` pattern and place whose ``name`` matches it.

    Up to ``PATTERNS_PER_SCAN`` patterns are inlined as literals, so each is compiled once and the places are never
    shuffled. Larger sets stay on the executors and are cogrouped with the names in blocks. Malformed patterns match
    nothing. Regular expressions use RE2 syntax and run in linear time on names of any length.
    """
    supported_patterns = patterns.where(
        "kind IN ('like', 'ilike', 'regex') AND pattern_text IS NOT NULL"
    )
    names = ensure_min_partitions(
        places.where("name IS NOT NULL").selectExpr("id AS place_id", "name")
    )
    pattern_rows = supported_patterns.take(PATTERNS_PER_SCAN + 1)
    return (
        _match_literal_patterns(names, pattern_rows)
        if len(pattern_rows) <= PATTERNS_PER_SCAN
        else _match_in_blocks(names, supported_patterns)
    )


def find_similar_names(
    places: DataFrame, patterns: DataFrame, k: int, min_score: float = MIN_SIMILARITY
) -> DataFrame:
    """For each ``pattern_id``, return the ``k`` places worldwide whose ``name`` is most similar to ``pattern_text``."""
    probes = _with_text_trigrams(
        patterns.selectExpr("pattern_id AS probe_id", "pattern_text AS text")
    )
    targets = _with_text_trigrams(
        ensure_min_partitions(places.selectExpr("id AS target_id", "name AS text"))
    )
    return _best(similarity_join(probes, targets, min_score), "pattern_id", k)


def find_similar_names_in_windows(
    places: DataFrame, searches: DataFrame, k: int, min_score: float = MIN_SIMILARITY
) -> DataFrame:
    """For each search, return the ``k`` places in its window whose ``name`` is most similar to its ``term``."""
    probes = build_search_windows(searches, "box").select(
        F.col("search_id").alias("probe_id"), "box", "term"
    )
    probes = (
        probes.withColumn("text", normalize_words("term"))
        .drop("term")
        .where("text IS NOT NULL")
    )
    targets = filter_with_position(places).selectExpr(
        "id AS target_id", "lon", "lat", "name AS text"
    )
    # At most k places with the same name and position can appear in a result, so prune the rest.
    targets = top_k(targets, ["lon", "lat", "text"], ["target_id"], k, "copy").drop(
        "copy"
    )
    targets = materialize(targets.withColumn("text", normalize_words("text"))).where(
        "text IS NOT NULL"
    )
    frequent_names = (
        targets.groupBy("text").count().where(F.col("count") > CHAIN_PLACES)
    )
    chains, metrics = materialize_with_metrics(
        frequent_names, chains=F.count("*"), size=F.sum(row_bytes(frequent_names))
    )
    strategy = join_strategy(metrics["size"] or 0)
    branches, non_chain_targets = (
        salted_join(
            targets,
            chains,
            ["text"],
            how,
            sizes=chains,
            spread_by=["target_id"],
            strategy=strategy,
        )
        for how in ("left_semi", "left_anti")
    )
    pairs = _top_k_per_partition(
        probes.withColumnRenamed("box", "window"), non_chain_targets, k, min_score
    )
    if metrics["chains"]:
        chain_tiles = (
            with_point_tiles(branches, _WINDOW_LEVELS)
            .selectExpr("text AS target_id", "text", "tile")
            .distinct()
        )
        join_inputs = (
            materialize(_with_text_trigrams(df)) for df in (probes, chain_tiles)
        )
        assign_window_tiles = partial(box_tiles, levels=_WINDOW_LEVELS)
        similar_chains = spatial_similarity_join(
            *join_inputs, assign_window_tiles, lambda df: df, "true", min_score
        )
        pairs = pairs.union(_limit_chain_branches(branches, similar_chains, k))
    return _best(pairs, "search_id", k)


def _top_k_per_partition(
    probes: DataFrame, targets: DataFrame, k: int, min_score: float
) -> DataFrame:
    """Return each probe's top ``k`` targets per spatial partition. Names are shuffled as text, then indexed."""

    def search_partition(probe_table: pa.Table, target_table: pa.Table) -> pa.Table:
        target_table = target_table.sort_by("target_id", null_placement="at_start")
        matches = (
            _iter_top_matches(probe_table, target_table, k, min_score)
            if len(probe_table) and len(target_table)
            else ()
        )
        probe_indices, scores, target_indices = map(
            np.concatenate,
            zip((np.zeros(0, int), np.zeros(0), np.zeros(0, int)), *matches),
        )
        return pa.table(
            [
                probe_table["probe_id"].take(probe_indices),
                scores,
                target_table["target_id"].take(target_indices),
            ],
            schema.names,
        )

    schema = (
        StructType()
        .add(probes.schema["probe_id"])
        .add("similarity", "double")
        .add(targets.schema["target_id"])
    )
    return cogroup_by_spatial_partition(probes, targets, NAMES_PER_TILE).applyInArrow(
        search_partition, schema.toNullable()
    )


def _iter_top_matches(
    probes: pa.Table, targets: pa.Table, k: int, min_score: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe indices, scores and target indices for each window's top ``k``. Ties go to the earlier target."""
    target_indices, target_trigrams = trigrams_of(targets["text"])
    trigram_counts = np.bincount(target_indices)
    order = np.argsort(target_trigrams)
    target_indices, target_trigrams, lon, lat = (
        target_indices[order],
        target_trigrams[order],
        targets["lon"].to_numpy(),
        targets["lat"].to_numpy(),
    )
    boxes = np.column_stack(
        [pc.struct_field(probes["window"], bound) for bound in BBOX_COLUMNS]
    )
    terms = (
        probes.append_column("row", [np.arange(len(probes))])
        .group_by("text")
        .aggregate([("row", "list")])
    )
    term_indices, term_trigrams = trigrams_of(terms["text"])
    postings = np.column_stack(
        [
            target_trigrams.searchsorted(term_trigrams),
            target_trigrams.searchsorted(term_trigrams, "right"),
        ]
    )
    for probe_indices, spans in zip(
        terms["row_list"].to_pylist(),
        np.split(postings, offsets(np.bincount(term_indices))[1:]),
    ):
        overlap_counts = np.bincount(
            np.concatenate(
                [target_indices[start:stop] for start, stop in spans.tolist()]
            )
        )
        candidates = np.flatnonzero(
            overlap_counts >= max(int(min_score * len(spans)), 1)
        )
        scores = jaccard(
            overlap_counts[candidates], len(spans), trigram_counts[candidates]
        )
        score_order = np.argsort(-scores, kind="stable")[
            : np.count_nonzero(scores >= min_score)
        ]
        candidates = candidates[score_order]
        scores = scores[score_order]
        x, y = lon[candidates], lat[candidates]
        for probe_index in probe_indices if len(candidates) else ():
            xmin, xmax, ymin, ymax = boxes[probe_index]
            top_indices = np.flatnonzero(
                (xmin <= x) & (x <= xmax) & (ymin <= y) & (y <= ymax)
            )[:k]
            yield np.full(len(top_indices), probe_index), scores[
                top_indices
            ], candidates[top_indices]


def _limit_chain_branches(
    branches: DataFrame, similar_chains: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each chain's first ``k`` branches in the window, at most ``k`` per spatial partition."""
    search_key_sql = "struct(probe_id, similarity) AS search_id"
    windows = materialize(
        similar_chains.selectExpr(
            search_key_sql, "box AS window", "target_id AS text"
        ).distinct()
    )
    partial_results = compute_partial_aggregates(
        branches, windows, {"target_id": F.min}, on=["text"], least=k
    )
    return partial_results.select("search_id.*", "target_id")


def _with_text_trigrams(rows: DataFrame) -> DataFrame:
    return with_trigrams(rows.withColumn("words", normalize_words("text"))).drop(
        "text", "words"
    )


def _best(pairs: DataFrame, probe_col: str, k: int) -> DataFrame:
    ranked = top_k(
        pairs, ["probe_id"], [F.desc("similarity"), "target_id"], k, "match_rank"
    )
    return ranked.selectExpr(
        f"probe_id AS {probe_col}", "match_rank", "target_id AS place_id", "similarity"
    )


def _match_literal_patterns(names: DataFrame, patterns: Sequence[Row]) -> DataFrame:
    like_exprs = (
        F.when(_is_like(row.kind, row.pattern_text), row.pattern_id)
        for row in patterns
        if row.kind != "regex"
    )
    matched_ids = F.array(*like_exprs).cast("array<long>")
    if regexes := [
        row
        for row in patterns
        if row.kind == "regex" and _is_valid_regex(row.pattern_text)
    ]:
        names = names.withColumn("regex_hits", _matching_regexes(regexes))
        matched_ids = F.concat(matched_ids, "regex_hits")
    matches = names.withColumn("lowered", F.lower("name")).select(
        F.explode(matched_ids).alias("pattern_id"), "place_id", "name"
    )
    return matches.where("pattern_id IS NOT NULL")


def _match_in_blocks(names: DataFrame, patterns: DataFrame) -> DataFrame:
    def match_block(pattern_block: pa.Table, name_block: pa.Table) -> pa.Table:
        match_mask = np.zeros((len(pattern_block), len(name_block)), bool)
        for i, pattern in enumerate(pattern_block.to_pylist()):
            regex = (
                pattern["text"]
                if pattern["kind"] == "regex"
                else _like_to_regex(pattern["text"])
            )
            if regex is not None and _is_valid_regex(regex):
                name_values = name_block[
                    "lowered" if pattern["kind"] == "ilike" else "name"
                ]
                match_mask[i] = pc.match_substring_regex(name_values, regex)
        pattern_indices, name_indices = np.nonzero(match_mask)
        matches = name_block.select(["place_id", "name"]).take(name_indices)
        return matches.add_column(
            0, "pattern_id", pattern_block["pattern_id"].take(pattern_indices)
        )

    text_sql = "if(kind = 'ilike', lower(pattern_text), pattern_text) AS text"
    patterns = patterns.selectExpr("pattern_id", "kind", text_sql)
    names = names.withColumn("lowered", F.lower("name"))
    cogrouped = cogroup_block_pairs(patterns, PATTERNS_PER_SCAN, names, NAMES_PER_BLOCK)
    return cogrouped.applyInArrow(
        match_block, "pattern_id long, place_id string, name string"
    )


def _like_to_regex(pattern: str) -> str | None:
    if _ends_in_escape(pattern):
        return None
    wildcards = {"%": ".*", "_": "."}
    parts = (
        wildcards.get(token) or re.escape(token[-1])
        for token in re.findall(r"(?s)\\?.", pattern)
    )
    return f"(?s)^{''.join(parts)}$"


def _ends_in_escape(pattern: str) -> bool:
    return (len(pattern) - len(pattern.rstrip("\\"))) % 2 == 1


def _is_valid_regex(pattern: str) -> bool:
    try:
        pc.match_substring_regex(pa.array([""]), pattern)
    except pa.ArrowInvalid:
        return False
    return True


def _matching_regexes(patterns: Sequence[Row]) -> Column:
    """Return the ids of the regex patterns that match ``name``.

    Uses Arrow because the JVM regex engine recurses on each group repetition, so long names would overflow the stack.
    """
    pattern_ids = pa.array([row.pattern_id for row in patterns], pa.int64())
    regexes = [row.pattern_text for row in patterns]

    def match_regexes(names: pa.Array) -> pa.Array:
        match_mask = np.column_stack(
            [pc.match_substring_regex(names, regex) for regex in regexes]
        )
        return pa.ListArray.from_arrays(
            offsets(match_mask.sum(axis=1)), pattern_ids.take(np.nonzero(match_mask)[1])
        )

    return apply_arrow_udf(match_regexes, "array<long>", "name")


def _is_like(kind: str, pattern: str) -> Column:
    if _ends_in_escape(pattern):
        return F.lit(False)
    # Patterns may escape any character, but Spark only allows escaping %, _ and the backslash itself.
    pattern = re.sub(r"(\\[%_\\])|\\", r"\1", pattern)
    return (
        F.like("lowered", F.lower(F.lit(pattern)))
        if kind == "ilike"
        else F.col("name").like(pattern)
    )
