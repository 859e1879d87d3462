"""Semantic search over places using category-based word vectors.

A word's vector is the category distribution of the places whose name or category contains it, so "grill" and
"kitchen" have similar vectors despite being spelled differently. A text's embedding is the sum of its word vectors,
and a place's embedding also includes its own category.

The search is exact. Places are grouped by their *axis*, the dimension with the largest weight, and each group is split
into blocks. A search term is first scored against one block of its own axis, which gives a lower bound (``floor``) on
the similarity of its results. The second pass prunes the groups, and the places within them, whose angle to their
axis puts them below that bound.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.functions.text import distinct_words
from placeweave.kernels.arrays import expand_ranges, offsets
from placeweave.operators.ranking import top_k
from placeweave.scratch import materialize
from placeweave.sizing import broadcast_if_small
from placeweave.skew import cogroup_by_keys, salted_join

# Added to a word's place count when normalizing its category counts, which down-weights rare words.
SMOOTHING = 5
TERMS_PER_BLOCK = 65_536
PLACES_PER_BLOCK = 65_536
_TERM_BATCH_SIZE = 32
_WORD_BATCH_SIZE = 8192
_PLACES_PER_RUN = 64
_EPSILON = 1e-7
_GROUP_KEYS = ["axis", "is_categorized"]
_BLOCK_KEYS = [*_GROUP_KEYS, "place_block"]
_RESULT_SCHEMA = "id string, basic_category string, confidence double, words array<string>, similarity double"


def build_word_vectors(places: DataFrame) -> DataFrame:
    """Build a sparse ``vector`` for each ``word``, using the category hash as the ``dimension``."""
    text = F.concat_ws(" ", "name", "basic_category")
    occurrences = places.where("basic_category IS NOT NULL").withColumn(
        "word", F.explode(distinct_words(text))
    )
    weight = f"use.count / (places + {SMOOTHING})"
    return (
        occurrences.groupBy("word", F.xxhash64("basic_category").alias("dimension"))
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("places"),
            F.expr("collect_list(struct(dimension, count)) AS uses"),
        )
        .selectExpr(
            "word",
            f"transform(uses, use -> struct(use.dimension AS dimension, {weight} AS weight)) AS vector",
        )
    )


def semantic_search(
    places: DataFrame, searches: DataFrame, word_vectors: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` places per search by positive cosine ``similarity``, breaking ties by highest confidence.

    ``word_vectors`` is the output of ``build_word_vectors``; its weights must be non-negative. A search whose words
    appear in no categorized place has no matches and returns one row of nulls.
    """
    tiebreakers = [F.desc_nulls_last("confidence"), "id"]
    tokenized = places.select("id", "basic_category", "confidence", _word_set("name"))
    # Places with the same words and category tie in every search, so at most k of them can be returned.
    candidates = (
        top_k(tokenized, ["words", "basic_category"], tiebreakers, k, "standing")
        .drop("standing")
        .distinct()
    )
    queries = searches.select("search_id", _word_set("term"))
    word_vectors = word_vectors.withColumn("vector", F.sort_array("vector"))
    word_vectors = word_vectors.selectExpr(
        "word", "vector.dimension AS dimensions", "vector.weight AS weights"
    )
    terms = materialize(
        _with_embedding(queries.select("words").distinct(), word_vectors)
    )
    groups, blocks = _partition_into_blocks(materialize(candidates), word_vectors)

    def select_top_matches(scored: DataFrame) -> DataFrame:
        return top_k(
            scored, ["words"], [F.desc("similarity"), *tiebreakers], k, "match_rank"
        )

    initial_probes = terms.join(groups, "axis").selectExpr(
        "*", "0L AS place_block", "0D AS floor"
    )
    first_pass = materialize(
        select_top_matches(_search_blocks(initial_probes, blocks, k))
    )
    thresholds = first_pass.where(F.col("match_rank") == k).selectExpr(
        "words", "similarity AS floor"
    )
    extra_probes = _expand_to_candidate_blocks(
        terms.join(thresholds, "words", "left").fillna(0, ["floor"]), groups
    )
    matches = select_top_matches(
        first_pass.drop("match_rank").unionByName(
            _search_blocks(extra_probes, blocks, k)
        )
    )
    return salted_join(
        queries, matches, ["words"], "left", spread_by=["search_id"]
    ).selectExpr(
        "search_id", "match_rank", "id AS place_id", "basic_category", "similarity"
    )


def _word_set(text: str) -> Column:
    return F.sort_array(distinct_words(text)).alias("words")


def _with_embedding(rows: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Add the L2-normalized sum of each row's word vectors and its ``axis``. Rows with no known words are dropped."""

    def sum_and_normalize(dimensions: pa.Array, weights: pa.Array) -> pa.Array:
        dimension_ids, column = np.unique(
            pc.list_flatten(dimensions).to_numpy(), return_inverse=True
        )
        width = max(len(dimension_ids), 1)
        keys, key_idx = np.unique(
            pc.list_parent_indices(dimensions).to_numpy() * width + column,
            return_inverse=True,
        )
        (row, column), sums = np.divmod(keys, width), np.bincount(
            key_idx, pc.list_flatten(weights).to_numpy()
        )
        fields = dimension_ids[column], sums / np.sqrt(np.bincount(row, sums**2))[
            row
        ].clip(1e-300)
        starts = offsets(np.bincount(row, minlength=len(dimensions)))
        list_arrays = [pa.ListArray.from_arrays(starts, field) for field in fields]
        return pa.StructArray.from_arrays(list_arrays, ["dimensions", "weights"])

    exploded = salted_join(
        rows.withColumn("word", F.explode("words")),
        word_vectors,
        ["word"],
        spread_by=["words"],
    )
    grouped = exploded.groupBy(*rows.columns).agg(
        F.expr("collect_list(struct(dimensions, weights)) AS parts")
    )
    entries = F.flatten("parts.dimensions"), F.flatten("parts.weights")
    summed = grouped.withColumn(
        "total",
        apply_arrow_udf(
            sum_and_normalize, "dimensions array<long>, weights array<double>", *entries
        ),
    )
    axis = F.expr(
        "get(dimensions, int(array_position(weights, array_max(weights))) - 1)"
    )
    return summed.select(*rows.columns, "total.*").withColumn("axis", axis)


def _partition_into_blocks(
    places: DataFrame, word_vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the groups with their block counts (``place_blocks``) and the rows of all blocks.

    A block has one row per place and one per distinct ``word`` in those places, which avoids shuffling a vector for
    every place.
    """
    categorized = places.where("basic_category IS NOT NULL").withColumn(
        "axis", F.xxhash64("basic_category")
    )
    uncategorized = materialize(
        _with_embedding(places.where("basic_category IS NULL"), word_vectors).select(
            *categorized.columns
        )
    )
    all_places = categorized.union(uncategorized).withColumn(
        "is_categorized", F.isnotnull("basic_category")
    )
    groups = broadcast_if_small(
        all_places.groupBy(*_GROUP_KEYS).agg(
            F.ceil(F.count("*") / PLACES_PER_BLOCK).alias("place_blocks")
        )
    )
    block_id = F.pmod(F.xxhash64("words"), "place_blocks")
    block_places = (
        all_places.join(groups, _GROUP_KEYS)
        .withColumn("place_block", block_id)
        .drop("place_blocks")
    )
    block_words = block_places.select(
        *_BLOCK_KEYS, F.explode("words").alias("word")
    ).distinct()
    return groups, block_places.unionByName(
        materialize(block_words).join(word_vectors, "word"), allowMissingColumns=True
    )


def _expand_to_candidate_blocks(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each term with the unsearched blocks whose places could meet its similarity threshold (``floor``).

    Pruning uses two bounds: a place's weight on the term's axis never exceeds its weight on its own axis, and a
    categorized place is within 45 degrees of its own axis.
    """
    axis_weight = (
        "least(coalesce(get(weights, int(array_position(dimensions, axis)) - 1), 0), 1)"
    )
    axis_bound = "sqrt(1 - pow(array_max(weights) - along, 2) / 2)"
    category_bound = "if(is_categorized, cos(greatest(acos(along) - pi() / 4, 0)), 1)"
    return (
        terms.withColumnRenamed("axis", "own_axis")
        .crossJoin(groups)
        .withColumn("along", F.expr(axis_weight))
        .where(f"least({axis_bound}, {category_bound}) >= floor - {_EPSILON}")
        .selectExpr("*", "explode(sequence(0L, place_blocks - 1)) AS place_block")
        .where("axis != own_axis OR place_block > 0")
    )


def _search_blocks(terms: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """For each row of ``terms``, return the top ``k`` places in its assigned block."""

    def search_block(block_terms: pa.Table, block: pa.Table) -> pa.Table:
        is_word = block["word"].is_valid()
        return _find_nearest_places(
            block_terms, block.filter(pc.invert(is_word)), block.filter(is_word), k
        )

    block_counts = broadcast_if_small(
        terms.groupBy(*_BLOCK_KEYS).agg(
            F.ceil(F.count("*") / TERMS_PER_BLOCK).alias("term_blocks")
        )
    )
    terms = terms.join(block_counts, _BLOCK_KEYS).selectExpr(
        *_BLOCK_KEYS,
        "pmod(xxhash64(words), term_blocks) AS term_block",
        "words",
        "dimensions",
        "weights",
        "floor",
    )
    blocks = blocks.join(block_counts, _BLOCK_KEYS).selectExpr(
        "* EXCEPT (term_blocks)", "explode(sequence(0L, term_blocks - 1)) AS term_block"
    )
    # Assign only a few cogroups to each task so that its sort does not spill to disk.
    num_tasks = (block_counts.agg(F.sum("term_blocks")).first()[0] or 0) // 4
    return cogroup_by_keys(
        terms, blocks, [*_BLOCK_KEYS, "term_block"], num_tasks
    ).applyInArrow(search_block, _RESULT_SCHEMA)


def _find_nearest_places(
    terms: pa.Table, places: pa.Table, word_vectors: pa.Table, k: int
) -> pa.Table:
    places = places.sort_by([("confidence", "descending"), ("id", "ascending")])
    term_idx = place_idx = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if len(terms) and len(places):
        axis = places["axis"][0].as_py()
        used_dims = (
            pc.unique(pc.list_flatten(table["dimensions"])).to_numpy()
            for table in (terms, word_vectors)
        )
        dimensions = np.unique(np.concatenate([[axis], *used_dims]))
        term_vectors = _build_embedding_matrix(
            len(terms), np.arange(len(terms)), np.arange(len(terms)), terms, dimensions
        )
        word_idx = (
            pc.index_in(pc.list_flatten(places["words"]), word_vectors["word"])
            .fill_null(-1)
            .to_numpy()
        )
        parent_idx = pc.list_parent_indices(places["words"]).to_numpy()
        place_vectors = _build_embedding_matrix(
            len(places),
            parent_idx[word_idx >= 0],
            word_idx[word_idx >= 0],
            word_vectors,
            dimensions,
        )
        place_vectors[:, dimensions.searchsorted(axis)] += places["is_categorized"][
            0
        ].as_py()
        thresholds = terms["floor"].to_numpy()
        term_idx, place_idx, scores = _top_k_pairs(
            term_vectors,
            _normalize_rows(place_vectors),
            dimensions.searchsorted(axis),
            thresholds,
            k,
        )
    matches = places.select(["id", "basic_category", "confidence"]).take(place_idx)
    return matches.append_column("words", terms["words"].take(term_idx)).append_column(
        "similarity", [scores]
    )


def _top_k_pairs(
    term_vectors: np.ndarray,
    place_vectors: np.ndarray,
    axis: int,
    thresholds: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return term indices, place indices and cosines for the top ``k`` places that meet each term's threshold.

    Ties are broken by lowest place index.
    """
    # Only the first k copies of a vector can be returned. Sorting by any weighted sum groups duplicates together.
    order = np.argsort(
        np.einsum(
            "ij,j->i", place_vectors, np.sqrt(np.arange(place_vectors.shape[1]) + 2)
        ),
        kind="stable",
    )
    is_duplicate = np.ones(len(order), bool)
    for values in place_vectors.T:
        is_duplicate &= np.diff(values[order], prepend=np.nan) == 0
    candidate_idx = order[_first_k_mask(np.cumsum(~is_duplicate), k)]
    candidate_idx = candidate_idx[np.argsort(-place_vectors[candidate_idx, axis])]
    place_vectors, thresholds = place_vectors[candidate_idx], np.maximum(
        thresholds - _EPSILON, 1e-10
    )

    # Triangle inequality: the angle between two vectors is at least the difference between their angles to the axis.
    place_angles, term_angles, radii = (
        np.arccos(np.minimum(values, 1))
        for values in (place_vectors[:, axis], term_vectors[:, axis], thresholds)
    )
    starts = place_angles.searchsorted(term_angles - radii - _EPSILON)
    stops = place_angles.searchsorted(term_angles + radii + _EPSILON)
    term_order = np.lexsort((starts, np.frexp(stops - starts)[1]))
    matches = [(candidate_idx[:0], candidate_idx[:0], thresholds[:0])]
    for batch in map(
        np.array, batched(term_order[(stops > starts)[term_order]], _TERM_BATCH_SIZE)
    ):
        start = starts[batch].min()
        stop = stops[batch].max()
        min_scores = thresholds[batch]
        cosines = term_vectors[batch] @ place_vectors[start:stop].T
        if stop - start >= k * _PLACES_PER_RUN:
            run_maxima = np.maximum.reduceat(
                cosines, np.arange(0, stop - start, _PLACES_PER_RUN), axis=1
            )
            min_scores = np.maximum(
                min_scores, np.partition(run_maxima, -k)[:, -k] - _EPSILON
            )
        row, column = np.divmod(
            np.flatnonzero(cosines >= min_scores[:, None]), stop - start
        )
        # Round so that floating-point error does not affect tie-breaking.
        place_idx = candidate_idx[start + column]
        scores = cosines[row, column].round(9)
        ranked = np.lexsort((place_idx, -scores, row))
        top_idx = ranked[_first_k_mask(row, k) & (scores[ranked] > 0)]
        matches.append((batch[row[top_idx]], place_idx[top_idx], scores[top_idx]))
    return [np.concatenate(parts) for parts in zip(*matches)]


def _first_k_mask(group_ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first ``k`` occurrences of each value in a sorted array."""
    return np.arange(len(group_ids)) - group_ids.searchsorted(group_ids) < k


def _build_embedding_matrix(
    rows: int,
    row: np.ndarray,
    part: np.ndarray,
    parts: pa.Table,
    dimensions: np.ndarray,
) -> np.ndarray:
    """Build a dense matrix where each ``row`` is the L2-normalized sum of the sparse ``parts`` paired with it."""
    starts = offsets(pc.list_value_length(parts["weights"]).to_numpy())
    column = dimensions.searchsorted(pc.list_flatten(parts["dimensions"]).to_numpy())
    weights = pc.list_flatten(parts["weights"]).to_numpy()
    matrix = np.zeros(rows * len(dimensions))
    for start in range(0, len(part), _WORD_BATCH_SIZE):
        batch = part[start : start + _WORD_BATCH_SIZE]
        pair_idx, entry_idx = expand_ranges(starts[batch], starts[batch + 1] - 1)
        np.add.at(
            matrix,
            row[start + pair_idx] * len(dimensions) + column[entry_idx],
            weights[entry_idx],
        )
    return _normalize_rows(matrix.reshape(rows, -1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, np.where(norms > 0, norms, 1), out=matrix)
