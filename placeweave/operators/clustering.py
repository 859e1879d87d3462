"""Adaptive H3 clustering: assign each place to the coarsest cell whose place count is within a threshold.

Each place is indexed once at resolution 10 (its *leaf* cell), and ancestors are derived from the cell id.
Resolution 0 is never used, and leaves are never split, even above the threshold. Counts are aggregated per leaf
before any shuffle, and no later group exceeds the 16,807 leaves under one resolution-5 cell (a *block*).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.cells import (
    cell_ancestor,
    point_to_cell,
    child_sql,
    cell_digit,
    cell_resolution,
    resolution_sql,
)
from placeweave.functions.points import get_position
from placeweave.operators.ranking import top_k
from placeweave.scratch import materialize
from placeweave.skew import salted_join

LEAF_RES = 10
RESOLUTIONS = range(1, LEAF_RES + 1)
DIGITS = range(7)
_BLOCK_RES = 5
_CHILDREN_TOTAL_SQL = " + ".join(f"children[{digit}]" for digit in DIGITS)


def with_leaf(places: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat`` and ``leaf``; all are null for a place without a position."""
    if {"lon", "lat", "leaf"} <= set(places.columns):
        return places
    point = get_position(places)
    other_columns = [name for name in places.columns if name not in ("lon", "lat")]
    indexed = places.select(
        *other_columns,
        point.alias("point"),
        point_to_cell(point, LEAF_RES).alias("leaf"),
    )
    return indexed.select(*other_columns, "point.*", "leaf")


def count_places_per_leaf(places: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``place_count`` of each non-empty ``leaf``."""
    indexed = places if "leaf" in places.columns else with_leaf(places)
    return (
        indexed.where("leaf IS NOT NULL")
        .groupBy(*by, "leaf")
        .agg(F.count("*").alias("place_count"))
    )


def build_pyramid(leaves: DataFrame) -> DataFrame:
    """Return place and leaf counts for every non-empty cell at every resolution."""
    return (
        _repartition_by_block(leaves)
        .selectExpr("*", f"explode(sequence(1, {LEAF_RES})) AS res")
        .groupBy(cell_ancestor("leaf", "res").alias("cell"), "res")
        .agg(F.sum("place_count").alias("place_count"), F.count("*").alias("leaves"))
    )


def aggregate_child_counts(
    leaves: DataFrame, by: Sequence[str] = (), above: int | None = None
) -> DataFrame:
    """Return each ancestor of the leaves as ``parent``, with the place counts of its seven ``children``.

    Whether a cell is a cluster depends only on its own count and its parent's, so a single row is enough to decide.
    Parents with at most ``above`` places may be omitted.
    """

    def sum_per_child(sql_template: str) -> Column:
        return F.array(
            *(F.expr(f"sum({sql_template.format(digit)})") for digit in DIGITS)
        ).alias("children")

    within_blocks = (
        _repartition_by_block(leaves, by)
        .selectExpr("*", f"explode(sequence({_BLOCK_RES + 1}, {LEAF_RES})) AS res")
        .withColumn("digit", cell_digit("leaf", "res"))
        .groupBy(*by, "block", cell_ancestor("leaf", "res - 1").alias("parent"))
        .agg(sum_per_child("if(digit = {}, place_count, 0)"))
        .where(
            "true"
            if above is None
            else f"parent = block OR {_CHILDREN_TOTAL_SQL} > {above}"
        )
    )
    # Roll block totals up to the coarser cells; res = 0 is a sentinel that passes the row through unchanged.
    return (
        within_blocks.selectExpr("*", f"{_CHILDREN_TOTAL_SQL} AS total")
        .selectExpr(
            "*", f"explode(sequence(0, if(parent = block, {_BLOCK_RES}, 0))) AS res"
        )
        .withColumn("digit", cell_digit("block", "res"))
        .groupBy(
            *by,
            F.when(F.col("res") > 0, cell_ancestor("block", "res - 1"))
            .otherwise(F.col("parent"))
            .alias("parent"),
        )
        .agg(
            sum_per_child(
                "CASE WHEN res = 0 THEN children[{0}] WHEN digit = {0} THEN total ELSE 0 END"
            )
        )
    )


def child_clusters(threshold: int) -> Column:
    """Return the children that are clusters, as an array of ``(cell, res, place_count)`` structs.

    Applies to the output of ``aggregate_child_counts``.
    """
    return F.expr(
        f"if({_is_split_sql(threshold)}, filter({_children_sql()}, child -> {_fits_threshold_sql('child', threshold)}), array())"
    )


def adaptive_cells(
    leaves: DataFrame, thresholds: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return each cluster's ``threshold``, ``cell``, ``res`` and ``place_count``, for all thresholds in one pass."""
    return (
        aggregate_child_counts(leaves, by, above=min(thresholds))
        .withColumn(
            "threshold", F.explode(F.lit(sorted(set(thresholds))).cast("array<int>"))
        )
        .where(_is_split_sql("threshold"))
        .selectExpr(*by, "threshold", f"explode({_children_sql()}) AS child")
        .where(_fits_threshold_sql("child", "threshold"))
        .select(*by, "threshold", "child.*")
    )


def assign_leaf_clusters(leaves: DataFrame, threshold: int) -> DataFrame:
    """Map each ``leaf`` to the ``cell``, ``res`` and ``size`` of its cluster."""
    clusters = adaptive_cells(leaves, [threshold]).selectExpr(
        "cell", "place_count AS size"
    )
    leaf_resolutions = leaves.selectExpr(
        "leaf", f"explode(sequence(1, {LEAF_RES})) AS res"
    )
    return leaf_resolutions.withColumn("cell", cell_ancestor("leaf", "res")).join(
        clusters, "cell"
    )


def level_counts(leaves: DataFrame) -> DataFrame:
    """Return each ``leaf`` with the place count of its ancestor at each of the ten resolutions."""
    leaves = leaves.withColumn("block", cell_ancestor("leaf", _BLOCK_RES))
    blocks = leaves.groupBy("block").agg(F.sum("place_count").alias("place_count"))
    coarse = _with_ancestor_totals(
        blocks, "block", range(1, _BLOCK_RES + 1)
    ).selectExpr("block", "totals AS coarse")
    fine = _with_ancestor_totals(leaves, "leaf", range(_BLOCK_RES + 1, LEAF_RES))
    return fine.join(coarse, "block").selectExpr(
        "leaf", "concat(coarse, totals, array(place_count)) AS level_counts"
    )


def assign_clusters(places: DataFrame, threshold: int) -> DataFrame:
    """Add each place's ``leaf``, cluster and ``level_counts``; all are null for a place without a position."""
    indexed = materialize(with_leaf(places).drop("geometry"))
    split_count_sql = " + ".join(
        f"int(level_counts[{res - 1}] > {threshold})" for res in RESOLUTIONS[:-1]
    )
    return (
        salted_join(
            indexed, level_counts(count_places_per_leaf(indexed)), ["leaf"], "left"
        )
        .withColumn("res", F.expr(f"1 + {split_count_sql}"))
        .withColumn("cell", cell_ancestor("leaf", "res"))
    )


def profile_categories(places: DataFrame, threshold: int) -> DataFrame:
    """Return each cluster's mean position, distinct category count and most frequent category."""
    sums = [F.sum(name).alias(name) for name in ("place_count", "lon", "lat")]
    indexed = (
        with_leaf(places).where("leaf IS NOT NULL").withColumn("place_count", F.lit(1))
    )
    per_leaf = materialize(indexed.groupBy("leaf", "basic_category").agg(*sums))
    clusters = assign_leaf_clusters(per_leaf.groupBy("leaf").agg(sums[0]), threshold)
    top_category_sql = "min(if(basic_category IS NULL, NULL, struct(-place_count, basic_category))).basic_category"
    return (
        per_leaf.join(clusters, "leaf")
        .groupBy("cell", "res", "basic_category")
        .agg(*sums)
        .groupBy("cell", "res")
        .agg(
            sums[0],
            F.expr("sum(lon) / sum(place_count) AS mean_lon"),
            F.expr("sum(lat) / sum(place_count) AS mean_lat"),
            F.count("basic_category").alias("categories"),
            F.expr(f"{top_category_sql} AS top_category"),
            F.expr("max(if(basic_category IS NULL, 0, place_count)) AS top_count"),
        )
    )


def downsample_clusters(
    places: DataFrame, threshold: int, per_cluster: int
) -> DataFrame:
    """Keep each cluster's top ``per_cluster`` places by confidence; ``weight`` is how many places each represents."""
    indexed = materialize(
        with_leaf(places).selectExpr("id AS place_id", "confidence", "leaf")
    )
    order_by = [F.desc_nulls_last("confidence"), "place_id"]
    # A cluster's top k must come from its leaves' top k, so prefilter per leaf to avoid skew in the join.
    candidates = top_k(indexed, ["leaf"], order_by, per_cluster, "pick_rank")
    clustered = candidates.join(
        assign_leaf_clusters(count_places_per_leaf(indexed), threshold), "leaf"
    )
    sampled = top_k(clustered, ["cell"], order_by, per_cluster, "pick_rank")
    return sampled.selectExpr(
        "place_id", "cell", "pick_rank", f"size / least(size, {per_cluster}) AS weight"
    )


def coarsen(cells: DataFrame, threshold: int) -> DataFrame:
    """Merge the cells of a clustering into the coarsest ancestors that contain at most ``threshold`` places.

    Input cells may be duplicated or nested. A cell with no such ancestor keeps its resolution.
    """
    nodes = (
        with_ancestors(cells)
        .groupBy(F.col("ancestor").alias("node"))
        .agg(
            F.expr(
                "struct(sum(place_count) AS place_count, count(*) AS merged_rows) AS under"
            ),
            F.expr("""struct(sum(if(ancestor = cell, place_count, 0)) AS place_count,
                    count_if(ancestor = cell) AS merged_rows) AS own"""),
        )
        .withColumns(
            {
                "res": cell_resolution("node"),
                "fits": F.expr(f"under.place_count <= {threshold}"),
            }
        )
    )
    merge_targets = nodes.where("fits AND res >= 1").selectExpr("node AS parent")
    return (
        nodes.join(
            merge_targets,
            cell_ancestor("node", "res - 1") == F.col("parent"),
            "left_anti",
        )
        .selectExpr("node AS cell", "res", "if(fits, under, own) AS kept")
        .select("cell", "res", "kept.*")
        .where("merged_rows > 0")
    )


def with_ancestors(cells: DataFrame) -> DataFrame:
    """Explode each row into one per ``ancestor`` of its ``cell``, from resolution 1 through the cell itself."""
    cell_res = cell_resolution("cell")
    levels = cells.withColumn(
        "level", F.explode_outer(F.sequence(F.least(cell_res, F.lit(1)), cell_res))
    )
    return levels.withColumn("ancestor", cell_ancestor("cell", "level")).drop("level")


def _children_sql() -> str:
    child_structs = (
        f"""struct({child_sql("parent", digit)} AS cell, {resolution_sql("parent")} + 1 AS res,
            children[{digit}] AS place_count)"""
        for digit in DIGITS
    )
    return f"array({', '.join(child_structs)})"


def _is_split_sql(threshold: int | str) -> str:
    return f"({resolution_sql('parent')} = 0 OR {_CHILDREN_TOTAL_SQL} > {threshold})"


def _fits_threshold_sql(cell: str, threshold: int | str) -> str:
    return f"({cell}.place_count > 0 AND ({cell}.place_count <= {threshold} OR {cell}.res = {LEAF_RES}))"


def _repartition_by_block(leaves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition leaves by ``block`` so that ancestor counts are aggregated map-side before the next shuffle."""
    return leaves.withColumn("block", cell_ancestor("leaf", _BLOCK_RES)).repartition(
        *by, "block"
    )


def _with_ancestor_totals(
    cells: DataFrame, cell_column: str, resolutions: Sequence[int]
) -> DataFrame:
    """Add ``totals``, the place count of the cell's ancestor at each of the given resolutions."""
    ancestor_columns = [f"ancestor_{res}" for res in resolutions]
    df = cells.withColumns(
        {
            name: cell_ancestor(cell_column, res)
            for name, res in zip(ancestor_columns, resolutions)
        }
    ).repartition(ancestor_columns[0])
    # Apply the finest window first so that the coarser windows reuse its sort order.
    for depth in range(len(ancestor_columns), 0, -1):
        df = df.withColumn(
            f"total_{depth}",
            F.sum("place_count").over(Window.partitionBy(*ancestor_columns[:depth])),
        )
    return df.select(
        *cells.columns,
        F.array(
            *(f"total_{depth + 1}" for depth in range(len(ancestor_columns)))
        ).alias("totals"),
    )
