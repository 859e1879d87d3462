"""Find near-duplicate vectors with random-projection LSH (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005).

Each pass hashes every vector to a signature of random-hyperplane bits. Vectors with the same label are sorted by
signature and compared with their ``window`` neighbours on either side. Verified pairs are merged across passes.

When a *run* of vectors with the same hash prefix exceeds the window, the rest of the run is also compared, block by
block, so dense clusters lose no links. Recall therefore depends only on the prefix, which determines the number of
passes. Pairs within a run are never materialized: the first pass that puts them in the same run counts them locally
and emits a spanning forest.

The passes shuffle compact sketches of the signatures. A full vector is shuffled only where its sketch finds a candidate
not covered by an earlier pass, so most vectors stay out of the per-pass shuffle regardless of their dimensionality.

Identical vectors are deduplicated before comparison. Vectors within half the threshold angle of the same pivot (a
*core*) form a clique, so a large cluster of near-duplicates is counted without pairwise comparisons.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.projections import HASH_BITS, SKETCH_HASHES, Passes
from placeweave.llm.records import unwrap_records
from placeweave.operators.components import connected_components
from placeweave.scratch import materialize, release
from placeweave.skew import salted_join

# Number of vectors sampled as pivots. Pivots reduce comparisons without dropping any links.
PIVOTS = 1024
_BLOCK_PAIR_KEYS = ("pass", "left", "right", "length")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability ``recall``,
    and closer pairs with higher probability, regardless of table size. If ``label_column`` is None, all vectors share
    one label.

    Adds ``n_links``, the number of other directly linked rows; ``component_id``, the smallest id in the connected
    component; and ``kept``, whether that id is the row's own. A row has no links if its label is null or its vector is
    null, empty, zero or contains a null or non-finite element. Vectors of different lengths are never linked. Duplicate
    rows are linked to each other and get the same result. ``component_id`` is null only if all ids in the component
    are null.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window be at least 1"
        )
    record = F.col("record")
    label = record[label_column].cast("string") if label_column else F.lit("")
    vector = record[vector_column]
    records = vectors.select(F.struct("*").alias("record")).withColumn(
        "node", _node_id(label, vector)
    )
    nodes = records.where(F.col("node").isNotNull()).groupBy(
        "node", label.alias("label"), vector.alias("vector")
    )
    nodes = materialize(
        nodes.agg(
            F.count("*").alias("count"), F.min(record[id_column]).alias("first_id")
        )
    )

    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    passes = Passes.reaching(recall, threshold, window, max_label_count, seed)
    pivots = [
        row.vector
        for row in nodes.select("node", "vector")
        .orderBy("node")
        .limit(PIVOTS)
        .collect()
    ]
    hashed = materialize(
        nodes.withColumns(
            {"hashes": passes.hashes("vector"), "core": passes.core("vector", pivots)}
        )
    )
    release(nodes)
    matches = _compare_candidates(hashed, passes)

    components = _assign_components(hashed, matches)
    valid_records = salted_join(
        records.where(F.col("node").isNotNull()), components, ["node"], sizes=hashed
    )
    result = valid_records.unionByName(
        records.where(F.col("node").isNull()), allowMissingColumns=True
    )
    component_id = F.coalesce("component_id", record[id_column])
    output_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(record[id_column]),
    }
    return unwrap_records(result, output_columns)


def _compare_candidates(hashed: DataFrame, passes: Passes) -> DataFrame:
    """Sort and compare the nodes in each pass. Each core is contiguous within its run so that it can be skipped."""
    pass_hashes = F.posexplode("hashes").alias("pass", "hash")
    entries = hashed.select(
        "node", "label", "core", F.size("vector").alias("length"), pass_hashes
    )
    run_key = F.struct(
        "pass",
        "label",
        "length",
        F.shiftright("hash", HASH_BITS - passes.run_bits).alias("bits"),
    )
    entries = entries.select(run_key.alias("run"), "core", "hash", "node")
    position_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        entries.orderBy(*entries.columns).withColumns(position_columns)
    )

    partition_stats = ordered.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("serial").alias("first")
    )
    rank_offset = (
        F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.col("first")
    )
    ranked = ordered.join(
        F.broadcast(partition_stats.select("part", rank_offset.alias("shift"))), "part"
    )
    ranked = ranked.selectExpr("run", "core", "node", "serial + shift AS rank")

    assignments = _assign_block_pairs(ranked, passes)
    assignment_columns = assignments.columns

    def screen_blocks(key: tuple, rows: pa.Table) -> pa.Table:
        return passes.screen_blocks(*(part.as_py() for part in key[:3]), rows).select(
            assignment_columns
        )

    def compare_blocks(key: tuple, rows: pa.Table) -> pa.Table:
        return passes.compare_blocks(*(part.as_py() for part in key[:3]), rows)

    sketches = hashed.select(
        "node", "label", "core", F.slice("hashes", 1, SKETCH_HASHES).alias("sketch")
    )
    candidates = (
        assignments.join(sketches, "node")
        .groupBy(*_BLOCK_PAIR_KEYS)
        .applyInArrow(screen_blocks, assignments.schema.toNullable())
    )
    block_pairs = candidates.join(hashed.drop("first_id"), "node").groupBy(
        *_BLOCK_PAIR_KEYS
    )
    matches = materialize(
        block_pairs.applyInArrow(
            compare_blocks, "node binary, other binary, links long, loose boolean"
        )
    )
    release(ordered)
    return matches


def _assign_block_pairs(ranked: DataFrame, passes: Passes) -> DataFrame:
    """Assign each node to the ``(left, right)`` block pairs that cover its window and the rest of its run.

    Most nodes are assigned only to their own block. ``reach`` is the highest rank that a node is compared with.
    """
    window = passes.window
    block_size = passes.block
    run_window = Window.partitionBy("run")
    spans = ranked.groupBy("run", "core")
    spans = spans.agg(
        F.min("rank").alias("top"),
        F.max("rank").alias("bottom"),
        F.count("*").alias("count"),
    )
    spans = spans.withColumns(
        {
            "run_top": F.min("top").over(run_window),
            "run_bottom": F.max("bottom").over(run_window),
        }
    )
    spans = materialize(spans.where(f"run_bottom - run_top > {window}"))
    with_spans = salted_join(
        ranked,
        spans.drop("count"),
        ["run", "core"],
        "left",
        sizes=spans,
        spread_by=["node"],
    )

    def block_range_sql(first: str, last: str) -> str:
        return f"if({first} <= {last}, sequence(({first}) DIV {block_size}, ({last}) DIV {block_size}), array())"

    neighbours = block_range_sql(f"greatest(rank - {window}, 0)", f"rank + {window}")
    preceding = block_range_sql("run_top", "if(core < 0, rank, top) - 1")
    following = block_range_sql("if(core < 0, rank, bottom) + 1", "run_bottom")
    exploded = with_spans.withColumn(
        "other",
        F.expr(
            f"explode(array_distinct(concat({neighbours}, {preceding}, {following})))"
        ),
    )
    return exploded.selectExpr(
        *("node", "run.pass", "run.length", "rank"),
        f"greatest(rank + {window}, run_bottom) AS reach",
        f"least(rank DIV {block_size}, other) AS left",
        f"greatest(rank DIV {block_size}, other) AS right",
    )


def _node_id(label: Column, vector: Column) -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid for matching."""
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), label, vector)), 16, "0")
        for salt in range(2)
    )
    return F.when(is_valid, F.unhex(F.concat(*hashes)))


def _assign_components(hashed: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each node from its exact duplicates, core and LSH matches."""
    core_members = hashed.where("core >= 0").selectExpr(
        "label", "core", "node", "count AS copies"
    )
    cores = core_members.groupBy("label", "core")
    cores = cores.agg(
        F.min("node").alias("other"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("count"),
    )
    core_members = salted_join(
        core_members, cores, ["label", "core"], sizes=cores, spread_by=["node"]
    )
    uncounted_pairs = matches.where("loose").select("node", "other")
    uncounted_pairs = uncounted_pairs.union(
        uncounted_pairs.select("other", "node")
    ).distinct()
    edges = materialize(
        matches.where("NOT loose")
        .select("node", "other", "links")
        .union(core_members.selectExpr("node", "other", "rows - copies"))
        .union(
            uncounted_pairs.join(
                hashed.selectExpr("node AS other", "count"), "other"
            ).select("node", "other", "count")
        )
    )

    components = connected_components(
        edges.where("node != other").selectExpr("node AS a", "other AS b")
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = hashed.join(link_counts, "node", "left").join(components, "node", "left")
    n_links_expr = "count - 1 + coalesce(links, 0) AS n_links"
    group_expr = "coalesce(component, node) AS group"
    nodes = materialize(nodes.selectExpr("node", "first_id", n_links_expr, group_expr))
    release(matches, edges)
    component_ids = nodes.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("count")
    )
    result = salted_join(
        nodes, component_ids, ["group"], sizes=component_ids, spread_by=["node"]
    )
    return result.select("node", "n_links", "component_id")
