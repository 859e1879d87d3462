"""Incrementally maintain an adaptive clustering as places are added, moved and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.cells import cell_ancestor, cell_to_string, cell_digit
from placeweave.operators.clustering import (
    DIGITS,
    LEAF_RES,
    child_clusters,
    aggregate_child_counts,
    count_places_per_leaf,
    with_leaf,
)
from placeweave.operators.edits import VERSION_COLUMNS, validate_edits, get_latest_edits
from placeweave.sources.keyed import KeyedTable
from placeweave.streaming.job import StreamJob


class LiveClusters(StreamJob):
    """Maintain a clustering table keyed by parent cell, with the place count of each child cell.

    Moving a place updates at most twenty rows, and each row's clusters depend only on that row, so cells split
    and merge without recounting other places. The threshold must stay the same for a given state directory.
    """

    def __init__(
        self, spark: SparkSession, path: str, places: DataFrame, threshold: int
    ):
        super().__init__(spark, path)
        self._threshold = threshold
        self._leaves = KeyedTable(spark, f"{path}/place_leaves", ["id"])
        self._families = KeyedTable(spark, f"{path}/clustering", ["parent"])
        if not self._families.exists():
            null_edit_columns = (
                "timestamp(NULL) AS last_edited_at",
                "bigint(NULL) AS last_edit_id",
                "bigint(NULL) AS old_leaf",
            )
            self._leaves.create(
                with_leaf(places).selectExpr("id", "leaf", *null_edit_columns)
            )
            self._families.create(
                self._with_clusters(
                    aggregate_child_counts(count_places_per_leaf(self._leaves.read()))
                )
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the moves first, including their previous leaf cells, so an interrupted batch can be recovered.
        if not self._leaves.has_batch(batch_id):
            self._leaves.upsert(self._moves(batch_df), batch_id)
        if not self._families.has_batch(batch_id):
            self._families.upsert(
                self._changed_families(self._leaves.last_batch()), batch_id
            )

    def read(self) -> DataFrame:
        return (
            self._families.read()
            .select(F.inline("clusters"))
            .withColumn("cell", cell_to_string("cell"))
        )

    def _moves(self, edits: DataFrame) -> DataFrame:
        """Return the edits that are newer than the stored version, with each place's previous leaf cell."""
        latest_edits = with_leaf(get_latest_edits(validate_edits(edits))).select(
            "id", "leaf", *VERSION_COLUMNS
        )
        existing = self._leaves.lookup(edits.selectExpr("place_id AS id"))
        existing = existing.select(
            "id",
            F.col("leaf").alias("old_leaf"),
            F.struct(*VERSION_COLUMNS).alias("old_version"),
        )
        is_newer = F.col("old_version").isNull() | (
            F.struct(*VERSION_COLUMNS) > F.col("old_version")
        )
        return (
            latest_edits.join(existing, "id", "left")
            .where(is_newer)
            .drop("old_version")
        )

    def _changed_families(self, moves: DataFrame) -> DataFrame:
        leaf_changes = moves.where("NOT leaf <=> old_leaf")
        leaf_deltas = leaf_changes.selectExpr(
            "stack(2, leaf, 1, old_leaf, -1) AS (leaf, step)"
        ).where("leaf IS NOT NULL")
        deltas = leaf_deltas.selectExpr(
            "*", f"explode(sequence(1, {LEAF_RES})) AS res"
        ).select(
            cell_ancestor("leaf", "res - 1").alias("parent"),
            cell_digit("leaf", "res").alias("digit"),
            "step",
        )
        existing = self._families.lookup(deltas.select("parent")).select(
            "parent", F.posexplode("children")
        )
        sums = ", ".join(f"sum(if(digit = {digit}, step, 0))" for digit in DIGITS)
        return self._with_clusters(
            deltas.union(existing)
            .groupBy("parent")
            .agg(F.expr(f"array({sums}) AS children"))
        )

    def _with_clusters(self, child_counts: DataFrame) -> DataFrame:
        return child_counts.withColumn("clusters", child_clusters(self._threshold))
