"""The warehouse directory that holds imported and derived tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from placeweave.functions.cells import ancestor_sql
from placeweave.operators.area_counts import join_places_to_areas
from placeweave.sources.filesystem import Folder
from placeweave.sources.layout import PARQUET_OPTIONS
from placeweave.sources.store import StoredTable

CLUSTERINGS = "clusterings"
CONTAINMENT = "containment"


class Warehouse:
    """A catalog of named tables, each stored in a subdirectory of the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def table(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self._root.path}/{name}", options=PARQUET_OPTIONS
        )

    def flat(self, name: str) -> DataFrame:
        """Read a table without the lookup columns added during import."""
        table = self.table(name)
        return table.read().select(table.notes().get("columns", "*"))

    def table_names(self) -> list[str]:
        """Return the names of all fully written tables."""
        return [name for name in self._root.names() if self.table(name).exists()]

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL with each table registered as a temp view of the same name. Parameters use ``:name`` syntax.

        ``places`` also has ``lon``, ``lat`` and its resolution-10 cell as ``leaf``, and ``divisions`` has its
        ``points``, ``area`` and envelope. ``cell_parent(cell, res)`` returns an ancestor cell. The ``containment`` view
        maps each ``place_id`` to every ``area_id`` that covers it; its outlines are prepared only if the query
        references it.
        """
        tables = {name: self.table(name).read() for name in self.table_names()}
        if {"places", "divisions"} <= tables.keys() and re.search(
            rf"(?i)\b{CONTAINMENT}\b", query
        ):
            tables[CONTAINMENT] = join_places_to_areas(
                tables["places"], tables["divisions"]
            )
        for name, df in tables.items():
            # The no-op filter makes the view read-only; a view directly over files would accept INSERT.
            df.where("true").createOrReplaceTempView(f"`{name}`")
        self.spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION cell_parent(cell BIGINT, res INT) RETURNS BIGINT"
            f" RETURN {ancestor_sql('cell', 'res')}"
        )
        return self.spark.sql(query, dict(parameters or {}))
