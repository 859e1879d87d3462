"""Containment study: measure the accuracy lost by approximating the largest, most detailed division outlines."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators.area_counts import count_places_per_outline
from placeweave.operators.area_shapes import (
    SHAPES,
    get_largest_relations,
    build_outline_variants,
)
from placeweave.plans.progress import log_progress
from placeweave.scratch import materialize
from placeweave.sources.csv_files import csv_table, read_csv
from placeweave.sources.store import StoredTable

CASES = 200
CASES_PER_PASS = 100
CASE_SCHEMA = (
    "id string, osm_id string, class string, name string, points int, area double"
)
RESULT_SCHEMA = """results_file string, area_id string, osm_id string, class string, name string, points int,
    area double, exact_total bigint, simplified_buffered_total bigint, topology_total bigint,
    topology_buffered_total bigint"""


class ContainmentStudy:
    """Manages a study directory with a case file and the results of all runs, each identified by ``results_file``.

    Cases are processed in passes, largest first. Each pass scans the places once and is committed atomically, after
    which ``on_progress`` receives the completed and total case counts for the current call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cases_per_pass: int = CASES_PER_PASS,
        on_progress: Callable[[int, int], None] = log_progress,
    ):
        self._spark = spark
        self._cases_per_pass = cases_per_pass
        self._on_progress = on_progress
        self.case_file = csv_table(spark, f"{path}/cases")
        self.results = StoredTable(spark, f"{path}/results")

    def choose_cases(self, divisions: DataFrame, k: int = CASES) -> DataFrame:
        """Overwrite the case file with the ``k`` largest complex boundary relations, and return them."""
        cases = materialize(get_largest_relations(divisions, k))
        self.case_file.replace(cases.orderBy("case_rank").limit(k).drop("case_rank"))
        return cases

    def cases(self) -> DataFrame:
        if not self.case_file.exists():
            raise FileNotFoundError(
                f"there is no case file at {self.case_file.path}; choose the cases first"
            )
        return read_csv(
            self._spark, self.case_file.folders(), CASE_SCHEMA
        ).withColumnRenamed("id", "area_id")

    def record(self, df: DataFrame) -> DataFrame:
        """Append results, such as those from external runs, and return the written rows. Missing columns are null."""
        return self.results.append(
            self._no_results().unionByName(df, allowMissingColumns=True)
        )

    def run(
        self, places: DataFrame, divisions: DataFrame, shapes: Sequence[str] = SHAPES
    ) -> DataFrame:
        """Process all cases in a new run and return its rows. The run is registered before any case is written."""
        cases = self.cases()
        run_name = f"results_{datetime.now(UTC):%Y-%m-%d_%H%M%S_%f}"
        self.results.note({"started_run": run_name}, self._no_results().schema)
        return self._count(cases, run_name, places, divisions, shapes)

    def resume(
        self, places: DataFrame, divisions: DataFrame, shapes: Sequence[str] = SHAPES
    ) -> DataFrame:
        """Process only the cases missing from the latest run, append them to it, and return the new rows.

        A case with some totals but not all the requested ones is recomputed. A case recorded with no totals is treated
        as completed externally. Starts a new run if none exists.
        """
        if not self.results.exists():
            return self.run(places, divisions, shapes)
        results = self.results.read()
        latest_run = results.agg(
            F.greatest(
                F.max("results_file"), F.lit(self.results.notes().get("started_run"))
            )
        )
        latest_run = latest_run.first()[0]
        has_requested_totals = " AND ".join(
            f"{shape}_total IS NOT NULL" for shape in shapes
        )
        has_no_totals = " AND ".join(f"{shape}_total IS NULL" for shape in SHAPES)
        completed = results.where(F.col("results_file").eqNullSafe(latest_run)).where(
            f"{has_requested_totals} OR {has_no_totals}"
        )
        return self._count(
            self.cases().join(completed, "area_id", "left_anti"),
            latest_run,
            places,
            divisions,
            shapes,
        )

    def _count(
        self,
        cases: DataFrame,
        run_name: str | None,
        places: DataFrame,
        divisions: DataFrame,
        shapes: Sequence[str],
    ) -> DataFrame:
        outlines = {
            shape: outline
            for shape, outline in build_outline_variants().items()
            if shape in shapes
        }
        pending = [
            area_id
            for _, area_id in sorted(cases.select(-F.col("area"), "area_id").collect())
        ]
        run_cases = cases.withColumn("results_file", F.lit(run_name).cast("string"))
        result_dfs = [self._no_results()]
        num_completed = 0
        self._on_progress(num_completed, len(pending))
        for area_ids in batched(pending, self._cases_per_pass):
            totals = count_places_per_outline(
                places, divisions.where(F.col("id").isin(*area_ids)), outlines
            )
            result_dfs.append(self.record(run_cases.join(totals, "area_id")))
            num_completed += len(area_ids)
            self._on_progress(num_completed, len(pending))
        return reduce(DataFrame.unionByName, result_dfs)

    def _no_results(self) -> DataFrame:
        return self._spark.read.schema(RESULT_SCHEMA).parquet()
