"""Build and store adaptive clusterings, and run a study that profiles and validates one per threshold."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.concurrency import run_concurrently
from placeweave.functions.cells import cell_to_string
from placeweave.operators import cell_checks, cell_stats
from placeweave.operators.clustering import adaptive_cells, count_places_per_leaf
from placeweave.operators.ranking import top_k
from placeweave.plans.progress import log_progress
from placeweave.plans.warehouse import Warehouse
from placeweave.scratch import materialize
from placeweave.sources.csv_files import csv_table, read_csv
from placeweave.sources.filesystem import Folder
from placeweave.sources.store import StoredTable

THRESHOLDS = (20, 200, 5_000, 10_000, 50_000, 100_000)
CASE_SCHEMA = "case_id int, threshold int"
MISMATCH_EXAMPLES = 5


def build_clusterings(
    places: DataFrame, thresholds: Sequence[int], table: StoredTable
) -> DataFrame:
    """Cluster the places, overwrite the partitions for the given thresholds, and return the written rows.

    Partitions for other thresholds are left untouched.
    """
    return _store_clusterings(count_places_per_leaf(places), thresholds, table)


class ClusterStudy:
    """Manages a study directory with a case file and runs. Each run has one table per report, partitioned by threshold.

    After each pass, ``on_progress`` receives the completed and total case counts for the current call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clusterings: StoredTable,
        on_progress: Callable[[int, int], None] = log_progress,
    ):
        self._spark = spark
        self._clusterings = clusterings
        self._on_progress = on_progress
        self._runs = Folder(spark, f"{path}/results")
        self.case_file = csv_table(spark, f"{path}/cases")

    def runs(self) -> list[Warehouse]:
        """Return the report tables of every started run, oldest first."""
        names = (name for name in self._runs.names() if name.startswith("run_"))
        return [Warehouse(self._spark, f"{self._runs.path}/{name}") for name in names]

    @property
    def reports(self) -> Warehouse:
        """The report tables of the latest run."""
        return self.runs()[-1]

    @property
    def summary(self) -> StoredTable:
        return self.reports.table("summary")

    def choose_cases(self, thresholds: Sequence[int] = THRESHOLDS) -> None:
        """Overwrite the case file with the distinct thresholds, numbered in ascending order."""
        numbered = self._spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(sorted(set(thresholds))))
        )
        self.case_file.replace(
            numbered.selectExpr("pos + 1 AS case_id", "col AS threshold")
        )

    def cases(self) -> DataFrame:
        if not self.case_file.exists():
            raise FileNotFoundError(
                f"there is no case file at {self.case_file.path}; choose the cases first"
            )
        return read_csv(self._spark, self.case_file.folders(), CASE_SCHEMA)

    def run(
        self, places: DataFrame, resume: bool = True, cases_per_pass: int = 8
    ) -> DataFrame:
        """Process the cases and return one summary row per case.

        Cases in the same pass share scans of ``places``, and their summaries are written last. With ``resume``, the
        latest run continues with the cases that have no summary. Otherwise, or if no run exists, a new run starts.
        """
        cases = self.cases()
        if not (resume and self.runs()):
            self._runs.create_text(
                f"run_{datetime.now(UTC):%Y-%m-%d_%H%M%S_%f}/_started", ""
            )
        completed_thresholds = self.summary.parts()
        num_completed = 0
        pending = [
            row.threshold
            for row in sorted(cases.collect())
            if str(row.threshold) not in completed_thresholds
        ]
        self._on_progress(num_completed, len(pending))
        # Leaf counts do not depend on the threshold, so they are reused across passes.
        leaf_counts = (
            materialize(count_places_per_leaf(places))
            if len(pending) > cases_per_pass
            else count_places_per_leaf(places)
        )
        for thresholds in batched(pending, cases_per_pass):
            self._run_pass(
                places,
                leaf_counts,
                cases.where(F.col("threshold").isin(*thresholds)),
                thresholds,
            )
            num_completed += len(thresholds)
            self._on_progress(num_completed, len(pending))
        return cases.join(self.summary.read(), "threshold").selectExpr(
            "case_id", "* EXCEPT (case_id)"
        )

    def _run_pass(
        self,
        places: DataFrame,
        leaf_counts: DataFrame,
        cases: DataFrame,
        thresholds: Sequence[int],
    ) -> None:
        clusterings = _store_clusterings(leaf_counts, thresholds, self._clusterings)
        cells = cell_checks.with_cell_ids(clusterings)

        def write_report(name: str, df: DataFrame) -> None:
            self.reports.table(name).put_each(df, "threshold", thresholds)

        def get_mismatch_examples() -> DataFrame:
            mismatches = cell_checks.find_boundary_mismatches(places, cells).withColumn(
                "cell", cell_to_string("cell")
            )
            return top_k(
                mismatches,
                ["threshold"],
                ["cell", "place_id"],
                MISMATCH_EXAMPLES,
                "example",
            )

        summary, *_ = run_concurrently(
            self._spark,
            lambda: materialize(_summarize_cases(cases, cells, places)),
            lambda: write_report(
                "by_resolution", cell_stats.by_resolution(clusterings)
            ),
            lambda: write_report("deciles", cell_stats.deciles(clusterings)),
            lambda: write_report(
                "threshold_violations", cell_stats.get_top_oversized_cells(clusterings)
            ),
            lambda: write_report("boundary_mismatches", get_mismatch_examples()),
        )
        write_report("summary", summary)


def _store_clusterings(
    leaf_counts: DataFrame, thresholds: Sequence[int], table: StoredTable
) -> DataFrame:
    table.put_each(
        adaptive_cells(leaf_counts, thresholds).withColumn(
            "cell", cell_to_string("cell")
        ),
        "threshold",
        thresholds,
    )
    return table.read(set(thresholds))


def _summarize_cases(
    cases: DataFrame, cells: DataFrame, places: DataFrame
) -> DataFrame:
    oversized = cells.groupBy("threshold").agg(
        F.expr("count_if(place_count > threshold) AS over_threshold_cells")
    )
    overlaps = cell_checks.count_overlaps(cells).select(
        "threshold", "overlapping_pairs"
    )
    summary = cases.select("threshold")
    for metrics in (
        cell_stats.totals(cells),
        oversized,
        cell_stats.gini(cells),
        overlaps,
    ):
        summary = summary.join(metrics, "threshold", "left")
    count_columns = [
        "total_cells",
        "single_place_cells",
        "over_threshold_cells",
        "overlapping_pairs",
    ]
    return cell_checks.with_count_check(summary.fillna(0, count_columns), places)
