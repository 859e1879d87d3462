"""Refresh the warehouse from upstream: import each new release, rebuild derived tables, and report changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.concurrency import run_concurrently
from placeweave.operators.area_counts import join_places_to_areas
from placeweave.operators.constraints import ConstraintError
from placeweave.plans.cluster_study import build_clusterings
from placeweave.plans.importer import THEMES, import_release
from placeweave.plans.warehouse import CLUSTERINGS, Warehouse
from placeweave.scratch import materialize, release
from placeweave.sizing import broadcast_if_small
from placeweave.sources.releases import ReleaseStore

PAIRS = "place_divisions"
REPORT = "division_changes"
REFUSED = "refused_releases"
THRESHOLDS = (5_000, 10_000, 50_000, 100_000)
PAIRS_PER_TASK = 1_000_000
REPORT_SCHEMA = "release_name string, area_id string, previous_release string, total bigint, gained bigint, lost bigint"


def refresh(spark: SparkSession, source: str, target: str) -> str:
    """Update the warehouse to the latest release with place files. Return "accepted", "refused" or "unchanged".

    A release that violates a constraint on either table is recorded in ``refused_releases`` and changes nothing else.
    An accepted release adds one row per area to the ``division_changes`` table. Place-division pairs are committed
    last, so after an interruption the previous pairs are still available to diff against and a rerun completes the job.
    """
    release_store = ReleaseStore(spark, source)
    warehouse = Warehouse(spark, target)
    pairs_table, report_table, refused_table = map(
        warehouse.table, (PAIRS, REPORT, REFUSED)
    )
    latest = release_store.latest()
    previous = pairs_table.notes().get("release")
    if latest <= (previous or "") or latest in refused_table.parts():
        return "unchanged"
    divisions_theme, places_theme = THEMES
    try:
        divisions_theme.checked_rows(release_store, latest)
        import_release(
            spark,
            source,
            target,
            [places_theme.name, divisions_theme.name],
            drop=True,
            release=latest,
        )
    except ConstraintError as error:
        parameters = {"release": latest, "reason": str(error)}
        refused_table.put(
            latest,
            spark.sql("SELECT :release AS release_name, :reason AS reason", parameters),
        )
        return "refused"

    places, divisions = (
        warehouse.table(theme.name).read() for theme in (places_theme, divisions_theme)
    )
    current_pairs, _ = run_concurrently(
        spark,
        lambda: materialize(join_places_to_areas(places, divisions)),
        lambda: build_clusterings(places, THRESHOLDS, warehouse.table(CLUSTERINGS)),
    )
    changes = _compute_division_changes(
        divisions,
        current_pairs,
        pairs_table.read() if previous else current_pairs.limit(0),
    )
    id_columns = (
        F.lit(latest).alias("release_name"),
        "area_id",
        F.lit(previous).cast("string").alias("previous_release"),
    )
    report_table.put(latest, changes.select(*id_columns, "total", "gained", "lost"))
    pairs_table.replace(current_pairs, notes={"release": latest})
    release(current_pairs)
    return "accepted"


def read_division_changes(spark: SparkSession, target: str) -> DataFrame:
    """Read the change report for all accepted releases."""
    report_table = Warehouse(spark, target).table(REPORT)
    return (
        report_table.read()
        if report_table.exists()
        else spark.read.schema(REPORT_SCHEMA).parquet()
    )


def _compute_division_changes(
    divisions: DataFrame, current_pairs: DataFrame, previous_pairs: DataFrame
) -> DataFrame:
    """Count the total, gained and lost places per division.

    Pairs are shuffled by place with a numeric surrogate key for the area, so each place id is compressed once for all
    of its pairs.
    """
    areas = broadcast_if_small(
        divisions.selectExpr("id AS area_id", "monotonically_increasing_id() AS area")
    )
    deltas = current_pairs.withColumn("step", F.lit(1)).union(
        previous_pairs.withColumn("step", F.lit(-1))
    )
    num_partitions = max(
        deltas.count() // PAIRS_PER_TASK,
        current_pairs.sparkSession.sparkContext.defaultParallelism,
    )
    deltas = (
        deltas.join(areas, "area_id")
        .drop("area_id")
        .repartition(num_partitions, "place_id")
    )
    net_deltas = deltas.groupBy("place_id", "area").agg(F.sum("step").alias("step"))
    count_exprs = (
        "count_if(step >= 0) AS total",
        "count_if(step > 0) AS gained",
        "count_if(step < 0) AS lost",
    )
    area_counts = net_deltas.groupBy("area").agg(*map(F.expr, count_exprs))
    return areas.join(area_counts, "area", "left").drop("area").fillna(0)
