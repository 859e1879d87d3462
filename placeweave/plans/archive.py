"""Archive past releases in a single table and maintain a version history of their places."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.points import with_position
from placeweave.operators.flatten import select_place_columns, sanitize_for_storage
from placeweave.operators.history import merge_release_versions, build_version_history
from placeweave.scratch import materialize
from placeweave.sizing import broadcast_if_small
from placeweave.sources.releases import PLACES, ReleaseStore
from placeweave.sources.store import StoredTable

HISTORY_SCHEMA = """release_name string, id string, lon double, lat double, name string, primary_country string,
    basic_category string, confidence double"""
HISTORY_COLUMNS = tuple(field.split()[0] for field in HISTORY_SCHEMA.split(","))


def backfill(
    spark: SparkSession,
    source: str,
    history: StoredTable,
    quarantine: StoredTable,
    releases_per_pass: int = 6,
) -> list[str]:
    """Load each release missing from ``history`` into its own partition and return the loaded release names.

    Invalid rows are written to ``quarantine`` with a rejection reason instead of failing the release.
    """
    release_store = ReleaseStore(spark, source)
    loaded = history.parts()
    missing = [name for name in release_store.releases() if name not in loaded]
    for batch in batched(missing, releases_per_pass):
        release_dfs = (
            release_store.read(name, PLACES).withColumn("release_name", F.lit(name))
            for name in batch
        )
        df = _with_rejection_reason(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), release_dfs)
        )
        quarantine.put_each(df.where("reason IS NOT NULL"), "release_name", batch)
        history.put_each(
            df.where("reason IS NULL").select(*HISTORY_COLUMNS), "release_name", batch
        )
    if not history.exists():
        history.put_each(spark.read.schema(HISTORY_SCHEMA).parquet(), "release_name")
    return missing


def _with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    df = materialize(
        with_position(
            sanitize_for_storage(
                select_place_columns(raw_df.distinct(), "release_name")
            )
        )
    )
    key_columns = ["release_name", "id"]
    conflicts = (
        df.where("id IS NOT NULL").groupBy(*key_columns).count().where("count > 1")
    )
    reason = """CASE WHEN id IS NULL THEN 'null_id' WHEN count > 1 THEN 'conflicting_rows'
        WHEN geometry IS NOT NULL AND lon IS NULL THEN 'no_position' END"""
    return (
        df.join(broadcast_if_small(conflicts), key_columns, "left")
        .withColumn("reason", F.expr(reason))
        .drop("count")
    )


class VersionHistory:
    """SCD Type 2 table with one row per place and span of releases with unchanged position, name and category."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def build(self, archive: DataFrame, releases: Sequence[str]) -> None:
        """Rebuild the history from the given archived releases, which must be in lexicographic order."""
        versions = build_version_history(
            archive.where(F.col("release_name").isin(list(releases))), releases
        )
        self._table.replace(versions, notes={"releases": list(releases)})

    def merge(self, archive: DataFrame, release: str) -> None:
        """Merge the next release into the history. This is a no-op if it has already been merged."""
        merged_releases = self._table.notes()["releases"]
        if release in merged_releases:
            return
        if merged_releases and release < merged_releases[-1]:
            raise ValueError(
                f"release {release} is older than {merged_releases[-1]}; build the history again to add it"
            )
        versions = self.read()
        updated_versions = merge_release_versions(
            versions.where("valid_to IS NULL"),
            archive.where(F.col("release_name") == release),
            release,
        )
        closed_versions = versions.where("valid_to IS NOT NULL")
        self._table.replace(
            closed_versions.unionByName(updated_versions),
            notes={"releases": [*merged_releases, release]},
        )

    def read(self) -> DataFrame:
        return self._table.read()
