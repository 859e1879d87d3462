"""Monitor the publisher's file listing to track the contents of each release and select the one to import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators.ranking import top_k
from placeweave.sources.keyed import KeyedTable
from placeweave.sources.releases import parse_feature_files, filter_place_files
from placeweave.sources.store import StoredTable
from placeweave.streaming.job import StreamJob

_FOLDER_COLUMNS = ["release_name", "theme", "feature_type"]
_VERSION_COLUMNS = ["modified_at", "size_bytes"]


class ReleaseInventory(StreamJob):
    """Maintain an inventory per release, theme and type. Files are deduplicated by path, keeping the latest upload."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._files = KeyedTable(
            spark, f"{path}/files", ["file_path"], _VERSION_COLUMNS
        )
        self._inventory = StoredTable(spark, f"{path}/inventory")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_feature_files(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the inventory first, because its deltas are computed against the files table before the upsert.
        if self._inventory.notes().get("batch_id", -1) < batch_id:
            self._inventory.replace(
                self._inventory_after(batch_df), notes={"batch_id": batch_id}
            )
        self._files.upsert(_get_latest_uploads(batch_df), batch_id)

    def read(self) -> DataFrame:
        inventory = self._inventory.read()
        latest_release = (
            filter_place_files(inventory).select(F.max("release_name")).scalar()
        )
        return inventory.withColumn(
            "is_import_release", F.col("release_name").eqNullSafe(latest_release)
        )

    def _inventory_after(self, batch_df: DataFrame) -> DataFrame:
        if self._files.exists():
            existing = self._files.lookup(batch_df.select("file_path"))
            deltas = _to_inventory_deltas(
                _get_latest_uploads(batch_df.unionByName(existing)), 1
            ).union(_to_inventory_deltas(existing, -1))
            entries = self._inventory.read().union(deltas)
        else:
            entries = _to_inventory_deltas(_get_latest_uploads(batch_df), 1)
        return entries.groupBy(*_FOLDER_COLUMNS).agg(
            F.sum("files").alias("files"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )


def _get_latest_uploads(files: DataFrame) -> DataFrame:
    return top_k(
        files, ["file_path"], [F.desc(name) for name in _VERSION_COLUMNS], 1, "age"
    ).drop("age")


def _to_inventory_deltas(files: DataFrame, sign: int) -> DataFrame:
    return files.selectExpr(
        *_FOLDER_COLUMNS,
        f"{sign}L AS files",
        f"{sign} * size_bytes AS total_bytes",
        "modified_at AS last_modified",
    )
