"""Streaming counts of map edits by location and time.

Running counts are kept in Spark's state store. Each micro-batch holds the updated totals of the changed groups
rather than increments, so writing it is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.cells import point_to_cell, cell_to_string
from placeweave.operators.containment import OutlineIndex
from placeweave.operators.edits import placements
from placeweave.sources.keyed import KeyedTable
from placeweave.streaming.job import StreamJob

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


class _StreamingCountJob(StreamJob):
    """Base class for streaming aggregations by ``key``. ``state_partitions`` cannot change after the first run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        state_partitions: int | None,
    ):
        super().__init__(spark, path)
        self._counts = KeyedTable(spark, f"{path}/counts", key)
        # Each state partition commits in every batch regardless of size, so more than one per core only adds overhead.
        self._state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    def settings(self) -> dict[str, str]:
        # Use RocksDB because the edit IDs kept for deduplication are never evicted and would outgrow the heap.
        return {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(self._state_partitions),
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


class AreaActivity(_StreamingCountJob):
    """Count edits per area and UTC day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        areas: DataFrame,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, path, ["area_id", "day"], state_partitions)
        self._areas = OutlineIndex(areas.selectExpr("id AS area_id", "geometry"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        edits_df = (
            placements(stream_df)
            .select("edit_id", "edited_at", "lon", "lat")
            .dropDuplicates(["edit_id"])
        )
        return (
            self._areas.covering(edits_df)
            .groupBy("area_id", _utc_day("edited_at").alias("day"))
            .agg(
                F.count("*").alias("edits"), F.max("edited_at").alias("last_edited_at")
            )
        )


class CellActivity(_StreamingCountJob):
    """Count all edits and those over a day late per hexagonal cell, in 7-day windows sliding daily at UTC midnight."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        res: int = 4,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, path, ["cell", "window_start"], state_partitions)
        self._res = res

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.expr(
            "unix_micros(received_at) - unix_micros(edited_at) > 24 * 3600 * 1000000L"
        )
        cell = point_to_cell(F.struct("lon", "lat"), self._res)
        return (
            placements(stream_df)
            .select(
                "edit_id", "edited_at", is_late.alias("is_late"), cell.alias("cell")
            )
            .dropDuplicates(["edit_id"])
            .groupBy("cell", F.window("edited_at", "7 days", "1 day"))
            .agg(F.count("*").alias("edits"), F.count_if("is_late").alias("late_edits"))
            .withColumns(
                {
                    "cell": cell_to_string("cell"),
                    "window_start": _utc_day("window.start"),
                }
            )
            .select("cell", "window_start", "edits", "late_edits")
        )


def _utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )
