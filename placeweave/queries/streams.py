"""Queries that run the streaming jobs to completion by replaying recorded edits or file listings."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.scratch import new_scratch_path
from placeweave.sources.tables import read_areas, read_places, read_table
from placeweave.streaming.activity import AreaActivity, CellActivity
from placeweave.streaming.border_crossings import BorderCrossings
from placeweave.streaming.job import replay_as_stream
from placeweave.streaming.live_clusters import LiveClusters
from placeweave.streaming.release_watch import ReleaseInventory
from placeweave.streaming.upserts import PlaceUpserts


def stream_release_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of all releases and flag the one to import."""
    listing = replay_as_stream(
        read_table(spark, data_dir, "release_files"),
        "modified_at",
        new_scratch_path(spark, "listing"),
    )
    return ReleaseInventory(spark, new_scratch_path(spark, "release-watch")).catch_up(
        listing
    )


def stream_place_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all edits into the places table and return it, including soft-deleted rows."""
    job = PlaceUpserts(
        spark, new_scratch_path(spark, "upserts"), read_places(spark, data_dir)
    )
    return job.catch_up(_edits(spark, data_dir))


def stream_area_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per area and day."""
    job = AreaActivity(
        spark, new_scratch_path(spark, "area-activity"), read_areas(spark, data_dir)
    )
    return job.catch_up(_edits(spark, data_dir))


def stream_cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per resolution-4 cell over one-week sliding windows."""
    return CellActivity(spark, new_scratch_path(spark, "cell-activity")).catch_up(
        _edits(spark, data_dir)
    )


def stream_adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adaptive clustering after all edits, using a threshold of 20 places per cell."""
    job = LiveClusters(
        spark,
        new_scratch_path(spark, "live-clusters"),
        read_places(spark, data_dir),
        threshold=20,
    )
    return job.catch_up(_edits(spark, data_dir))


def stream_border_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect edits that change a place's country relative to its previous edit."""
    job = BorderCrossings(
        spark, new_scratch_path(spark, "border-crossings"), read_areas(spark, data_dir)
    )
    return job.catch_up(_edits(spark, data_dir))


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, "place_edits"),
        "received_at",
        new_scratch_path(spark, "edits"),
    )
