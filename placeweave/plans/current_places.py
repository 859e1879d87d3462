"""Keep the places table up to date between releases by upserting edits."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.operators.edits import (
    VERSION_COLUMNS,
    to_editable_places,
    validate_edits,
    get_latest_edits,
)
from placeweave.sources.keyed import KeyedTable


class CurrentPlaces:
    """Places table that reflects the latest valid edit per place, regardless of merge order or batching.

    Merge cost scales with the number of edits; unaffected places are not read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/places", ["id"], VERSION_COLUMNS)
        self.quarantine = KeyedTable(spark, f"{path}/rejected_edits", ["edit_id"])

    def start_from(self, raw_places: DataFrame) -> None:
        """Initialize the table from ``raw_places`` if it does not already exist."""
        if not self.table.exists():
            self.table.create(to_editable_places(raw_places))

    def merge(self, edits: DataFrame, batch_id: int | None = None) -> None:
        """Quarantine a batch's invalid edits, then upsert the valid ones atomically. The merge is idempotent."""
        edits = validate_edits(edits)
        self.quarantine.upsert(
            edits.where("reason IS NOT NULL").drop("lon", "lat").distinct(), batch_id
        )
        self.table.upsert(get_latest_edits(edits), batch_id)

    def read(self) -> DataFrame:
        """Return all places, including soft-deleted rows flagged with ``is_deleted``."""
        return self.table.read().drop("last_edited_at")
