"""Upsert streaming edits into the places table."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.plans.current_places import CurrentPlaces
from placeweave.streaming.job import StreamJob


class PlaceUpserts(StreamJob):
    """Merge each micro-batch into a table initialized from ``raw_places``, quarantining rejected edits."""

    def __init__(self, spark: SparkSession, path: str, raw_places: DataFrame):
        super().__init__(spark, path)
        self.places = CurrentPlaces(spark, path)
        self.places.start_from(raw_places)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.places.table.has_batch(batch_id):
            self.places.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.places.read()
