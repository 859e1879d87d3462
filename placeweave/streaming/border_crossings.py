"""Detection of edits that move a place into another country, a sign of bad geocoding or vandalism."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.operators.containment import OutlineIndex
from placeweave.operators.edits import placements
from placeweave.operators.geocoding import get_country_outlines
from placeweave.operators.ranking import top_k
from placeweave.sizing import prepare_for_skew_join
from placeweave.sources.keyed import KeyedTable
from placeweave.streaming.job import StreamJob

_EDIT_COLUMNS = ("edit_id", "place_id", "edited_at")


class BorderCrossings(StreamJob):
    """Store every edit with its country and compare each place's consecutive edits in event-time order.

    A late-arriving edit changes the next edit's predecessor, so the place's subsequent edits are re-evaluated.
    """

    def __init__(self, spark: SparkSession, path: str, areas: DataFrame):
        super().__init__(spark, path)
        self._countries = OutlineIndex(get_country_outlines(areas))
        self._edits = KeyedTable(
            spark, f"{path}/located_edits", ["edit_id"], bucket_by=["place_id"]
        )
        self._verdicts = KeyedTable(spark, f"{path}/alerts", ["edit_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        edits_df = placements(batch_df).select(*_EDIT_COLUMNS, "lon", "lat")
        matches_df = self._countries.covering(edits_df).unionByName(
            edits_df, allowMissingColumns=True
        )
        self._edits.upsert(
            matches_df.groupBy(*_EDIT_COLUMNS).agg(F.min("country").alias("country")),
            batch_id,
        )
        transitions_df = with_previous_edit(
            self._edits_from(self._edits.last_batch())
        ).selectExpr(
            "edit_id",
            "place_id",
            "previous.edit_id AS previous_edit_id",
            "previous.country AS from_country",
            "country AS to_country",
            "NOT previous.country <=> country AS is_alert",
        )
        self._verdicts.upsert(
            transitions_df.where("previous_edit_id IS NOT NULL"), batch_id
        )

    def read(self) -> DataFrame:
        return self._verdicts.read().where("is_alert").drop("is_alert")

    def _edits_from(self, new_edits_df: DataFrame) -> DataFrame:
        """Return each place's edits from its earliest new edit onward, plus the immediately preceding edit."""
        start_times_df = prepare_for_skew_join(
            new_edits_df.groupBy("place_id").agg(F.min("edited_at").alias("since"))
        )
        history_df = self._edits.versions_near(new_edits_df).join(
            start_times_df, "place_id"
        )
        latest_first = [F.desc("edited_at"), F.desc("edit_id")]
        preceding_df = top_k(
            history_df.where("edited_at < since"), ["place_id"], latest_first, 1, "age"
        )
        return (
            history_df.where("edited_at >= since")
            .distinct()
            .union(preceding_df.drop("age"))
        )


def with_previous_edit(edits_df: DataFrame) -> DataFrame:
    """Add a ``previous`` column with the preceding edit of the same place.

    Edits are first partitioned by place and hour, and only the first and last edit of each hour enter the per-place
    window, so even a heavily skewed place is distributed across many tasks.
    """
    edits_df = edits_df.withColumn("this", F.struct("edited_at", "edit_id", "country"))
    hourly_window = Window.partitionBy(
        "place_id", F.expr("unix_seconds(edited_at) div 3600")
    ).orderBy("this")
    windowed_df = edits_df.withColumns(
        {
            "previous": F.lag("this").over(hourly_window),
            "following": F.lead("this").over(hourly_window),
        }
    )
    is_boundary = F.expr("previous IS NULL OR following IS NULL")
    previous_boundary = F.lag("this").over(
        Window.partitionBy("place_id").orderBy("this")
    )
    boundary_df = windowed_df.where(is_boundary).withColumn(
        "previous", F.coalesce("previous", previous_boundary)
    )
    return (
        windowed_df.where(~is_boundary)
        .unionByName(boundary_df)
        .drop("this", "following")
    )
