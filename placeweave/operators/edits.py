"""Validation and deduplication of place edits. Each edit holds the full new state, so only the latest applies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.points import filter_with_position, with_position
from placeweave.functions.text import remove_nul_chars
from placeweave.operators.ranking import top_k

VALUE_COLUMNS = ("lon", "lat", "name", "basic_category", "confidence")
VERSION_COLUMNS = ("last_edited_at", "last_edit_id")


def to_editable_places(raw_places: DataFrame) -> DataFrame:
    """Convert published places to the schema of the target table that edits are merged into."""
    places = with_position(raw_places).withColumn("name", F.col("names.primary"))
    return _strip_nul_chars(places).selectExpr(
        "id",
        "false AS is_deleted",
        *VALUE_COLUMNS,
        "timestamp(NULL) AS last_edited_at",
        "bigint(NULL) AS last_edit_id",
    )


def validate_edits(edits: DataFrame) -> DataFrame:
    """Add the position and a rejection ``reason``, which is null for valid edits."""
    reason_sql = "CASE WHEN place_id IS NULL THEN 'no_place_id' WHEN NOT is_delete AND lon IS NULL THEN 'no_position' END"
    return with_position(edits).withColumn("reason", F.expr(reason_sql))


def get_latest_edits(validated_edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each place, in the target table's schema.

    Deletes are kept as tombstones with null values, so a late-arriving older edit cannot restore the place.
    """
    valid_edits = validated_edits.where("reason IS NULL")
    latest_edits = top_k(
        valid_edits, ["place_id"], [F.desc("edited_at"), F.desc("edit_id")], 1, "age"
    )
    return _strip_nul_chars(latest_edits).selectExpr(
        "place_id AS id",
        "is_delete AS is_deleted",
        *(f"if(is_delete, NULL, {name}) AS {name}" for name in VALUE_COLUMNS),
        "edited_at AS last_edited_at",
        "edit_id AS last_edit_id",
    )


def placements(edits: DataFrame) -> DataFrame:
    """Return the non-delete edits that have a place id and a position, with ``lon`` and ``lat``."""
    return filter_with_position(edits.where("NOT is_delete AND place_id IS NOT NULL"))


def _strip_nul_chars(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: remove_nul_chars(name) for name in ("name", "basic_category")}
    )
