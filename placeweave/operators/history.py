"""Diff consecutive release snapshots and build an SCD Type 2 history of places.

A place's state is its position, name and category. Rows without an id are ignored, and an id with conflicting
states in one release is treated as absent from that release.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.points import with_position

STATE_COLUMNS = ("lon", "lat", "name", "basic_category")


def list_release_names(archive: DataFrame) -> list[str]:
    """Return release names in lexicographic order. Collecting is safe, as there are only a few releases per month."""
    return sorted(
        row.release_name for row in archive.select("release_name").distinct().collect()
    )


def next_release(releases: Sequence[str]) -> Column:
    """Return the release after ``release_name``, or null for the last release."""
    release_names = F.lit(list(releases)).cast("array<string>")
    return F.get(
        release_names,
        F.array_position(release_names, F.col("release_name")).cast("int"),
    )


def select_place_states(archive: DataFrame) -> DataFrame:
    """Return one ``state`` struct per ``release_name`` and ``id``, excluding places with conflicting states."""
    places = with_position(archive.where("id IS NOT NULL")).withColumn(
        "name", F.col("names.primary")
    )
    return (
        places.select("release_name", "id", F.struct(*STATE_COLUMNS).alias("state"))
        .groupBy("release_name", "id")
        .agg(F.min("state").alias("state"), F.max("state").alias("other_state"))
        .where("state = other_state")
        .drop("other_state")
    )


def diff_releases(archive: DataFrame, releases: Sequence[str]) -> DataFrame:
    """Return the places added, removed or changed in each release after the first."""
    transitions = _with_adjacent_states(select_place_states(archive), releases)
    upsert_sql = "struct(release_name, before AS old, state AS new)"
    delete_sql = "if(continues, NULL, struct(next_release AS release_name, state AS old, NULL AS new))"

    def has_changed_sql(*fields: str) -> str:
        unchanged_sql = " AND ".join(f"old.{field} <=> new.{field}" for field in fields)
        return f"if(old IS NULL OR new IS NULL, NULL, NOT ({unchanged_sql}))"

    return (
        transitions.selectExpr("id", f"inline(array({upsert_sql}, {delete_sql}))")
        .where(
            F.col("release_name").isin(list(releases[1:])) & F.expr("NOT old <=> new")
        )
        .selectExpr(
            "release_name",
            "id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"{has_changed_sql('lon', 'lat')} AS moved",
            f"{has_changed_sql('name')} AS renamed",
            f"{has_changed_sql('basic_category')} AS recategorized",
        )
    )


def build_version_history(archive: DataFrame, releases: Sequence[str]) -> DataFrame:
    """Return one row per place and run of consecutive releases with the same state. ``valid_to`` is exclusive."""
    window_spec = Window.partitionBy("id").orderBy("release_name")
    return (
        _with_adjacent_states(select_place_states(archive), releases)
        .withColumn(
            "valid_from",
            F.expr("max(if(before <=> state, NULL, release_name))").over(window_spec),
        )
        .groupBy("id", "valid_from")
        .agg(
            F.max_by("next_release", "release_name").alias("valid_to"),
            F.any_value("state").alias("state"),
        )
        .select("id", "valid_from", "valid_to", "state.*")
    )


def merge_release_versions(
    open_versions: DataFrame, snapshot: DataFrame, release_name: str
) -> DataFrame:
    """Merge a release into the open versions: keep unchanged ones, close changed or removed ones and add new ones."""
    existing = open_versions.select(
        "id", "valid_from", F.struct(*STATE_COLUMNS).alias("old")
    )
    existing_version_sql = "if(old IS NULL, NULL, struct(valid_from, if(old <=> new, NULL, release) AS valid_to, old AS state))"
    new_version_sql = "if(new IS NULL OR old <=> new, NULL, struct(release AS valid_from, NULL AS valid_to, new AS state))"
    return (
        existing.join(
            select_place_states(snapshot).selectExpr("id", "state AS new"), "id", "full"
        )
        .withColumn("release", F.lit(release_name))
        .selectExpr("id", f"inline(array({existing_version_sql}, {new_version_sql}))")
        .where("valid_from IS NOT NULL")
        .select("id", "valid_from", "valid_to", "state.*")
    )


def _with_adjacent_states(states: DataFrame, releases: Sequence[str]) -> DataFrame:
    """Add ``before`` (the state in the previous release) and ``continues`` (whether the place is in the next one)."""
    window_spec = Window.partitionBy("id").orderBy("release_name")
    is_consecutive = F.lag("next_release").over(window_spec) == F.col("release_name")
    return states.withColumn("next_release", next_release(releases)).withColumns(
        {
            "before": F.when(is_consecutive, F.lag("state").over(window_spec)),
            "continues": F.lead("release_name")
            .over(window_spec)
            .eqNullSafe(F.col("next_release")),
        }
    )
