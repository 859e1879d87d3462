"""Queries for ingesting releases and exporting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.concurrency import run_concurrently
from placeweave.functions.outlines import normalize_wkb
from placeweave.functions.points import point_to_hex, with_position, to_ewkb_hex
from placeweave.operators.constraints import count_violations, point_faults
from placeweave.operators.flatten import flatten_divisions, flatten_places
from placeweave.operators.history import diff_releases, list_release_names
from placeweave.operators.map_search import search_places
from placeweave.plans.archive import VersionHistory, backfill
from placeweave.plans.current_places import CurrentPlaces
from placeweave.plans.importer import THEMES, Theme, import_release, keeping
from placeweave.plans.refresh import read_division_changes, refresh
from placeweave.plans.warehouse import Warehouse
from placeweave.scratch import new_scratch_path
from placeweave.sizing import ensure_min_partitions
from placeweave.sources.csv_files import read_csv, write_csv
from placeweave.sources.database import Database, embedded_database_url
from placeweave.sources.layout import SpatialStore
from placeweave.sources.releases import (
    DIVISION_AREAS,
    PLACES,
    ReleaseStore,
    get_latest_listed_release,
)
from placeweave.sources.tables import (
    CURRENT_RELEASE,
    read_all_releases,
    read_areas,
    read_places,
    read_table,
)

DIVISION_LINKS = Theme(
    "division_links",
    DIVISION_AREAS,
    keeping("id", "geometry", "division_id", "parent_division_id"),
)
CITY_CENTRE_BOUNDS = (84.875, 85.125, 4.875, 5.125)
CONTACT_COVERAGE_SQL = """
    WITH counted AS (
        SELECT area_id, count(*) AS places, avg(confidence) AS mean_confidence,
            count_if(json_array_length(websites) > 0) AS with_website,
            count_if(json_array_length(emails) > 0) AS with_email,
            count_if(json_array_length(phones) > 0) AS with_phone
        FROM containment JOIN places ON places.id = place_id
        WHERE confidence >= :min_confidence
        GROUP BY area_id
    )
    SELECT id AS area_id, name, subtype, zeroifnull(places) AS places, zeroifnull(with_website) AS with_website,
        zeroifnull(with_email) AS with_email, zeroifnull(with_phone) AS with_phone, mean_confidence
    FROM divisions LEFT JOIN counted ON counted.area_id = id
    WHERE class = :area_class"""


def import_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all place releases as directories, import the latest, and return the stored table."""
    source = new_scratch_path(spark, "releases")
    target = new_scratch_path(spark, "warehouse")
    release_store = ReleaseStore(spark, source)
    run_concurrently(
        spark,
        lambda: release_store.write(
            read_places(spark, data_dir), CURRENT_RELEASE, PLACES
        ),
        lambda: release_store.write_archive(
            read_table(spark, data_dir, "old_places"), PLACES
        ),
    )
    import_release(spark, source, target, ["places"])
    return Warehouse(spark, target).flat("places")


def import_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the division areas as a release directory, import it, and return the stored table."""
    source = _publish_areas(spark, data_dir)
    target = new_scratch_path(spark, "warehouse")
    import_release(spark, source, target, ["divisions"], release=CURRENT_RELEASE)
    return Warehouse(spark, target).flat("divisions")


def import_added_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a custom theme of area parent links, then overwrite it with a second import."""
    source = _publish_areas(spark, data_dir)
    target = new_scratch_path(spark, "warehouse")
    themes = (*THEMES, DIVISION_LINKS)
    for _ in range(2):
        import_release(
            spark,
            source,
            target,
            [DIVISION_LINKS.name],
            drop=True,
            themes=themes,
            release=CURRENT_RELEASE,
        )
    return Warehouse(spark, target).table(DIVISION_LINKS.name).read()


def import_then_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the current release and run each map search against it by division or search window."""
    warehouse = _import_warehouse(spark, data_dir)
    places, divisions = (
        warehouse.table(name).read() for name in ("places", "divisions")
    )
    return search_places(places, divisions, read_table(spark, data_dir, "map_searches"))


def sql_containment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the containment view for contact detail coverage per land area, for places with confidence >= 0.5."""
    return _import_warehouse(spark, data_dir).sql(
        CONTACT_COVERAGE_SQL, {"area_class": "land", "min_confidence": 0.5}
    )


def release_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish releases sequentially, refresh the warehouse after each, and return the changes per division."""
    source = new_scratch_path(spark, "releases")
    target = new_scratch_path(spark, "warehouse")
    release_store = ReleaseStore(spark, source)
    archive = read_all_releases(spark, data_dir)
    for name in [
        *list_release_names(read_table(spark, data_dir, "old_places")),
        CURRENT_RELEASE,
    ]:
        places = archive.where(F.col("release_name") == name).drop("release_name")
        release_store.publish(name, places, read_areas(spark, data_dir))
        refresh(spark, source, target)
    return read_division_changes(spark, target)


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release with place files in the publisher's listing."""
    return get_latest_listed_release(read_table(spark, data_dir, "release_files"))


def release_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the places table constraints per archived release and report whether it would load."""
    return count_violations(
        read_table(spark, data_dir, "old_places"),
        "id",
        point_faults(),
        by=["release_name"],
    )


def release_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived releases as directories and backfill them into one table, quarantining invalid rows."""
    source = new_scratch_path(spark, "releases")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    ReleaseStore(spark, source).write_archive(
        read_table(spark, data_dir, "old_places"), PLACES
    )
    history = warehouse.table("place_history")
    backfill(spark, source, history, warehouse.table("rejected_places"))
    return history.read()


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places added, removed or changed between consecutive archived releases."""
    archive = read_table(spark, data_dir, "old_places")
    return diff_releases(archive, list_release_names(archive))


def place_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the place version history from earlier archived releases, then merge in the latest one."""
    archive = read_table(spark, data_dir, "old_places")
    releases = list_release_names(archive)
    history = VersionHistory(spark, new_scratch_path(spark, "versions"))
    history.build(archive, releases[:-1])
    if releases:
        history.merge(archive, releases[-1])
    return history.read()


def merge_place_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits into the stored places table and return it without soft-deleted rows."""
    places = CurrentPlaces(spark, new_scratch_path(spark, "current-places"))
    places.start_from(read_places(spark, data_dir))
    places.merge(read_table(spark, data_dir, "place_edits"))
    return places.read().where("NOT is_deleted").drop("is_deleted")


def database_export(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export flattened places to the database at ``url`` (embedded by default) and read them back."""
    database = Database(spark, url or embedded_database_url(spark))
    places = flatten_places(read_places(spark, data_dir)).withColumn(
        "geometry", point_to_hex()
    )
    database.export(
        places.withColumnRenamed("geometry", "geometry_hex"), "places", key="id"
    )
    return database.read("places", key="id").drop("emails", "phones", "bbox")


def csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the places as CSV and read them back."""
    places = with_position(flatten_places(read_places(spark, data_dir)))
    export_df = places.select(
        "id", "lon", "lat", "name", "primary_locality", "basic_category", "confidence"
    )
    path = new_scratch_path(spark, "csv")
    write_csv(ensure_min_partitions(export_df), path)
    return read_csv(spark, path, export_df.schema)


def spatial_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store places and divisions in spatial order and run five typical lookups against the store."""
    store = SpatialStore(spark, new_scratch_path(spark, "layout"))
    run_concurrently(
        spark,
        lambda: store.write_places(flatten_places(read_places(spark, data_dir))),
        lambda: store.write_areas(flatten_divisions(read_areas(spark, data_dir))),
    )

    def label_results(lookup_name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(lookup_name).alias("lookup"), "id")

    return (
        label_results("places_window", store.places(CITY_CENTRE_BOUNDS))
        .union(label_results("places_category", store.places(basic_category="bakery")))
        .union(
            label_results(
                "places_region",
                store.places(primary_country="XB", primary_region="XB-01"),
            )
        )
        .union(label_results("areas_window", store.areas(CITY_CENTRE_BOUNDS)))
        .union(label_results("areas_level", store.areas(admin_level=1)))
    )


def geometry_hex_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each geometry as hex WKB and EWKB (with SRID) for loading into a spatial database."""
    places = read_places(spark, data_dir).select(
        F.lit("places").alias("theme"), "id", point_to_hex().alias("wkb_hex")
    )
    areas = read_areas(spark, data_dir).select(
        F.lit("divisions"), "id", F.hex(normalize_wkb())
    )
    return places.union(areas).withColumn("ewkb_hex", to_ewkb_hex("wkb_hex"))


def _publish_areas(spark: SparkSession, data_dir: str) -> str:
    source = new_scratch_path(spark, "releases")
    ReleaseStore(spark, source).write(
        read_areas(spark, data_dir), CURRENT_RELEASE, DIVISION_AREAS
    )
    return source


def _import_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    source = new_scratch_path(spark, "releases")
    target = new_scratch_path(spark, "warehouse")
    ReleaseStore(spark, source).publish(
        CURRENT_RELEASE, read_places(spark, data_dir), read_areas(spark, data_dir)
    )
    import_release(spark, source, target)
    return Warehouse(spark, target)
