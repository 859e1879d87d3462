"""Storage layouts for places and areas that use data skipping instead of database indexes.

Parquet keeps min/max statistics for every row group and page, so data skipping works best on the sort columns.
No single sort order suits all lookups, so each table is stored twice: once in full, sorted in Z-order, and once
without its large columns, sorted by attribute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.outlines import BBOX_COLUMNS, polygon_stats
from placeweave.functions.points import with_position
from placeweave.functions.tiles import FINEST_LEVEL, tile_index
from placeweave.sources.store import StoredTable

CATEGORY_BUCKETS = 16
# Large tables are sorted in partitions of about this many rows to avoid spilling to disk.
ROWS_PER_SORT = 250_000
LARGE_COLUMNS = ("geometry", "websites", "emails", "phones", "sources", "bbox")
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.row.count.limit": "4096",
    # IDs are random, so sorting by other columns does not narrow their min/max ranges.
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.enabled#division_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

BoundingBox = tuple[float, float, float, float]


class SpatialStore:
    """Flattened places and divisions tables under one folder. A ``window`` is a bbox ``(xmin, xmax, ymin, ymax)``."""

    def __init__(self, spark: SparkSession, path: str):
        (
            self.places_by_position,
            self.places_by_attribute,
            self.areas_by_position,
            self.areas_by_attribute,
        ) = (
            StoredTable(
                spark, f"{path}/{table}_by_{sort_order}", options=PARQUET_OPTIONS
            )
            for table in ("places", "areas")
            for sort_order in ("position", "attribute")
        )

    def write_places(self, places_df: DataFrame) -> None:
        """Overwrite both copies of the flattened places table, adding ``lon`` and ``lat``."""
        self.places_by_position.replace(
            _sort_by_z_order(with_position(places_df), "lon", "lat")
        )
        df = self.places_by_position.read().withColumn(
            "category_bucket", _bucket(F.col("basic_category"))
        )
        _write_sorted(
            self.places_by_attribute,
            df,
            "category_bucket",
            "basic_category",
            "primary_country",
            "primary_region",
        )

    def write_areas(self, divisions_df: DataFrame) -> None:
        """Overwrite both copies of the flattened divisions table, adding each polygon's bounding box."""
        df = divisions_df.withColumn("size", polygon_stats()).select(
            *divisions_df.columns, *(f"size.{bound}" for bound in BBOX_COLUMNS)
        )
        self.areas_by_position.replace(
            _sort_by_z_order(df, "(xmin + xmax) / 2", "(ymin + ymax) / 2")
        )
        _write_sorted(
            self.areas_by_attribute,
            self.areas_by_position.read(),
            "admin_level",
            "country",
            "region",
        )

    def places(self, window: BoundingBox | None = None, **filters: object) -> DataFrame:
        """Return the places inside ``window``, boundary included, that match the equality filters."""
        if window is not None:
            return _apply_equality_filters(
                _filter_by_bbox(
                    self.places_by_position.read(), ("lon", "lon", "lat", "lat"), window
                ),
                filters,
            )
        df = self.places_by_attribute.read()
        if "basic_category" in filters:
            df = df.where(
                F.col("category_bucket") == _bucket(F.lit(filters["basic_category"]))
            )
        return _apply_equality_filters(df, filters).drop("category_bucket")

    def areas(self, window: BoundingBox | None = None, **filters: object) -> DataFrame:
        """Return the areas whose bounding box overlaps or touches ``window`` and that match the equality filters."""
        if window is not None:
            return _apply_equality_filters(
                _filter_by_bbox(self.areas_by_position.read(), BBOX_COLUMNS, window),
                filters,
            )
        return _apply_equality_filters(self.areas_by_attribute.read(), filters)


def sort_for_lookup(df: DataFrame, lon: str, lat: str, attribute_col: str) -> DataFrame:
    """Sort a table so that a single copy supports both spatial and attribute lookups.

    Each file holds a Z-order range, so bounding box, country and region filters can skip files. Within a file, rows
    are sorted by ``attribute_col`` and then by Z-order, so lookups on either can skip pages.
    """
    df, num_partitions = (
        df.withColumn("curve", _z_order_key(lon, lat)),
        df.count() // ROWS_PER_SORT,
    )
    is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = (
        df.repartitionByRange(num_partitions, "curve", "id")
        if is_large
        else df.repartitionByRange("curve", "id")
    )
    return partitioned_df.sortWithinPartitions(attribute_col, "curve").drop("curve")


def _bucket(category: Column) -> Column:
    return F.pmod(F.hash(category), F.lit(CATEGORY_BUCKETS))


def _range_partition_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    # Including the ID lets a large group of rows with the same sort key be split across files.
    return df.repartitionByRange(*sort_cols, "id").sortWithinPartitions(
        *sort_cols, "id"
    )


def _z_order_key(lon: str, lat: str) -> Column:
    # Parsing binary digits as base 4 inserts a zero between the bits, so two numbers can be interleaved.
    x, y = (
        f"bigint(conv(bin({tile_index(axis, FINEST_LEVEL)}), 4, 10))"
        for axis in (lon, lat)
    )
    return F.expr(f"{x} + 2 * {y}")


def _sort_by_z_order(df: DataFrame, lon: str, lat: str) -> DataFrame:
    return _range_partition_and_sort(
        df.withColumn("curve", _z_order_key(lon, lat)), "curve"
    ).drop("curve")


def _write_sorted(
    table: StoredTable, df: DataFrame, partition_col: str, *sort_cols: str
) -> None:
    table.replace(
        _range_partition_and_sort(df.drop(*LARGE_COLUMNS), partition_col, *sort_cols),
        [partition_col],
    )


def _filter_by_bbox(
    df: DataFrame, bbox_cols: Sequence[str], window: BoundingBox
) -> DataFrame:
    west, east, south, north = map(F.col, bbox_cols)
    xmin, xmax, ymin, ymax = window
    return df.where((east >= xmin) & (west <= xmax) & (north >= ymin) & (south <= ymax))


def _apply_equality_filters(df: DataFrame, filters: dict[str, object]) -> DataFrame:
    for name, value in filters.items():
        df = df.where(F.col(name) == value)
    return df.drop(*LARGE_COLUMNS)
