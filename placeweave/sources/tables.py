"""Schemas and readers for the input tables, each stored in the data folder as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The release that raw_places and the two area tables belong to; older releases are identified in old_places.
CURRENT_RELEASE = "2025-12-07.0"

_FEATURE_FIELDS = "id string, geometry binary, names struct<primary string>"
_SOURCE_AND_BBOX_FIELDS = """sources array<struct<dataset string, record_id string>>,
    bbox struct<xmin float, xmax float, ymin float, ymax float>"""

PLACE_SCHEMA = f"""{_FEATURE_FIELDS},
    addresses array<struct<freeform string, locality string, region string, country string>>,
    basic_category string, confidence double,
    websites array<string>, emails array<string>, phones array<string>, {_SOURCE_AND_BBOX_FIELDS}"""

AREA_SCHEMA = f"""{_FEATURE_FIELDS}, class string, subtype string, country string, region string,
    admin_level int, division_id string, parent_division_id string, {_SOURCE_AND_BBOX_FIELDS}"""

SCHEMAS = {
    "raw_places": PLACE_SCHEMA,
    "old_places": f"{PLACE_SCHEMA}, release_name string",
    "major_areas": AREA_SCHEMA,
    "local_areas": AREA_SCHEMA,
    "place_edits": """edit_id bigint, place_id string, is_delete boolean, edited_at timestamp, received_at timestamp,
        geometry binary, name string, basic_category string, confidence double""",
    "release_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "stored_cells": "cell string, res int, place_count bigint, threshold int",
    "map_searches": """search_id bigint, term string, category string, country string, region string,
        admin_level int, division_id string, lon double, lat double,
        xmin double, xmax double, ymin double, ymax double""",
    "name_patterns": "pattern_id bigint, kind string, pattern_text string",
    "study_progress": "results_file string, area_id string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current release's places in their published nested schema."""
    return read_table(spark, data_dir, "raw_places")


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current release's major and local division areas in their published nested schema."""
    return spark.read.schema(AREA_SCHEMA).parquet(
        f"{data_dir}/major_areas.parquet", f"{data_dir}/local_areas.parquet"
    )


def read_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the places from the current and all archived releases, with a ``release_name`` column."""
    current_df = read_places(spark, data_dir).withColumn(
        "release_name", F.lit(CURRENT_RELEASE)
    )
    return current_df.unionByName(read_table(spark, data_dir, "old_places"))
