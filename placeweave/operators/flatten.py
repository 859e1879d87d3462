"""Flatten nested source records into the output tables without dropping or merging rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.text import to_compact_json, remove_nul_chars


def primary_address(field: str) -> Column:
    """Return a field of the place's first address, or null if it has no address."""
    return F.expr(f"get(addresses.{field}, 0)")


def select_place_columns(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the 13 columns of the places table with their source values, followed by ``extra_cols``."""
    return raw_df.select(
        "id",
        "geometry",
        F.col("names.primary").alias("name"),
        *(
            primary_address(field).alias(f"primary_{field}")
            for field in ("country", "region", "locality")
        ),
        *(
            "basic_category",
            "confidence",
            "websites",
            "emails",
            "phones",
            "sources",
            "bbox",
        ),
        *extra_cols,
    )


def flatten_places(raw_df: DataFrame) -> DataFrame:
    """Build the places table, keeping the primary name and first address and serializing arrays and bbox to JSON."""
    return sanitize_for_storage(select_place_columns(raw_df))


def flatten_divisions(raw_df: DataFrame) -> DataFrame:
    """Build the divisions table. ``osm_id`` is the first source's record id without its ``@version`` suffix."""
    divisions = raw_df.selectExpr(
        "id",
        "geometry",
        "substring_index(get(sources.record_id, 0), '@', 1) AS osm_id",
        "names.primary AS name",
        *(
            "class",
            "subtype",
            "country",
            "region",
            "admin_level",
            "division_id",
            "sources",
            "bbox",
        ),
    )
    return sanitize_for_storage(divisions)


def sanitize_for_storage(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON and remove NUL characters from all text."""

    def sanitize_column(name: str, dtype: str) -> Column | str:
        if dtype == "string":
            return remove_nul_chars(name).alias(name)
        return (
            to_compact_json(name).alias(name)
            if dtype.startswith(("array", "struct", "map"))
            else name
        )

    return df.select(*(sanitize_column(name, dtype) for name, dtype in df.dtypes))
