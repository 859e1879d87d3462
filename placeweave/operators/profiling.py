"""Data quality profiling for releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions import planar
from placeweave.functions.outlines import BBOX_COLUMNS


def null_rates(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count nulls and empty arrays or strings per group for each non-grouping column, in a single pass."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in group_cols}

    def build_profile_sql(name: str) -> str:
        empty_checks = {
            "string": f"replace(`{name}`, chr(0)) = ''",
            "array": f"size(`{name}`) = 0",
        }
        is_empty_sql = empty_checks.get(dtypes[name].partition("<")[0], "false")
        return f"""struct('{name}' AS column_name, count(*) AS row_count,
            count_if(`{name}` IS NULL) AS null_count, count_if({is_empty_sql}) AS empty_count)"""

    profiles = df.groupBy(*group_cols).agg(
        F.expr(f"array({', '.join(map(build_profile_sql, dtypes))}) AS profiles")
    )
    return profiles.select(*group_cols, F.inline("profiles")).withColumn(
        "null_rate", F.expr("null_count / row_count")
    )


def category_coverage(places: DataFrame) -> DataFrame:
    """Count categorized places per release and country, and how many of the release's categories occur there."""
    counts = places.groupBy(
        "release_name", F.col("primary_country").alias("country"), "basic_category"
    ).count()
    # Flag one row per category so that a sum gives the release's distinct category count without a second scan.
    is_first = (
        F.row_number().over(
            Window.partitionBy("release_name", "basic_category").orderBy("country")
        )
        == 1
    )
    return (
        counts.withColumn("is_first", is_first & F.col("basic_category").isNotNull())
        .groupBy("release_name", "country")
        .agg(
            F.sum("count").alias("places"),
            F.expr("sum(if(basic_category IS NULL, 0, count)) AS categorized"),
            F.count("basic_category").alias("categories"),
            F.count_if("is_first").alias("firsts"),
        )
        .selectExpr(
            *(
                "release_name",
                "country",
                "places",
                "categorized",
                "categorized / places AS coverage",
                "categories",
            ),
            "sum(firsts) OVER (PARTITION BY release_name) - categories AS missing_categories",
        )
    )


def subtype_distribution(areas: DataFrame) -> DataFrame:
    """Summarize each country's areas by subtype and class."""
    area_stats = areas.groupBy("country", "subtype", "class").agg(
        F.count("*").alias("areas"),
        F.count_distinct("division_id").alias("divisions"),
        F.min("admin_level").alias("min_level"),
        F.max("admin_level").alias("max_level"),
        F.expr("count_if(geometry IS NULL) AS without_geometry"),
    )
    return area_stats.selectExpr(
        *("country", "subtype", "class", "areas", "divisions"),
        "areas / sum(areas) OVER (PARTITION BY country) AS share",
        *("min_level", "max_level", "without_geometry"),
    )


def source_attribution(features: DataFrame) -> DataFrame:
    """Count per ``theme`` how often each dataset appears in the ``sources`` JSON: overall, first and as sole source."""
    datasets = F.from_json("sources", "array<struct<dataset string>>")["dataset"]
    feature_datasets = features.select("theme", datasets.alias("datasets"))
    return (
        feature_datasets.selectExpr(
            "*", "size(array_except(datasets, array(string(NULL)))) AS different"
        )
        .selectExpr("*", "posexplode_outer(datasets) AS (position, dataset)")
        .where("dataset IS NOT NULL")
        .withColumn(
            "is_first_mention",
            F.expr("array_position(datasets, dataset) = position + 1"),
        )
        .groupBy("theme", "dataset")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("is_first_mention").alias("features"),
            F.expr("count_if(position = 0) AS first_source_features"),
            F.expr(
                "count_if(is_first_mention AND different = 1) AS sole_source_features"
            ),
        )
    )


def find_invalid_bboxes(features: DataFrame) -> DataFrame:
    """Return features whose ``bbox`` is missing or does not enclose their extent, with the reason in ``problem``."""
    is_missing_sql = " OR ".join(
        f"bbox.{bound} IS NULL OR isnan(bbox.{bound})" for bound in BBOX_COLUMNS
    )
    is_enclosing_sql = planar.bbox_contains_bbox("bbox", planar.make_bbox())
    problem_sql = f"CASE WHEN {is_missing_sql} THEN 'missing' WHEN NOT {is_enclosing_sql} THEN 'not_enclosing' END"
    return features.withColumn("problem", F.expr(problem_sql)).where(
        "problem IS NOT NULL"
    )
