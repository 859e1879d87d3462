"""Grouping areas into types by the mix of place categories they hold."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from placeweave.operators.geocoding import count_categories_per_area
from placeweave.scratch import materialize, materialize_with_count
from placeweave.skew import with_index_in_group, salted_join
from placeweave.sources.store import StoredTable


def cluster_area_types(
    places: DataFrame,
    areas: DataFrame,
    types: int,
    min_places: int,
    centres: StoredTable,
) -> DataFrame:
    """K-means over the category shares of the areas with at least ``min_places`` categorized places.

    Returns each area's ``type_id`` and its ``distance`` from the mean mix of that type, and writes those means by
    category to ``centres``.
    """
    counted = count_categories_per_area(places, areas).withColumn(
        "places", F.sum("places").over(Window.partitionBy("area_id"))
    )
    shares = materialize(counted.where(F.col("places") >= min_places))
    categories = shares.selectExpr("basic_category", "0 AS everything").distinct()
    index, dimensions = materialize_with_count(
        with_index_in_group(categories, ["everything"], "axis", ["basic_category"])
    )
    entries = F.sort_array(
        F.collect_list(F.struct("axis", "basic_category", "share"))
    ).alias("mix")
    mixes = materialize(
        salted_join(shares, index, ["basic_category"])
        .groupBy("area_id", "places")
        .agg(entries)
    )
    typed = (
        _fit_predict_kmeans(mixes, dimensions, types)
        if dimensions
        else mixes.withColumn("type_id", F.lit(0))
    )

    by_category = typed.select("area_id", "places", "type_id", F.inline("mix"))
    sums = by_category.groupBy("type_id", "basic_category").agg(
        F.sum("share").alias("total")
    )
    means = sums.join(typed.groupBy("type_id").count(), "type_id")
    centres.replace(
        means.selectExpr("type_id", "basic_category", "total / count AS share")
    )
    # The categories that an area lacks are accounted for by the squared length of its centre.
    squared_length = F.sum(F.pow("centre", 2)).over(Window.partitionBy("type_id"))
    stored = (
        centres.read()
        .withColumnRenamed("share", "centre")
        .withColumn("squared_length", squared_length)
    )
    return (
        salted_join(by_category, stored, ["type_id", "basic_category"])
        .groupBy("area_id", "places", "type_id")
        .agg(
            F.expr(
                "sqrt(abs(max(squared_length) + sum(share * (share - 2 * centre)))) AS distance"
            )
        )
    )


def _fit_predict_kmeans(mixes: DataFrame, dimensions: int, types: int) -> DataFrame:
    # Running until nothing moves makes every centre the exact mean of its members.
    vectors = mixes.withColumn(
        "features", _sparse_vector(dimensions, "mix.axis", "mix.share")
    )
    return (
        KMeans(k=types, predictionCol="type_id", maxIter=300, tol=0, seed=1)
        .fit(vectors)
        .transform(vectors)
    )


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """No built-in function makes a sparse vector, but the JSON reader does."""
    fields = F.expr(
        f"array(named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values}))"
    )
    return F.from_json(F.to_json(fields), ArrayType(VectorUDT()))[0]
