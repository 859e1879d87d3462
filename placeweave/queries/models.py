"""Machine learning queries for missing value imputation and clustering."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.learning import confidence, labels
from placeweave.learning.area_types import cluster_area_types
from placeweave.operators import density
from placeweave.operators.flatten import flatten_places, select_place_columns
from placeweave.plans.warehouse import Warehouse
from placeweave.scratch import new_scratch_path
from placeweave.sources.tables import read_areas, read_places


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from names for held-out and unlabelled places."""
    return labels.predict_category(
        select_place_columns(read_places(spark, data_dir)), _create_model_store(spark)
    )


def predict_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict address localities from nearby places for held-out and unlabelled places."""
    return labels.predict_locality(
        flatten_places(read_places(spark, data_dir)), _create_model_store(spark)
    ).drop("score")


def predict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict confidence from sources and contact details for held-out and unlabelled places."""
    model_path = new_scratch_path(spark, "confidence-model")
    scores = _create_model_store(spark).table("confidence_score")
    return confidence.predict_confidence(
        read_places(spark, data_dir), model_path, scores
    )


def locality_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster localities with at least 20 categorized places into four types by category distribution."""
    localities = read_areas(spark, data_dir).where("subtype = 'locality'")
    return cluster_area_types(
        read_places(spark, data_dir),
        localities,
        4,
        20,
        _create_model_store(spark).table("locality_type_centres"),
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commercial centres with DBSCAN, where core points have at least ten places within about 500 m."""
    return density.density_clusters(
        read_places(spark, data_dir), radius=0.005, min_places=10
    )


def _create_model_store(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "models"))
