"""Split places into training, test and unlabelled sets, and evaluate predictions on the test set."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.scratch import materialize_with_metrics
from placeweave.sources.store import StoredTable

logger = logging.getLogger(__name__)

# Ids are random hex, so those ending in 0, 1 or 2 form a holdout of roughly 20% that is stable across releases.
_SPLIT_SQL = "CASE WHEN actual IS NULL THEN 'unlabelled' WHEN right(id, 1) IN ('0', '1', '2') THEN 'test' ELSE 'train' END"
_METRICS = {
    "accuracy": "avg(if(split = 'test', int(predicted <=> actual), NULL))",
    "rmse": "sqrt(avg(if(split = 'test', pow(predicted - actual, 2), NULL)))",
}


def split(places: DataFrame, label: Column) -> tuple[DataFrame, DataFrame]:
    """Return the training rows and the remaining rows, with ``place_id``, ``split`` and the label as ``actual``."""
    with_split = (
        places.withColumn("actual", label)
        .withColumn("split", F.expr(_SPLIT_SQL))
        .withColumnRenamed("id", "place_id")
    )
    return with_split.where("split = 'train'"), with_split.where("split != 'train'")


def evaluate_predictions(
    predictions: DataFrame, metric: str, scores_table: StoredTable
) -> DataFrame:
    """Materialize the predictions and write their test set ``accuracy`` or ``rmse`` to ``scores_table``."""
    materialized, metrics = materialize_with_metrics(
        predictions,
        score=F.expr(_METRICS[metric]),
        test_rows=F.expr("count_if(split = 'test')"),
    )
    logger.info(
        "held-out %s %s on %d rows", metric, metrics["score"], metrics["test_rows"]
    )
    scores_table.replace(
        materialized.sparkSession.range(1, numPartitions=1).select(
            F.lit(metric).alias("metric"),
            F.lit(metrics["score"]).cast("double").alias("score"),
            F.lit(metrics["test_rows"]).cast("long").alias("test_rows"),
        )
    )
    return materialized
