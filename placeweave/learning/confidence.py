"""Impute missing confidence values from a record's sources and completeness."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.learning.holdout import evaluate_predictions, split
from placeweave.sources.store import StoredTable

_FEATURES = {
    "first_source": "coalesce(get(sources.dataset, 0), '')",
    "source_count": "string(least(coalesce(array_size(sources.dataset), 0), 4))",
    "has_website": "(size(websites) > 0) IS TRUE",
    "has_email": "(size(emails) > 0) IS TRUE",
    "has_phone": "(size(phones) > 0) IS TRUE",
    "has_category": "basic_category IS NOT NULL",
}
# Small enough for the normal equation solver, which needs only a single pass over the data.
_NUM_HASHED_FEATURES = 512


def predict_confidence(
    raw_places: DataFrame, model_path: str, scores_table: StoredTable
) -> DataFrame:
    """Fit a ridge regression, save it to a new directory, and predict with the reloaded model, clamped to [0, 1].

    If there are no training rows, the model predicts a constant 0.5.
    """
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(_FEATURES),
        outputCol="features",
    )
    featurized = hasher.transform(
        raw_places.withColumns({name: F.expr(sql) for name, sql in _FEATURES.items()})
    )
    training, to_predict = split(featurized, F.col("confidence"))
    if training.isEmpty():
        zero_features = array_to_vector(
            F.array_repeat(F.lit(0.0), _NUM_HASHED_FEATURES)
        ).alias("features")
        training = raw_places.sparkSession.range(2).select(
            zero_features, F.lit(0.5).alias("actual")
        )
    LinearRegression(labelCol="actual", regParam=1e-4, solver="normal").fit(
        training
    ).save(model_path)
    predictions = LinearRegressionModel.load(model_path).transform(to_predict)
    clamped = predictions.selectExpr(
        "place_id",
        "split",
        "actual",
        "least(greatest(prediction, 0D), 1D) AS predicted",
    )
    return evaluate_predictions(clamped, "rmse", scores_table)
