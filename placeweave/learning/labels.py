"""Predict a place's category from its name and its locality from its position.

Both use a decision list (Yarowsky, 1994): each feature maps to its most frequent label, and a place's highest-scoring
feature determines the prediction. The model is stored as a table, so it scales to millions of features and labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.points import filter_with_position
from placeweave.functions.text import distinct_words
from placeweave.functions.tiles import point_to_tile
from placeweave.learning.holdout import evaluate_predictions, split
from placeweave.plans.warehouse import Warehouse
from placeweave.skew import salted_join

# Tile sizes range from 2 degrees down to about 400 m.
_LOCALITY_LEVELS = range(3, 7)


def predict_category(places: DataFrame, models: Warehouse) -> DataFrame:
    """Return a ``predicted`` category and its ``score`` for each place outside the training set."""
    # Append a null feature so that names with no known words fall back to the most frequent category.
    features = F.array_append(
        F.coalesce(distinct_words("name"), F.array()), F.lit(None).cast("string")
    )
    return _fit_predict(
        places, F.col("basic_category"), features, 3, models, "category"
    )


def predict_locality(places: DataFrame, models: Warehouse) -> DataFrame:
    """Return a ``predicted`` locality for each place outside the training set that has a position.

    The prediction is null for places far from any known address.
    """
    features = F.expr(
        f"array({', '.join(point_to_tile(level) for level in _LOCALITY_LEVELS)})"
    )
    label = F.nullif(F.col("primary_locality"), F.lit(""))
    return _fit_predict(
        filter_with_position(places), label, features, 0.5, models, "locality"
    )


def learn_rules(
    training_df: DataFrame, features: Column, smoothing: float
) -> DataFrame:
    """Compute the most frequent label for each feature (the ``clue`` column).

    ``score`` is the label's relative frequency, with ``smoothing`` added to the denominator to penalize rare features.
    """
    return (
        training_df.select(F.explode(features).alias("clue"), "actual")
        .groupBy("clue", "actual")
        .count()
        .groupBy("clue")
        .agg(
            F.expr("min(struct(-count, actual)).actual AS label"),
            (F.max("count") / (F.sum("count") + smoothing)).alias("score"),
            F.sum("count").alias("count"),
        )
    )


def apply_rules(df: DataFrame, features: Column, rules: DataFrame) -> DataFrame:
    """Return the label and score of each row's highest-scoring feature, or nulls if no rule matches.

    The rule for the null feature applies to all rows, so it is handled outside the join.
    """
    keys = ("place_id", "split", "actual")
    scored_label = F.struct("score", "label")
    default_rule = rules.where("clue IS NULL").select(F.max(scored_label)).scalar()
    exploded = df.select(
        *keys, F.explode_outer(F.array_compact(features)).alias("clue")
    )
    return (
        salted_join(
            exploded,
            rules.drop("count"),
            ["clue"],
            "left",
            sizes=rules,
            spread_by=["place_id"],
        )
        .groupBy(*keys)
        .agg(F.max(scored_label).alias("best"))
        .withColumn("best", F.greatest("best", default_rule))
        .selectExpr(*keys, "best.label AS predicted", "best.score")
    )


def _fit_predict(
    places: DataFrame,
    label: Column,
    features: Column,
    smoothing: float,
    models: Warehouse,
    name: str,
) -> DataFrame:
    training_df, scoring_df = split(places, label)
    model = models.table(f"{name}_rules")
    model.replace(learn_rules(training_df, features, smoothing))
    return evaluate_predictions(
        apply_rules(scoring_df, features, model.read()),
        "accuracy",
        models.table(f"{name}_score"),
    )
