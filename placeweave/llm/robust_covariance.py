"""Minimum-covariance-determinant (MCD) estimates for many strata at once, using DataFrame operations.

A concentration step (Rousseeuw and Van Driessen, 1999) refits a model to the fraction of points nearest to it, which
never increases its determinant. Here a step is one aggregation: points are summed in narrow distance bins (shells),
and the nearest shells are accumulated until the support fraction is reached, with the last one partially weighted.
Per-task work for a huge stratum is therefore bounded by its number of shells, and tied points are treated equally.

A fixed variance is added to every coordinate as regularization (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020),
because many useful statistics are exactly zero for most points.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count, product
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.evaluation import evaluate_once
from placeweave.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from placeweave.sizing import join_strategy
from placeweave.skew import salted_join

# Shells per factor of e in squared distance, which makes each shell's width about 3% of its radius.
SHELLS = 16
# Iteration stops when no log-determinant decreases by more than this, a fraction of a percent per axis.
TOLERANCE = 0.02
MAX_ITERATIONS = 50


@dataclass(frozen=True)
class RobustModels:
    """``table`` has ``stratum``, ``count``, ``center``, ``log_determinant`` and ``precision`` (inverse covariance)."""

    table: DataFrame
    dimensions: int
    fits_in_memory: bool

    def with_distance(self, points: DataFrame, output_column: str) -> DataFrame:
        """Add the squared Mahalanobis distance of ``x`` under the model of ``stratum``; null if there is none."""
        return self._joined(points, "left").select(
            *points.columns, self._distance().alias(output_column)
        )

    def _joined(self, points: DataFrame, how: str) -> DataFrame:
        if self.fits_in_memory:
            return points.join(F.broadcast(self.table), "stratum", how)
        return salted_join(
            points,
            self.table,
            ["stratum"],
            how,
            sizes=self.table.select("stratum", "count").distinct(),
        )

    def _distance(self) -> Column:
        terms = (
            f"{1 + (i != j)} * precision[{i * self.dimensions + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
            for i, j in combinations_with_replacement(range(self.dimensions), 2)
        )
        return F.expr(" + ".join(terms))


def fit_robust_models(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    min_points: int = 20,
) -> RobustModels:
    """Fit an MCD model to every ``stratum`` with at least ``min_points`` vectors ``x``, without sampling.

    Each model covers the most concentrated ``support_fraction`` of its points. It is initialized from both the medians
    and the means, and the fit with the smaller determinant is kept. ``min_stddevs`` are the standard deviations added
    as regularization. Every iteration scans the points, so pass a materialized table.
    """
    if not 0.5 <= support_fraction < 1 or min(min_stddevs) <= 0:
        raise ValueError(
            "support must be from 0.5 to below 1, and the least spreads above 0"
        )
    dimensions = len(min_stddevs)
    table, num_models = materialize_with_count(
        _initialize_models(points, min_stddevs, min_points)
    )
    fits_in_memory = (
        join_strategy(num_models * 8 * (dimensions * dimensions + dimensions + 16))
        == "broadcast"
    )
    for _ in range(MAX_ITERATIONS):
        refitted = _run_concentration_step(
            points,
            RobustModels(table, dimensions, fits_in_memory),
            min_stddevs,
            support_fraction,
        )
        previous, (table, metrics) = table, materialize_with_metrics(
            refitted, gain=F.max("gain")
        )
        release(previous)
        if (metrics["gain"] or 0) <= TOLERANCE:
            break
    rank_window = Window.partitionBy("stratum").orderBy("log_determinant", "start")
    ranked = table.withColumn("place", F.row_number().over(rank_window))
    best_models = materialize(ranked.where("place = 1").drop("place", "start", "gain"))
    release(table)
    return RobustModels(best_models, dimensions, fits_in_memory)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 200.0 + 4 * degrees_of_freedom
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    half, total = value / 2, 0.0
    for power in count(degrees_of_freedom / 2):
        term = exp(power * log(half) - half - lgamma(power + 1))
        total += term
        if power > half and term < 1e-17:
            return total


def _initialize_models(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    axes = range(len(min_stddevs))

    def build_model_sql(name: str, center: str, variance: str) -> str:
        inverses = [
            f"1 / ({variance.format(i)} + {min_stddevs[i] ** 2}D)" for i in axes
        ]
        precision = ", ".join(
            inverses[i] if i == j else "0D" for i, j in product(axes, axes)
        )
        centers = ", ".join(center.format(i) for i in axes)
        return f"struct('{name}' AS start, array({centers}) AS center, array({precision}) AS precision)"

    quartiles = "percentile_approx(x[{0}], array(0.25, 0.5, 0.75), 1000)"
    medians = build_model_sql(
        "medians",
        quartiles + "[1]",
        f"pow(({quartiles}[2] - {quartiles}[0]) / 1.349, 2)",
    )
    means = build_model_sql("means", "avg(x[{0}])", "var_pop(x[{0}])")
    strata = points.groupBy("stratum").agg(
        F.count("*").alias("count"), F.expr(f"array({medians}, {means}) AS starts")
    )
    eligible_strata = strata.where(F.col("count") >= min_points)
    return eligible_strata.selectExpr(
        "stratum", "count", "inline(starts)", "double('inf') AS log_determinant"
    )


def _run_concentration_step(
    points: DataFrame,
    models: RobustModels,
    min_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    axes = range(models.dimensions)
    moments = {f"m{i}": f"x[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    model_keys = ["stratum", "start", "count", "log_determinant"]
    shell = F.floor(F.log(F.greatest(models._distance(), F.lit(1e-3))) * SHELLS).alias(
        "shell"
    )
    shells = models._joined(points, "inner").groupBy(*model_keys, shell)
    shells = shells.agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )

    support_size = F.ceil(F.col("count") * support_fraction)
    preceding_count = F.sum("n").over(
        Window.partitionBy(*model_keys).orderBy("shell")
    ) - F.col("n")
    weighted = shells.withColumn(
        "weight",
        F.least(F.lit(1.0), (support_size - preceding_count) / F.col("n"))
        / support_size,
    )
    support_moments = weighted.where("weight > 0").groupBy(*model_keys)
    support_moments = support_moments.agg(
        *(F.expr(f"sum(weight * {name}) AS {name}") for name in moments)
    )

    # Correct for the variance lost by truncating a normal distribution to its central support fraction.
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, len(axes)), len(axes) + 2
    )
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {min_stddevs[i] ** 2 * (i == j)}D"
        for i, j in product(axes, axes)
    )
    swept = support_moments.withColumn(
        "swept", evaluate_once(_sweep_matrix(f"array({covariance})", len(axes)))
    )
    return swept.selectExpr(
        "stratum",
        "count",
        "start",
        f"array({', '.join(f'm{i}' for i in axes)}) AS center",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_determinant",
        "log_determinant - swept.log_determinant AS gain",
    )


def _sweep_matrix(matrix: str, size: int) -> Column:
    """Apply the sweep operator to every pivot of a symmetric matrix to get its negated inverse and log-determinant."""
    row = f"at DIV {size}"
    column = f"at % {size}"
    pivot = f"so_far.cells[k * {size + 1}]"
    return F.expr(f"""
        aggregate(sequence(0, {size - 1}), struct({matrix} AS cells, 0D AS log_determinant), (so_far, k) -> struct(
            transform(so_far.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - so_far.cells[({row}) * {size} + k] * so_far.cells[k * {size} + {column}] / {pivot}
            END) AS cells,
            so_far.log_determinant + ln({pivot}) AS log_determinant))""")
