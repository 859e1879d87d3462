"""Clustering statistics. The input has one row per cell, and each ``threshold`` identifies one clustering.

Order statistics are computed on a histogram of place counts rather than on individual cells. N places yield fewer than
sqrt(2N) distinct counts, so window partitions stay small regardless of the number of cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.operators.ranking import top_k


def by_resolution(cells: DataFrame) -> DataFrame:
    """Aggregate cell and place counts by threshold and resolution, with the mean rounded half up."""
    return cells.groupBy("threshold", "res").agg(
        F.count("*").alias("cells"),
        F.sum("place_count").alias("places"),
        _rounded_ratio("sum(place_count)", "count(*)").alias("avg_per_cell"),
        F.min("place_count").alias("min_per_cell"),
        F.max("place_count").alias("max_per_cell"),
    )


def totals(cells: DataFrame) -> DataFrame:
    """Compute summary statistics for each clustering. The sample standard deviation is null for a single cell."""
    return cells.groupBy("threshold").agg(
        F.count("*").alias("total_cells"),
        F.sum("place_count").alias("total_places"),
        _rounded_ratio("sum(place_count)", "count(*)").alias("avg_count"),
        F.expr("bigint(round(stddev_samp(place_count))) AS stddev_count"),
        F.min("place_count").alias("min_count"),
        F.max("place_count").alias("max_count"),
        F.expr("count_if(place_count = 1) AS single_place_cells"),
    )


def deciles(cells: DataFrame) -> DataFrame:
    """Aggregate cells into deciles by place count. As with ``ntile(10)``, any remainder goes to the first buckets."""

    def cumulative_cells_sql(decile: str) -> str:
        return f"(({decile}) * (all_cells div 10) + least({decile}, all_cells % 10))"

    lower_bound = (
        f"greatest(cells_so_far - frequency, {cumulative_cells_sql('decile - 1')})"
    )
    upper_bound = f"least(cells_so_far, {cumulative_cells_sql('decile')})"
    return (
        _build_histogram(cells)
        .selectExpr("*", "explode(sequence(1, 10)) AS decile")
        .selectExpr(
            "threshold",
            "decile",
            "place_count",
            f"{upper_bound} - {lower_bound} AS members",
        )
        .where("members > 0")
        .groupBy("threshold", "decile")
        .agg(
            F.sum("members").alias("cells"),
            F.min("place_count").alias("min_count"),
            _rounded_ratio("sum(members * place_count)", "sum(members)").alias(
                "avg_count"
            ),
            F.max("place_count").alias("max_count"),
            F.expr("sum(members * place_count) AS total_places"),
        )
    )


def with_cumulative_share(cells: DataFrame) -> DataFrame:
    """Add ``cumulative_share``, the fraction of all places in cells whose ``place_count`` is at most this row's."""
    shares = _build_histogram(cells).selectExpr(
        "threshold", "place_count", "places_so_far / all_places AS cumulative_share"
    )
    return cells.join(shares, ["threshold", "place_count"])


def gini(cells: DataFrame) -> DataFrame:
    """Compute the Gini coefficient as one minus twice the mean cumulative share, rounded to four decimals.

    Tied cells have the same cumulative share, so unlike the standard coefficient this is -1 when all counts are equal.
    """
    sums = (
        _build_histogram(cells)
        .withColumn("frequency", F.col("frequency").cast("decimal(16, 0)"))
        .groupBy("threshold")
        .agg(
            F.expr("sum(frequency * (all_places - 2 * places_so_far)) AS excess"),
            F.expr("sum(frequency * all_places) AS whole"),
        )
    )
    magnitude = _rounded_ratio("abs(excess) * 10000", "whole")
    return sums.select(
        "threshold",
        (F.when(F.col("excess") < 0, -magnitude).otherwise(magnitude) / 10000).alias(
            "gini"
        ),
    )


def compute_percentiles(cells: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of places per cell, with a relative rank error of at most 0.01%."""
    estimates = F.percentile_approx(
        "place_count", [percent / 100 for percent in percents], 10_000
    )
    return (
        cells.groupBy("threshold")
        .agg(F.count("*").alias("cells"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percents)))
        .select("threshold", "cells", F.inline(F.arrays_zip("percent", "estimate")))
        .select("threshold", "percent", "cells", "estimate")
    )


def get_top_oversized_cells(cells: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cells above each threshold by place count. In a valid clustering, all have resolution 10."""
    oversized = cells.where("place_count > threshold")
    ranked = top_k(
        oversized,
        ["threshold"],
        [F.desc("place_count"), "cell", "res"],
        k,
        "violation_rank",
    )
    return ranked.select("threshold", "violation_rank", "cell", "res", "place_count")


def _build_histogram(cells: DataFrame) -> DataFrame:
    threshold_window = Window.partitionBy("threshold")
    cumulative_window = threshold_window.orderBy("place_count")
    cell_sum = F.sum("frequency")
    place_sum = F.expr("sum(frequency * place_count)")
    return (
        cells.groupBy("threshold", "place_count")
        .agg(F.count("*").alias("frequency"))
        .withColumns(
            {
                "cells_so_far": cell_sum.over(cumulative_window),
                "places_so_far": place_sum.over(cumulative_window),
            }
        )
        .withColumns(
            {
                "all_cells": cell_sum.over(threshold_window),
                "all_places": place_sum.over(threshold_window),
            }
        )
    )


def _rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integer expressions, rounding half up without casting to double."""
    return F.expr(f"(2 * {numerator} + {denominator}) div (2 * {denominator})")
