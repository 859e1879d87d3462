"""Top-k ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort key whose minimum is the best place: highest confidence, nulls last, with ties broken by the smaller id.
CONFIDENCE_ORDER = (
    "named_struct('doubt', coalesce(-confidence, double('inf')), 'id', id)"
)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``k`` rows before the shuffle, so a skewed group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {k}")
