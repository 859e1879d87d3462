"""Helpers that control where and how often an expression is evaluated."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to the columns as a vectorized Arrow UDF.

    Arrow keeps 64-bit cell ids exact, whereas pandas would cast them to floats. The UDF is marked
    non-deterministic only to stop the optimizer from inlining it into downstream filters and running it twice.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()(*columns)


def evaluate_once(column: Column) -> Column:
    """Wrap an expression to prevent re-evaluation. Use only as a top-level column in ``select`` or ``withColumn``.

    Predicate pushdown inlines a column's expression at every reference. A generator acts as an optimization
    barrier, and exploding a single-element array has negligible cost.
    """
    return F.explode(F.array(column))
