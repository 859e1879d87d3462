"""Key and geometry constraints that a table must satisfy before it is published."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.outlines import normalize_wkb
from placeweave.functions.points import has_foreign_srid, is_point


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def point_faults() -> dict[str, Column]:
    """Return checks that flag non-null geometries other than 2-D points in SRID 4326."""
    return {
        "wrong_srid": has_foreign_srid(),
        "not_points": ~is_point() & ~has_foreign_srid(),
    }


def geometry_faults() -> dict[str, Column]:
    """Return a check that flags non-null geometries of any type that cannot be parsed."""
    return {
        "unreadable_geometry": F.col("geometry").isNotNull() & normalize_wkb().isNull()
    }


def count_violations(
    df: DataFrame, key: str, checks: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, null keys, duplicates and the rows flagged by each check, per group.

    Duplicates exclude the first row of each key. A group is ``loadable`` if it has no violations.
    """
    flagged = df.select(
        *by, key, *(check.alias(name) for name, check in checks.items())
    )
    per_key = flagged.groupBy(*by, key).agg(
        F.count("*").alias("copies"), *(F.count_if(name).alias(name) for name in checks)
    )
    totals = {
        "row_count": "copies",
        "null_ids": f"if(`{key}` IS NULL, copies, 0)",
        "repeated_ids": f"if(`{key}` IS NULL, 0, copies - 1)",
        **{name: name for name in checks},
    }
    return (
        per_key.groupBy(*by)
        .agg(
            *(
                F.expr(f"coalesce(sum({value}), 0) AS {name}")
                for name, value in totals.items()
            )
        )
        .withColumn(
            "loadable", F.expr(" + ".join(["null_ids", "repeated_ids", *checks])) == 0
        )
    )


def enforce_constraints(
    df: DataFrame, table: str, key: str | Sequence[str], checks: Mapping[str, Column]
) -> int:
    """Return the row count, or raise ``ConstraintError`` if any constraint is violated.

    A composite key is treated as null if any of its columns is null.
    """
    if not isinstance(key, str):
        is_key_complete = reduce(and_, (F.col(name).isNotNull() for name in key))
        df, key = (
            df.withColumn("whole_key", F.when(is_key_complete, F.struct(*key))),
            "whole_key",
        )
    counts = count_violations(df, key, checks).first().asDict()
    loadable = counts.pop("loadable")
    row_count = counts.pop("row_count")
    if not loadable:
        violations = ", ".join(
            f"{count} {rule}" for rule, count in counts.items() if count
        )
        raise ConstraintError(f"{table} cannot be loaded: {violations}")
    return row_count
