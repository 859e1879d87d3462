"""Helpers for assigning unique row keys and isolating input columns from an operator's intermediate columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.scratch import materialize, materialize_with_count
from placeweave.skew import with_index_in_group, salted_join


def wrap_records(df: DataFrame, id_column: str) -> DataFrame:
    """Wrap each row in a ``record`` struct and add a unique ``row_key`` that sorts by id, with null ids last.

    Only the id column is read to find duplicate ids. Rows that share an id are distinguished by a content hash, and
    identical rows by a copy number, so the keys do not depend on how the table is partitioned.
    """
    records = df.select(F.struct("*").alias("record"))
    record_id = F.col("record")[id_column]
    records = records.withColumn(
        "name", F.struct(record_id.isNull().alias("unnamed"), record_id.alias("id"))
    )
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        records.groupBy("name").count().where("count > 1")
    )
    if not num_duplicate_ids:
        return _with_row_key(records, F.lit(0))

    joined = salted_join(records, duplicate_ids, ["name"], "left", sizes=duplicate_ids)
    duplicates = joined.where(F.col("count").isNotNull()).withColumn(
        "contents", F.xxhash64(F.to_json("record"))
    )
    duplicates = with_index_in_group(duplicates, ["name", "contents"], "copy")
    unique_records = _with_row_key(joined.where(F.col("count").isNull()), F.lit(0))
    return unique_records.union(
        materialize(_with_row_key(duplicates, F.xxhash64("contents", "copy")))
    )


def join_results(
    records: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join an operator's results, at most one row per ``row_key``, back to the records.

    Results grow with the corpus but compress so well that their files look small, so they are never broadcast.
    The join keys are unique, so the shuffle is not skewed.
    """
    return records.join(results.hint("merge"), "row_key", how)


def unwrap_records(records: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Select the fields of ``record``, then the results. A result replaces a column of the same name in place."""
    result_columns = {
        name.lower(): value.alias(name) for name, value in results.items()
    }
    names = records.schema["record"].dataType.names
    record_columns = [
        result_columns.pop(name.lower(), F.col("record")[name].alias(name))
        for name in names
    ]
    return records.select(*record_columns, *result_columns.values())


def _with_row_key(records: DataFrame, tiebreaker: Column) -> DataFrame:
    key = F.struct("name.unnamed", "name.id", tiebreaker.cast("long").alias("twin"))
    return records.select(key.alias("row_key"), "record")
