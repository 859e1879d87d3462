"""Size-based selection of partition counts and join strategies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from placeweave.scratch import materialize_with_metrics

# Maximum in-memory size of a broadcast join side. Above this threshold both sides are shuffled, and
# adaptive query execution (AQE) splits skewed partitions.
BROADCAST_BYTES = 256 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_compute(
    rows: DataFrame, *keys: Column | str, bytes_per_task: int = 8 << 20
) -> DataFrame:
    """Repartition across all cores before a compute-intensive step.

    Complex polygons are concentrated in a few files, and AQE would keep them in a few tasks because
    it only considers their size in bytes.
    """
    spark = rows.sparkSession
    partitions_by_size = min(
        estimate_size_bytes(rows) // bytes_per_task,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, partitions_by_size), *keys
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, so expensive per-row work uses all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores)
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a potentially skewed DataFrame.

    AQE only splits skewed partitions when both join sides come directly from a shuffle, which an aggregate
    on the join keys does not. Rebalancing also exposes the aggregate's actual size, so AQE can broadcast it if small.
    """
    return aggregated_df.hint("rebalance")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and measure the smaller side of a join, adding a broadcast hint only if it fits."""
    materialized_df, strategy = materialize_with_join_hint(rows)
    return materialized_df.hint(strategy)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a broadcast semi join, or return it unchanged if ``keys`` is too large to broadcast."""
    distinct_keys_df, strategy = materialize_with_join_hint(keys.distinct())
    return (
        rows.join(distinct_keys_df.hint(strategy), keys.columns, "left_semi")
        if strategy == "broadcast"
        else rows
    )


def join_strategy(size_bytes: int) -> str:
    """Return the join hint for a join side of the given size."""
    return "broadcast" if size_bytes <= BROADCAST_BYTES else "merge"


def row_bytes(rows: DataFrame) -> Column:
    """Return a column estimating each row's size in Spark's in-memory row format."""
    return F.expr(
        " + ".join(
            [
                "16L",
                *(
                    _value_bytes_sql(f"`{field.name}`", field.dataType)
                    for field in rows.schema
                ),
            ]
        )
    )


def materialize_with_join_hint(rows: DataFrame) -> tuple[DataFrame, str]:
    """Return the materialized DataFrame and the join hint for its measured size."""
    materialized_df, metrics = materialize_with_metrics(
        rows, size=F.sum(row_bytes(rows))
    )
    return materialized_df, join_strategy(metrics["size"] or 0)


def _value_bytes_sql(value_sql: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if not isinstance(kind, ArrayType):
        return "8"
    element_bytes_sql = _value_bytes_sql("element", kind.elementType)
    if "element" in element_bytes_sql:
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total, element) -> total + {element_bytes_sql}), 0)"
    return f"24 + coalesce(array_size({value_sql}), 0) * ({element_bytes_sql})"
