"""Joins and row numbering for data with heavily skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from placeweave.scratch import materialize, materialize_with_count

# Only this many of the most frequent keys are salted. Any other key holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# A hot key gets one salt bucket per ROWS_PER_SALT_BUCKET rows, capped at MAX_SALT_BUCKETS.
ROWS_PER_SALT_BUCKET = 64
MAX_SALT_BUCKETS = 1024


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
    strategy: str | None = None,
) -> DataFrame:
    """Join two DataFrames, salting hot keys to distribute them across tasks. Right and full joins are not supported.

    The salt is a hash of the input partition ID and the ``spread_by`` columns, and ``right_df`` is replicated for
    each salt bucket. ``sizes`` holds the join keys and their ``count`` in ``left_df``; if omitted, it is computed with
    an extra scan of ``left_df``. It only controls salting, so it may be approximate or omit infrequent keys.
    ``strategy`` is a join hint for ``right_df``, for callers that have measured its size.
    """
    sizes = left_df.groupBy(*join_keys).count() if sizes is None else sizes
    top_keys_df = (
        sizes.where(F.col("count") > rows_per_share)
        .orderBy(F.desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    target_buckets = F.least(
        F.ceil(F.col("count") / rows_per_share), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys_df = F.broadcast(
        top_keys_df.select(*join_keys, target_buckets.cast("int").alias("_shares"))
    )
    num_buckets = F.coalesce("_shares", F.lit(1))
    salted_df = left_df.withColumn(
        "_draw", F.hash(F.spark_partition_id(), *spread_by)
    ).join(hot_keys_df, list(join_keys), "left")
    salted_df = salted_df.withColumn("_share", F.pmod("_draw", num_buckets)).drop(
        "_draw", "_shares"
    )
    replicated_df = right_df.join(hot_keys_df, list(join_keys), "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    replicated_df = replicated_df.hint(strategy) if strategy else replicated_df
    return salted_df.join(
        replicated_df.drop("_shares"), [*join_keys, "_share"], how
    ).drop("_share")


def with_group_totals(
    df: DataFrame, key: str, *agg_exprs: Column, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add aggregates grouped by ``key`` to every row. The key must not be null.

    Unlike a window function, this avoids shuffling an entire group to one task. The input is read twice.
    """
    totals_df = materialize(
        df.groupBy(key).agg(*agg_exprs, F.count("*").alias("count"))
    )
    return salted_join(
        df, totals_df.drop("count"), [key], sizes=totals_df, spread_by=spread_by
    )


def with_index_in_group(
    df: DataFrame, keys: Sequence[str], index_col: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``index_col``, a zero-based row index within each group. The keys must not be null.

    To avoid shuffling an entire group to one task, rows are numbered per input partition in ``order_by`` order, then
    offset by the group's row count in earlier partitions. The input is materialized first, so a retried task numbers
    the same rows.
    """
    materialized_df = materialize(df.withColumn("_part", F.spark_partition_id()))
    partition_keys = [*keys, "_part"]
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part"))
    counts_df = materialized_df.groupBy(*partition_keys).agg(
        F.count("*").alias("_rows")
    )
    offsets_df = counts_df.select(
        *partition_keys, (cumulative_count - F.col("_rows")).alias("_start")
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by or partition_keys)
        )
        - 1
    )
    indexed_df = materialized_df.withColumn(index_col, local_index).join(
        offsets_df, partition_keys
    )
    return indexed_df.withColumn(index_col, F.col(index_col) + F.col("_start")).drop(
        "_part", "_start"
    )


def cogroup_by_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], num_partitions: int
) -> PandasCogroupedOps:
    """Cogroup by ``keys`` into ``num_partitions`` partitions, at least one per core. The inputs may share lineage."""
    num_partitions = max(
        num_partitions, left_df.sparkSession.sparkContext.defaultParallelism
    )

    def repartition_and_group(df: DataFrame) -> GroupedData:
        aliased_df = df.select(
            *(F.col(name).alias(name) for name in (*keys, *df.drop(*keys).columns))
        )
        return aliased_df.repartition(num_partitions, *keys).groupBy(*keys)

    return repartition_and_group(left_df).cogroup(repartition_and_group(right_df))


def cogroup_block_pairs(
    probes_df: DataFrame,
    probes_per_block: int,
    candidates_df: DataFrame,
    candidates_per_block: int,
) -> PandasCogroupedOps:
    """Cogroup every probe block with every candidate block, for searches that have no join key.

    Both sides are counted and split into blocks by a hash of all columns, so the size of a block pair does not depend
    on the table size.
    """
    (probes_df, probe_count), (candidates_df, candidate_count) = materialize_with_count(
        probes_df
    ), materialize_with_count(candidates_df)
    block_counts = {
        "_probes": ceil(probe_count / probes_per_block) or 1,
        "_rows": ceil(candidate_count / candidates_per_block) or 1,
    }

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        df = df.withColumn(
            block_col,
            F.pmod(F.xxhash64(*df.columns), F.lit(block_counts[block_col])).cast("int"),
        )
        return df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))),
        ).groupBy(*block_counts)

    return group_by_block_pair(probes_df, "_probes", "_rows").cogroup(
        group_by_block_pair(candidates_df, "_rows", "_probes")
    )
