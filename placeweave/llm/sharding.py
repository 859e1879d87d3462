"""Shuffle a table into shards using a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass assigns records to buckets with a seeded hash. The second applies a Fisher-Yates shuffle within each
bucket. Concatenating the buckets gives a uniformly random permutation of the table, which is then split into shards.

Fisher-Yates runs on the row keys only. Full records cross the network once, directly to the task that writes them.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.records import wrap_records, unwrap_records
from placeweave.scratch import materialize
from placeweave.sizing import row_bytes

# Above this many buckets, each task handles several consecutive buckets. One start offset per task is broadcast.
MAX_TASKS = 100_000


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard). Shard sizes differ by at most one row.

    The order is deterministic for the same rows and arguments, regardless of input partitioning. Every row gets its
    own slot, including rows with a null id or text, and duplicates are shuffled like any other rows. If there are
    fewer rows than shards, some shards are empty. ``bucket_bytes`` is the average bucket size; a larger record just
    produces an oversized bucket.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be at least 1")
    records = wrap_records(df, id_column)
    total_rows, total_bytes = records.agg(
        F.count("*"), F.sum(row_bytes(records))
    ).first()
    num_buckets = max(num_shards, ceil((total_bytes or 0) / bucket_bytes))
    num_tasks = min(num_buckets, MAX_TASKS)
    bucketed = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(num_buckets))
    )
    bucketed = bucketed.withColumn(
        "task", F.expr(f"int(bucket * {num_tasks} DIV {num_buckets})")
    )

    # Co-partition each record with its position row, so that the two are adjacent after sorting.
    positions = _assign_shuffle_positions(bucketed.drop("record"), num_tasks, seed)
    combined = (
        bucketed.drop("bucket")
        .unionByName(positions, allowMissingColumns=True)
        .repartitionById(num_tasks, "task")
    )
    task_window = Window.partitionBy("task").orderBy(
        "row_key", F.asc_nulls_last("position")
    )
    positioned = combined.withColumn(
        "position", F.lag("position").over(task_window)
    ).where(F.col("record").isNotNull())

    shard_sql = f"position * {num_shards} DIV {max(total_rows, 1)}"
    slot_sql = (
        f"position - (({shard_sql}) * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    return unwrap_records(
        positioned, {"shard": F.expr(shard_sql).cast("int"), "slot": F.expr(slot_sql)}
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to the new directory ``path`` and return the written table.

    Each shard is a ``shard=N`` partition directory. Reading its Parquet files in name order gives rows in slot order.
    """
    sharded = shuffle_into_shards(df, num_shards, seed, bucket_bytes, id_column)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_shuffle_positions(keys: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Return the global ``position`` of each ``row_key`` in the shuffled table.

    Spark's ``shuffle`` is Fisher-Yates with one RNG per partition, so the partitioning and order of the buckets are
    fixed before it runs, and its result is materialized.
    """
    buckets = keys.repartitionById(num_tasks, "task").groupBy("task", "bucket")
    buckets = buckets.agg(
        F.sort_array(F.collect_list("row_key")).alias("keys")
    ).sortWithinPartitions("bucket")
    # Each partition's RNG is seeded with the base seed plus the partition index, so base seeds must be far apart.
    base_seed = seed * MAX_TASKS % (1 << 62)
    shuffled = materialize(
        buckets.withColumns(
            {"rows": F.size("keys"), "keys": F.shuffle("keys", base_seed)}
        )
    )

    task_counts = shuffled.groupBy("task").agg(F.sum("rows").alias("rows"))
    task_offsets = task_counts.select(
        "task",
        (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("start"),
    )
    bucket_offset = F.sum("rows").over(
        Window.partitionBy("task").orderBy("bucket")
    ) - F.col("rows")
    with_offsets = shuffled.withColumn("before", bucket_offset).join(
        F.broadcast(task_offsets), "task"
    )
    exploded = with_offsets.select(
        "task", "start", "before", F.posexplode("keys").alias("place", "row_key")
    )
    return exploded.selectExpr("task", "row_key", "start + before + place AS position")
