"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeweave.sources.filesystem import Folder

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="placeweave-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            parent, _, name = path.rpartition("/")
            Folder(df.sparkSession, parent).remove(name)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]
