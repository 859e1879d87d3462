"""Shared support for streaming jobs: an output folder, its checkpoint, and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from placeweave.session import temporarily
from placeweave.sizing import estimate_size_bytes

_REPLAY_FILE_BYTES = 64 << 20


class StreamJob(ABC):
    """A job that maintains tables under ``path`` and resumes from its checkpoint when restarted on the same path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def settings(self) -> dict[str, str]:
        """Return session config overrides that apply only to this query."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Updated rows of the result form the micro-batches."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, because Spark replays the last batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger_options)
        )
        # A query copies the session config when it starts, so the overrides are only needed during startup.
        with temporarily(self.spark, self.settings()):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(
    df: DataFrame, arrival_col: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches, each covering a range of ``arrival_col``."""
    files_per_batch = 1 + estimate_size_bytes(df) // (num_batches * _REPLAY_FILE_BYTES)
    df.repartitionByRange(num_batches * files_per_batch, arrival_col).write.parquet(
        staging_dir
    )
    return read_file_stream(df.sparkSession, staging_dir, df.schema, files_per_batch)
