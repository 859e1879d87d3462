"""A merge-on-read table that supports small batches of upserts without a full rewrite."""

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.sizing import prepare_for_skew_join
from placeweave.sources.store import DEFAULT_PART, StoredTable

PARTS_PER_GENERATION = 8
BUCKETS = 4096
# A lookup reads whole row groups, so they are kept small.
ROW_GROUP_BYTES = 2 << 20


class KeyedTable:
    """A table with one row per key. Each batch is written as a delta part and merged with the base on read.

    Among the changes to a key, the one with the highest ``version`` columns takes precedence, with ties going to the
    latest write. Any change takes precedence over the base. Keys must not be null.

    Every part is hash-bucketed by the ``bucket_by`` columns (the key by default), so a lookup reads only
    the row groups of the buckets it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self._table = StoredTable(
            spark, path, options={"parquet.block.size": str(ROW_GROUP_BYTES)}
        )
        self._bucket = F.pmod(
            F.hash(*(F.col(name).cast("string") for name in bucket_by or key)),
            F.lit(BUCKETS),
        )
        self._key = list(key)
        self._version = list(version)

    def exists(self) -> bool:
        return self._table.exists()

    def create(self, rows: DataFrame) -> None:
        """Create or overwrite the table with ``rows`` as the base."""
        self._table.replace(self._in_buckets(rows))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped if replayed after a restart."""
        return batch_id <= self._table.notes().get("batch_id", -1)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch, which must have at most one row per key."""
        self._compact()
        metadata = None if batch_id is None else {"batch_id": batch_id}
        self._table.put(_part_name(0), self._in_buckets(rows), notes=metadata)

    def versions_near(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the same buckets as ``keys``, including superseded versions not yet compacted."""
        return self._rows(self._table.parts(), self._buckets_of(keys))

    def last_batch(self) -> DataFrame:
        """Return the rows written by the latest ``upsert``."""
        return self._rows(self._table.parts()[-1:])

    def read(self) -> DataFrame:
        """Return all current rows. The base is not shuffled as long as the changed keys can be broadcast."""
        parts = self._table.parts()
        if len(parts) <= 1:
            return self._rows(parts)
        changes_df = self._stacked([part for part in parts if part != DEFAULT_PART])
        if DEFAULT_PART not in parts:
            return self._winners(changes_df)
        unchanged_df = self._rows([DEFAULT_PART]).join(
            changes_df.select(*self._key), self._key, "left_anti"
        )
        return self._winners(changes_df).unionByName(unchanged_df)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys``, which must contain the ``bucket_by`` columns."""
        candidates_df = self._stacked(self._table.parts(), self._buckets_of(keys))
        return self._winners(
            candidates_df.join(
                prepare_for_skew_join(keys.distinct()), keys.columns, "left_semi"
            )
        )

    def _compact(self) -> None:
        """Compact each full generation into a single part of the next generation, to limit write amplification."""
        for generation in count():
            parts = [
                part
                for part in self._table.parts()
                if part.startswith(f"{generation}-")
            ]
            if len(parts) < PARTS_PER_GENERATION:
                return
            compacted_df = self._in_buckets(self._winners(self._stacked(parts)))
            self._table.put(_part_name(generation + 1), compacted_df, instead_of=parts)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("bucket", self._bucket)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
        )

    def _buckets_of(self, keys: DataFrame) -> str:
        """Build a predicate for the buckets of ``keys``, using literals so it is pushed down to the scan."""
        buckets = keys.select(F.collect_set(self._bucket)).first()[0]
        return f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"

    def _rows(self, parts: Sequence[str], condition: str = "true") -> DataFrame:
        return self._table.read(parts).where(condition).drop("bucket")

    def _stacked(self, parts: Sequence[str], condition: str = "true") -> DataFrame:
        part_dfs = (
            self._rows([part], condition).withColumn("layer", F.lit(index))
            for index, part in enumerate(parts)
        )
        return reduce(DataFrame.unionByName, part_dfs)

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._key).orderBy(
            *map(F.desc, [*self._version, "layer"])
        )
        return (
            versions_df.withColumn("age", F.row_number().over(latest_first))
            .where("age = 1")
            .drop("age", "layer")
        )


def _part_name(generation: int) -> str:
    return f"{generation}-{uuid.uuid4().hex}"
