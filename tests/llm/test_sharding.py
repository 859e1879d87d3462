import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from placeweave.llm.queries import shuffled_shards
from placeweave.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
)


def test_order_is_random_and_depends_only_on_seed(spark):
    documents = spark.range(6000).toDF("doc_id")

    def collect_shuffled_ids(df, seed):
        shuffled = shuffle_into_shards(df, 3, seed, bucket_bytes=100_000).collect()
        return np.array(
            [
                row.doc_id
                for row in sorted(shuffled, key=lambda row: (row.shard, row.slot))
            ]
        )

    first = collect_shuffled_ids(documents, 1)
    second = collect_shuffled_ids(documents, 2)
    assert (first == collect_shuffled_ids(documents.repartition(5), 1)).all()
    assert sorted(first) == list(range(6000)) and (first == second).sum() < 10
    assert abs(np.corrcoef(first, np.arange(6000))[0, 1]) < 0.06
    assert abs((np.diff(first) > 0).mean() - 0.5) < 0.02


def test_shard_files_contain_each_edge_case_row_once_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "copy")] * 150,
        (None, "a"),
        (None, None),
        (51, random_text(1, 100_000)),
    ]
    extra_columns = make_colliding_columns("bucket", "task", "position")
    written = write_shards(
        make_documents(spark, rows, slot="replaced", **extra_columns),
        str(tmp_path / "shards"),
        4,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written) == Counter(rows)
    assert extra_columns_preserved(written, extra_columns)
    shard_sizes = Counter(row.shard for row in written)
    assert sorted(shard_sizes.values()) == [40, 41, 41, 41]
    for shard, size in shard_sizes.items():
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_query_with_fewer_rows_than_shards(spark, tmp_path):
    make_documents(spark, [(1, "é"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first, second = sorted(shuffled_shards(spark, str(tmp_path)).collect())
    assert first[:4] == (1, 18, zlib.crc32("é".encode()), "rows") and second[:3] == (
        2,
        16,
        0,
    )
    assert first.shard != second.shard and first.slot == second.slot == 0


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(make_documents(spark, []), str(tmp_path / "shards"), 4)
        .select("shard", "slot")
        .collect()
        == []
    )
