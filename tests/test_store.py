from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from placeweave.scratch import (
    materialize,
    materialize_with_count,
    release,
    new_scratch_path,
)
from placeweave.sources import keyed
from placeweave.sources.keyed import KeyedTable
from placeweave.sources.store import StoredTable
from tests.builders import counting_rows, make_df, rows


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through a write."""
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id < 90, id, raise_error('made-up failure')) AS id"
    )


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert table.read().count() == 3


def test_snapshot_remains_readable_after_replace_and_drop(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(spark.range(5))
    assert (table.read().count(), table.unused_folders()) == (5, old_folders)
    table.drop()
    assert (table.exists(), snapshot_df.count()) == (False, 3)


def test_partitions_are_overwritten_independently_and_may_be_empty(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.put_each(
        make_df(spark, "part string, n int", [("a/b=1", 1), ("01", 2), ("gone", 3)]),
        "part",
    )
    unchanged_folders = table.folders(["01"])
    table.put_each(
        make_df(spark, "part string, n int", [("a/b=1", 4)]), "part", ["a/b=1", "gone"]
    )
    assert rows(table.read()) == [("01", 2), ("a/b=1", 4)]
    assert table.folders(["01"]) == unchanged_folders
    assert table.read(["gone"]).count() == 0


def test_concurrent_write_conflict_raises_instead_of_losing_update(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(1),
            before_publishing=lambda: StoredTable(spark, tmp_path).replace(
                spark.range(2)
            ),
        )
    assert table.read().count() == 2


def test_keyed_table_keeps_highest_version_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "PARTS_PER_GENERATION", 2)
    schema = "key string, version int, value string"
    table = KeyedTable(spark, tmp_path, ["key"], ["version"])
    table.create(make_df(spark, schema, [("a", None, "base"), ("b", None, "base")]))
    batches = [
        [("a", 5, "newest")],
        [("a", 3, "late"), ("c", 1, "first")],
        [],
        [("c", 1, "again")],
        [("a", 4, "late")],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(make_df(spark, schema, batch), batch_id)
    expected = [("a", 5, "newest"), ("b", None, "base"), ("c", 1, "again")]
    assert rows(table.read()) == expected
    assert (
        rows(
            table.lookup(
                make_df(spark, "key string", [("b",), ("c",), ("c",), (None,)])
            )
        )
        == expected[1:]
    )
    assert len(StoredTable(spark, tmp_path).parts()) <= 3
    assert (table.has_batch(4), table.has_batch(5)) == (True, False)


def test_intermediate_results_are_written_to_shared_checkpoint_dir(
    spark, tmp_path, settings
):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings("spark.checkpoint.dir", str(tmp_path))
    materialized_df, count = materialize_with_count(spark.range(7))
    assert Path(new_scratch_path(spark, "x")).is_relative_to(tmp_path)
    assert count == 7 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_retried_write_leaves_no_orphan_folders(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.put("kept", spark.range(3))
    with pytest.raises(PySparkException):
        table.put("rebuilt", make_failing_df(spark))
    table.put("rebuilt", spark.range(2))
    assert (table.read().count(), table.unused_folders()) == (5, [])


def test_vacuum_deletes_only_folders_written_by_current_process(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    other_process_dir = tmp_path / "data" / "left-by-another-process"
    other_process_dir.mkdir(parents=True)
    table.replace(spark.range(3))
    table.replace(spark.range(5))
    table.vacuum()
    assert (table.read().count(), table.unused_folders()) == (
        5,
        [str(other_process_dir)],
    )
    table.drop()
    table.vacuum()
    assert list(other_process_dir.parent.iterdir()) == [other_process_dir]


def test_release_deletes_intermediate_results_but_not_inputs(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(input_df)
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    assert scratch_dir.exists()
    release(input_df, materialized_df)
    assert input_df.count() == 3 and not scratch_dir.exists()


def test_small_lookup_scans_small_fraction_of_base_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "ROW_GROUP_BYTES", 32 << 10)
    table = KeyedTable(spark, tmp_path, ["id"])
    table.create(spark.range(400_000).selectExpr("id", "md5(string(id)) AS value"))
    with counting_rows(spark) as metrics:
        assert len(table.lookup(spark.range(0, 400_000, 20_000)).collect()) == 20
    assert 0 < metrics["read"] < 40_000
