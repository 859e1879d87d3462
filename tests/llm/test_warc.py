import gzip
import io
import random
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from placeweave.llm.queries import archived_pages
from placeweave.llm.warc.framing import (
    compress_gzip_member,
    serialize_record,
    split_http,
    iter_records,
)
from placeweave.llm.warc.pages import archive_pages, read_pages
from placeweave.llm.warc.source import (
    _to_arrow_uri,
    _evaluate_filter,
    read_warc,
    write_warc,
)
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCK_SIZES = [0, 1, 430, 440, 450, 460, 470, 512, 4096, 3_000_000]
BLOCKS = [random.Random(size).randbytes(size) for size in BLOCK_SIZES] + [
    b"\r\n\r\nWARC/1.1\r\n",
    b"a" * 100_000,
]
RECORDS = [
    serialize_record([("WARC-Type", "resource"), ("Number", str(n))], block)
    for n, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(compress_gzip_member(record, 1) for record in RECORDS),
    "members": b"".join(gzip.compress(record, 1) for record in RECORDS),
    "one member": gzip.compress(b"".join(RECORDS), 1),
}


def walk(data: bytes, *byte_range: int):
    return iter_records(io.BufferedReader(io.BytesIO(data)), *byte_range)


def read_blocks_by_range(data: bytes, range_size: int):
    return [
        read()
        for start in range(0, len(data), range_size)
        for _, read in walk(data, start, start + range_size)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(), (0,), (1,), (0, 1)])
def test_any_blocks_can_be_skipped(layout, wanted):
    actual = [
        read() if int(fields["number"]) % 2 in wanted else None
        for fields, read in walk(LAYOUTS[layout])
    ]
    assert actual == [
        block if number % 2 in wanted else None for number, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises(layout):
    with pytest.raises(ValueError, match="cut short"):
        list(walk(LAYOUTS[layout][:1_000_000]))


def test_members_are_standard_gzip_and_skipped_without_decompression():
    assert gzip.decompress(LAYOUTS["sized members"]) == LAYOUTS["plain"]
    # Deliberately corrupt the largest block.
    corrupted = (
        LAYOUTS["sized members"][:1_000_000]
        + bytes(500_000)
        + LAYOUTS["sized members"][1_500_000:]
    )
    assert len(list(walk(corrupted))) == len(BLOCKS)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_adjacent_byte_ranges_yield_each_record_once(layout):
    assert read_blocks_by_range(LAYOUTS[layout] * 2, 200_000) == BLOCKS * 2


def test_byte_range_can_end_at_any_offset():
    assert (
        read_blocks_by_range(
            b"".join(compress_gzip_member(record, 1) for record in RECORDS[:4]), 1
        )
        == BLOCKS[:4]
    )


@pytest.mark.parametrize("level", [0, 1])
def test_archive_nested_in_payload_is_not_parsed_as_records(level):
    nested_archive = b"".join(gzip.compress(record) for record in RECORDS[:9])
    blocks = [
        b"first",
        nested_archive,
        nested_archive * 30,
        b"".join(RECORDS[:9]),
        nested_archive,
    ]
    records = [serialize_record([("WARC-Type", "resource")], block) for block in blocks]
    assert (
        read_blocks_by_range(
            b"".join(gzip.compress(record, level) for record in records), 3000
        )
        == blocks
    )
    assert read_blocks_by_range(b"".join(records), 3000) == blocks


def test_corruption_at_range_start_raises():
    # Deliberately corrupt the second member's gzip magic bytes.
    members = [compress_gzip_member(record, 1) for record in RECORDS[2:6]]
    with pytest.raises(zlib.error):
        read_blocks_by_range(
            b"".join([members[0], b"??", members[1][2:], *members[2:]]), len(members[0])
        )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(
        b"".join(compress_gzip_member(record, 1) for record in RECORDS[:9]) * 100
    )
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path), ["payload"], partition_bytes=100_000)
    rows = records.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(bytes(row.payload) for row in rows) == Counter(BLOCKS[:9] * 100)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5
    assert read_warc(
        spark, str(tmp_path), ["record_type"], partition_bytes=100_000
    ).count() == len(rows)


def test_hadoop_schemes_are_translated():
    assert [_to_arrow_uri(f"{scheme}://a/b") for scheme in ("s3a", "hdfs")] == [
        "s3://a/b",
        "hdfs://a/b",
    ]


def test_parses_folded_headers_and_chunked_bodies():
    [(fields, _)] = walk(
        b"WARC/1.0\r\nA: one\r\n two\r\na: three\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    )
    assert fields["a"] == "one two, three"
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked"
    assert split_http(headers + b"\r\n\r\n2\r\nab\r\n3;x\r\nc\r\n\r\n0\r\n\r\n") == (
        headers.decode(),
        b"abc\r\n",
    )


def test_predicates_follow_sql_null_semantics():
    column_path = ("refers_to",)
    assert (
        _evaluate_filter(api.Not(api.EqualTo(column_path, "a")), {"refers_to": None})
        is None
    )
    assert _evaluate_filter(
        api.Not(api.EqualNullSafe(column_path, "a")), {"refers_to": None}
    )
    assert (
        _evaluate_filter(api.Not(api.In(column_path, ("a", None))), {"refers_to": "b"})
        is None
    )


def test_header_predicates_are_pushed_down_without_leaking_between_queries(
    spark, tmp_path
):
    for number, layout in enumerate(LAYOUTS):
        (tmp_path / f"{number}.warc{'' if layout == 'plain' else '.gz'}").write_bytes(
            LAYOUTS[layout]
        )
    (tmp_path / "_unfinished.warc").write_bytes(b"x")
    predicate = "record_type IN ('resource', 'response') AND content_length < 500"
    records = read_warc(spark, str(tmp_path), where=predicate)
    plan = records._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter " in line and "content_length" in line]
    assert records.where("content_length = 1").count() == len(LAYOUTS)
    expected = [block for block in BLOCKS if len(block) < 500] * len(LAYOUTS)
    assert Counter(bytes(row.payload) for row in records.collect()) == Counter(expected)


def test_failed_write_leaves_no_files(spark, tmp_path):
    columns = (
        "'resource' AS record_type",
        "nullif(string(id), '3') AS record_id",
        "'2024-01-01T00:00:00Z' AS date",
    )
    with pytest.raises(Exception, match="a record needs"):
        write_warc(spark.range(4, numPartitions=1).selectExpr(*columns), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_query_deduplicates_payloads(spark, tmp_path):
    rows = [
        (number, f"http://example.com/{number}", html)
        for number, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, "http://example.com/\r\nWARC-Type: revisit", random_text(1, 100_000)),
        (None, None, "copy"),
    ]
    rows += [(30 + number, None, "copy") for number in range(100)] + [
        (129, None, "copy")
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS record", "1 AS payload"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected, id_by_payload = [], {}
    for page_id, _, html in sorted(
        rows, key=lambda row: -1 if row[0] is None else row[0], reverse=True
    ):
        payload = (html or "").encode()
        record_type = "revisit" if payload in id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                record_type,
                id_by_payload.get(payload),
            )
        )
        id_by_payload.setdefault(payload, page_id)
    assert Counter(
        map(tuple, archived_pages(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_round_trip_skips_deduplication_for_small_payloads(spark, tmp_path):
    rows = [
        (1, "a:1", "tiny"),
        (2, "a:2", "tiny"),
        (3, "a:3", "larger"),
        (4, "a:4", "larger"),
    ]
    archive_pages(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        str(tmp_path),
        5,
        compression_level=0,
        file_bytes=1,
    )
    assert len(list(tmp_path.glob("*.warc"))) == 4
    result = sorted(read_pages(spark, str(tmp_path)).collect())
    assert [(row.page_id, row.url, row.content.decode()) for row in result] == rows
    assert [row.refers_to for row in result] == [None, None, 4, None]


def test_empty_table(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archive"))
    assert read_pages(spark, str(tmp_path / "archive")).collect() == []
