"""The ``warc`` data source, for uncompressed and gzipped files on any file system that PyArrow supports.

The reader parses each record's header first and evaluates pushed-down predicates against it. The block is read only
if the record matches and a selected column needs it. Other blocks are skipped with a seek, or decompressed and
discarded if the gzip member does not declare its size. Large gzipped files are split into byte ranges across tasks.
"""

import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader
from itertools import chain
from os.path import abspath
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeweave.llm.warc.framing import (
    compress_gzip_member,
    serialize_record,
    split_http,
    iter_records,
)

# Header fields exposed as dedicated columns.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_FILTERABLE_COLUMNS = dict.fromkeys(HEADER_FIELDS, "string") | {
    "content_length": "long",
    "file": "string",
}
_BLOCK_COLUMNS = {"http_status": "int", "http_head": "string", "payload": "binary"}
COLUMNS = _FILTERABLE_COLUMNS | {"other_fields": "map<string, string>"} | _BLOCK_COLUMNS

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
PARTITION_BYTES = 128 << 20
# Files are not split below this size just to increase parallelism.
_MIN_SPLIT_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 18


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates on header columns are pushed down to the reader, so this function enables
    ``spark.sql.python.filterPushdown.enabled`` on the session. Blocks are decoded only if ``payload`` or an ``http_``
    column is selected. ``other_fields`` holds the remaining fields, keyed by lowercase name. Missing fields are null,
    a directory without archives yields no rows, and a corrupt file raises an error that includes its path. Each task
    reads about ``partition_bytes``, or a whole file if it is uncompressed or has all its records in one gzip member.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc").schema(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    reader = reader.options(
        partition_bytes=partition_bytes,
        min_partitions=spark.sparkContext.defaultParallelism,
    )
    records = reader.load(path).where(where)
    # Spark reuses one reader per load, so a filter pushed down by one downstream query would also drop rows from the
    # others. A non-deterministic predicate blocks any further pushdown.
    return records.where(F.spark_partition_id() >= 0)


def write_warc(
    records: DataFrame, path: str, compression_level: int = 1, file_bytes: int = 1 << 30
) -> None:
    """Append files of up to about ``file_bytes`` to ``path``, with one gzip member per record (uncompressed at level 0).

    The schema is the same as for ``read_warc``. ``record_type``, ``record_id`` and ``date`` must not be null. Other
    null fields are omitted, and a null payload is written as empty. Files become visible only after all tasks succeed,
    and output from failed or duplicate task attempts is never committed.
    """
    records.sparkSession.dataSource.register(WarcSource)
    writer = records.write.format("warc").mode("append")
    writer.options(compression_level=compression_level, file_bytes=file_bytes).save(
        path
    )


class WarcSource(api.DataSource):
    """WARC data source. Read options are ``partition_bytes`` and ``min_partitions``; for writes, see ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        settings = int(self.options.get("partition_bytes", PARTITION_BYTES)), int(
            self.options.get("min_partitions", 1)
        )
        return WarcReader(self.options["path"], to_arrow_schema(schema), *settings)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        settings = int(self.options.get("compression_level", 1)), int(
            self.options.get("file_bytes", 1 << 30)
        )
        return WarcWriter(
            self.options["path"], *settings, pending=f"_pending-{uuid.uuid4().hex}"
        )


class _FileSplit(NamedTuple):
    path: str
    start: int
    size: int


@dataclass
class WarcReader(api.DataSourceReader):
    path: str
    schema: pa.Schema
    partition_bytes: int
    min_partitions: int
    filters: Sequence[api.Filter] = ()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[api.InputPartition]:
        """Split large files and bin-pack small ones into partitions, using the listing without opening any file."""
        files = _list_warc_files(self.path)
        target_bytes = min(
            self.partition_bytes,
            sum(file.size for file in files) // self.min_partitions,
        )
        split_bytes = min(self.partition_bytes, max(target_bytes, _MIN_SPLIT_BYTES))
        splits = chain.from_iterable(_split_file(file, split_bytes) for file in files)
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if group_bytes and group_bytes + split.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, split: _FileSplit) -> Iterator[dict]:
        path, start, size = split
        needs_blocks = not _BLOCK_COLUMNS.keys().isdisjoint(self.schema.names)
        with BufferedReader(
            _locate(self.path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for fields, read_block in iter_records(file, start, start + size):
                    row = {
                        column: fields.pop(field.lower(), None)
                        for column, field in HEADER_FIELDS.items()
                    }
                    row |= {
                        "content_length": int(fields.pop("content-length")),
                        "file": path,
                        "other_fields": fields,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield (
                            row | _parse_block(read_block(), row["content_type"])
                            if needs_blocks
                            else row
                        )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writer that stages task output in ``pending``, a hidden directory unique to this job."""

    path: str
    compression_level: int
    file_bytes: int
    pending: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _locate(self.path)
        filesystem.create_dir(f"{output_dir}/{self.pending}")
        records, filenames = self._records(iterator), []
        for first_record in records:
            filenames.append(
                f"{uuid.uuid4().hex}.warc{'.gz' if self.compression_level else ''}"
            )
            staging_path = f"{output_dir}/{self.pending}/{filenames[-1]}"
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(filenames)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _locate(self.path)
        filesystem.create_dir(output_dir)
        for filename in chain.from_iterable(message.names for message in messages):
            filesystem.move(
                f"{output_dir}/{self.pending}/{filename}", f"{output_dir}/{filename}"
            )
        self._drop_pending()

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._drop_pending()

    def _drop_pending(self) -> None:
        filesystem, output_dir = _locate(self.path)
        if (
            filesystem.get_file_info(f"{output_dir}/{self.pending}").type
            == fs.FileType.Directory
        ):
            filesystem.delete_dir(f"{output_dir}/{self.pending}")

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        chunks = (
            batch[start : start + 256].to_pylist()
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        for row in chain.from_iterable(chunks):
            if None in (row.get("record_type"), row.get("record_id"), row.get("date")):
                raise ValueError("a record needs record_type, record_id and date")
            fields = [
                *((field, row.get(column)) for column, field in HEADER_FIELDS.items()),
                *(row.get("other_fields") or ()),
            ]
            head = (
                f"{row['http_head']}\r\n\r\n".encode() if row.get("http_head") else b""
            )
            block = head + (row.get("payload") or b"")
            record = serialize_record(
                ((name, value) for name, value in fields if value is not None), block
            )
            yield (
                compress_gzip_member(record, self.compression_level)
                if self.compression_level
                else record
            )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(_to_arrow_uri(path))


def _to_arrow_uri(path: str) -> str:
    """Map Spark's ``s3a`` and ``s3n`` schemes to PyArrow's ``s3``, and make local paths absolute."""
    return (
        re.sub("^s3[an]:", "s3:", path) if re.match(r"\w+:/", path) else abspath(path)
    )


def _split_file(file: fs.FileInfo, max_bytes: int) -> list[_FileSplit]:
    """Split a gzipped file into byte ranges of at most ``max_bytes``.

    Uncompressed files are not splittable, because a record is indistinguishable from one embedded in a payload.
    """
    if not file.path.endswith(".gz"):
        return [_FileSplit(file.path, 0, file.size)]
    return [
        _FileSplit(file.path, start, min(max_bytes, file.size - start))
        for start in range(0, file.size, max_bytes)
    ]


def _list_warc_files(path: str) -> list[fs.FileInfo]:
    filesystem, root = _locate(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    all_files = (
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
    )
    visible_files = (
        file
        for file in all_files
        if not re.search("(^|/)[._]", file.path.removeprefix(root))
    )
    return [file for file in visible_files if file.path.endswith((".warc", ".warc.gz"))]


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (api.IsNull, api.IsNotNull, api.EqualNullSafe, *_COMPARISONS)
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: a comparison with null is unknown (None), as is its negation."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


def _parse_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    head, payload = split_http(block)
    status_match = re.match(r"HTTP/\S+ +(\d{3})", head)
    return {
        "http_status": status_match and int(status_match[1]),
        "http_head": head,
        "payload": payload,
    }
