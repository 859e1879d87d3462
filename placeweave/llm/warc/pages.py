"""Write web pages to WARC archives with payload deduplication, and read them back."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.expressions import let, null_to_empty
from placeweave.llm.records import wrap_records
from placeweave.llm.warc.source import read_warc, write_warc
from placeweave.scratch import materialize, release
from placeweave.skew import salted_join

# The standard WARC profile for revisit records based on an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PAGE_ID_FIELD = "Page-ID"
_PLACEHOLDER_URL = "about:blank"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **file_options: int,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row, with the UTF-8 encoded html as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response and the others as revisits that refer to it. A null html becomes an empty payload, a null url becomes
    ``about:blank``, and a null id sorts lowest. Duplicate rows each get their own record, and only one of them is the
    response. Other columns are ignored. ``file_options`` are passed to ``write_warc``.
    """
    records = wrap_records(pages.select("page_id", "url", "html"), "page_id")
    payload = null_to_empty("record.html").cast("binary")
    url = F.coalesce("record.url", F.lit(_PLACEHOLDER_URL))
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    dedup_key = F.struct(
        payload_digest(payload).alias("digest"),
        F.length(payload).alias("bytes"),
        F.xxhash64(payload),
    )
    hashed = materialize(
        records.select("row_key", url.alias("url"), dedup_key.alias("contents"))
    )
    precedence = F.struct((~F.col("row_key.unnamed")).alias("named"), "row_key", "url")
    duplicates = hashed.where(F.col("contents.bytes") >= min_revisit_bytes).groupBy(
        "contents"
    )
    duplicates = materialize(
        duplicates.agg(
            F.max(precedence).alias("stored"), F.count("*").alias("count")
        ).where("count > 1")
    )
    with_original = salted_join(
        hashed,
        duplicates,
        ["contents"],
        "left",
        sizes=duplicates,
        spread_by=["row_key"],
    )

    crawl_id = uuid.uuid4().hex
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = F.col("row_key") != F.col("stored.row_key")
    other_fields = {
        _PAGE_ID_FIELD: F.col("row_key.id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("stored.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    warc_records = records.join(with_original, "row_key").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(crawl_id, "row_key").alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), "contents.digest").alias("payload_digest"),
        F.when(is_revisit, _record_id(crawl_id, "stored.row_key")).alias("refers_to"),
        F.map_from_arrays(
            F.lit(list(other_fields)), F.array(*other_fields.values())
        ).alias("other_fields"),
        F.format_string(_HTTP_HEAD, "contents.bytes").alias("http_head"),
        F.when(is_revisit, None).otherwise(payload).alias("payload"),
    )
    write_warc(warc_records, path, **file_options)
    release(hashed, duplicates)


def read_pages(
    spark: SparkSession,
    path: str,
    extract: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Read one row per response or revisit: ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    ``content`` is the full payload. For a revisit, it comes from the referenced response, and ``refers_to`` is that
    response's page id. Both are null if the response is not under ``path``. To keep only a value derived from the
    payload, pass ``extract``, which runs once per stored payload, before any shuffle.
    """
    page_id = (
        F.col("other_fields")[_PAGE_ID_FIELD.lower()].cast("long").alias("page_id")
    )
    common_columns = ["record_type", "target_uri", "other_fields"]
    page_columns = [page_id, F.col("target_uri").alias("url"), "record_type"]
    responses = read_warc(
        spark,
        path,
        [*common_columns, "record_id", "payload"],
        where="record_type = 'response'",
    )
    responses = materialize(
        responses.select(
            *page_columns, "record_id", extract(F.col("payload")).alias("content")
        )
    )
    revisits = read_warc(
        spark, path, [*common_columns, "refers_to"], where="record_type = 'revisit'"
    )
    revisits = materialize(
        revisits.select(*page_columns, F.col("refers_to").alias("record_id"))
    )

    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), "content"
    )
    resolved = salted_join(
        revisits, originals, ["record_id"], "left", spread_by=["page_id"]
    )
    combined = resolved.unionByName(responses, allowMissingColumns=True)
    return combined.select("page_id", "url", "record_type", "refers_to", "content")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the conventional encoding in WARC files."""

    def hex_to_base32(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(digest.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 41, 10)
            )
        )

    digits = let(F.sha1(payload), hex_to_base32)
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(crawl_id: str, row_key: str) -> Column:
    """Build a name-based UUID, so that a retried task generates the same record ids."""
    digest = F.md5(F.concat(F.lit(crawl_id), F.to_json(row_key)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
