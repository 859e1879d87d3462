"""Predefined corpus queries. Each applies one operator to a whole table in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.embedding_dedup import find_near_duplicate_vectors
from placeweave.llm.expressions import null_to_empty
from placeweave.llm.licenses import scan_licenses
from placeweave.llm.line_dedup import remove_repeated_runs
from placeweave.llm.packing import pack_pieces, tokenize_into_pieces
from placeweave.llm.pseudonyms import pseudonymize
from placeweave.llm.quality import score_quality
from placeweave.llm.sentence_pieces import encode_texts
from placeweave.llm.sharding import write_shards
from placeweave.llm.simhash import group_near_duplicates
from placeweave.llm.token_ids import resolve_tokenizer_file
from placeweave.llm.warc.pages import archive_pages, payload_digest, read_pages
from placeweave.scratch import new_scratch_path

logger = logging.getLogger(__name__)

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SECRET_CONFIG_KEY = "spark.placeweave.pseudonym.secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or a public default for trial runs that lets anyone reverse the pseudonyms."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    logger.warning(
        "%s is not set, so the pseudonyms protect nothing", SECRET_CONFIG_KEY
    )
    return "for trial runs only"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of 3 lines or 50 words from each text, and report their positions."""
    return remove_repeated_runs(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to 40 shards of equal row counts, and return a manifest of their contents."""
    written = write_shards(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "shards"), SHARDS
    )
    text = null_to_empty("text").cast("binary")
    return written.select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component, linking same-label pairs with cosine similarity >= 0.93."""
    groups = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return the token count and the digests of the ids and the decoded text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_file(PIECE_MODEL),
        decode=True,
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in every document."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id", "licenses", "is_license_text"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and summarize each page."""

    def summarize_payload(payload: Column) -> Column:
        size = F.length(payload).cast("long")
        return F.struct(
            size.alias("payload_bytes"), payload_digest(payload).alias("payload_digest")
        )

    archive_dir = new_scratch_path(spark, "archive")
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return read_pages(spark, archive_dir, extract=summarize_payload).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base-rule result and outlier check within its language and source."""
    scored = score_quality(read_corpus_table(spark, data_dir), columns=["doc_id"])
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every text with format-preserving pseudonyms."""
    return pseudonymize(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        get_pseudonym_secret(spark),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in packed training sequences of 4,096 tokens."""
    return packing_layout(read_corpus_table(spark, data_dir))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer = resolve_tokenizer_file(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and component, linking fingerprints within Hamming distance 3."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.select("doc_id", "fingerprint", "component_id", "kept")
