"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the schema of ``docs`` and recompute ``n_chars``
where the text changed. The first stage drops null and empty texts; the second or third drops duplicate rows. Each
stage also handles such input when run standalone, as well as empty tables and extra columns of any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.expressions import NON_WHITESPACE
from placeweave.llm.line_dedup import remove_repeated_runs
from placeweave.llm.pseudonyms import pseudonymize
from placeweave.llm.quality import score_quality
from placeweave.llm.queries import (
    packing_layout,
    get_pseudonym_secret,
    read_corpus_table,
)
from placeweave.llm.simhash import group_near_duplicates
from placeweave.scratch import materialize, release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are not outliers for their language and source."""
    return _restore_schema(docs, score_quality(_to_working_schema(docs)).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, and drop documents left blank by the removal."""
    deduped_df = remove_repeated_runs(_to_working_schema(docs))
    text_changed = F.col("n_removed_lines") > 0
    return _restore_schema(
        docs,
        deduped_df.where(~text_changed | F.col("text").rlike(NON_WHITESPACE)),
        text_changed,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates."""
    return _restore_schema(
        docs,
        group_near_duplicates(
            _to_working_schema(docs), shingle_words=3, max_distance=3
        ).where("kept"),
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return _restore_schema(
        docs,
        pseudonymize(_to_working_schema(docs), get_pseudonym_secret(spark)),
        F.size("pseudonyms") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs


def _to_working_schema(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and nest all non-text columns in a struct so output columns cannot overwrite them."""
    passthrough_cols = (_quoted_col(name) for name in docs.columns if name != "text")
    return docs.select(
        "doc_id", "text", "lang", "source", F.struct(*passthrough_cols).alias("others")
    )


def _restore_schema(
    docs: DataFrame, result_df: DataFrame, text_changed: Column | None = None
) -> DataFrame:
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if text_changed is not None and "n_chars" in columns:
        columns["n_chars"] = F.when(text_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return result_df.select(*(column.alias(name) for name, column in columns.items()))


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
