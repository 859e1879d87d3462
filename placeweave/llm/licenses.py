"""Detect licences by the digest of their canonical text, loosely following the SPDX matching guidelines.

Matching is exact after normalization, so a licence with even one word of its terms changed never matches the original;
only party names may differ. Candidates are looked up at three levels: the whole document, a few consecutive paragraphs
(such as a header comment or a section of a manual), and a single line.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.expressions import let
from placeweave.llm.known_licenses import LONG_LICENSE_DIGESTS, list_license_texts
from placeweave.llm.records import wrap_records, unwrap_records, join_results
from placeweave.sizing import broadcast_if_small

# The three-clause BSD licence has five paragraphs, the most of any licence that is embedded in other texts.
MAX_PARAGRAPHS = 5
# Maps spelling variants to their canonical form. Stems also cover derived words.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialis": "initializ",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
    "©": "copyright",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n]*"
# Line wrapping can put "copyright" at the start of a line of licence prose, followed by one of these words.
_COPYRIGHT_PROSE = (
    r"\W*(?:notices?|holders?|laws?|interest|license|statements?|and|or)\b"
)
_COPYRIGHT_LINE = rf"(?:copyright(?!{_COPYRIGHT_PROSE})|\(c\) *\d).*(?:\n[^\p{{L}}\n]*all rights reserved)?"
_LIST_MARKER = r"(?:\d\d?|[a-z]|[ivx]{2,4})[.)] "
# Matches the start of a list item in text whose line breaks have been stripped.
_CLAUSE_START = r"[.:;] +\(?"
_BLANK_LINE = r"\n[ \t\r]*(?=\n)"
_PARAGRAPH_BREAK = "\f"
# Canonicalized phrases that surround a party name in the BSD, ISC and MIT licences.
_LIABILITY_MARKER = "innoeventshall"
_PARTY_NAME_DELIMITERS = [
    ("neitherthename", "northenames"),
    ("softwareisprovidedby", "asis"),
    (_LIABILITY_MARKER, "beliable"),
]
_MAX_NAME_LENGTH = 80


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``licenses`` (sorted ids of all matched licences) and ``is_license_text`` (whether the whole text matched).

    ``catalogue`` has the columns ``license_id`` and either ``text`` or ``digest``, and defaults to
    ``built_in_digests``. A text listed under several ids matches all of them. Null, empty and unmatched texts get an
    empty list and false. If the whole text matches, licences embedded in it are not reported. Each row is matched on
    its own text, regardless of its id.
    """
    known_digests = license_digests(
        built_in_digests(documents.sparkSession) if catalogue is None else catalogue
    )
    records = wrap_records(documents, id_column)
    candidates = let(_canonical_lines(F.col("record")[text_column]), _candidate_digests)
    exploded_digests = records.select(
        "row_key", F.posexplode(candidates).alias("at", "digest")
    )
    matches = exploded_digests.join(
        broadcast_if_small(known_digests), "digest"
    ).groupBy("row_key")
    full_match_id = F.when(F.col("at") == 0, F.col("license_id"))
    matched_ids = matches.agg(
        F.collect_set("license_id").alias("anywhere"),
        F.collect_set(full_match_id).alias("whole"),
    )
    is_license_text = F.coalesce(F.size("whole") > 0, F.lit(False))
    output_columns = {
        "licenses": F.sort_array(
            F.coalesce(F.when(is_license_text, F.col("whole")), "anywhere", F.array())
        ),
        "is_license_text": is_license_text,
    }
    return unwrap_records(join_results(records, matched_ids, "left"), output_columns)


def license_digests(catalogue: DataFrame) -> DataFrame:
    """Return a catalogue's distinct ``license_id`` and ``digest`` pairs, which can be saved and used in its place."""
    digest = (
        F.sha2(canonical_text(F.col("text")), 256)
        if "text" in catalogue.columns
        else F.col("digest")
    )
    return catalogue.select("license_id", digest.alias("digest")).distinct()


def read_license_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a folder with one ``ID`` or ``ID.txt`` file per licence, the layout of the SPDX list."""
    files = spark.read.text(path, wholetext=True)
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the ``license_id`` and ``text`` of the built-in short licences, file headers and notices."""
    return _create_catalogue_df(spark, list_license_texts(), "text")


def built_in_digests(spark: SparkSession) -> DataFrame:
    """Return the digests of ``built_in_licenses`` and of the long licences."""
    return license_digests(built_in_licenses(spark)).union(
        _create_catalogue_df(spark, LONG_LICENSE_DIGESTS, "digest")
    )


def canonical_text(text: Column) -> Column:
    """Normalize to lowercase alphanumerics and canonical spelling, dropping copyright lines, list markers and names."""
    return let(
        _remove_chars(_canonical_lines(text), "\n", _PARAGRAPH_BREAK),
        _remove_party_names,
    )


def _create_catalogue_df(
    spark: SparkSession, entries: list[tuple[str, str]], value_column: str
) -> DataFrame:
    entries_json = json.dumps(
        [
            {"license_id": license_id, value_column: value}
            for license_id, value in entries
        ]
    )
    parsed = F.from_json(
        F.lit(entries_json), f"array<struct<license_id string, {value_column} string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _remove_party_names(text: Column) -> Column:
    """Remove party names. Every licence that names a party has a liability clause, so other texts skip the regex."""
    pattern = "|".join(
        f"(?<={prefix}).{{1,{_MAX_NAME_LENGTH}}}?(?={suffix})"
        for prefix, suffix in _PARTY_NAME_DELIMITERS
    )
    return F.when(
        text.contains(_LIABILITY_MARKER), F.regexp_replace(text, pattern, "")
    ).otherwise(text)


def _canonical_lines(text: Column) -> Column:
    """Normalize like ``canonical_text``, but keep party names and line breaks, and mark paragraph breaks."""
    text = F.lower(text)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(text, _BLANK_LINE, "\n" + _PARAGRAPH_BREAK)
    text = F.regexp_replace(
        text,
        f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})|{_CLAUSE_START}{_LIST_MARKER}",
        "",
    )
    # The first alternative normalizes version "2.0" to "2".
    return F.regexp_replace(
        text, rf"\.0(?!\d)|[^\p{{L}}\p{{N}}\n{_PARAGRAPH_BREAK}]", ""
    )


def _candidate_digests(canonical: Column) -> Column:
    """Return the document digest first, then the digests of its paragraph runs and lines. Empty text maps to null."""

    def hash_texts(texts: Column) -> Column:
        return F.transform(
            texts,
            lambda text: F.when(text != "", F.sha2(_remove_party_names(text), 256)),
        )

    def hash_document_and_runs(paragraphs: Column) -> Column:
        def hash_runs_from(_: Column, start: Column) -> Column:
            lengths = F.sequence(
                F.lit(1), F.least(F.size(paragraphs) - start, F.lit(MAX_PARAGRAPHS))
            )
            return hash_texts(
                F.transform(
                    lengths,
                    lambda length: F.concat_ws(
                        "", F.slice(paragraphs, start + 1, length)
                    ),
                )
            )

        return F.concat(
            hash_texts(F.array(F.concat_ws("", paragraphs))),
            F.flatten(F.transform(paragraphs, hash_runs_from)),
        )

    paragraphs = F.array_remove(
        F.split(_remove_chars(canonical, "\n"), _PARAGRAPH_BREAK), ""
    )
    lines = F.split(_remove_chars(canonical, _PARAGRAPH_BREAK), "\n")
    return F.array_distinct(
        F.concat(let(paragraphs, hash_document_and_runs), hash_texts(lines))
    )


def _remove_chars(text: Column, *characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text
