"""Quality rules: fixed base rules, then robust outlier detection among documents of the same language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import evaluate_once
from placeweave.llm.expressions import NON_WHITESPACE, let, null_to_empty, split_words
from placeweave.llm.records import unwrap_records
from placeweave.llm.robust_covariance import chi_square_quantile, fit_robust_models
from placeweave.scratch import materialize, release

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Maps each feature, transformed to be roughly normal, to a minimum standard deviation for low-variance sources.
FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def score_quality(
    documents: DataFrame,
    peer_columns: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    tail_probability: float = 1e-6,
    min_peers: int = 20,
    text_column: str = "text",
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``columns`` of every row, its ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words (including null or empty) or over 20% repeated words.
    For each language and source, a minimum-covariance-determinant model is fitted to the ``FEATURES`` of the remaining
    documents. Feature vectors are deduplicated first so that copies cannot dominate the fit. A document is rejected if
    a normal one would exceed its Mahalanobis ``distance`` with probability below ``tail_probability``.

    A source with fewer than ``min_peers`` vectors falls back to the model for its language. If that group is also too
    small, ``distance`` is null and only the base rules apply. A null language or source is treated as a regular value.
    Ids are not used, and duplicate rows get the same result.
    """
    levels = {
        f"level{depth}": peer_columns[:depth]
        for depth in range(max(len(peer_columns), 1), 0, -1)
    }
    strata = (
        _stratum_key(group_columns).alias(level)
        for level, group_columns in levels.items()
    )
    statistics = evaluate_once(text_statistics(F.col(text_column))).alias("statistics")
    document_stats = documents.select(
        F.struct(*columns).alias("record"), *strata, statistics
    )
    stat_columns = document_stats.schema["statistics"].dataType.names
    document_stats = materialize(
        document_stats.select("record", *levels, "statistics.*")
    )

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored = document_stats.withColumn(
        "x", F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    )
    points = scored.where(~base_failed).select(
        F.explode(F.array(*levels)).alias("stratum"), "x"
    )
    points = materialize(points.distinct())
    models = fit_robust_models(
        points, list(FEATURES.values()), support_fraction, min_peers
    )
    release(points)

    for level in levels:
        scored = models.with_distance(
            scored.withColumn("stratum", F.col(level)), f"{level}_distance"
        )
    squared_distance = F.coalesce(*(f"{level}_distance" for level in levels))
    results = {name: F.col(name) for name in stat_columns} | {
        "base_failed": base_failed,
        "distance": F.sqrt(F.abs(squared_distance)),
        "kept": ~base_failed
        & F.coalesce(
            squared_distance
            <= chi_square_quantile(1 - tail_probability, len(FEATURES)),
            F.lit(True),
        ),
    }
    return unwrap_records(scored, results)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, all zero for a null text.

    ``n_words`` and ``word_chars``, the code points in those words; ``n_symbols``, the characters in ``#*$%&|<>``;
    ``n_capitals``; ``n_non_letters`` within words; ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that
    duplicate an earlier line; ``n_repeat_words``, the words covered by 5-grams that occur more than once.
    """
    text = null_to_empty(text)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE)
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found in O(n log n) by sorting their 64-bit hashes."""

    def hash_ngrams(hashed_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashed_words) - REPEAT_WINDOW + 1)
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(hashed_words, start, REPEAT_WINDOW)),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        count_from_hashes,
    )


def _stratum_key(peer_columns: Sequence[str]) -> Column:
    return F.xxhash64(
        F.to_json(
            F.array(
                F.lit("peers"), *(F.col(name).cast("string") for name in peer_columns)
            )
        )
    )
