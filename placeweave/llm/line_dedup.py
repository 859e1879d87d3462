"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run of consecutive lines is *long* if it has at least ``min_lines`` lines or ``min_words`` words. A line's *window*
is the shortest long run starting at that line, and the minimum line hash in a window is a *fingerprint*. Every long
run contains a full window, so all of its occurrences have a fingerprint on the same line.

Positions that share a fingerprint are seeds, which are extended up and down into long runs. A single line can occur
in a third of all documents, so instead of being compared pairwise, the runs are joined on their content hash to find
the earliest occurrence of each. Longer matches are chains of these runs, which are merged when the lines are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.llm.expressions import WHITESPACE, let
from placeweave.llm.records import wrap_records, unwrap_records, join_results
from placeweave.scratch import materialize, release
from placeweave.skew import salted_join


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every long run that also starts earlier in the same document or occurs in a document with a smaller id.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are ignored when matching, and
    are removed if they fall inside a removed run. The first occurrence of every line is always kept.

    Returns all rows with the deduplicated text, ``n_removed_lines``, and ``removed_runs``: the zero-based
    ``first_line`` and ``last_line`` of each removed range in the original text. Null text stays null, and text with
    all lines removed becomes empty. Ties between rows with the same id are broken by treating one as the earlier, so
    a duplicate row is handled like any other copy.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    records = wrap_records(documents, id_column)
    text = F.col("record")[text_column]
    line_hashes = materialize(
        records.select("row_key", _hash_lines(text, min_words).alias("lines"))
    )

    fingerprints = line_hashes.select(
        "row_key", F.inline(_winnow_fingerprints(F.col("lines"), min_lines, min_words))
    )
    duplicate_counts = materialize(
        fingerprints.groupBy("fingerprint").count().where("count > 1")
    )
    matched = salted_join(
        fingerprints,
        duplicate_counts,
        ["fingerprint"],
        "left_semi",
        sizes=duplicate_counts,
        spread_by=["row_key", "at"],
    )
    seeds = (
        matched.groupBy("row_key")
        .agg(F.collect_list("at").alias("seeds"))
        .join(line_hashes, "row_key")
    )

    extended_seeds = _extend_seeds(F.col("lines"), F.col("seeds"), min_lines, min_words)
    runs = materialize(seeds.select("row_key", F.inline(extended_seeds)))
    release(line_hashes, duplicate_counts)
    run_position = F.struct("row_key", "first_line")
    first_occurrences = runs.groupBy("contents").agg(
        F.min(run_position).alias("original"), F.count("*").alias("count")
    )
    first_occurrences = materialize(first_occurrences.where("count > 1"))
    repeated_runs = salted_join(
        runs,
        first_occurrences,
        ["contents"],
        sizes=first_occurrences,
        spread_by=["row_key", "first_line"],
    )
    line_numbers = F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    deletions = repeated_runs.where(run_position > F.col("original")).groupBy("row_key")
    deletions = materialize(
        deletions.agg(F.sort_array(F.array_distinct(line_numbers)).alias("removed"))
    )
    release(runs, first_occurrences)

    removed_lines = F.coalesce("removed", F.array().cast("array<int>"))
    output_columns = {
        text_column: F.when(F.col("removed").isNull(), text).otherwise(
            _remove_lines(text, removed_lines)
        ),
        "n_removed_lines": F.size(removed_lines).cast("long"),
        "removed_runs": _to_line_ranges(removed_lines),
    }
    return unwrap_records(join_results(records, deletions, "left"), output_columns)


def _hash_lines(text: Column, min_words: int) -> Column:
    """Return the line number, two 64-bit hashes and word count (capped at ``min_words``) of each non-blank line."""

    def trim_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"), F.btrim(line, F.lit(" \t\v\f\r")).alias("text")
        )

    def hash_line(line: Column) -> Column:
        return F.struct(
            line["number"].alias("number"),
            F.xxhash64(line["text"]).alias("hash"),
            F.xxhash64(F.lit(1), line["text"]).alias("check"),
            F.size(F.split(line["text"], f"{WHITESPACE}+", min_words)).alias("words"),
        )

    return F.transform(
        F.filter(
            F.transform(F.split(text, "\n"), trim_line), lambda line: line["text"] != ""
        ),
        hash_line,
    )


def _is_long_run(run: Column, min_lines: int, min_words: int) -> Column:
    word_count = F.aggregate(run["words"], F.lit(0), lambda acc, count: acc + count)
    return (F.size(run) >= min_lines) | (word_count >= min_words)


def _winnow_fingerprints(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return the index (``at``) and hash (``fingerprint``) of every line that has the minimum hash in a window."""

    def find_window_argmin(_: Column, start: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.lit(min_lines)),
            lambda length: F.slice(lines, start + 1, length),
        )
        window = F.get(
            F.filter(runs, lambda run: _is_long_run(run, min_lines, min_words)), 0
        )
        return start + let(
            window["hash"],
            lambda hashes: F.array_position(hashes, F.array_min(hashes)).cast("int")
            - 1,
        )

    indices = F.array_distinct(F.array_compact(F.transform(lines, find_window_argmin)))
    return F.transform(
        indices,
        lambda idx: F.struct(idx.alias("at"), lines[idx]["hash"].alias("fingerprint")),
    )


def _extend_seeds(
    lines: Column, seeds: Column, min_lines: int, min_words: int
) -> Column:
    """Extend each seed up, down or both ways, and return the resulting long runs of at most ``min_lines`` lines."""
    offsets = [(up, down) for up in range(min_lines) for down in range(min_lines - up)]

    def encode_spans(seed: Column) -> Column:
        """Encode each span's start and length as a long: longs are deduplicated by hashing, structs only pairwise."""
        in_bounds = [
            (seed >= up) & (seed + down < F.size(lines)) for up, down in offsets
        ]
        encoded = [
            (seed - up).cast("long") * min_lines + up + down for up, down in offsets
        ]
        return F.array(*map(F.when, in_bounds, encoded))

    def slice_lines(span: Column) -> Column:
        return F.slice(
            lines,
            (span / min_lines).cast("int") + 1,
            (span % min_lines).cast("int") + 1,
        )

    def summarize_run(run: Column) -> Column:
        return F.struct(
            F.struct(
                F.xxhash64(run["hash"]).alias("hash"),
                F.xxhash64(run["check"]).alias("check"),
            ).alias("contents"),
            F.array_min(run["number"]).alias("first_line"),
            F.array_max(run["number"]).alias("last_line"),
        )

    runs = F.transform(
        F.array_distinct(F.array_compact(F.flatten(F.transform(seeds, encode_spans)))),
        slice_lines,
    )
    return F.transform(
        F.filter(runs, lambda run: _is_long_run(run, min_lines, min_words)),
        summarize_run,
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda idx: lines[idx],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def _to_line_ranges(line_numbers: Column) -> Column:
    starts = F.filter(
        line_numbers,
        lambda number, idx: ~F.get(line_numbers, idx - 1).eqNullSafe(number - 1),
    )
    ends = F.filter(
        line_numbers,
        lambda number, idx: ~F.get(line_numbers, idx + 1).eqNullSafe(number + 1),
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("first_line"), end.alias("last_line")),
    )
