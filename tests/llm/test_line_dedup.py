import random

import pytest

from placeweave.llm.line_dedup import remove_repeated_runs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
)


def without_repeats(texts, min_lines, min_words):
    """Remove duplicate runs of lines by brute force, checking every run of every length."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if WORD_PATTERN.search(line)
        ]
        removed = set()
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, len(non_blank_lines) + 1):
                run = tuple(line for _, line in non_blank_lines[start:stop])
                if run in seen and (
                    len(run) >= min_lines
                    or len(WORD_PATTERN.findall(" ".join(run))) >= min_words
                ):
                    removed.update(
                        range(
                            non_blank_lines[start][0], non_blank_lines[stop - 1][0] + 1
                        )
                    )
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 90)])
def test_matches_brute_force_when_lines_repeat_in_many_contexts(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        random_text(seed, rng.choice([1, 3, 8, 30, 55])) for seed in range(25)
    ] + ["", " \r"]
    passages = [rng.choices(line_pool, k=rng.randint(1, 7)) for _ in range(150)]
    texts = [
        "\n".join(sum(rng.choices(passages, k=rng.randint(1, 3)), [random_text(n, 4)]))
        for n in range(120)
    ]
    result = remove_repeated_runs(
        make_documents(spark, list(enumerate(texts))), min_lines, min_words
    )
    expected = without_repeats(texts, min_lines, min_words)
    assert [row.text for row in sorted(result.collect())] == expected
    assert 20 < sum(old != new for old, new in zip(texts, expected)) < len(texts)


def test_handles_edge_case_rows(spark):
    passage = random_text(1, 60)
    duplicate_text = random_text(2, 70)
    long_text = random_text(3, 60_000, words_per_line=3)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"head\n{passage}"),
        (21, f"a\n {passage}\r\nb"),
        (None, passage),
    ]
    rows += [
        (22, duplicate_text),
        (22, duplicate_text),
        (23, "same\n" * 5000),
        (24, long_text),
        (25, f"new\n{long_text}\nend"),
    ]
    extra_columns = make_colliding_columns("lines", "removed", "fingerprint")
    result = remove_repeated_runs(
        make_documents(spark, rows, removed_runs="replaced", **extra_columns)
    ).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and extra_columns_preserved(result, extra_columns)
    assert [by_id[n].text for n in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert [by_id[n].text for n in (20, 21, None, 23, 24)] == [
        f"head\n{passage}",
        "a\nb",
        "",
        "same\n",
        long_text,
    ]
    assert sorted(row.text for row in result if row.doc_id == 22) == [
        "",
        duplicate_text,
    ]
    assert (by_id[25].text, by_id[25].n_removed_lines, by_id[25].removed_runs) == (
        "new\nend",
        20_000,
        [(1, 20_000)],
    )
