import random
import re
from collections import Counter

import numpy as np
import pytest

from placeweave import sizing
from placeweave.llm.quality import score_quality
from placeweave.llm.queries import quality_verdicts, read_corpus_table
from placeweave.llm.robust_covariance import chi_square_quantile, fit_robust_models
from placeweave.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.3219, abs=1e-4)


def test_robust_models_ignore_outlier_cluster_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    clean = rng.multivariate_normal([5, 0], covariance, 4000)
    contaminated = np.concatenate(
        [
            rng.multivariate_normal([0, 0], covariance, 3200),
            rng.normal([4, -4], 0.5, (800, 2)),
        ]
    )
    rows = [
        (stratum, x)
        for stratum, samples in enumerate([clean, contaminated, clean[:5]])
        for x in samples.tolist()
    ]
    points = materialize(spark.createDataFrame(rows, "stratum long, x array<double>"))
    models = fit_robust_models(points, [0.01, 0.01])
    first, second = sorted(models.table.collect())
    assert first.center == pytest.approx(
        [5, 0], abs=0.1
    ) and second.center == pytest.approx([0, 0], abs=0.1)
    assert np.linalg.inv(np.reshape(first.precision, (2, 2))) == pytest.approx(
        covariance, abs=0.15
    )
    assert first.log_determinant == pytest.approx(
        -np.log(np.linalg.det(np.reshape(first.precision, (2, 2))))
    )
    outlier_counts = Counter(
        (row.stratum, row.d and row.d > 28)
        for row in models.with_distance(points, "d").collect()
    )
    assert outlier_counts == {
        (0, False): 4000,
        (1, False): 3200,
        (1, True): 800,
        (2, None): 5,
    }


def test_documents_are_scored_within_their_stratum(spark):
    # The low-quality documents are synthetic.
    def make_pipe_delimited_text(seed):
        return random_text(seed, 80).replace(" ", " | ")

    rng = random.Random(1)
    typical = [
        (n, random_text(n, rng.randint(20, 400), 15), "en", None) for n in range(60)
    ]
    typical += [
        (100 + n, make_pipe_delimited_text(n), "en", "tables") for n in range(22)
    ]
    typical += [(None, random_text(500, 30_000, 12), "en", None)]
    typical += [
        (200, make_pipe_delimited_text(1), None, None),
        (201, random_text(3, 50), "en", "rare"),
    ]
    low_quality = [(300, make_pipe_delimited_text(99), "en", None)] * 200 + [
        (301, random_text(98, 90).upper(), "en", "rare")
    ]
    edge_cases = [
        (400 + n, text, "xx", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases += [
        (
            500 + n,
            "".join(rng.choices(["a ", "b\n", "c\t", "\n"], k=9 * n)),
            "yy",
            "odd",
        )
        for n in range(15)
    ]
    extra_columns = make_colliding_columns("x", "stratum", "statistics", "level1")
    result = score_quality(
        make_documents(
            spark, typical + low_quality + edge_cases, kept="replaced", **extra_columns
        )
    ).collect()
    assert len(result) == len(
        typical + low_quality + edge_cases
    ) and extra_columns_preserved(result, extra_columns)
    assert [[row[name] for name in COUNT_COLUMNS] for row in result] == [
        reference_counts(row.text) for row in result
    ]
    assert {row.doc_id for row in result if row.source != "odd" and not row.kept} == {
        300,
        301,
    }
    assert all(
        row.distance is None and row.kept != row.base_failed
        for row in result
        if row.source == "odd"
    )


def test_quality_verdicts_match_held_out_labels(spark, data_dir):
    verdicts = (
        quality_verdicts(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [row.kept for row in verdicts if row.quality == 1 and not row.base_failed]
        )
        > 0.99
    )
    assert np.mean([row.kept for row in verdicts if row.quality == 0]) < 0.1
