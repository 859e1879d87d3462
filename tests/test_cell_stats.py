import random

import numpy as np

from placeweave.operators import cell_checks, cell_stats, clustering
from tests.brute_force import parent
from tests.builders import make_df, rows

LEAF_CELL = 0x8A2A1072B59FFFF


def make_clusterings(spark, *count_lists):
    """Build one clustering per list of place counts, using the list's index as its threshold."""
    return make_df(
        spark,
        "threshold int, place_count long",
        [(n, count) for n, counts in enumerate(count_lists) for count in counts],
    )


def test_gini_assigns_same_cumulative_share_to_ties(spark):
    cells = make_clusterings(
        spark, [5], [5, 5, 5, 5], [1, 2, 3, 4], [1, 1, 2, 6], [1, 1, 1, 97], [1, 10**15]
    )
    assert [gini for _, gini in rows(cell_stats.gini(cells))] == [
        -1,
        -1,
        0,
        0.1,
        0.455,
        0,
    ]


def test_remainder_rows_go_to_first_deciles(spark):
    cells = spark.range(63_795).selectExpr(
        "1 AS threshold", "1 + id % 3 AS place_count"
    )
    assert [row[2] for row in rows(cell_stats.deciles(cells))] == [6380] * 5 + [
        6379
    ] * 5
    assert rows(
        cell_stats.deciles(make_clusterings(spark, [7, 2])).select(
            "decile", "avg_count"
        )
    ) == [(1, 2), (2, 7)]


def test_totals_round_half_up_and_stddev_is_null_for_single_cell(spark):
    assert rows(cell_stats.totals(make_clusterings(spark, [1], [2, 3]))) == [
        (0, 1, 1, 1, None, 1, 1, 1),
        (1, 2, 5, 3, 1, 2, 3, 0),
    ]


def test_percentile_rank_error_is_within_tolerance(spark):
    counts = np.array([int(random.Random(n).paretovariate(0.7)) for n in range(30_000)])
    estimates = rows(
        cell_stats.compute_percentiles(
            make_clusterings(spark, counts.tolist()), [10, 50, 99]
        )
    )
    assert [row[1:3] for row in estimates] == [(10, 30_000), (50, 30_000), (99, 30_000)]
    for _, percentile, _, estimate in estimates:
        assert estimate in counts
        assert (
            (counts < estimate).mean() - 0.001
            <= percentile / 100
            <= (counts <= estimate).mean() + 0.001
        )


def test_overlap_check_detects_injected_overlaps(spark):
    valid_rows = [
        (1, parent(LEAF_CELL, 1)),
        (1, 0x81C6BFFFFFFFFFF),
        (1, 0x81C6BFFFFFFFFFF),
        (1, parent(LEAF_CELL, 0)),
    ]
    invalid_rows = [
        (2, LEAF_CELL),
        (2, LEAF_CELL),
        (2, parent(LEAF_CELL, 4)),
        (2, parent(LEAF_CELL, 1)),
        (2, None),
    ]
    assert rows(
        cell_checks.count_overlaps(
            make_df(spark, "threshold int, cell long", valid_rows + invalid_rows)
        )
    ) == [(1, 0, 0, 0), (2, 5, 2, 1)]


def test_coarsen_keeps_ancestor_separate_when_merge_would_exceed_threshold(spark):
    cells = make_df(
        spark,
        "cell long, place_count long",
        [
            (LEAF_CELL, 2),
            (LEAF_CELL, 3),
            (parent(LEAF_CELL, 3), 9),
            (parent(LEAF_CELL, 0), 1),
        ],
    )
    assert rows(clustering.coarsen(cells, 10)) == [
        (parent(LEAF_CELL, 0), 0, 1, 1),
        (parent(LEAF_CELL, 3), 3, 9, 1),
        (parent(LEAF_CELL, 4), 4, 5, 2),
    ]
