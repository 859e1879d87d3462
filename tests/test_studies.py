import csv
import math
import random
from pathlib import Path

import pytest

from placeweave.operators import cell_stats
from placeweave.operators.clustering import adaptive_cells
from placeweave.operators.flatten import flatten_divisions
from placeweave.plans.cluster_study import ClusterStudy, build_clusterings
from placeweave.plans.containment_study import ContainmentStudy
from placeweave.queries import cells
from placeweave.sources.store import StoredTable
from placeweave.sources.tables import read_table
from tests.brute_force import cluster_positions
from tests.builders import (
    area,
    closed_ring,
    make_df,
    make_place,
    explain_plan,
    rows,
    random_skewed_positions,
)


def make_circular_area(area_id, radius, num_points=1001, record_id="r1@1", name=None):
    angle_step = 2 * math.pi / (num_points - 1)
    ring = closed_ring(
        *(
            (radius * math.cos(angle_step * n), radius * math.sin(angle_step * n))
            for n in range(num_points - 1)
        )
    )
    return area(
        area_id, ring, sources=[{"record_id": record_id}], names={"primary": name}
    )


@pytest.fixture(scope="module")
def divisions(spark):
    records = [
        make_circular_area("small", 1),
        make_circular_area("twin b", 2),
        make_circular_area("twin a", 2, name='A, "the"\nfirst'),
        area("undrawn"),
    ]
    return flatten_divisions(
        make_df(
            spark,
            "major_areas",
            [
                *records,
                make_circular_area("simple", 9, 1000),
                make_circular_area("way", 9, record_id="w1"),
            ],
        )
    )


def test_case_file_is_sorted_quoted_and_overwritten(spark, tmp_path, divisions):
    study = ContainmentStudy(spark, tmp_path)
    study.choose_cases(divisions, 1)
    assert rows(study.choose_cases(divisions).select("case_rank", "id")) == [
        (1, "twin a"),
        (2, "twin b"),
        (3, "small"),
    ]
    (csv_path,) = Path(*study.case_file.folders()).glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        cases = [(case["id"], case["name"]) for case in csv.DictReader(csv_file)]
    assert cases == [("twin a", 'A, "the"\nfirst'), ("twin b", ""), ("small", "")]


def test_containment_study_resumes_only_latest_run(spark, tmp_path, divisions):
    places = make_df(
        spark,
        "raw_places",
        [make_place("between", 1.5, 0), make_place("just outside", 2.005, 0)],
    )
    study = ContainmentStudy(spark, tmp_path)
    study.record(
        make_df(spark, "study_progress", [("results_2020-01-01_000000.csv", "small")])
    )
    study.choose_cases(divisions, 1)
    (first_result,) = study.run(places, divisions).collect()
    assert first_result[1:2] + first_result[-4:] == ("twin a", 1, 2, 1, 2)

    study.choose_cases(divisions)
    new_results = study.resume(places, divisions, ["exact"]).select(
        "results_file", "area_id", "exact_total"
    )
    assert rows(new_results) == [
        (first_result.results_file, "small", 0),
        (first_result.results_file, "twin b", 1),
    ]
    assert study.resume(places, divisions, ["exact"]).count() == 0
    assert study.results.read().count() == 4
    assert rows(
        study.resume(places, divisions).select("area_id", "topology_total")
    ) == [("small", 0), ("twin b", 1)]


def test_resume_without_progress_processes_each_case_once(spark, tmp_path, divisions):
    study = ContainmentStudy(spark, tmp_path)
    places = make_df(spark, "raw_places", [])
    study.choose_cases(divisions)
    study.record(make_df(spark, "study_progress", []))
    assert (
        rows(
            study.resume(places, divisions, ["exact"]).select(
                "results_file", "exact_total"
            )
        )
        == [(None, 0)] * 3
    )
    assert study.resume(places, divisions, ["exact"]).count() == 0


def test_cluster_study_resumes_after_interruption(spark, tmp_path, monkeypatch):
    positions = random_skewed_positions(random.Random(1), 90, spreads=(0.01, 1))
    places = make_df(
        spark,
        "raw_places",
        [make_place(str(n), *position) for n, position in enumerate(positions)],
    )
    study = ClusterStudy(
        spark, tmp_path / "study", StoredTable(spark, tmp_path / "clusterings")
    )
    study.choose_cases([500, 10])
    original_deciles = cell_stats.deciles

    def fail_on_second_case(clusters):
        if study.summary.exists():
            raise InterruptedError
        return original_deciles(clusters)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cell_stats, "deciles", fail_on_second_case)
        study.run(places, cases_per_pass=1)
    completed_folders = study.summary.folders()
    assert study.summary.parts() == ["10"]

    summary = study.run(places).select(
        "case_id",
        "total_cells",
        "over_threshold_cells",
        "overlapping_pairs",
        "counts_match",
    )
    assert rows(summary) == [
        (1, len(set(cluster_positions(positions, 10))), 1, 0, True),
        (2, len(set(cluster_positions(positions, 500))), 0, 0, True),
    ]
    assert study.summary.folders([10]) == completed_folders
    assert rows(
        study.reports.sql("SELECT threshold, sum(total_places) FROM deciles GROUP BY 1")
    ) == [(10, 90), (500, 90)]
    assert rows(
        study.reports.sql(
            "SELECT threshold, res, place_count FROM threshold_violations"
        )
    ) == [(10, 10, 30)]


def test_cluster_study_without_positions(spark, tmp_path):
    study = ClusterStudy(
        spark, tmp_path / "study", StoredTable(spark, tmp_path / "clusterings")
    )
    study.choose_cases([10])
    summary = study.run(make_df(spark, "raw_places", [make_place("nowhere")]))
    assert rows(summary) == [
        (1, 10, 0, None, None, None, None, None, 0, 0, None, 0, 1, None)
    ]


def test_rebuilding_threshold_without_places_clears_its_partition(spark, tmp_path):
    store = StoredTable(spark, tmp_path)
    build_clusterings(
        make_df(spark, "raw_places", [make_place("a", 1, 1)]), [1, 2], store
    )
    build_clusterings(make_df(spark, "raw_places", []), [2], store)
    assert rows(store.read().select("threshold")) == [(1,)]


def test_rebuilt_thresholds_replace_only_their_own_rows(spark, data_dir):
    rebuilt_df = cells.adaptive_cells_build(spark, data_dir).where(
        "threshold IN (200, 5000)"
    )
    unchanged_df = read_table(spark, data_dir, "stored_cells").where(
        "threshold != 5000"
    )
    assert rows(cells.cluster_store_replace(spark, data_dir)) == rows(
        rebuilt_df.unionByName(unchanged_df)
    )


def make_stop_callback(max_cases):
    def on_progress(num_completed, _):
        if num_completed >= max_cases:
            raise InterruptedError

    return on_progress


@pytest.mark.parametrize("recorded", [0, 2])
def test_resume_completes_interrupted_containment_run(
    spark, tmp_path, divisions, recorded
):
    study = ContainmentStudy(spark, tmp_path)
    places = make_df(spark, "raw_places", [make_place("between", 1.5, 0)])
    study.choose_cases(divisions)
    first_run_rows = rows(study.run(places, divisions, ["exact"]))
    with pytest.raises(InterruptedError):
        ContainmentStudy(spark, tmp_path, 2, make_stop_callback(recorded)).run(
            places, divisions, ["exact"]
        )
    new_results = study.resume(places, divisions, ["exact"]).select(
        "area_id", "exact_total"
    )
    assert (
        rows(new_results)
        == [("small", 0), ("twin a", 1), ("twin b", 1)][: 3 - recorded]
    )
    stored_rows = rows(study.results.read())
    assert stored_rows[:3] == first_run_rows and [
        row[1:] for row in stored_rows[3:]
    ] == [row[1:] for row in first_run_rows]
    assert study.resume(
        places, divisions, ["exact", "topology"][: 1 + recorded]
    ).count() == (3 if recorded else 0)


def test_resume_completes_interrupted_cluster_run(spark, tmp_path):
    old_places, new_places = (
        make_df(spark, "raw_places", [make_place(str(n), n, n) for n in range(size)])
        for size in (1, 2)
    )
    study_args = spark, tmp_path / "study", StoredTable(spark, tmp_path / "clusterings")
    study = ClusterStudy(*study_args)
    study.choose_cases([10])
    study.run(old_places, resume=False)
    with pytest.raises(InterruptedError):
        ClusterStudy(*study_args, make_stop_callback(0)).run(new_places, resume=False)
    study.run(new_places, resume=True)
    assert [
        run.table("summary").read().first().total_places for run in study.runs()
    ] == [1, 2]


def test_cluster_study_reuses_leaf_counts_across_passes(spark, tmp_path, monkeypatch):
    plans = []

    def adaptive_cells_spy(leaf_counts, thresholds):
        plans.append(explain_plan(leaf_counts))
        return adaptive_cells(leaf_counts, thresholds)

    monkeypatch.setattr(
        "placeweave.plans.cluster_study.adaptive_cells", adaptive_cells_spy
    )
    study = ClusterStudy(
        spark, tmp_path / "study", StoredTable(spark, tmp_path / "clusterings")
    )
    study.choose_cases([1, 2])
    summary = study.run(
        make_df(spark, "raw_places", [make_place("a", 1, 1), make_place("b", 1.01, 1)]),
        cases_per_pass=1,
    )
    assert rows(summary.select("threshold", "total_cells")) == [(1, 2), (2, 1)]
    assert len(plans) == 2 and not any("index_point" in plan for plan in plans)
