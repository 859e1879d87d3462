"""Streaming jobs get late and repeated rows, and are stopped in the middle of storing a batch."""

import os
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from placeweave.sources.filesystem import Folder
from placeweave.sources.tables import SCHEMAS
from placeweave.streaming.activity import AreaActivity, CellActivity
from placeweave.streaming.border_crossings import BorderCrossings
from placeweave.streaming.job import read_file_stream
from placeweave.streaming.live_clusters import LiveClusters
from placeweave.streaming.release_watch import ReleaseInventory
from placeweave.streaming.upserts import PlaceUpserts
from tests.brute_force import cluster_positions, index
from tests.builders import (
    START_TIME,
    area,
    make_edit,
    make_df,
    make_place,
    rows,
    random_skewed_positions,
    square,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a runner that streams batches to a job, injects a failure after its nth commit and restarts it."""

    def run_with_failure(make_job, batches, failing_change, table="place_edits"):
        for batch_id, batch in enumerate(batches):
            make_df(spark, table, batch).coalesce(1).write.parquet(
                str(tmp_path / "in" / str(batch_id))
            )
            for file in (tmp_path / "in" / str(batch_id)).iterdir():
                os.utime(file, (1_000_000 + batch_id,) * 2)
        stream = read_file_stream(
            spark, str(tmp_path / "in" / "*"), SCHEMAS[table], files_per_batch=1
        )
        job = make_job(str(tmp_path / "job"))
        commit = Folder.create_text
        commits = []

        def commit_then_fail(folder, name, text):
            commit(folder, name, text)
            commits.append(name)
            if len(commits) == failing_change:
                raise InterruptedError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(Folder, "create_text", commit_then_fail)
            job.catch_up(stream)
        restarted_job = make_job(str(tmp_path / "job"))
        restarted_job.catch_up(stream)
        return restarted_job

    return run_with_failure


@pytest.fixture(scope="module")
def countries(spark):
    records = [
        area(code, square(x, 0, 10), subtype="country", country=code)
        for code, x in (("XA", 0), ("XB", 10))
    ]
    return make_df(spark, "major_areas", records)


def test_upserts(spark, run):
    initial_places = make_df(
        spark,
        "raw_places",
        [make_place(key, 0, 0, "first") for key in ("deleted", "kept", "tied")],
    )
    invalid_edits = [make_edit(7, None, 1, 1, 1), make_edit(8, "kept", 1, 999, 1)]
    batches = [
        [
            make_edit(1, "deleted", 5, 1, 1, is_delete=True),
            make_edit(4, "tied", 2, 4, 4, name="w\0on"),
            *invalid_edits,
        ],
        [
            make_edit(2, "deleted", 4, 2, 2),
            make_edit(3, "tied", 2, 3, 3),
            make_edit(5, "new", 1, is_delete=True),
            *invalid_edits,
        ],
        [make_edit(6, "new", 2, 6, 6), make_edit(4, "tied", 2, 4, 4, name="w\0on")],
    ]
    job = run(
        lambda path: PlaceUpserts(spark, path, initial_places),
        batches,
        failing_change=3,
    )
    assert rows(
        job.read().select("id", "is_deleted", "lon", "name", "last_edit_id")
    ) == [
        ("deleted", True, None, None, 1),
        ("kept", False, 0, "first", None),
        ("new", False, 6, None, 6),
        ("tied", False, 4, "won", 4),
    ]
    assert rows(job.places.quarantine.read().select("edit_id", "reason")) == [
        (7, "no_place_id"),
        (8, "no_position"),
    ]


def test_area_activity_groups_by_utc_day_in_any_time_zone(
    spark, run, countries, settings
):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    border_edit = make_edit(1, "a", 23, 10, 5)
    ignored_edits = [
        make_edit(4, None, 1, 1, 1),
        make_edit(5, "a", 1, 1, 1, is_delete=True),
        make_edit(6, "a", 1, 50, 50),
    ]
    batches = [
        [border_edit, make_edit(2, "b", 24 * 30, 1, 1)],
        [border_edit, make_edit(3, "c", 2, 1, 1), *ignored_edits],
        [border_edit],
    ]
    job = run(
        lambda path: AreaActivity(spark, path, countries), batches, failing_change=2
    )
    hours_expr = (
        f"(unix_seconds(last_edited_at) - {START_TIME.timestamp():.0f}) div 3600"
    )
    assert rows(job.read().selectExpr("area_id", "day", "edits", hours_expr)) == [
        ("XA", date(2025, 12, 8), 2, 23),
        ("XA", date(2026, 1, 7), 1, 720),
        ("XB", date(2025, 12, 8), 1, 23),
    ]


def test_cell_activity(spark, run, settings):
    settings("spark.sql.session.timeZone", "America/Lima")
    first = make_edit(1, "a", 0, 85, 5, delay=24)
    second = make_edit(2, "b", 47.9, 85, 5, delay=24.001)
    job = run(
        lambda path: CellActivity(spark, path),
        [[second], [first, second], [first]],
        failing_change=2,
    )
    cell = f"{index([(85, 5)], 4)[0]:x}"
    counts = [(1, 0), *[(2, 1)] * 6, (1, 1)]
    assert rows(job.read()) == [
        (cell, date(2025, 12, 2) + timedelta(n), *pair) for n, pair in enumerate(counts)
    ]


@pytest.mark.parametrize("failing_change", [3, 4])
def test_live_clusters_match_full_recomputation(spark, run, failing_change):
    rng = random.Random(8)
    positions = random_skewed_positions(rng, 600, spreads=(0.002, 0.1, 5))
    latest_positions = {f"p{n}": position for n, position in enumerate(positions[:200])}
    initial_places = make_df(
        spark,
        "raw_places",
        [
            make_place("p299"),
            *(make_place(key, *position) for key, position in latest_positions.items()),
        ],
    )
    edits = [
        make_edit(n, f"p{rng.randrange(300)}", n // 5, *position, is_delete=n % 4 == 0)
        for n, position in enumerate(positions[200:])
    ]
    for record, position in zip(edits, positions[200:]):
        latest_positions[record["place_id"]] = None if record["is_delete"] else position
    rng.shuffle(edits)
    job = run(
        lambda path: LiveClusters(spark, path, initial_places, 6),
        [edits[:200], edits[150:350], edits[300:]],
        failing_change,
    )
    expected = Counter(
        cluster_positions(list(filter(None, latest_positions.values())), 6)
    )
    assert rows(job.read()) == sorted(
        (f"{cell:x}", res, count) for (cell, res), count in expected.items()
    )


def test_late_edit_updates_and_retracts_border_alerts(spark, run, countries):
    in_a, in_b, outside = (5, 5), (15, 5), (50, 50)
    batches = [
        [
            make_edit(1, "p", 1, *in_a),
            make_edit(4, "p", 4, *in_b),
            make_edit(7, "q", 1.2, *outside),
            make_edit(9, "q", 9, *in_a),
        ],
        [
            make_edit(2, "p", 1, *in_a),
            make_edit(3, "p", 1.5, *in_b),
            make_edit(4, "p", 4, *in_b),
            make_edit(6, "q", 1.1, *outside),
        ],
        [make_edit(5, "q", 0, 10, 5), make_edit(8, "q", 1.3, *in_b)],
    ]
    job = run(
        lambda path: BorderCrossings(spark, path, countries), batches, failing_change=3
    )
    assert rows(job.read()) == [
        (3, "p", 2, "XA", "XB"),
        (6, "q", 5, "XA", None),
        (8, "q", 7, None, "XB"),
        (9, "q", 8, "XB", "XA"),
    ]


@pytest.mark.parametrize("failing_change", [1, 3, 4])
def test_release_inventory(spark, run, failing_change):
    places_prefix = "release/r1/theme=places/type=place/"
    newer_release_file = "release/r2/theme=divisions/type=division_area/a"
    next_day = START_TIME + timedelta(days=1)
    batches = [
        [
            (places_prefix + "a", 10, next_day),
            (places_prefix + "b", 50, START_TIME),
            (newer_release_file, 7, START_TIME),
        ],
        [
            (places_prefix + "a", 99, START_TIME),
            (places_prefix + "b", 1, next_day),
            ("release/r3/theme=places/type=place/", 1, START_TIME),
        ],
        [
            (places_prefix + "a", 20, next_day),
            ("staging/" + places_prefix + "c", 1, START_TIME),
        ],
    ]
    job = run(
        lambda path: ReleaseInventory(spark, path),
        batches,
        failing_change,
        table="release_files",
    )
    inventory = job.read().select(
        "release_name", "files", "total_bytes", "is_import_release"
    )
    assert rows(inventory) == [("r1", 2, 21, True), ("r2", 1, 7, False)]
