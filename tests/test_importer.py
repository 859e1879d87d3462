import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placeweave.operators.constraints import ConstraintError
from placeweave.operators.flatten import flatten_divisions, flatten_places
from placeweave.operators.history import build_version_history
from placeweave.plans.archive import VersionHistory, backfill
from placeweave.plans.cluster_study import build_clusterings
from placeweave.plans.importer import (
    THEMES,
    Theme,
    read_theme_configs,
    import_release,
    keeping,
)
from placeweave.plans.refresh import PAIRS, REFUSED, read_division_changes, refresh
from placeweave.plans.warehouse import CLUSTERINGS, Warehouse
from placeweave.queries.loading import import_divisions, import_places
from placeweave.sources.releases import (
    DIVISION_AREAS,
    PLACES,
    ReleaseStore,
    get_latest_listed_release,
)
from placeweave.sources.store import StoredTable
from placeweave.sources.tables import read_areas, read_places
from tests.builders import area, make_df, make_place, point, polygon, rows, square


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def publish(spark, source):
    def write_release(release, dataset, *records):
        schema = "raw_places" if dataset == PLACES else "major_areas"
        ReleaseStore(spark, source).write(
            make_df(spark, schema, records), release, dataset
        )

    return write_release


def test_flatten_places(spark):
    # The NUL characters and the literal escape sequence are synthetic test data.
    record = make_place(
        "a",
        name=" Ca\0fé ",
        addresses=[
            {"country": "xa", "locality": "T\0own"},
            {"country": "XB", "region": "XB-01"},
        ],
        websites=["a\0b", None, "\\u0000", "\\\0", 'é"😀\n'],
        emails=[],
        sources=[{"dataset": None, "record_id": "1"}, None],
    )
    sparse_records = [
        make_place("b", addresses=[]),
        make_place("c", addresses=[None, {"country": "XA"}]),
        {"id": "d"},
    ]
    flattened, *sparse_rows = rows(
        flatten_places(make_df(spark, "raw_places", [record, *sparse_records]))
    )
    assert flattened[2:6] == (" Café ", "xa", None, "Town")
    assert flattened[8:] == (
        r'["ab",null,"\\u0000","\\","é\"😀\n"]',
        "[]",
        None,
        '[{"dataset":null,"record_id":"1"},null]',
        None,
    )
    assert sparse_rows == [(key, *[None] * 12) for key in "bcd"]


def test_osm_id_comes_from_the_first_source(spark):
    record_ids = ["r1@2@3", "r1", "@4", None]
    records = [
        area(str(n), sources=[{"record_id": value}, {"record_id": "w9@1"}])
        for n, value in enumerate(record_ids)
    ]
    flattened = flatten_divisions(
        make_df(spark, "major_areas", [*records, area("x", sources=[])])
    )
    assert [row[2] for row in rows(flattened)] == ["r1", "r1", "", None, None]


@pytest.mark.parametrize(
    ("query", "read"), [(import_places, read_places), (import_divisions, read_areas)]
)
def test_import_preserves_source_data(spark, data_dir, query, read):
    source_by_id = {
        record["id"]: record for record in read(spark, data_dir).toArrow().to_pylist()
    }
    imported_rows = query(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["id"] for row in imported_rows) == sorted(source_by_id)
    for row in imported_rows:
        record = source_by_id[row["id"]]
        assert row["geometry"] == record["geometry"]
        compact_json = json.dumps(
            record["sources"], separators=(",", ":"), ensure_ascii=False
        )
        assert (row["sources"] or "null") == compact_json.replace("\\u0000", "")
        assert (
            json.loads(
                row["bbox"] or "null", parse_float=lambda text: float(np.float32(text))
            )
            == record["bbox"]
        )


def test_import_skips_or_replaces_existing_tables_and_recovers_from_failure(
    spark, source, target, publish
):
    publish("2025-01-01.0", PLACES, make_place("old", 1, 1))
    publish("2025-02-01.0", PLACES, make_place("a", 1, 1), make_place("b"))
    publish("2025-02-01.0", DIVISION_AREAS, area("x", square(0, 0, 2)))
    publish("2025-03-01.0", DIVISION_AREAS, area("too new"), area("too new as well"))
    warehouse = Warehouse(spark, target)

    assert import_release(spark, source, target, ["places"]) == [
        ("places", "loaded", 2)
    ]
    original_folders = warehouse.table("places").folders()
    build_clusterings(
        warehouse.table("places").read(), [10], warehouse.table(CLUSTERINGS)
    )

    error_col = F.raise_error("made-up failure").cast("string")
    failing_theme = replace(
        THEMES[0],
        project=lambda raw: flatten_divisions(raw).withColumn("name", error_col),
    )
    with pytest.raises(PySparkException):
        import_release(spark, source, target, themes=[failing_theme])
    assert import_release(spark, source, target) == [
        ("divisions", "loaded", 1),
        ("places", "skipped", 2),
    ]
    assert warehouse.table("places").folders() == original_folders
    assert warehouse.table_names() == [CLUSTERINGS, "divisions", "places"]

    assert import_release(spark, source, target, ["places"], drop=True) == [
        ("places", "replaced", 2)
    ]
    assert warehouse.table_names() == ["divisions", "places"]


@pytest.mark.parametrize(
    ("theme", "faulty", "rule"),
    [
        (THEMES[1], make_place(None), "null_ids"),
        (THEMES[1], make_place("a"), "repeated_ids"),
        (THEMES[1], make_place("b", geometry=polygon(square(0, 0, 1))), "not_points"),
        (THEMES[1], make_place("b", geometry=point(1, 1, srid=3857)), "wrong_srid"),
        (
            THEMES[0],
            area("b", geometry=polygon(square(0, 0, 1))[:-3]),
            "unreadable_geometry",
        ),
        (
            Theme("links", DIVISION_AREAS, keeping("division_id"), key="division_id"),
            area("b", division_id="d"),
            "null_ids",
        ),
    ],
)
def test_constraint_violation_fails_load_without_publishing(
    spark, source, target, publish, theme, faulty, rule
):
    publish("2025-01-01.0", theme.source, {"id": "a"}, faulty)
    with pytest.raises(ConstraintError, match=f"loaded: 1 {rule}$"):
        import_release(spark, source, target, themes=[theme], release="2025-01-01.0")
    assert Warehouse(spark, target).table_names() == []


def test_unknown_theme_and_missing_release_are_errors(spark, source, target):
    with pytest.raises(ValueError, match="roads"):
        import_release(spark, source, target, ["roads"])
    with pytest.raises(FileNotFoundError):
        import_release(spark, source, target)
    listing = make_df(
        spark,
        "file_path string",
        [("release/1/theme=places/type=place/deeper/a.parquet",)],
    )
    with pytest.raises(PySparkException, match="no place files"):
        get_latest_listed_release(listing).collect()


def test_backfill_quarantines_invalid_rows_and_resumes(spark, source, target, publish):
    history, quarantine = (
        Warehouse(spark, target).table(name) for name in ("history", "quarantine")
    )
    invalid = [
        make_place(None),
        make_place("two", phones=["1"]),
        make_place("two", phones=["2"]),
        make_place("far", 999, 0),
    ]
    publish(
        "r1",
        PLACES,
        make_place("copied", 1, 2),
        make_place("copied", 1, 2),
        make_place("undrawn"),
        *invalid,
    )
    publish("r2", PLACES, make_place(None))
    assert backfill(spark, source, history, quarantine) == ["r1", "r2"]
    publish("r3", PLACES, make_place("two", 3, 4))
    assert backfill(spark, source, history, quarantine) == ["r3"]
    assert backfill(spark, source, history, quarantine) == []
    assert rows(history.read().select("release_name", "id", "lon")) == [
        ("r1", "copied", 1),
        ("r1", "undrawn", None),
        ("r3", "two", 3),
    ]
    assert rows(quarantine.read(["r1"]).select("id", "reason")) == [
        (None, "null_id"),
        ("far", "no_position"),
        ("two", "conflicting_rows"),
        ("two", "conflicting_rows"),
    ]


def test_incremental_history_merge_matches_full_rebuild(spark, tmp_path):
    names_by_id = {
        "stays": "AAAA",
        "returns": "A-AA",
        "changes back": "ABBA",
        "arrives": "--AA",
        "leaves": "AA--",
    }
    records = [
        make_place(key, 1, 2, name, release_name=release)
        for key, names in names_by_id.items()
        for release, name in zip("1234", names)
        if name != "-"
    ]
    archive = make_df(
        spark,
        "old_places",
        [*records, *records, make_place("arrives", 1, 2, "other", release_name="4")],
    )
    history = VersionHistory(spark, tmp_path)
    history.build(archive, [])
    for release in "12244":
        history.merge(archive, release)
    with pytest.raises(ValueError, match="older"):
        history.merge(archive, "3")
    assert rows(history.read()) == rows(
        build_version_history(archive.where("release_name != '3'"), "124")
    )
    assert rows(
        history.read().where("id = 'returns'").select("valid_from", "valid_to")
    ) == [("1", "2"), ("4", None)]


def test_backfill_of_an_empty_archive_has_no_rows(spark, source, target):
    history, quarantine = (
        Warehouse(spark, target).table(name) for name in ("history", "quarantine")
    )
    assert backfill(spark, source, history, quarantine) == []
    assert rows(history.read().select("release_name", "id")) == []


def test_configured_composite_key_is_enforced(spark, source, target, publish, tmp_path):
    publish(
        "r1",
        PLACES,
        make_place("a", phones=["1", "1", "2", None]),
        make_place("b", phones=["1"]),
    )
    theme_config = 'theme = "places"\ntype = "place"\nkey = ["id", "phone"]\n'
    (tmp_path / "phones.toml").write_text(
        theme_config + 'rows = "SELECT id, explode(phones) AS phone FROM {source}"'
    )
    with pytest.raises(
        ConstraintError, match="phones cannot be loaded: 1 null_ids, 1 repeated_ids"
    ):
        import_release(
            spark, source, target, themes=read_theme_configs(spark, str(tmp_path))
        )


def test_refresh_rejects_invalid_release_and_recovers_from_interruption(
    spark, source, target, publish, monkeypatch
):
    def publish_and_refresh(release, *places):
        publish(release, DIVISION_AREAS, area("x", square(0, 0, 2)), area("undrawn"))
        publish(release, PLACES, *places)
        return refresh(spark, source, target)

    def fail_on_pairs_write(
        table, *args, original_replace=StoredTable.replace, **kwargs
    ):
        if table.path.endswith(PAIRS):
            raise InterruptedError
        original_replace(table, *args, **kwargs)

    warehouse = Warehouse(spark, target)
    assert (
        publish_and_refresh("r1", make_place("stays", 1, 1), make_place("leaves", 1, 1))
        == "accepted"
    )
    assert (
        publish_and_refresh("r2", make_place("twice"), make_place("twice")) == "refused"
    )
    assert rows(warehouse.table(REFUSED).read()) == [
        ("r2", "places cannot be loaded: 1 repeated_ids")
    ]
    assert (
        warehouse.table("divisions").notes()["release"] == "r1"
        and refresh(spark, source, target) == "unchanged"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", fail_on_pairs_write)
        publish_and_refresh(
            "r3",
            make_place("stays", 2, 2),
            make_place("leaves", 3, 3),
            make_place("new", 0, 1),
            make_place("newer", 0, 1),
        )
    assert [refresh(spark, source, target) for _ in range(2)] == [
        "accepted",
        "unchanged",
    ]
    assert rows(read_division_changes(spark, target)) == [
        ("r1", "undrawn", None, 0, 0, 0),
        ("r1", "x", None, 2, 2, 0),
        ("r3", "undrawn", "r1", 0, 0, 0),
        ("r3", "x", "r1", 3, 2, 1),
    ]
    assert rows(
        warehouse.sql("SELECT sum(place_count) FROM clusterings WHERE threshold = 5000")
    ) == [(4,)]
