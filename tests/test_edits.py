from placeweave.plans.current_places import CurrentPlaces
from tests.builders import make_edit, make_df, make_place, rows


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    initial_records = [
        make_place("a", 1, 1, "first", basic_category="bar"),
        make_place("b", 2, 2),
        make_place("undrawn"),
    ]
    newer = make_df(
        spark,
        "place_edits",
        [
            make_edit(3, "a", 9, 5, 5),
            make_edit(4, "b", 9, is_delete=True),
            make_edit(5, "a", 10),
        ],
    )
    older = make_df(
        spark,
        "place_edits",
        [
            make_edit(6, "a", 1, 7, 7, name="stale"),
            make_edit(7, "b", 1, 8, 8),
            make_edit(8, "c", 1, 9, 9),
        ],
    )
    for name, batches in {
        "in order": [older, newer],
        "late and repeated": [newer, older, older, newer],
    }.items():
        places = CurrentPlaces(spark, tmp_path / name)
        places.start_from(make_df(spark, "raw_places", initial_records))
        for batch in batches:
            places.merge(batch)
        assert rows(places.read()) == [
            ("a", False, 5, 5, None, None, None, 3),
            ("b", True, None, None, None, None, None, 4),
            ("c", False, 9, 9, None, None, None, 8),
            ("undrawn", False, None, None, None, None, None, None),
        ]
        assert rows(places.quarantine.read().select("edit_id", "reason")) == [
            (5, "no_position")
        ]
