"""Verify the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from placeweave import sizing
from placeweave.operators import (
    area_counts,
    clustering,
    containment,
    duplicates,
    lookups,
    name_search,
    similarity,
)
from placeweave.operators.cell_checks import find_boundary_mismatches
from placeweave.operators.map_search import search_places
from placeweave.operators.windows import (
    build_search_windows,
    compute_partial_aggregates,
)
from placeweave.plans.importer import import_release
from placeweave.plans.refresh import _compute_division_changes
from placeweave.plans.warehouse import Warehouse
from placeweave.queries import areas, cells, quality, searching
from placeweave.scratch import materialize
from placeweave.sources.releases import ReleaseStore
from placeweave.sources.tables import read_places
from tests.builders import (
    area,
    counting_rows,
    make_df,
    make_place,
    explain_plan,
    square,
)


def find_plan_nodes(df, node_pattern):
    return re.findall(rf"^\(\d+\) {node_pattern}\b", explain_plan(df), re.MULTILINE)


def test_clustering_plan_has_one_column_scan_one_python_udf_and_no_joins(
    spark, data_dir
):
    clusters = clustering.adaptive_cells(
        clustering.count_places_per_leaf(read_places(spark, data_dir)), [20, 5000]
    )
    assert re.findall("ReadSchema: (.*)", explain_plan(clusters)) == [
        "struct<geometry:binary>"
    ]
    assert len(find_plan_nodes(clusters, "ArrowEvalPython")) == 1
    assert len(find_plan_nodes(clusters, "Exchange")) == 3
    assert not find_plan_nodes(clusters, r"(\w*Join|Sort|Window)")


@pytest.mark.parametrize(
    "query",
    [
        areas.area_place_counts,
        areas.category_rollup,
        cells.area_cell_cover,
        cells.cell_cumulative_share,
        cells.cell_deciles,
        cells.cell_overlaps,
        quality.address_country_audit,
        searching.name_similarity_search,
        searching.place_attribute_lookups,
    ],
)
def test_no_nested_loop_single_partition_or_row_wise_python(spark, data_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython",
        explain_plan(query(spark, data_dir)),
    )


def test_top_k_limit_is_applied_before_shuffle(spark, data_dir):
    assert (
        len(
            find_plan_nodes(
                cells.threshold_violations(spark, data_dir), "WindowGroupLimit"
            )
        )
        == 2
    )


def test_lookups_prune_unused_address_fields(spark, data_dir):
    assert "addresses:array<struct<region:string,country:string>>" in explain_plan(
        searching.place_attribute_lookups(spark, data_dir)
    )


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    source, target = (
        str(tmp_path_factory.mktemp(name)) for name in ("source", "warehouse")
    )
    places = make_df(spark, "raw_places", [make_place("a", 10.5, 20.5)])
    ReleaseStore(spark, source).publish(
        "r1",
        places,
        make_df(spark, "major_areas", [area("x", square(10.25, 20.25, 1))]),
    )
    import_release(spark, source, target)
    return Warehouse(spark, target)


def test_division_bbox_filter_is_pushed_down_to_places_scan(imported):
    result = area_counts.places_in_division(
        imported.table("places").read(), imported.table("divisions").read(), "x"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(lon,10.0\), LessThanOrEqual\(lon,12.0\)",
        explain_plan(result),
    )


@pytest.mark.parametrize(
    ("statement", "pushed"),
    [
        ("SELECT * FROM places WHERE id = 'abc'", "id,abc"),
        (
            "SELECT id, lon FROM places WHERE basic_category = 'bakery'",
            "basic_category,bakery",
        ),
        ("SELECT points FROM divisions WHERE id = 'abc'", "id,abc"),
    ],
)
def test_sql_lookups_push_down_filters_without_python_udfs(imported, statement, pushed):
    plan = explain_plan(imported.sql(statement))
    assert (
        re.search(rf"PushedFilters: .*EqualTo\({pushed}\)", plan)
        and "Python" not in plan
    )


@pytest.mark.parametrize("view", ["places", "containment"])
def test_sql_views_are_read_only(imported, view):
    with pytest.raises(AnalysisException):
        imported.sql(f"INSERT INTO {view} SELECT * FROM {view}")
    assert imported.sql(f"SELECT * FROM {view}").count() == 1


@pytest.mark.parametrize("job", ["matches", "groups", "window search"])
def test_fuzzy_join_shuffle_scales_linearly_on_dense_data(
    spark, monkeypatch, settings, job
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", 100)

    def count_shuffled_rows(size):
        base_df = spark.range(size).selectExpr(
            "string(id) AS id", "0.5D AS confidence", "5D AS lat", "id AS n"
        )
        units = base_df.selectExpr(
            "*",
            "85D AS lon",
            "concat('Central Plaza Shopping Centre Unit ', n) AS name",
        )
        branches = base_df.selectExpr(
            "*", "85 + n / 1e4 AS lon", "'Burger Barn' AS name"
        )
        bbox_exprs = "84D AS xmin", "86 + n / 1e4 AS xmax", "4D AS ymin", "6D AS ymax"
        searches = base_df.selectExpr(
            "n AS search_id", "'burger barn' AS term", *bbox_exprs
        )
        with counting_rows(spark) as metrics:
            if job == "matches":
                assert {
                    row.matches for row in duplicates.find_best_matches(units).collect()
                } == {size - 1}
            elif job == "groups":
                assert {
                    row.group_size
                    for row in duplicates.find_duplicate_groups(units).collect()
                } == {size}
            else:
                assert (
                    len(
                        name_search.find_similar_names_in_windows(
                            branches, searches, 5
                        ).collect()
                    )
                    == 5 * size
                )
        return metrics["shuffled"]

    assert 0 < count_shuffled_rows(900) < 3.6 * count_shuffled_rows(300)


@pytest.fixture
def eager_to_split(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


@pytest.fixture
def hot_position(spark):
    places = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id / 1e4, 0.5D) AS lon", "0.5D AS lat"
    )
    return places, make_df(spark, "major_areas", [area("x", square(-1, 0, 10))])


def test_hot_position_triggers_aqe_skew_join(
    hot_position, eager_to_split, settings, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    settings("spark.sql.shuffle.partitions", "32")
    pairs = area_counts.join_places_to_areas(*hot_position)
    assert len(pairs.collect()) == 60_000
    assert "skew=true" in explain_plan(pairs)


def test_skewed_tile_is_split_without_aqe(hot_position, settings, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(containment, "POINTS_PER_SHARE", 1000)
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.files.maxPartitionBytes", "1m")
    pairs = (
        area_counts.join_places_to_areas(*hot_position)
        .selectExpr("place_id", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.place_id for row in pairs) == list(range(60_000))
    assert max(Counter(row.task for row in pairs).values()) < 25_000


def test_counting_against_broadcast_tiles_shuffles_no_places(spark, hot_position):
    with counting_rows(spark) as metrics:
        assert area_counts.count_places_per_area(*hot_position).collect() == [
            ("x", 60_000, 0)
        ]
    assert metrics["shuffled"] < 20


def test_positions_are_decoded_once_if_only_some_tiles_are_broadcast(
    spark, monkeypatch
):
    strategies = iter(["broadcast"])
    monkeypatch.setattr(
        "placeweave.operators.containment.join_strategy",
        lambda size: next(strategies, "merge"),
    )
    areas_df = make_df(
        spark,
        "major_areas",
        [area("large", square(0, 0, 40)), area("small", square(1, 1, 0.01))],
    )
    counts = area_counts.count_places_per_area(
        make_df(spark, "raw_places", [make_place("a", 1.005, 1.005)]), areas_df
    )
    assert find_plan_nodes(counts, "BroadcastHashJoin") and find_plan_nodes(
        counts, "SortMergeJoin"
    )
    assert "decode_position" not in explain_plan(counts)
    assert sorted(counts.collect()) == [("large", 1, 0), ("small", 1, 0)]


def test_hot_position_is_preaggregated_before_shuffle(hot_position, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    counts = area_counts.count_places_per_area(*hot_position)
    assert re.search(
        r"Keys \[\d\]: \[.*lon.*\nFunctions \[1\]: \[partial_sum", explain_plan(counts)
    )
    assert counts.collect() == [("x", 60_000, 0)]


def test_hot_search_key_triggers_aqe_skew_join(spark, eager_to_split):
    searches = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS search_id",
        "if(id % 2 = 0, 'bar', string(id)) AS category",
        "string(NULL) AS country",
        "string(NULL) AS region",
    )
    schema = "id string, basic_category string, primary_country string, primary_region string, confidence double"
    result = lookups.lookup_places(make_df(spark, schema, [("a", "bar")]), searches)
    assert sum(row.matches for row in result.collect()) == 10_000
    assert "skew=true" in explain_plan(result)


def test_join_side_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100_000)
    for length, expected_join in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        right_df = spark.range(100).selectExpr(
            "id", f"array(struct(repeat('x', {length}) AS text)) AS nested"
        )
        assert find_plan_nodes(
            spark.range(5).join(sizing.broadcast_if_small(right_df), "id"),
            expected_join,
        )


@pytest.fixture
def town(spark):
    """Return 10,000 synthetic places on a grid and 1,200 search windows that each contain most of them."""
    places = spark.range(10_000).selectExpr(
        "string(id) AS id",
        "85 + id % 100 / 1e3 AS lon",
        "5 + id div 100 / 1e3 AS lat",
        "md5(string(id)) AS name",
        "0.5D AS confidence",
        "'bar' AS basic_category",
        "'XA' AS primary_country",
        "'XA-01' AS primary_region",
    )
    bbox_exprs = (
        "85.0094 + id / 1e7 AS xmin",
        "85.0895D AS xmax",
        "5.0095D AS ymin",
        "5.0895D AS ymax",
    )
    return places, spark.range(1200).selectExpr(
        "id AS search_id", "md5('5050') AS term", *bbox_exprs
    )


def test_boundary_check_does_not_shuffle_interior_places(
    spark, town, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    places = town[0].selectExpr("*", "binary(NULL) AS geometry")
    clusters = materialize(
        clustering.adaptive_cells(clustering.count_places_per_leaf(places), [200, 5000])
    )
    with counting_rows(spark) as metrics:
        find_boundary_mismatches(places, clusters).collect()
    assert metrics["shuffled"] < 1000


def test_names_in_dense_window_are_not_shuffled_per_trigram(spark, town, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    with counting_rows(spark) as metrics:
        matches = name_search.find_similar_names_in_windows(*town, 1).collect()
    assert sorted(matches) == [(n, 1, "5050", 1.0) for n in range(1200)]
    assert metrics["shuffled"] < 100_000


def test_places_on_window_boundary_are_not_exploded_into_rows(town):
    places, searches = town
    partials = compute_partial_aggregates(
        places.withColumn("places", F.expr("1L")),
        build_search_windows(searches),
        {"places": F.sum},
    )
    count, total = partials.agg(F.count("*"), F.sum("places")).first()
    assert total == 1200 * 6400 and count <= 1200 * 4


def test_places_are_not_shuffled_per_filter_combination(spark, town):
    places, searches = town
    filters = enumerate({"category": "bar", "country": "XA", "region": "XA-01"}.items())
    filter_exprs = (
        f"if(getbit(search_id, {bit}) = 1, '{value}', NULL) AS {name}"
        for bit, (name, value) in filters
    )
    searches = searches.selectExpr("*", "string(NULL) AS division_id", *filter_exprs)
    with counting_rows(spark) as metrics:
        result = search_places(
            places,
            make_df(spark, "major_areas", [area("x", square(0, 0, 1))]),
            searches,
        ).collect()
    assert sorted(result) == [(n, 6400, "1010") for n in range(1200)]
    assert metrics["shuffled"] < 80_000


def test_release_diff_shuffles_less_than_one_id_per_pair(spark):
    pairs = spark.range(80_000).selectExpr(
        "md5(string(id div 8)) AS place_id", "md5(string(id % 400)) AS area_id"
    )
    with counting_rows(spark) as metrics:
        changes = _compute_division_changes(
            spark.range(400).selectExpr("md5(string(id)) AS id"), pairs, pairs
        ).collect()
    assert Counter(row[1:] for row in changes) == {(200, 0, 0): 400}
    assert metrics["shuffled_bytes"] < 160_000 * 32
