from collections import defaultdict

import pytest

from placeweave.operators.flatten import select_place_columns
from placeweave.operators.name_stats import find_frequent_names
from placeweave.queries import quality
from placeweave.sources.tables import read_places
from tests.builders import rows


def test_frequent_names_are_exact_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 1000 = 1 THEN ' Just Enough ' WHEN id % 1000 = 2 AND id > 2 THEN 'one short'
        WHEN id % 5 = 0 THEN 'CHAIN' ELSE string(id) END AS name"""
    actual = find_frequent_names(spark.range(300_000).selectExpr(name_expr), 0.001)
    assert rows(actual) == [("chain", 60_000, 300_000), ("just enough", 300, 300_000)]


def test_distinct_name_estimates(spark, data_dir):
    names_by_group = defaultdict(list)
    for row in (
        select_place_columns(read_places(spark, data_dir))
        .select("name", "primary_country")
        .collect()
    ):
        if name := (row.name or "").replace("\0", "").strip(" ").lower():
            names_by_group["country", row.primary_country].append(name)
            names_by_group["world", None].append(name)
    actual = {
        row[:2]: row[2:]
        for row in quality.approx_distinct_names(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(names), pytest.approx(len(set(names)), rel=0.03))
        for key, names in names_by_group.items()
    }
