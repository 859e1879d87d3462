"""Test that results can be recomputed after executors lose all shuffle output and cached data."""

import pytest

from placeweave.queries import areas, cells, quality
from tests.builders import rows


def simulate_executor_loss(spark):
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
        jsc.sc().env().blockManager().blockManagerId().host()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        cells.cluster_thinning,
        areas.area_place_counts,
        quality.division_ancestry,
        quality.duplicate_place_groups,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_dir, query):
    result = query(spark, data_dir)
    expected = rows(result)
    simulate_executor_loss(spark)
    assert expected and rows(result) == expected
