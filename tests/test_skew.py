import pytest
from pyspark.sql import functions as F

from placeweave.skew import with_index_in_group, salted_join, with_group_totals
from tests.builders import rows


@pytest.fixture
def skewed(spark):
    return spark.range(6000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 7, nullif(id, 1)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, skewed, settings, how
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    right_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = salted_join(skewed, right_df, ["key"], how, spread_by=["id"])
    assert rows(joined_df) == rows(skewed.join(right_df, "key", how))
    partition_ids = {
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 7
    }
    assert len(partition_ids) > 4 or how == "left_anti"


def test_row_indexes_are_consecutive_within_each_group(skewed):
    indexed_df = with_index_in_group(
        skewed.where("key <= 9"), ["key"], "n", order_by=["id"]
    ).select("key", "n")
    assert rows(indexed_df) == [(3, 0), (5, 0), *((7, n) for n in range(3001)), (9, 0)]


def test_group_totals_match_window_aggregate_and_distribute_hot_key(skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    non_null_df = skewed.dropna()
    totals_df = with_group_totals(
        non_null_df, "key", F.sum("id").alias("total"), spread_by=["id"]
    )
    assert rows(totals_df) == rows(
        non_null_df.selectExpr("*", "sum(id) OVER (PARTITION BY key)")
    )
    assert (
        len(
            {
                row.task
                for row in totals_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 7
            }
        )
        > 4
    )
