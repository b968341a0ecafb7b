"""Tests that salted joins match regular joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from dimweave.operators.skew import COPIES_PER_CHUNK, repeat_rows, salted_join
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(large, how):
    keys = ["hot"] * 200 + ["unmatched"] * 50 + [None] * 50 + ["cold", "alone"]
    left_df = create_local_df(
        large, [(key, n // 2) for n, key in enumerate(keys)], "key string, n int"
    )
    right_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)]
    right_df = create_local_df(large, right_rows, "key string, m int")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(90_000).selectExpr("greatest(id, 30000) AS key", "id")
    joined_df = salted_join(
        left_df, session.range(90_000).toDF("key"), ["key"], "inner"
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 90_000 / 5


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_rows_are_repeated_across_chunk_boundaries(spark):
    repeat_counts = [-1, 0, 1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1]
    df = create_local_df(spark, [(n,) for n in repeat_counts], "n bigint")
    counts_df = repeat_rows(df, col("n")).groupBy("n").count()
    assert_same_rows(counts_df, [(n, n) for n in repeat_counts[2:]])
