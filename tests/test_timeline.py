"""Tests that sliced windows match standard Spark windows and split hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, last, lead, max_by, when

from dimweave.operators.skew import get_share_count
from dimweave.operators.timeline import ALL, EARLIER, LATER, HotKeySlices, Timeline
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(large):
    """Return rows with two hot keys (one null) and values so sparse that some slices have none."""
    rng = random.Random(0)
    rows_per_key = {"hot": 400, None: 100, "cold": 5, "single": 1}
    values = [
        (key, at, rng.randrange(1000) if rng.random() < 0.04 else None)
        for key, row_count in rows_per_key.items()
        for at in rng.sample(range(-1000, 1000), row_count)
    ]
    return create_local_df(large, values, "key string, at bigint, value int")


def test_sliced_windows_match_standard_windows(rows):
    last_value = max_by("value", when(isnotnull("value"), col("at")))
    timeline = Timeline.of(rows, ["key"], "at")
    sliced = timeline.with_next(next_at="at", next_value="value").with_aggregates(
        greatest_before=EARLIER.max("value"),
        last_before=EARLIER.last(last_value),
        least_after=LATER.min("value"),
        last_of_all=ALL.last(last_value),
    )
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        lead("at").over(window),
        lead("value").over(window),
        F.max("value").over(preceding_window),
        last("value", ignorenulls=True).over(preceding_window),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
        last_value.over(Window.partitionBy("key")),
    )
    assert timeline.slices.most_cuts == 25
    assert_same_rows(sliced.rows, expected)


def test_slice_size_is_bounded_for_skewed_data(large):
    row_count = 600_000
    df = large.range(row_count).selectExpr(
        "if(id < 200000, -1, id) AS key", "xxhash64(id) AS at"
    )
    timeline = Timeline.of(df, ["key"], "at")
    slice_sizes = timeline.sliced.groupBy(*timeline.slices.columns).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 3 * row_count / get_share_count(
        large
    )
    assert timeline.slices.cuts.count() == 1
    assert not timeline.slices.crowded


def test_duplicates_at_hot_position_are_aggregated_before_shuffle(large):
    df = large.range(3000).selectExpr("'key' AS key", "greatest(id, 1000) AS at")
    timeline = Timeline.of(df, ["key"], "at")
    merged = timeline.merge_ties(count("*").alias("copies")).with_next(following="at")
    assert timeline.slices.crowded
    assert merged.rows.orderBy("at").first() == ("key", 1000, 1001, 1001)
    assert merged.rows.count() == 2000


def test_hot_key_is_split_regardless_of_compression_ratio(spark, tmp_path):
    feed_path = str(tmp_path / "feed")
    spark.range(1_000_000).selectExpr(
        "'key' AS key", "id div 1000 AS at"
    ).write.parquet(feed_path)
    assert sum(file.stat().st_size for file in (tmp_path / "feed").iterdir()) < 100_000
    timeline = Timeline.of(spark.read.parquet(feed_path), ["key"], "at")
    assert timeline.slices.most_cuts > get_share_count(spark) / 2


def test_with_next_raises_if_rows_change_after_sampling(rows):
    slices = HotKeySlices.sample([rows], ["key"], "at")
    changed = Timeline.cut(rows.withColumn("at", col("at") + 1), slices)
    with pytest.raises(Exception, match="changed after they were sampled"):
        changed.with_next(following="at").rows.collect()
