"""Daily volume and data quality metrics for a feed.

Each metric first aggregates the feed by day. Window functions then run over the daily rows, so
their cost depends on the number of days rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from dimweave.functions.columns import all_of, quote, quoted
from dimweave.quality.engine import check
from dimweave.quality.rules import Rule

ARRIVAL_DAY = "arrival_day"

# 2^14 HyperLogLog registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def with_arrival_day(feed: DataFrame, arrival_col: str) -> DataFrame:
    """Add the ``arrival_day`` column required by the other functions in this module."""
    return feed.withColumn(ARRIVAL_DAY, col(quote(arrival_col)).cast("date"))


def score_daily_volume(feed: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Score daily row counts against the median and median absolute deviation of prior days.

    Medians prevent a single outage or bulk redelivery from distorting later baselines.
    Days without rows count as zero.
    """
    daily_counts = feed.groupBy(ARRIVAL_DAY).agg(count("*").alias("row_count"))
    date_spine = daily_counts.select(
        explode(sequence(F.min(ARRIVAL_DAY), F.max(ARRIVAL_DAY))).alias(ARRIVAL_DAY)
    )
    baseline_window = Window.orderBy(ARRIVAL_DAY).rowsBetween(-baseline_days, -1)

    def median_sql(values: str) -> str:
        middle_values = [
            f"sort_array({values})[{n // 2}]"
            for n in (baseline_days - 1, baseline_days)
        ]
        return f"if(size(baseline) = {baseline_days}, ({' + '.join(middle_values)}) / 2, NULL)"

    deviations = "transform(baseline, rows -> abs(rows - expected_rows))"
    return (
        date_spine.join(daily_counts, ARRIVAL_DAY, "left")
        .fillna({"row_count": 0})
        .withColumn("baseline", collect_list("row_count").over(baseline_window))
        .withColumn("expected_rows", expr(median_sql("baseline")))
        .withColumn("usual_deviation", expr(median_sql(deviations)))
        .withColumn(
            "score", expr("(row_count - expected_rows) / greatest(usual_deviation, 1)")
        )
        .drop("baseline")
    )


def estimate_distinct_keys(
    feed: DataFrame, keys: Sequence[str], noun: str = "keys"
) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct key counts.

    Daily HyperLogLog sketches are built in a single pass, then merged for the longer periods.
    """
    # Hash the keys because sketches ignore empty strings, which are valid keys.
    key_hash = when(all_of(map(isnotnull, quoted(keys))), xxhash64(*quoted(keys)))
    day_window = Window.orderBy(unix_date(ARRIVAL_DAY))
    frame_starts = {"day": 0, "week": -6, "total": Window.unboundedPreceding}
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("sketch").over(day_window.rangeBetween(start, 0))
        ).alias(f"{period}_{noun}")
        for period, start in frame_starts.items()
    ]
    return (
        feed.groupBy(ARRIVAL_DAY)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(key_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select(ARRIVAL_DAY, "row_count", *estimates)
    )


def compute_failure_trend(
    feed: DataFrame, rules: Sequence[Rule], prior_days: int = 7
) -> DataFrame:
    """Compute each rule's daily failure rate and its rate over the preceding ``prior_days``."""
    prior_window = (
        Window.partitionBy("rule_name")
        .orderBy(unix_date(ARRIVAL_DAY))
        .rangeBetween(-prior_days, -1)
    )
    rates = {
        "failure_rate": col("failed_rows") / col("row_count"),
        "prior_rate": F.sum("failed_rows").over(prior_window)
        / F.sum("row_count").over(prior_window),
    }
    return check(feed, rules).failures_per_rule(by=[ARRIVAL_DAY]).withColumns(rates)
