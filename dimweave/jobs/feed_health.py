"""Jobs that monitor the customer feed for producer errors, sequence gaps and volume spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.analytics.deliveries import (
    estimate_distinct_keys,
    score_daily_volume,
    with_arrival_day,
)
from dimweave.analytics.feed_health import (
    find_duplicate_conflicts,
    find_hot_keys,
    find_out_of_order_keys,
    find_out_of_order_events,
    find_protocol_anomalies,
    count_row_outcomes,
    find_largest_sequence_gaps,
)
from dimweave.customers import (
    ATTRIBUTES,
    CUSTOMER_CHANGES,
    KEY,
    OPERATION,
    SEQUENCE_NUM,
)
from dimweave.jobs.inputs import read_customer_feed


def feed_protocol_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid operation transitions per customer, such as an update after a delete."""
    return find_protocol_anomalies(
        read_customer_feed(spark, data_dir), [KEY], SEQUENCE_NUM, OPERATION
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that arrived after a newer change for the same customer, with their delay."""
    return find_out_of_order_events(
        read_customer_feed(spark, data_dir), [KEY], SEQUENCE_NUM, "arrived_at"
    )


def sequence_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose records would be stale if events were applied in arrival order."""
    return find_out_of_order_keys(
        read_customer_feed(spark, data_dir), CUSTOMER_CHANGES, "arrived_at"
    )


def sequence_gaps(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Find the largest gaps in the global sequence, which may indicate lost events."""
    return find_largest_sequence_gaps(
        read_customer_feed(spark, data_dir), SEQUENCE_NUM, top
    )


def duplicate_event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact redeliveries from conflicting duplicates and list the differing columns."""
    feed = read_customer_feed(spark, data_dir)
    compare_columns = [*ATTRIBUTES, OPERATION]
    return find_duplicate_conflicts(
        feed, [KEY, SEQUENCE_NUM], compare_columns, file="file_id"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze with the history and Gold by counting Bronze rows per outcome."""
    return count_row_outcomes(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 0.1% of the feed."""
    hot_key_counts = find_hot_keys(
        read_customer_feed(spark, data_dir), [KEY], one_in=1000
    )
    return hot_key_counts.withColumnRenamed("count", "estimated_rows")


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily volume against the previous two weeks to detect outages and redeliveries."""
    return score_daily_volume(
        with_arrival_day(read_customer_feed(spark, data_dir), "arrived_at")
    )


def approx_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct customer counts for capacity planning."""
    feed = with_arrival_day(read_customer_feed(spark, data_dir), "arrived_at")
    return estimate_distinct_keys(feed, [KEY], noun="customers")
