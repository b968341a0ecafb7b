"""Business reports on customer locations and spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from dimweave.analytics.changes import get_transitions
from dimweave.customers import CUSTOMER_CHANGES, KEY, SEQUENCE_NUM
from dimweave.functions.columns import is_true
from dimweave.functions.text import STATE_CODE, is_full_match
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.operators.temporal import join_feed_as_of
from dimweave.runtime import cut_lineage


def count_customers_by_location(customers: DataFrame) -> DataFrame:
    """Count customers and distinct emails at city, state and total level, labelled by ``grain``."""
    # A rollup returns no grand total for empty input, so aggregate the total separately.
    agg_exprs = [
        expr("count(*) AS customers"),
        expr("count(DISTINCT email) AS distinct_emails"),
    ]
    location_counts = customers.groupingSets(
        [("state", "city"), ("state",)], "state", "city"
    ).agg(expr("if(grouping(city) = 0, 'city', 'state') AS grain"), *agg_exprs)
    total = customers.agg(lit("total").alias("grain"), *agg_exprs)
    return location_counts.unionByName(total, allowMissingColumns=True).select(
        "grain", "state", "city", "customers", "distinct_emails"
    )


def count_moves_between_states(feed: DataFrame) -> DataFrame:
    """Count direct moves and distinct customers for each pair of valid state codes."""
    return (
        get_transitions(feed, CUSTOMER_CHANGES, "state")
        .filter(is_full_match(col("from_state"), STATE_CODE))
        .filter(is_full_match(col("to_state"), STATE_CODE))
        .groupBy("from_state", "to_state")
        .agg(count("*").alias("moves"), count_distinct(KEY).alias("customers"))
    )


def compute_monthly_spend(purchases: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute monthly spend by customer state, at purchase time (as-was) and currently (as-is)."""
    enriched_purchases = join_feed_as_of(
        purchases,
        feed,
        CUSTOMER_CHANGES,
        SEQUENCE_NUM,
        attributes=["state"],
        current=["state"],
    )
    return (
        enriched_purchases.selectExpr(
            "stack(2, 'as_was', state, 'as_is', current_state) AS (basis, state)",
            "trunc(date(purchased_at), 'MM') AS purchase_month",
            "amount",
        )
        .groupBy("basis", "purchase_month", "state")
        .agg(
            expr("count(*) AS purchase_count"),
            expr("CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS total_amount"),
        )
    )


def find_restated_purchases(
    purchases: DataFrame, feed: DataFrame, close_date: date
) -> DataFrame:
    """Find purchases before ``close_date`` whose state was changed by late-arriving events.

    ``booked_state`` uses only events that arrived before the close; ``state`` uses all events.
    """
    # An event can restate a purchase only if it arrived after the close and its sequence
    # is at or before the purchase's.
    late_events = feed.filter(~is_true(col("arrived_at") < close_date))
    min_sequence = F.min(SEQUENCE_NUM).alias("__earliest")
    match_condition = f"{SEQUENCE_NUM} >= __earliest"
    closed_purchases = purchases.filter(col("purchased_at") < close_date)
    closed_purchases = cut_lineage(
        filter_likely_matches(
            closed_purchases, late_events, [KEY], [min_sequence], match_condition
        )
    )
    feed = cut_lineage(filter_likely_matches(feed, closed_purchases, [KEY]))

    def join_customer_state(events: DataFrame) -> DataFrame:
        return join_feed_as_of(
            closed_purchases, events, CUSTOMER_CHANGES, SEQUENCE_NUM, ["state"]
        )

    booked_purchases = join_customer_state(feed.filter(col("arrived_at") < close_date))
    return (
        join_customer_state(feed)
        .join(
            booked_purchases.selectExpr("purchase_id", "state AS booked_state"),
            "purchase_id",
        )
        .filter("NOT state <=> booked_state")
        .select("purchase_id", KEY, "amount", "booked_state", "state")
    )
