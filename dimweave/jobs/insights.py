"""Business analytics jobs over the customer dimension and its history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dimweave.analytics.changes import (
    get_attribute_changes,
    summarize_lifecycles,
    count_members_over_time,
    estimate_duration_quantiles,
)
from dimweave.analytics.churn import score_deletion_risk
from dimweave.analytics.identity import (
    cluster_by_email,
    find_fuzzy_name_matches,
    find_successors,
)
from dimweave.analytics.imputation import impute_states
from dimweave.analytics.reports import (
    count_customers_by_location,
    compute_monthly_spend,
    count_moves_between_states,
    find_restated_purchases,
)
from dimweave.customers import (
    ADDRESS_KEY,
    CUSTOMER_CHANGES,
    KEY,
    SEQUENCE_NUM,
    build_address_change_spec,
)
from dimweave.jobs.inputs import read_customer_feed, read_table, rename_validity_columns
from dimweave.jobs.tables import open_history_dimension
from dimweave.operators.diff import net_changes
from dimweave.operators.events import END_AT, START_AT, ChangeSpec
from dimweave.operators.scd import scd1, scd2
from dimweave.operators.temporal import (
    build_inferred_members,
    intersect_histories,
    join_feed_as_of,
    join_history_as_of,
)
from dimweave.runtime import cut_lineage, run_concurrently
from dimweave.sources.catalog import Namespace
from dimweave.sources.incremental import Batch
from dimweave.streaming.dimensions import VERSION_KEY, SurrogateKeyDimension

CHART_POSITIONS = range(10_000_000_000, 19_000_000_001, 100_000_000)


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the customer version valid at the time, or report why none matches."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "purchase_id", KEY, SEQUENCE_NUM
    )
    feed = read_customer_feed(spark, data_dir)
    attributes = ["email", "city", "state"]
    joined = join_feed_as_of(
        purchases, feed, CUSTOMER_CHANGES, SEQUENCE_NUM, attributes
    )
    return rename_validity_columns(joined.drop(KEY, SEQUENCE_NUM))


def spend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by customer state at purchase time (as-was) and now (as-is)."""
    return compute_monthly_spend(
        read_table(spark, data_dir, "purchases"), read_customer_feed(spark, data_dir)
    )


def purchase_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key of each purchase's stored customer version, as in a fact load."""
    history = open_history_dimension(Namespace.scratch(spark), SurrogateKeyDimension)
    history.apply(read_customer_feed(spark, data_dir), Batch("backfill"))
    purchases = read_table(spark, data_dir, "purchases").select(
        "purchase_id", KEY, SEQUENCE_NUM
    )
    version_columns = [START_AT, VERSION_KEY]
    joined = join_history_as_of(
        purchases, history.read(), [KEY], SEQUENCE_NUM, version_columns
    )
    return rename_validity_columns(joined.drop(SEQUENCE_NUM))


def purchase_restatements(
    spark: SparkSession, data_dir: str, closed_on: date = date(2025, 3, 1)
) -> DataFrame:
    """Find purchases in a closed period that late-arriving events reassigned to another state."""
    purchases = read_table(spark, data_dir, "purchases")
    feed = read_customer_feed(spark, data_dir)
    return find_restated_purchases(purchases, feed, closed_on)


def inferred_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build inferred members for customers who made a purchase before appearing in the feed."""
    purchases = read_table(spark, data_dir, "purchases")
    feed = read_customer_feed(spark, data_dir)
    inferred_members = build_inferred_members(
        purchases, feed, CUSTOMER_CHANGES, SEQUENCE_NUM
    )
    return rename_validity_columns(inferred_members)


def customer_address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the email and street histories into one timeline per customer and address kind."""

    def build_history(table_name: str, spec: ChangeSpec, attribute: str) -> DataFrame:
        versions = scd2(read_table(spark, data_dir, table_name), spec)
        return cut_lineage(versions.select(*spec.keys, START_AT, END_AT, attribute))

    email_history, street_history = run_concurrently(
        spark,
        partial(build_history, "customer_cdc", CUSTOMER_CHANGES, "email"),
        partial(
            build_history,
            "address_cdc",
            build_address_change_spec(SEQUENCE_NUM),
            "address.street",
        ),
    )
    return rename_validity_columns(
        intersect_histories(email_history, street_history, [KEY], ADDRESS_KEY)
    )


def net_changes_between(
    spark: SparkSession,
    data_dir: str,
    since: int = 13_000_000_000,
    until: int = 17_000_000_000,
) -> DataFrame:
    """Return the customers added, removed or changed between two sequence numbers."""
    return net_changes(
        read_customer_feed(spark, data_dir), CUSTOMER_CHANGES, since, until
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with the old and new values of every attribute change."""
    return get_attribute_changes(
        read_customer_feed(spark, data_dir), CUSTOMER_CHANGES, SEQUENCE_NUM
    )


def state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves and distinct customers by origin and destination state."""
    return count_moves_between_states(read_customer_feed(spark, data_dir))


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's lifecycle, including deleted and reactivated customers."""
    return summarize_lifecycles(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)


def live_customers_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per state at evenly spaced sequence numbers."""
    history = scd2(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    counts = count_members_over_time(history, ["state"], CHART_POSITIONS)
    return counts.withColumnRenamed("members", "live_customers")


def current_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current customers and distinct emails by city, by state and in total."""
    return count_customers_by_location(
        scd1(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    )


def version_span_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of version duration per state."""
    history = scd2(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    return estimate_duration_quantiles(history, ["state"], percents=(50, 90, 99))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by any email they ever shared."""
    return cluster_by_email(read_customer_feed(spark, data_dir))


def customer_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each deleted customer who re-registered to their immediate and final successor IDs."""
    return find_successors(read_customer_feed(spark, data_dir))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active customers in the same city whose names are within edit distance 1."""
    return find_fuzzy_name_matches(
        scd1(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    )


def deletion_risk(
    spark: SparkSession,
    data_dir: str,
    cut: int = 16_000_000_000,
    horizon: int = 3_000_000_000,
) -> DataFrame:
    """Return each customer's deletion risk within ``horizon`` after ``cut``, with the outcome."""
    return score_deletion_risk(read_customer_feed(spark, data_dir), cut, horizon)


def state_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a state for each legacy SCD Type 1 row where it is missing or malformed."""
    legacy_df = read_table(spark, data_dir, "legacy_current")
    return impute_states(legacy_df.select(KEY, "city", "state"))
