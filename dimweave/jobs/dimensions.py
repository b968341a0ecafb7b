"""Batch jobs that backfill dimensions from a complete CDC feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dimweave.customers import (
    CUSTOMER_CHANGES,
    FEED_COLUMNS,
    SEQUENCE_NUM,
    build_address_change_spec,
)
from dimweave.jobs.inputs import (
    read_customer_feed,
    flatten_addresses,
    read_table,
    rename_validity_columns,
)
from dimweave.operators.bitemporal import scd2_bitemporal
from dimweave.operators.events import END_AT, START_AT
from dimweave.operators.scd import (
    deleted_keys,
    deleted_versions,
    scd1,
    scd1_partial,
    scd2,
    scd2_at,
    scd2_tracked,
)
from dimweave.operators.upserts import get_latest_upserts, build_upsert_intervals
from dimweave.plans.gating import write_validated_history
from dimweave.plans.validation import get_layer_rules
from dimweave.sources.catalog import Namespace

AS_OF_POSITION = 15_000_000_000


def scd1_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, excluding deleted customers."""
    return scd1(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its validity interval in sequence numbers."""
    return rename_validity_columns(
        scd2(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    )


def scd2_as_of(
    spark: SparkSession, data_dir: str, position: int = AS_OF_POSITION
) -> DataFrame:
    """Return a snapshot of the customer dimension as of the given log position."""
    return rename_validity_columns(
        scd2_at(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES, position)
    )


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version with its valid time and system time, to reproduce past reports."""
    comment = "Every version of each customer, as it was known at each time."
    table = Namespace.scratch(spark).table("silver", "customer_dim_bitemporal", comment)
    history = scd2_bitemporal(
        read_customer_feed(spark, data_dir), CUSTOMER_CHANGES, "arrived_at"
    )
    return rename_validity_columns(table.overwrite(history))


def scd1_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, treating nulls in updates as "unchanged"."""
    return scd1_partial(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)


def scd2_tracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history, applying email changes in place without adding a version."""
    feed = read_customer_feed(spark, data_dir)
    return rename_validity_columns(
        scd2_tracked(feed, CUSTOMER_CHANGES, untracked=["email"])
    )


def except_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Type 1 dimension of customer locations, excluding names and emails up front."""
    excluded = (*CUSTOMER_CHANGES.exclude, "first_name", "last_name", "email")
    return scd1(
        read_customer_feed(spark, data_dir), replace(CUSTOMER_CHANGES, exclude=excluded)
    )


def scd1_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers deleted from the Type 1 dimension, with each delete's log position."""
    return deleted_keys(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)


def scd2_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions closed by a delete, showing each customer's state at deletion."""
    return rename_validity_columns(
        deleted_versions(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    )


def latest_upsert_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upserted attributes for each customer, including deleted customers."""
    return get_latest_upserts(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upsert as an interval ending at the customer's next upsert, ignoring deletes."""
    return rename_validity_columns(
        build_upsert_intervals(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    )


def scd2_quality_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from events that pass the Bronze error rules and quarantine the rest."""
    namespace = Namespace.scratch(spark)
    history = write_validated_history(
        read_customer_feed(spark, data_dir).select(*FEED_COLUMNS),
        CUSTOMER_CHANGES,
        get_layer_rules("bronze"),
        namespace.table(
            "silver", "customer_dim_scd2", "Every version from a sound event."
        ),
        namespace.table(
            "silver", "withheld_events", "The events that failed an error rule."
        ),
    )
    return rename_validity_columns(history)


def scd1_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's current addresses, sequencing by timestamp and then log position."""
    spec = build_address_change_spec("changed_at", SEQUENCE_NUM)
    return _write_and_read_flattened(
        scd1(read_table(spark, data_dir, "address_cdc"), spec), "address_dim_scd1"
    )


def scd2_timestamp_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every address version, using source timestamps for the validity intervals."""
    history = scd2(
        read_table(spark, data_dir, "address_cdc"),
        build_address_change_spec("changed_at"),
    )
    return rename_validity_columns(
        _write_and_read_flattened(history, "address_dim_scd2", START_AT, END_AT)
    )


def _write_and_read_flattened(
    addresses: DataFrame, name: str, *validity_columns: str
) -> DataFrame:
    """Write an address dimension with nested columns, then read it back flattened."""
    table = Namespace.scratch(addresses.sparkSession).table(
        "silver", name, "Customers' addresses."
    )
    return flatten_addresses(table.overwrite(addresses), *validity_columns)
