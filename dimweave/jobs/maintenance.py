"""Table maintenance jobs: migration, repair, compaction, erasure and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimweave.customers import (
    CUSTOMER_CHANGES,
    FEED_COLUMNS,
    KEY,
    OPERATION,
    SEQUENCE_NUM,
)
from dimweave.jobs.inputs import (
    read_customer_feed,
    legacy_history,
    read_table,
    rename_validity_columns,
)
from dimweave.jobs.tables import open_history_dimension
from dimweave.operators.history import (
    STORED_END_AT,
    audit_history,
    compact_history,
    history_to_feed,
)
from dimweave.operators.scd import deleted_keys, scd2
from dimweave.operators.snapshots import Snapshots
from dimweave.operators.subsets import compact_log
from dimweave.plans.extracts import erase_keys, write_key_sample
from dimweave.plans.takeover import (
    migrate_scd1_table,
    apply_snapshots,
    seed_history,
    write_repaired_history,
)
from dimweave.sources.catalog import Namespace
from dimweave.sources.incremental import Batch

RETENTION_HORIZON = 15_000_000_000
ERASURE_HORIZON = 16_000_000_000


def scd1_merge_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy SCD Type 1 table, merge in the feed and report each row's merge action."""
    table = Namespace.scratch(spark).table(
        "silver", "customer_dim_scd1", "The adopted dimension."
    )
    legacy_df = read_table(spark, data_dir, "legacy_current")
    return migrate_scd1_table(
        table, legacy_df, read_customer_feed(spark, data_dir), CUSTOMER_CHANGES
    )


def scd2_merge_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy SCD Type 2 table and apply the feed to extend and correct it."""
    history = open_history_dimension(Namespace.scratch(spark))
    seed_history(history, legacy_history(spark, data_dir), OPERATION)
    history.apply(read_customer_feed(spark, data_dir), Batch("backfill"))
    return rename_validity_columns(history.read())


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps and invalid, open and overlapping versions per customer in the legacy history."""
    return audit_history(legacy_history(spark, data_dir), [KEY])


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as unique, non-empty, non-overlapping versions and quarantine the rest."""
    table = Namespace.scratch(spark).table(
        "silver", "customer_dim_scd2", "The repaired history."
    )
    quarantine = table.sibling("dropped", "The rows that the repair left out, and why.")
    repaired = write_repaired_history(
        legacy_history(spark, data_dir), [KEY], table, quarantine
    )
    return rename_validity_columns(repaired.drop(STORED_END_AT))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent or overlapping versions with identical attributes and write the result."""
    table = Namespace.scratch(spark).table(
        "silver", "customer_dim_scd2", "The compacted history."
    )
    compacted = compact_history(legacy_history(spark, data_dir), [KEY])
    return rename_validity_columns(table.overwrite(compacted))


def history_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy history to a CDC feed for replay when the source files are unavailable."""
    return history_to_feed(
        legacy_history(spark, data_dir), [KEY], OPERATION, SEQUENCE_NUM
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a CDC feed from full snapshots, for sources that do not emit change events."""
    return _read_snapshots(spark, data_dir).changes(OPERATION, SEQUENCE_NUM)


def scd2_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table from full snapshots. Later snapshots can extend it."""
    history = open_history_dimension(Namespace.scratch(spark))
    apply_snapshots(history, _read_snapshots(spark, data_dir), OPERATION)
    return rename_validity_columns(history.read())


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CDC history with source snapshots to find lost events and out-of-band edits."""
    history = scd2(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES)
    return _read_snapshots(spark, data_dir).disagreements(history)


def bronze_compaction(
    spark: SparkSession, data_dir: str, horizon: int = RETENTION_HORIZON
) -> DataFrame:
    """Write a compacted change log that yields the same customer records from ``horizon`` on."""
    table = Namespace.scratch(spark).table(
        "bronze", "customer_cdc", "The compacted change log."
    )
    feed = read_customer_feed(spark, data_dir).select(*FEED_COLUMNS)
    return table.overwrite(compact_log(feed, CUSTOMER_CHANGES, horizon))


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, horizon: int = ERASURE_HORIZON
) -> DataFrame:
    """Write the log, history and snapshots without customers deleted at or before ``horizon``.

    Return the erased row counts per customer.
    """
    tables = {
        "cdc": read_customer_feed(spark, data_dir),
        "history": read_table(spark, data_dir, "legacy_history"),
        "snapshot": read_table(spark, data_dir, "customer_snapshots"),
    }
    keys_to_erase = deleted_keys(tables["cdc"], CUSTOMER_CHANGES).filter(
        col("deleted_at") <= horizon
    )
    return erase_keys(keys_to_erase, [KEY], tables, Namespace.scratch(spark))


def customer_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write all rows for a deterministic sample of customers and return row counts per customer."""
    tables = {
        "cdc": read_customer_feed(spark, data_dir),
        "address": read_table(spark, data_dir, "address_cdc"),
        "purchase": read_table(spark, data_dir, "purchases"),
    }
    return write_key_sample(tables, [KEY], fraction, Namespace.scratch(spark))


def _read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    return Snapshots(
        read_table(spark, data_dir, "customer_snapshots"), [KEY], "snapshot_seq"
    )
