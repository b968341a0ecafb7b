"""Tests for the side output tables that jobs write: rejects, quarantines and purged copies."""

import pytest

from dimweave import Namespace
from dimweave.customers import BUSINESS_COLUMNS, FEED_COLUMNS
from dimweave.jobs import dimensions, incremental, ingestion, maintenance, quality
from dimweave.jobs.inputs import read_customer_feed, read_table
from dimweave.operators.layers import KNOWN_OPERATIONS
from dimweave.sources.landing import LandingZone, read_lines
from tests.comparing import assert_same_rows, count_rows
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(
        spark, str(tmp_path_factory.mktemp("odd")), generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def stored(spark, namespace, monkeypatch):
    """Return a function that reads a table from the namespace used by the job under test."""
    monkeypatch.setattr(Namespace, "scratch", lambda session: namespace)
    return lambda name: spark.table(f"{namespace.name}__{name}")


def test_land_feed_rerun_replaces_feed_and_lists_expired_paths(spark, data, tmp_path):
    (tmp_path / "earlier.json").write_text('{"customer_id": "earlier"}')
    for _ in range(2):
        landed_df = ingestion.land_feed(spark, data, str(tmp_path))
        assert_same_rows(
            landed_df, read_customer_feed(spark, data).select(*FEED_COLUMNS)
        )
    assert read_lines(spark, str(tmp_path)).count() == landed_df.count()
    old_file, first_seed = LandingZone(spark, str(tmp_path)).expired()
    assert old_file.endswith("/earlier.json") and "/seed-00000001-" in first_seed

    (tmp_path / "astray.json").write_text("{}")
    with pytest.raises(ValueError, match="astray.json"):
        read_lines(spark, str(tmp_path))


def test_malformed_lines_are_stored_with_raw_text(spark, data, stored):
    errors_by_line = {
        row.line_no: row.problem
        for row in ingestion.conform_feed(spark, data).collect()
    }
    expected = [
        (row.file_id, row.line_no, errors_by_line[row.line_no], row.raw_line)
        for row in read_table(spark, data, "feed_lines").collect()
        if errors_by_line[row.line_no] in ("not_object", "bad_sequence")
    ]
    assert expected
    assert_same_rows(stored("bronze.rejected_lines"), expected)


def test_erasure_removes_exactly_the_reported_customers(spark, data, stored):
    erased_ids = {
        row.customer_id
        for row in maintenance.erase_deleted_customers(spark, data).collect()
    }
    assert erased_ids
    sources = {
        "cdc": "customer_cdc",
        "history": "legacy_history",
        "snapshot": "customer_snapshots",
    }
    for label, source in sources.items():
        rows = read_table(spark, data, source).collect()
        assert_same_rows(
            stored(f"retained.{label}"), [r for r in rows if r[0] not in erased_ids]
        )
    assert set(stored("retained.erasure_receipts").columns).isdisjoint(
        BUSINESS_COLUMNS[1:]
    )


def test_sample_contains_all_rows_for_sampled_customers(spark, data, stored):
    sampled_ids = {
        row.customer_id for row in maintenance.customer_sample(spark, data).collect()
    }
    sources = {"cdc": "customer_cdc", "address": "address_cdc", "purchase": "purchases"}
    for label, source in sources.items():
        rows = read_table(spark, data, source).collect()
        assert_same_rows(
            stored(f"sample.{label}"), [r for r in rows if r.customer_id in sampled_ids]
        )


def test_quality_gate_quarantines_conflicts_but_not_exact_duplicates(
    spark, data, stored
):
    dimensions.scd2_quality_gated(spark, data)
    events = set(read_customer_feed(spark, data).select(*FEED_COLUMNS).collect())
    key_counts = count_rows(
        [(event.customer_id, event.sequence_num) for event in events]
    )

    def get_failed_rules(event):
        event_key = event.customer_id, event.sequence_num
        failures = {
            "customer_id_required": not event.customer_id,
            "operation_valid": event.operation not in (None, *KNOWN_OPERATIONS),
            "sequence_required": event.sequence_num is None,
            "customer_sequence_unique": None not in event_key
            and key_counts[event_key] > 1,
        }
        return [name for name, failed in failures.items() if failed]

    expected = [
        (*event, get_failed_rules(event)) for event in events if get_failed_rules(event)
    ]
    quarantine_df = stored("silver.withheld_events")
    assert_same_rows(quarantine_df.select(*FEED_COLUMNS, "_errors.name"), expected)


def test_only_unrepairable_events_remain_quarantined(spark, data, stored):
    quality.quarantine_repair_replay(spark, data)
    events = read_customer_feed(spark, data).select(*FEED_COLUMNS).collect()
    unrepairable = [
        event for event in events if event.operation in (None, "", "U", "ınsert")
    ]
    assert_same_rows(stored("silver.held_events"), unrepairable)


def test_replaying_change_feed_reproduces_gold_table(spark, data, stored):
    replica = {}
    for change in incremental.gold_change_feed(spark, data).orderBy("run_no").collect():
        replica[change.customer_id] = (
            None if change.change_kind == "DELETE" else change[2:]
        )
    assert_same_rows(
        stored("gold.customer_current"), list(filter(None, replica.values()))
    )


def test_stored_address_history_preserves_column_types(spark, data, stored):
    dimensions.scd2_timestamp_sequence(spark, data)
    validity_dtypes = [("__START_AT", "timestamp_ntz"), ("__END_AT", "timestamp_ntz")]
    source_dtypes = read_table(spark, data, "address_cdc").dtypes[:5]
    assert stored("silver.address_dim_scd2").dtypes == source_dtypes + validity_dtypes
