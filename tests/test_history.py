"""Tests for auditing, repairing and replaying SCD2 history, and deriving it from snapshots."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dimweave import scd2
from dimweave.operators.history import (
    audit_history,
    compact_history,
    find_dropped_versions,
    history_as_events,
    history_to_feed,
    repair_history,
)
from dimweave.operators.snapshots import Snapshots
from dimweave.runtime import cut_lineage
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.feeds import (
    HISTORY_SCHEMA,
    SPEC,
    Event,
    history_of,
    get_versions_as_of,
    random_feed,
)

LAST_POSITION = 320


def build_corrupted_history(num_duplicates):
    rng = random.Random(num_duplicates)
    rows = [("hot", "a", 50, 52)] * num_duplicates
    for _ in range(300):
        key = (
            "hot" if rng.random() < 1 / 3 else rng.choice([None, *map(str, range(40))])
        )
        start = rng.randrange(300 if key == "hot" else 15)
        candidate_ends = [start - 1, start, start + 1, start + 2, start + 6] + [
            None
        ] * (key != "hot")
        start = None if rng.random() < 0.05 else start
        rows.append(
            (key, rng.choice([None, "a", "a"]), start, rng.choice(candidate_ends))
        )
    return rows


def covered(row):
    """Return the sequence positions in the row's validity interval."""
    start, end = row[2:4]
    return (
        set()
        if start is None
        else set(range(start, LAST_POSITION if end is None else end))
    )


@pytest.fixture(params=[0, 150], ids=["hot key", "crowd of copies"])
def damaged(request, large):
    rows = build_corrupted_history(request.param)
    return rows, create_local_df(large, rows, HISTORY_SCHEMA)


def test_audit_matches_brute_force_interval_coverage(damaged):
    rows, history_df = damaged
    intervals_by_key, expected = defaultdict(list), []
    for row in rows:
        intervals_by_key[row[0]].append(covered(row))
    del intervals_by_key[None]
    for key, intervals in intervals_by_key.items():
        positions = set().union(*intervals)
        num_invalid = sum(not interval for interval in intervals)
        num_open = sum(LAST_POSITION - 1 in interval for interval in intervals)
        num_overlapping = sum(
            sum(bool(interval & other) for other in intervals) > 1
            for interval in intervals
        )
        num_islands = sum(position - 1 not in positions for position in positions)
        expected.append(
            (
                key,
                len(intervals),
                num_invalid,
                num_open,
                num_overlapping,
                max(num_islands - 1, 0),
            )
        )
    assert_same_rows(audit_history(history_df, ["key"]), expected)


def test_compaction_preserves_effective_values_with_minimal_rows(damaged):
    rows, history_df = damaged
    valid_rows = [row for row in rows if row[0] is not None and covered(row)]
    coverage = {(*row[:2], position) for row in valid_rows for position in covered(row)}
    compacted_rows = compact_history(history_df, ["key"]).collect()
    assert {
        (*row[:2], position) for row in compacted_rows for position in covered(row)
    } == coverage
    assert len(compacted_rows) == sum(
        (key, value, position - 1) not in coverage for key, value, position in coverage
    )
    assert sum(row.merged_rows for row in compacted_rows) == len(valid_rows)


def test_repair_is_valid_idempotent_and_accounts_for_every_row(damaged):
    rows, history_df = damaged
    repaired_df = cut_lineage(repair_history(history_df, ["key"]))
    versions_df = repaired_df.select(*history_df.columns)
    defect_predicate = "unsound > 0 OR overlapping > 0 OR open_versions > 1"
    assert audit_history(versions_df, ["key"]).filter(defect_predicate).isEmpty()
    assert repair_history(versions_df, ["key"]).filter("repaired").isEmpty()
    dropped_df = (
        find_dropped_versions(history_df, repaired_df, ["key"])
        .groupBy("reason")
        .agg(F.sum("copies"))
    )
    dropped_counts = dict(dropped_df.collect())
    assert dropped_counts.keys() == {"no_key", "no_start", "start_taken"}
    assert sum(dropped_counts.values()) + repaired_df.count() == len(rows)


@pytest.mark.parametrize("to_events", [history_to_feed, history_as_events])
def test_valid_history_round_trips_through_events(either, to_events):
    rows = history_of(random_feed(seed=1))
    events_df = to_events(
        create_local_df(either, rows, HISTORY_SCHEMA), ["key"], "op", "seq"
    )
    assert_same_rows(scd2(cut_lineage(events_df), SPEC), rows)


def test_snapshot_changes_reconstruct_each_snapshot(spark):
    snapshots = {
        10: [("stays", None), ("moves", "a"), ("returns", "a")],
        20: [("stays", None), ("moves", None), ("joins", "")],
        30: [],
        40: [("returns", "a")],
    }
    rows = [
        (*row, taken_at) for taken_at, snapshot in snapshots.items() for row in snapshot
    ]
    ignored_rows = [
        (None, "no key", 30),
        ("moves", "", 10),
        ("moves", None, 10),
        rows[0],
    ]
    snapshots_df = create_local_df(
        spark, rows + ignored_rows, "key string, value string, taken bigint"
    )
    changes = Snapshots(snapshots_df, ["key"], "taken").changes("op", "seq").collect()
    history = history_of(Event(*row) for row in changes)
    assert len(history) == 6
    for taken_at, snapshot in snapshots.items():
        assert_same_rows(
            [row[:2] for row in get_versions_as_of(history, taken_at)], snapshot
        )
