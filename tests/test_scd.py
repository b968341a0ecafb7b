"""Tests for slowly changing dimensions built from a complete CDC feed."""

from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from dimweave import END_AT, START_AT, ChangeSpec, scd1, scd2
from dimweave.operators.diff import net_changes, table_diff
from dimweave.operators.layers import conform_to_schema, current_members, versions_at
from dimweave.operators.scd import scd1_merge, scd1_partial, scd2_at, scd2_tracked
from dimweave.operators.subsets import compact_log
from dimweave.operators.upserts import get_latest_upserts, build_upsert_intervals
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.feeds import (
    SPEC,
    generate_exhaustive_feed,
    create_events_df,
    history_of,
    get_versions_as_of,
    latest_of,
    nulls_first_key,
    random_feed,
)

FEEDS = {
    "every short series": sum(generate_exhaustive_feed(), []),
    "hot key": random_feed(seed=1),
    "crowd of copies": random_feed(seed=2, copies=300),
}


@pytest.mark.parametrize("events", FEEDS.values(), ids=FEEDS)
def test_dimensions_match_reference_implementation(either, events):
    feed_df = create_events_df(either, events)
    history_df = scd2(feed_df, SPEC)
    assert_same_rows(history_df, history_of(events))
    assert_same_rows(scd1(feed_df, SPEC), latest_of(events))
    assert_same_rows(current_members(history_df), latest_of(events))


def test_delete_closes_version_and_reinsert_leaves_gap(spark):
    events = [
        ("k", "back", "UPDATE", 9),
        ("k", "never shown", "DELETE", 5),
        ("k", "loses the tie", "UPDATE", 5),
        ("k", "first", "INSERT", 1),
        ("k", None, None, 3),
        ("lone delete", None, "DELETE", 1),
    ]
    expected = [("k", "first", 1, 3), ("k", None, 3, 5), ("k", "back", 9, None)]
    assert_same_rows(scd2(create_events_df(spark, events), SPEC), expected)


@pytest.mark.parametrize("position", [-2, 5, 100, 2**62])
def test_point_in_time_snapshots_from_feed_and_history_match(spark, position):
    events = random_feed(seed=3)
    feed_df = create_events_df(spark, events)
    expected = get_versions_as_of(history_of(events), position)
    assert_same_rows(scd2_at(feed_df, SPEC, position), expected)
    assert_same_rows(versions_at(scd2(feed_df, SPEC), position), expected)


def test_supports_arbitrary_column_names_and_types(either):
    rows = [
        (1, "x", date(2025, 1, 1 + n // 2), n % 2, {"n": n}, n == 39) for n in range(40)
    ]
    rows.append((1, "x", date(2025, 1, 1), 0, {"n": 7}, False))
    schema = "`a.b` int, `the key` string, day date, rank int, `m``` map<string,int>, gone boolean"
    feed_df = either.createDataFrame(rows, schema)
    spec = ChangeSpec(
        ["a.b", "the key"], ["day", "rank"], col("gone"), exclude=["gone", "day"]
    )

    history = sorted(scd2(feed_df, spec).collect(), key=lambda row: row[START_AT])
    assert [row["m`"]["n"] for row in history] == [7, *range(1, 39)]
    assert [row[END_AT] for row in history[:-1]] == [
        row[START_AT] for row in history[1:]
    ]
    assert history[-1][END_AT] == (date(2025, 1, 20), 1)
    assert scd1(feed_df, spec).isEmpty()
    assert scd1(feed_df.filter("NOT gone"), spec).collect() == [(1, "x", 0, {"n": 38})]


def test_tie_break_takes_precedence_over_delete(spark):
    rows = [("k", 1, "old", True, 1), ("k", 1, "corrected", False, 2)]
    feed_df = create_local_df(
        spark, rows, "key string, seq int, value string, gone boolean, revision int"
    )
    spec = ChangeSpec(
        "key", "seq", "gone", ["seq", "gone", "revision"], tie_break=["revision"]
    )
    assert_same_rows(scd1(feed_df, spec), [("k", "corrected")])


@pytest.mark.parametrize(
    "arguments", [([], "seq"), ("key", []), ("key", "seq", None, "key")]
)
def test_change_spec_requires_key_and_sequence(arguments):
    with pytest.raises(ValueError):
        ChangeSpec(*arguments)


def test_partial_updates_forward_fill_values_until_delete(spark):
    events = [
        *[("kept", "a", "INSERT", 1), ("kept", None, "UPDATE", 2)],
        *[("emptied", "a", "INSERT", 1), ("emptied", "", "UPDATE", 2)],
        *[
            ("back", "a", "INSERT", 1),
            ("back", "b", "DELETE", 2),
            ("back", None, "UPDATE", 3),
        ],
        *[("gone", "a", "INSERT", 1), ("gone", None, "DELETE", 1)],
    ]
    expected = [("kept", "a"), ("emptied", ""), ("back", None)]
    assert_same_rows(scd1_partial(create_events_df(spark, events), SPEC), expected)


@pytest.mark.parametrize("untracked", [[], ["value"]])
def test_scd2_tracked_merges_adjacent_versions_without_tracked_changes(
    either, untracked
):
    events, expected = random_feed(seed=4), []
    for key, value, start, end in history_of(events):
        is_contiguous = expected and expected[-1][0] == key and expected[-1][3] == start
        if is_contiguous and (untracked or expected[-1][1] == value):
            start = expected.pop()[2]
        expected.append((key, value, start, end))
    assert_same_rows(
        scd2_tracked(create_events_df(either, events), SPEC, untracked), expected
    )


def test_only_attributes_can_be_untracked(spark):
    with pytest.raises(ValueError, match="key"):
        scd2_tracked(create_events_df(spark, []), SPEC, untracked=["key"])


@pytest.mark.parametrize("copies", [0, 25_000])
def test_upsert_views_keep_duplicates_and_nulls_and_ignore_deletes(large, copies):
    events = random_feed(seed=5, copies=copies)
    upserts = [event for event in events if event.op not in (None, "DELETE")]
    upserts.sort(key=lambda event: nulls_first_key(event.key, event.seq, event.value))
    timelines = [list(group) for _, group in groupby(upserts, lambda event: event.key)]
    intervals = [
        (event.key, event.value, event.seq, next_event and next_event.seq)
        for timeline in timelines
        for event, next_event in zip(timeline, [*timeline[1:], None])
    ]
    feed_df = create_events_df(large, events)
    assert_same_rows(build_upsert_intervals(feed_df, SPEC), intervals)
    assert_same_rows(
        get_latest_upserts(feed_df, SPEC), [timeline[-1][:2] for timeline in timelines]
    )


def test_merge_preserves_unmatched_rows_and_is_idempotent(either):
    target_rows = [("hot", "x")] * 50 + [
        (None, "x"),
        ("moved", "x"),
        ("moved", "y"),
        ("gone", "x"),
    ]
    events = [
        ("moved", "z", "UPDATE", 1),
        ("gone", None, "DELETE", 1),
        ("new", "n", None, 1),
    ]
    feed_df = create_events_df(
        either, [*events, ("hot", "no position", "UPDATE", None)]
    )
    merged_df = scd1_merge(
        create_local_df(either, target_rows, "key string, value string"), feed_df, SPEC
    )
    changed_rows = [("moved", "z", "updated"), ("new", "n", "inserted")]
    assert_same_rows(
        merged_df, [(*row, "kept") for row in target_rows[:51]] + changed_rows
    )
    remerged_df = scd1_merge(merged_df, feed_df, SPEC)
    assert_same_rows(remerged_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_log_compaction_preserves_history_from_horizon_onward(spark):
    events = random_feed(seed=6)
    expected = [row for row in history_of(events) if row[3] is None or row[3] > 8]
    assert_same_rows(
        scd2(compact_log(create_events_df(spark, events), SPEC, horizon=8), SPEC),
        expected,
    )


def test_net_changes_excludes_reverted_changes(spark):
    events = [
        *[
            ("undone", "a", "INSERT", 1),
            ("undone", "b", "UPDATE", 3),
            ("undone", "a", "UPDATE", 4),
        ],
        *[("changed", None, "INSERT", 2), ("changed", "", "UPDATE", 5)],
        *[("removed", "a", "INSERT", 1), ("removed", None, "DELETE", 5)],
        *[("added", None, "INSERT", 3), ("too late", "a", "INSERT", 6)],
    ]
    expected = [
        (change_type, change_type, None) for change_type in ("added", "removed")
    ]
    expected.append(("changed", "changed", "value"))
    assert_same_rows(
        net_changes(create_events_df(spark, events), SPEC, since=2, until=5), expected
    )


def test_table_diff_counts_duplicates_and_distinguishes_null_from_empty(spark):
    left_df = create_local_df(
        spark, [("a",), ("a",), ("a",), (None,), ("both",)], "value string"
    )
    right_df = create_local_df(spark, [("a",), ("",), ("both",)], "value string")
    expected = [("left", "a", 2), ("left", None, 1), ("right", "", 1)]
    assert_same_rows(table_diff(left_df, right_df), expected)


def test_conform_to_schema_raises_on_invalid_cast_unless_lenient(spark):
    df = create_local_df(
        spark, [("x", "7", 1), ("x", "soon", 2)], "more string, seq string, key int"
    )
    target_schema = create_local_df(spark, [], "key string, seq bigint").schema
    assert_same_rows(
        conform_to_schema(df, target_schema, lenient=True), [("1", 7), ("2", None)]
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        conform_to_schema(df, target_schema).collect()
