"""Tests for temporal joins, checked against brute-force reference results."""

import random

import pytest

from dimweave.operators.temporal import (
    intersect_histories,
    join_feed_as_of,
    join_history_as_of,
)
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.costs import measure_cost
from tests.feeds import (
    HISTORY_SCHEMA,
    SPEC,
    get_effective_events,
    create_events_df,
    history_of,
    latest_of,
    random_feed,
)

FACT_SCHEMA = "id int, key string, at bigint"


def generate_random_facts():
    """Generate facts with hot, cold, unknown and null keys; a third share one hot-key position."""
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", "1", "2", "", "stranger", None]
    positions = [None, *range(-3, 30)]
    key_positions = [(rng.choice(keys), rng.choice(positions)) for _ in range(400)]
    return [(n, *pair) for n, pair in enumerate(key_positions + [("hot", 100)] * 200)]


def look_up_as_of(timeline, at):
    if not timeline or at is None:
        return "unknown", None, None
    events_as_of = [event for event in timeline if event.seq <= at]
    if not events_as_of:
        return "early", None, None
    latest = events_as_of[-1]
    return (
        ("deleted", None, None)
        if latest.deleted
        else ("matched", latest.seq, latest.value)
    )


@pytest.mark.parametrize("copies", [0, 300])
def test_as_of_join_returns_effective_event_and_current_value(either, copies):
    facts = generate_random_facts()
    events = random_feed(seed=1, copies=copies)
    timelines = get_effective_events(events)
    latest = dict(latest_of(events))
    expected = [
        (n, key, at, *look_up_as_of(timelines.get(key), at), latest.get(key))
        for n, key, at in facts
    ]
    fact_df = create_local_df(either, facts, FACT_SCHEMA)
    feed_df = create_events_df(either, events)
    joined = join_feed_as_of(
        fact_df, feed_df, SPEC, "at", attributes=["value"], current=["value"]
    )
    assert {row[3] for row in expected} == {"matched", "deleted", "early", "unknown"}
    assert_same_rows(joined, expected)


def test_history_as_of_join_matches_feed_versions(either):
    facts = generate_random_facts()
    events = random_feed(seed=2)
    timelines = get_effective_events(events)
    history_df = create_local_df(either, history_of(events), HISTORY_SCHEMA)
    joined = join_history_as_of(
        create_local_df(either, facts, FACT_SCHEMA),
        history_df,
        ["key"],
        "at",
        ["__START_AT", "value"],
    )
    expected = [
        (n, key, at, *look_up_as_of(timelines.get(key), at)[1:]) for n, key, at in facts
    ]
    assert_same_rows(joined, expected)


def test_intersect_histories_returns_all_overlapping_intervals(either):
    parents = history_of(random_feed(seed=3))
    children = [
        (kind, *row) for kind in (4, 5) for row in history_of(random_feed(seed=kind))
    ]
    expected = []
    for key, value, start, end in parents:
        for kind, child_key, detail, child_start, child_end in children:
            valid_from = max(start, child_start)
            valid_to = min(
                (bound for bound in (end, child_end) if bound is not None), default=None
            )
            if key == child_key and (valid_to is None or valid_from < valid_to):
                expected.append((key, kind, valid_from, valid_to, value, detail))
    overlaps = intersect_histories(
        create_local_df(either, parents, HISTORY_SCHEMA),
        create_local_df(
            either, children, "kind int, " + HISTORY_SCHEMA.replace("value", "detail")
        ),
        ["key"],
        ["key", "kind"],
    )
    assert_same_rows(overlaps, expected)


def test_intersect_histories_shuffle_is_linear_in_versions_and_children(
    large, tmp_path
):
    count = 30_000
    base_df = large.range(count).selectExpr(
        "'hot' AS key", "id", "id * 10 AS __START_AT"
    )
    parents = base_df.selectExpr(
        "key", "id AS value", "__START_AT", "__START_AT + 10 AS __END_AT"
    )
    short_intervals = base_df.selectExpr(
        "key", "id AS kind", "__START_AT", "__START_AT + 5 AS __END_AT"
    )
    children = short_intervals.union(large.sql("SELECT 'hot', -1, -7, NULL"))
    actual = []

    def collect_overlaps():
        overlaps = intersect_histories(parents, children, ["key"], ["key", "kind"])
        actual.extend(overlaps.select("kind", "value").collect())

    assert measure_cost(large, collect_overlaps, tmp_path / "log").shuffled < 12 * count
    assert sorted(actual) == sorted((kind, n) for n in range(count) for kind in (-1, n))
