"""Tests for bitemporal SCD2: point-in-time correctness and shuffle overhead over plain SCD2."""

import random
from dataclasses import replace

import pytest

from dimweave.operators.bitemporal import scd2_bitemporal
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.costs import measure_cost
from tests.feeds import SCHEMA, SPEC, history_of, random_feed

TIMED_SPEC = replace(SPEC, exclude=(*SPEC.exclude, "arrived"))


def build_expected_bitemporal_rows(timed_events):
    """Build the expected rows by recomputing the full history at each arrival time."""
    closed_rows, system_starts = [], {}
    for as_of in sorted({time for _, time in timed_events}):
        history = history_of(event for event, time in timed_events if time <= as_of)
        closed_rows += [
            (*row, start, as_of)
            for row, start in system_starts.items()
            if row not in history
        ]
        system_starts = {row: system_starts.get(row, as_of) for row in history}
    return closed_rows + [(*row, start, None) for row, start in system_starts.items()]


@pytest.mark.parametrize("late_share, copies", [(0.1, 0), (1, 300)])
def test_rows_match_history_as_of_each_arrival_time(large, late_share, copies):
    rng = random.Random(0)

    def sample_arrival_time(event):
        return (
            rng.randrange(70)
            if rng.random() < late_share
            else min(event.seq or 0, 200) // 3
        )

    timed_events = [
        (event, sample_arrival_time(event)) for event in random_feed(5, copies=copies)
    ]
    feed = create_local_df(
        large,
        [(*event, time) for event, time in timed_events],
        f"{SCHEMA}, arrived int",
    )
    assert_same_rows(
        scd2_bitemporal(feed, TIMED_SPEC, "arrived"),
        build_expected_bitemporal_rows(timed_events),
    )


def test_in_order_events_are_shuffled_once(large, tmp_path):
    n_events = 50_000
    feed = large.range(n_events).selectExpr(
        "string(id % 2000) AS key",
        "'a' AS value",
        "'UPDATE' AS op",
        "id AS seq",
        "if(id % 499 = 0, id + 9000, id) AS arrived",
    )

    def build_history():
        scd2_bitemporal(feed, TIMED_SPEC, "arrived").count()

    assert (
        measure_cost(large, build_history, tmp_path / "log").shuffled < 1.5 * n_events
    )
