"""Bitemporal SCD Type 2: a history that also records the system-time interval of each row.

A version changes when a higher-precedence event with the same sequence value arrives, or when an
event arrives between its start and end. It is therefore enough to know each position's predecessor
and successor at its first arrival. No point-in-time snapshot of the history is ever built.

Most positions are *settled*: they have no conflicting events and never had an end other than their
final one. Their rows are derived from a single sort of the feed. Only conflicting events, late
events and their neighbours are shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, struct, when

from dimweave.functions.columns import quote, quoted
from dimweave.operators.events import (
    DELETED,
    END_AT,
    SEQUENCE,
    START_AT,
    ChangeSpec,
    select_valid_events,
    winning_event_agg,
)
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.operators.timeline import EARLIER, LATER, Timeline
from dimweave.runtime import ScratchSpace, cut_lineage

KNOWN_FROM = "known_from"
KNOWN_TO = "known_to"


def scd2_bitemporal(feed: DataFrame, spec: ChangeSpec, arrival_col: str) -> DataFrame:
    """Build a bitemporal Type 2 history, using ``arrival_col`` as system time.

    Returns every row that was ever part of the history, with the half-open interval
    ``[known_from, known_to)`` during which it was. ``known_to`` is null for rows in the full feed's
    history. Events with a null arrival time are skipped. All attributes must have orderable types.
    """
    timestamped = feed.withColumn(KNOWN_FROM, col(quote(arrival_col))).dropna(
        subset=KNOWN_FROM
    )
    events = select_valid_events(timestamped, spec)
    positions = cut_lineage(_positions(events, spec.keys))
    unsettled = _build_states_from_updates(
        _collect_position_updates(events, positions, spec.keys), spec.keys
    )
    states = _build_settled_states(positions, spec.keys).unionByName(unsettled)
    versions = states.select("*", "event.*").filter(f"NOT {DELETED}")
    bounds = (f"{SEQUENCE} AS {START_AT}", END_AT, KNOWN_FROM, KNOWN_TO)
    return versions.selectExpr(*quoted(spec.columns(feed)), *bounds)


def _positions(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each position's first arrival time, final event, final end and settled flag.

    ``__end_known`` is the arrival time of the final end. ``__passed`` is the earliest arrival time
    of any higher position.
    """
    arrival_cols = [*keys, SEQUENCE, KNOWN_FROM]
    payload = struct(
        *quoted(name for name in events.columns if name not in arrival_cols)
    )
    had_other_end = f"__end_known > greatest({KNOWN_FROM}, __passed)"
    return (
        Timeline.of(events, keys, SEQUENCE)
        .merge_ties(
            winning_event_agg(events, arrival_cols).alias("event"),
            (F.min(payload) != F.max(payload)).alias("__contested"),
            F.min(KNOWN_FROM).alias(KNOWN_FROM),
        )
        .with_next(**{END_AT: SEQUENCE}, __end_known=KNOWN_FROM)
        .with_aggregates(__passed=LATER.min(KNOWN_FROM))
        .rows.withColumn(
            "__settled", expr(f"(__contested OR {had_other_end}) IS NOT TRUE")
        )
    )


def _build_settled_states(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each settled position's final state, plus an open state if its end arrived later."""
    open_state = f"NULL, {KNOWN_FROM}, __end_known, __end_known > {KNOWN_FROM}"
    final_state = f"{END_AT}, greatest({KNOWN_FROM}, __end_known), NULL, true"
    stack_expr = f"stack(2, {open_state}, {final_state}) AS ({END_AT}, {KNOWN_FROM}, {KNOWN_TO}, __held)"
    states = positions.filter("__settled").selectExpr(
        *quoted(keys), SEQUENCE, "event", stack_expr
    )
    return states.filter("__held").drop("__held")


def _collect_position_updates(
    events: DataFrame, positions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize the winning event and earliest end per unsettled position and arrival time.

    Settled neighbours of late events also get ends, but have no event and so produce no version.
    """
    position_cols = [*keys, SEQUENCE]
    arrival_cols = quoted([*position_cols, KNOWN_FROM])
    conflict_positions = positions.filter("__contested").select(*quoted(position_cols))
    conflicts = filter_likely_matches(events, conflict_positions, position_cols)
    conflicts = salted_join(
        conflicts, conflict_positions, position_cols, "left_semi", sampled=events
    )
    conflicts = conflicts.groupBy(*arrival_cols).agg(
        winning_event_agg(events, [*position_cols, KNOWN_FROM]).alias("event")
    )
    unsettled = positions.filter("NOT __settled")
    arrivals = conflicts.union(
        unsettled.filter("NOT __contested").select(*arrival_cols, "event")
    )
    final_ends = unsettled.withColumn(KNOWN_FROM, greatest(KNOWN_FROM, "__end_known"))

    # Positions beyond the next in-order arrival can never have been a version's end.
    stack_expr = f"stack(2, {SEQUENCE}, {KNOWN_FROM}, {END_AT}, __end_known)"
    late_and_neighbours = positions.filter(
        f"greatest({KNOWN_FROM}, __end_known) > __passed"
    ).selectExpr(*quoted(keys), f"{stack_expr} AS ({SEQUENCE}, {KNOWN_FROM})")
    with ScratchSpace(events.sparkSession) as scratch:
        ends = _compute_end_updates(
            scratch.store(late_and_neighbours.distinct()), keys, scratch
        )
        ends = ends.unionByName(final_ends.select(*arrival_cols, END_AT))
        updates = arrivals.unionByName(ends, allowMissingColumns=True).groupBy(
            *arrival_cols
        )
        return cut_lineage(
            updates.agg(F.max("event").alias("event"), F.min(END_AT).alias(END_AT))
        )


def _build_states_from_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row per position and system-time interval in which its event and end are fixed."""
    position_cols = [*keys, SEQUENCE]
    has_changed = expr(f"NOT (event <=> __event_before AND {END_AT} <=> __end_before)")
    running_state = {
        "event": greatest("event", "__event_before"),
        END_AT: least(END_AT, "__end_before"),
    }
    states = (
        Timeline.of(updates, position_cols, KNOWN_FROM)
        .with_aggregates(
            __event_before=EARLIER.max("event"), __end_before=EARLIER.min(END_AT)
        )
        .transform(lambda df: df.withColumns(running_state).filter(has_changed))
        .with_aggregates(**{KNOWN_TO: LATER.min(KNOWN_FROM)})
    )
    return states.rows.select(
        *quoted(position_cols), "event", END_AT, KNOWN_FROM, KNOWN_TO
    )


def _compute_end_updates(
    first_arrivals: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Compute the END_AT updates that each arrival causes for its position and its predecessor."""
    neighbours = _find_neighbours_at_arrival(first_arrivals, keys, scratch)
    stack_expr = (
        f"stack(2, {SEQUENCE}, __above, __below, {SEQUENCE}) AS ({SEQUENCE}, {END_AT})"
    )
    return neighbours.selectExpr(*quoted(keys), KNOWN_FROM, stack_expr).dropna(
        subset=[SEQUENCE, END_AT]
    )


def _find_neighbours_at_arrival(
    first_arrivals: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Find each position's predecessor (``__below``) and successor (``__above``) as of its arrival.

    Arrival times are ranked per key, and each prefix of ranks is split into *blocks* whose lengths
    are powers of two, as in a Fenwick tree. A position is inserted into the blocks containing its
    rank (``__offers``) and queries the blocks that form its prefix (``__asks``). This takes
    O(log n) rows per position.
    """
    arrival_times = scratch.store(
        first_arrivals.select(*quoted(keys), KNOWN_FROM).distinct()
    )
    ranked_times = Timeline.of(arrival_times, keys, KNOWN_FROM).with_aggregates(
        __earlier=EARLIER.rows(), __later=LATER.rows()
    )
    blocks = (
        salted_join(first_arrivals, ranked_times.rows, [*keys, KNOWN_FROM], "inner")
        .selectExpr("*", "__earlier + 1 AS __rank", "__rank + __later AS __ranks")
        .selectExpr("*", "explode(sequence(0, length(bin(__ranks)) - 1)) AS __level")
        .selectExpr(
            "*",
            "bit_get(__earlier, __level) = 0 AS __offers",
            "bit_get(__rank, __level) = 1 AS __asks",
            "shiftleft(shiftright(__earlier, __level) | 1, __level) AS __block",
        )
        .filter("(__offers OR __asks) AND __block <= __ranks")
        .select(*quoted(keys), SEQUENCE, KNOWN_FROM, "__block", "__offers", "__asks")
    )
    candidate = when(col("__offers"), col(SEQUENCE))
    return (
        Timeline.of(scratch.store(blocks), [*keys, "__block"], SEQUENCE)
        .with_aggregates(__below=EARLIER.max(candidate), __above=LATER.min(candidate))
        .rows.filter("__asks")
        .groupBy(*quoted(keys), SEQUENCE, KNOWN_FROM)
        .agg(F.max("__below").alias("__below"), F.min("__above").alias("__above"))
    )
