"""Trace a rule violation in a dimension back to the event that introduced it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from dimweave.functions.columns import quote, quoted
from dimweave.operators.events import (
    DELETED,
    END_AT,
    SEQUENCE,
    ChangeSpec,
    resolve_ties,
    select_valid_events,
)
from dimweave.operators.timeline import Timeline
from dimweave.quality.rules import Rule, validate_rules


def trace_findings(
    feed: DataFrame, spec: ChangeSpec, rules: Sequence[Rule], arrival_col: str
) -> DataFrame:
    """Find the event that started each ongoing violation, per active key and row-level rule.

    This is the first event in the key's current run of consecutive failures. ``since_sequence``
    is its sequence value, and ``first_arrived`` is its earliest arrival time.
    """
    validate_rules(feed.sparkSession, rules, feed.schema)
    arrival_spec = replace(
        spec, exclude=[name for name in spec.exclude if name != arrival_col]
    )
    timeline = Timeline.of(select_valid_events(feed, arrival_spec), spec.keys, SEQUENCE)
    event = expr(
        f"struct({SEQUENCE} AS since_sequence, {quote(arrival_col)} AS first_arrived)"
    )
    events = (
        resolve_ties(timeline, carry=[arrival_col]).with_next(__next_event=event).rows
    )

    def trace_rule(rule: Rule) -> Column:
        fails = ~col(DELETED) & rule.fails()
        after_last_pass = F.max(when(~fails, col("__next_event")))
        return struct(
            lit(rule.name).alias("rule_name"),
            bool_or(isnull(END_AT) & fails).alias("still_fails"),
            coalesce(after_last_pass, F.min(event)).alias("origin"),
        )

    return (
        events.groupBy(*quoted(spec.keys))
        .agg(inline(array(*map(trace_rule, rules))))
        .filter("still_fails")
        .select(*quoted(spec.keys), "rule_name", "origin.*")
    )
