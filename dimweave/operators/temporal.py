"""Point-in-time (as-of) and interval joins.

A naive equi-join on the key with a range condition pairs each of a key's rows with all of its
versions. These joins instead union both sides into one timeline and carry the latest version
forward to each row, so the cost is linear in the input and output size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from dimweave.functions.columns import content_hash, quote, quoted
from dimweave.operators.events import (
    DELETED,
    END_AT,
    SEQUENCE,
    START_AT,
    ChangeSpec,
    select_valid_events,
    winning_event_agg,
    deduplicate_events,
)
from dimweave.operators.skew import explode_range, salted_join
from dimweave.operators.timeline import ALL, EARLIER, HotKeySlices, Timeline
from dimweave.runtime import cut_lineage

MATCH_KIND = "match_kind"

_POSITION = "__position"


def join_feed_as_of(
    facts: DataFrame,
    feed: DataFrame,
    spec: ChangeSpec,
    as_of: str,
    attributes: Sequence[str],
    current: Sequence[str] = (),
) -> DataFrame:
    """Enrich each fact with its key's ``attributes`` and START_AT at the position in ``as_of``.

    ``match_kind`` is ``matched``, or the reason those columns are null: ``deleted`` if the key was
    deleted, ``early`` if the fact precedes the key's first event, or ``unknown`` if the key is not
    found or the fact's position is null.
    The latest values of the attributes in ``current`` are also added as ``current_<attribute>``.

    Facts with the same key and position are distributed by content hash, so keep their id column.
    """

    def build_field_expr(event: str, field: str, alias: str) -> str:
        return (
            f"if(NOT {event}.{DELETED}, {event}.{quote(field)}, NULL) AS {quote(alias)}"
        )

    match_expr = f"""CASE WHEN __latest IS NULL OR __fact.{quote(as_of)} IS NULL THEN 'unknown'
        WHEN __in_force IS NULL THEN 'early'
        WHEN __in_force.{DELETED} THEN 'deleted' ELSE 'matched' END"""
    return _align_facts_with_events(
        facts, select_valid_events(feed, spec), spec.keys, as_of
    ).selectExpr(
        "__fact.*",
        f"{match_expr} AS {MATCH_KIND}",
        build_field_expr("__in_force", SEQUENCE, START_AT),
        *[build_field_expr("__in_force", name, name) for name in attributes],
        *[build_field_expr("__latest", name, f"current_{name}") for name in current],
    )


def join_history_as_of(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of: str,
    columns: Sequence[str],
) -> DataFrame:
    """Enrich each fact with ``columns`` from the version active at ``as_of``, or nulls if none.

    The versions of a key must not overlap.
    """
    version_cols = dict.fromkeys([END_AT, *columns])
    versions = history.dropna(subset=quoted([*keys, START_AT])).select(
        *quoted(keys), col(START_AT).alias(SEQUENCE), *quoted(version_cols)
    )
    is_active = (
        f"__in_force.{END_AT} IS NULL OR __in_force.{END_AT} > __fact.{quote(as_of)}"
    )
    exprs = [
        f"if({is_active}, __in_force.{name}, NULL) AS {name}"
        for name in quoted(columns)
    ]
    return _align_facts_with_events(facts, versions, keys, as_of).selectExpr(
        "__fact.*", *exprs
    )


def build_inferred_members(
    facts: DataFrame, feed: DataFrame, spec: ChangeSpec, as_of: str
) -> DataFrame:
    """Build placeholder versions for early-arriving facts that precede their key's first event.

    Each is valid from the key's first fact until that event, or open-ended if there is none yet.
    """
    keys = quoted(spec.keys)
    valid_facts = facts.dropna(subset=[*keys, quote(as_of)])
    first_facts = valid_facts.groupBy(*keys).agg(F.min(quote(as_of)).alias(START_AT))
    first_events = (
        select_valid_events(feed, spec)
        .groupBy(*keys)
        .agg(F.min(SEQUENCE).alias(END_AT))
    )
    intervals = first_facts.join(first_events, list(spec.keys), "left")
    return intervals.filter(f"{END_AT} IS NULL OR {END_AT} > {START_AT}")


def intersect_histories(
    parent: DataFrame,
    child: DataFrame,
    parent_keys: Sequence[str],
    child_keys: Sequence[str],
) -> DataFrame:
    """Return one row per overlap between a parent version and a version of one of its children.

    Parent versions are numbered, and each child version is joined to the range of version numbers
    between its bounds. Only the first of these may fail to overlap, so cost scales with the output.

    ``child_keys`` must include ``parent_keys``, and the two sides must not share attribute names.
    Both histories are scanned several times, so materialize them first.
    """
    keys = quoted(parent_keys)
    parent_attrs = quoted(
        c for c in parent.columns if c not in (*parent_keys, START_AT, END_AT)
    )
    child_attrs = quoted(
        c for c in child.columns if c not in (*child_keys, START_AT, END_AT)
    )
    bounds = cut_lineage(_rank_version_bounds(parent, child, parent_keys, child_keys))
    parent_versions = bounds.filter("__parent IS NOT NULL").selectExpr(
        *keys, "__begun + 1 AS __number", "__parent"
    )
    ranges = (
        bounds.filter("__parent IS NULL")
        .groupBy(*keys, "__child_id")
        .agg(
            expr("any_value(__child, true) AS __child"),
            expr("greatest(min(__begun), 1) AS __first"),
            expr("if(count(*) = 1, max(__versions), max(__begun)) AS __last"),
        )
        .drop("__child_id")
    )
    candidates = cut_lineage(
        explode_range(ranges, col("__first"), col("__last"), "__number")
    )
    return (
        salted_join(candidates, parent_versions, [*parent_keys, "__number"], "inner")
        .selectExpr(
            *[f"__child.{name}" for name in quoted(child_keys)],
            f"greatest(__parent.{START_AT}, __child.{START_AT}) AS {START_AT}",
            f"least(__parent.{END_AT}, __child.{END_AT}) AS {END_AT}",
            *[f"__parent.{name}" for name in parent_attrs],
            *[f"__child.{name}" for name in child_attrs],
        )
        .filter(f"{END_AT} IS NULL OR {END_AT} > {START_AT}")
    )


def _rank_version_bounds(
    parent: DataFrame,
    child: DataFrame,
    parent_keys: Sequence[str],
    child_keys: Sequence[str],
) -> DataFrame:
    """Return one row per ``__parent`` or ``__child`` version start, and per child version end.

    ``__versions`` is the parent's total version count and ``__begun`` the number that precede the
    row. Ties on position are ordered: child end, parent start, child start.
    """
    child_id = struct(*quoted(child_keys), START_AT).alias("__child_id")

    def select_bounds(
        df: DataFrame, bound_col: str, tie_order: int, *columns: Column
    ) -> DataFrame:
        row_hash = content_hash(df.schema).alias("spread")
        position = struct(
            col(bound_col).alias("at"), lit(tie_order).alias("turn"), row_hash
        )
        valid_df = df.dropna(subset=quoted([*parent_keys, bound_col]))
        return valid_df.select(
            *quoted(parent_keys), position.alias(_POSITION), *columns
        )

    ends = select_bounds(child, END_AT, 0, child_id)
    parent_starts = select_bounds(parent, START_AT, 1, struct("*").alias("__parent"))
    child_starts = select_bounds(
        child, START_AT, 2, child_id, struct("*").alias("__child")
    )
    starts = parent_starts.unionByName(child_starts, allowMissingColumns=True)
    return (
        Timeline.of(
            starts.unionByName(ends, allowMissingColumns=True), parent_keys, _POSITION
        )
        .with_aggregates(
            __begun=EARLIER.rows("__parent"), __versions=ALL.rows("__parent")
        )
        .rows.drop(_POSITION)
    )


def _align_facts_with_events(
    facts: DataFrame, events: DataFrame, keys: Sequence[str], as_of: str
) -> DataFrame:
    """Return structs of each ``__fact``, its as-of event ``__in_force`` and the ``__latest``."""
    # Events sort before facts at the same position; the hash lets tied facts span multiple slices.
    event_position = _position_sort_key(
        SEQUENCE, is_fact=False, spread=lit(0).cast("bigint")
    )
    fact_position = _position_sort_key(
        as_of, is_fact=True, spread=content_hash(facts.schema)
    )
    fact_rows = facts.select(*quoted(keys), fact_position, struct("*").alias("__fact"))
    slices = HotKeySlices.sample(
        [fact_rows, events.select("*", event_position)], keys, _POSITION
    )
    if slices.crowded:
        events = deduplicate_events(events, [*keys, SEQUENCE])

    combined = fact_rows.unionByName(
        events.select("*", event_position), allowMissingColumns=True
    )
    latest_event = winning_event_agg(events, keys, among=isnull("__fact"))
    return (
        Timeline.cut(combined, slices)
        .with_aggregates(
            __in_force=EARLIER.last(latest_event), __latest=ALL.last(latest_event)
        )
        .rows.filter("__fact IS NOT NULL")
    )


def _position_sort_key(column: str, is_fact: bool, spread: Column) -> Column:
    position = col(quote(column)).alias("at")
    tie_order = lit(is_fact).alias("is_fact")
    return struct(position, tie_order, spread.alias("spread")).alias(_POSITION)
