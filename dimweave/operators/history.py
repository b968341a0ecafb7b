"""Audit, repair and replay SCD Type 2 tables written by other loaders.

A history has key columns, START_AT and END_AT; all other columns are attributes. It is not assumed
to be valid: versions may overlap, be duplicated, have a null start or end before they start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from dimweave.functions.columns import all_present, quoted
from dimweave.operators.diff import table_diff
from dimweave.operators.events import END_AT, START_AT, resolve_ties
from dimweave.operators.timeline import EARLIER, Timeline
from dimweave.runtime import cut_lineage

STORED_END_AT = "stored_end_at"

# Sortable form of END_AT, in which a null (open) end is greater than any position.
_SORTABLE_END = f"named_struct('endless', {END_AT} IS NULL, 'at', {END_AT})"
_IS_VALID_INTERVAL = (
    f"({START_AT} IS NOT NULL AND ({END_AT} IS NULL OR {END_AT} > {START_AT}))"
)
_ENDS_IN_GAP = (
    f"({END_AT} > {START_AT} AND (__next IS NULL OR {END_AT} < __next)) IS TRUE"
)


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count open versions, overlaps and gaps per key, which row-level checks cannot detect.

    Only valid intervals count towards coverage: those with a start and a null or later end.
    """
    intervals = history.filter(all_present(keys)).select(
        *quoted(keys), START_AT, END_AT
    )
    counts = intervals.groupBy(*quoted(keys)).agg(
        expr("count(*) AS versions"),
        expr(f"count_if(NOT {_IS_VALID_INTERVAL}) AS unsound"),
        expr(f"count_if({_IS_VALID_INTERVAL} AND {END_AT} IS NULL) AS open_versions"),
    )
    # A row overlaps if it shares its start with another row, starts before an earlier row ends, or
    # ends after the next row starts.
    is_overlapping = f"""__rows > 1 OR {_sortable_position(START_AT)} < __reach
        OR (__next IS NOT NULL AND {_sortable_position("__next")} < __end)"""
    coverage = (
        _sweep_intervals(intervals, keys)
        .rows.groupBy(*quoted(keys))
        .agg(
            expr(f"sum(if({is_overlapping}, __rows, 0)) AS overlapping"),
            expr(f"count_if(__reach < {_sortable_position(START_AT)}) AS gaps"),
        )
    )
    return counts.join(coverage, list(keys), "left").fillna(0, ["overlapping", "gaps"])


def compact_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping valid intervals with equal values, counting ``merged_rows``."""
    value_cols = _value_columns(history)
    # A row starts a new merged version unless an earlier row ends at or after its start.
    merged_start = expr(
        f"if(__reach >= {_sortable_position(START_AT)}, NULL, {START_AT})"
    )
    return (
        _sweep_intervals(history.filter(all_present(keys)), value_cols)
        .with_aggregates(__opened_at=EARLIER.max(merged_start))
        .rows.groupBy(
            *quoted(value_cols), coalesce(merged_start, "__opened_at").alias(START_AT)
        )
        .agg(expr(f"max(__end).at AS {END_AT}"), expr("sum(__rows) AS merged_rows"))
    )


def repair_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one non-empty version per key and start, ending no later than the next start.

    Gaps are preserved. ``stored_end_at`` is the original end; ``repaired`` is true if it changed.
    """
    repaired_end = f"least(__next, if({END_AT} > {START_AT}, {END_AT}, NULL))"
    return _deduplicate_versions(history, keys).rows.selectExpr(
        *quoted(_value_columns(history)),
        START_AT,
        f"{repaired_end} AS {END_AT}",
        f"NOT ({repaired_end} <=> {END_AT}) AS repaired",
        f"{END_AT} AS {STORED_END_AT}",
    )


def find_dropped_versions(
    history: DataFrame, repaired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows dropped by :func:`repair_history`, with a ``copies`` count and ``reason``."""
    retained = repaired.withColumn(END_AT, col(STORED_END_AT))
    reason = (
        when(~all_present(keys), "no_key")
        .when(isnull(START_AT), "no_start")
        .otherwise("start_taken")
    )
    return table_diff(history, retained).select(
        *quoted(history.columns), col("surplus").alias("copies"), reason.alias("reason")
    )


def history_to_feed(
    history: DataFrame, keys: Sequence[str], operation: str, sequence: str
) -> DataFrame:
    """Generate well-formed INSERT, UPDATE and DELETE events that rebuild the repaired history."""
    previous = EARLIER.max(struct(START_AT, END_AT))
    versions = (
        _deduplicate_versions(history, keys).with_aggregates(__before=previous).rows
    )
    follows_gap = (
        f"__before.{END_AT} > __before.{START_AT} AND __before.{END_AT} < {START_AT}"
    )
    start_op = f"if(__before IS NULL OR {follows_gap}, 'INSERT', 'UPDATE')"
    events = versions.selectExpr(
        "*",
        f"explode(if({_ENDS_IN_GAP}, array({start_op}, 'DELETE'), array({start_op}))) AS __kind",
    )
    return _versions_to_feed(events, _value_columns(history), keys, operation, sequence)


def history_as_events(
    history: DataFrame, keys: Sequence[str], operation: str, sequence: str
) -> DataFrame:
    """Convert a history to events for merging with a feed, leaving ties for the merge to resolve.

    Each row produces an upsert, plus a delete if it ends before the key's next start.
    """
    versions = history.filter(all_present([*keys, START_AT]))
    # Starts and ends share one timeline, with ends sorted after starts at the same position. An
    # end becomes a delete if the latest preceding start belongs to its own version.
    start = f"named_struct('at', {START_AT}, 'is_end', false)"
    end = f"named_struct('at', {END_AT}, 'is_end', true)"
    bounds = versions.selectExpr(
        *quoted(keys),
        START_AT,
        f"explode(if({END_AT} > {START_AT}, array({start}, {end}), array({start}))) AS __bound",
    )
    deletes = (
        Timeline.of(bounds, keys, "__bound")
        .merge_ties(F.max(START_AT).alias(START_AT))
        .with_aggregates(__last_start=EARLIER.max(START_AT))
        .rows.filter(f"__bound.is_end AND {START_AT} = __last_start")
        .selectExpr(*quoted(keys), f"__bound.at AS {END_AT}")
    )
    events = versions.withColumn("__kind", lit("UPDATE")).unionByName(
        cut_lineage(deletes).withColumn("__kind", lit("DELETE")),
        allowMissingColumns=True,
    )
    return _versions_to_feed(events, _value_columns(history), keys, operation, sequence)


def _sweep_intervals(history: DataFrame, keys: Sequence[str]) -> Timeline:
    """Aggregate valid intervals into one row per key and start.

    ``__rows`` counts the versions starting there and ``__end`` is their maximum end. ``__next`` is
    the next start, and ``__reach`` is the maximum end of all earlier versions.
    """
    return (
        Timeline.of(history.filter(_IS_VALID_INTERVAL), keys, START_AT)
        .merge_ties(expr("count(*) AS __rows"), expr(f"max({_SORTABLE_END}) AS __end"))
        .with_next(__next=START_AT)
        .with_aggregates(__reach=EARLIER.max("__end"))
    )


def _deduplicate_versions(history: DataFrame, keys: Sequence[str]) -> Timeline:
    """Keep one row per key and start, preferring the greatest attributes, then the latest end."""
    candidates = history.filter(all_present([*keys, START_AT])).select(
        *quoted(_value_columns(history)),
        START_AT,
        isnull(END_AT).alias("__endless"),
        END_AT,
    )
    return resolve_ties(Timeline.of(candidates, keys, START_AT), next_position="__next")


def _versions_to_feed(
    events: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str],
    operation: str,
    sequence: str,
) -> DataFrame:
    """Convert versions tagged with ``__kind`` to events. Deletes use END_AT and null attributes."""
    is_upsert = col("__kind") != "DELETE"
    columns = [
        column if name in keys else when(is_upsert, col(column)).alias(name)
        for name, column in zip(value_cols, quoted(value_cols))
    ]
    position = when(is_upsert, col(START_AT)).otherwise(col(END_AT))
    return events.select(
        *columns, col("__kind").alias(operation), position.alias(sequence)
    )


def _value_columns(history: DataFrame) -> list[str]:
    return [name for name in history.columns if name not in (START_AT, END_AT)]


def _sortable_position(position: str) -> str:
    """Return a SQL expression that makes ``position`` comparable with ``_SORTABLE_END``."""
    return f"named_struct('endless', false, 'at', {position})"
