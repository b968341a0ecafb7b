"""Change feed diagnostics: out-of-order events, sequence gaps, duplicate conflicts and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    max_by,
    row_number,
    struct,
    when,
)

from dimweave.functions.columns import quote, quoted
from dimweave.operators.events import (
    DELETED,
    END_AT,
    SEQUENCE,
    ChangeSpec,
    build_presence_timeline,
)
from dimweave.operators.layers import is_known_operation
from dimweave.operators.skew import salted_join
from dimweave.operators.timeline import EARLIER, LATER, HotKeySlices, Timeline
from dimweave.runtime import cut_lineage


def find_protocol_anomalies(
    feed: DataFrame, keys: Sequence[str], sequence_col: str, operation_col: str
) -> DataFrame:
    """Find events whose operation is invalid given the previous operation for the same key.

    Rows with an unknown operation are ignored.
    """
    event_key_cols = quoted([*keys, sequence_col])
    events = feed.filter(is_known_operation(operation_col)).dropna(
        subset=event_key_cols
    )
    anomaly = """CASE
        WHEN __before IS NULL AND __kind = 'UPDATE' THEN 'update_without_insert'
        WHEN __before IS NULL AND __kind = 'DELETE' THEN 'delete_without_insert'
        WHEN __before != 'DELETE' AND __kind = 'INSERT' THEN 'insert_while_live'
        WHEN __before = 'DELETE' AND __kind = 'UPDATE' THEN 'update_after_delete'
        WHEN __before = 'DELETE' AND __kind = 'DELETE' THEN 'repeated_delete'
    END"""
    # On sequence ties, precedence is DELETE, INSERT, UPDATE, which matches alphabetical order.
    return (
        Timeline.of(events, keys, sequence_col)
        .merge_ties(F.min(quote(operation_col)).alias("__kind"))
        .with_aggregates(__before=EARLIER.last(max_by("__kind", quote(sequence_col))))
        .rows.selectExpr(*event_key_cols, f"{anomaly} AS anomaly")
        .filter("anomaly IS NOT NULL")
    )


def find_out_of_order_events(
    feed: DataFrame, keys: Sequence[str], sequence_col: str, arrival_col: str
) -> DataFrame:
    """Find events that first arrived after an event with the same key and a higher sequence.

    ``highest_seen`` is the key's highest sequence at that point, and ``late_seconds`` is the time
    since the first higher-sequence event arrived. Both are window aggregates, in arrival order
    and sequence order respectively, which avoids comparing events pairwise.
    """
    event_key_cols = quoted([*keys, sequence_col])
    sequence = col(quote(sequence_col))
    events = cut_lineage(
        feed.dropna(subset=event_key_cols)
        .groupBy(*event_key_cols)
        .agg(F.min(quote(arrival_col)).alias("first_arrived"))
    )
    sequence_timeline = Timeline.of(events, keys, sequence_col).with_aggregates(
        __overtaken_at=LATER.min("first_arrived")
    )
    arrival = struct("first_arrived", sequence).alias("__arrival")
    arrival_slices = HotKeySlices.sample(
        [events.select("*", arrival)], keys, "__arrival"
    )
    return (
        Timeline.cut(sequence_timeline.rows.select("*", arrival), arrival_slices)
        .with_aggregates(highest_seen=EARLIER.max(sequence))
        .rows.filter("__overtaken_at < first_arrived")
        .selectExpr(
            *event_key_cols,
            "first_arrived",
            "highest_seen",
            "bigint(first_arrived - __overtaken_at) AS late_seconds",
        )
    )


def find_largest_sequence_gaps(
    feed: DataFrame, sequence_col: str, top_n: int
) -> DataFrame:
    """Find the ``top_n`` largest gaps between positive sequence values, across all keys."""
    # Use a constant key (true for every positive value) to treat the whole log as one timeline.
    sequence_values = feed.filter(f"{quote(sequence_col)} > 0").selectExpr(
        f"{quote(sequence_col)} AS gap_after", f"{quote(sequence_col)} > 0 AS __log"
    )
    sort_order = [desc("missing_count"), asc("gap_after")]
    return (
        Timeline.of(sequence_values, ["__log"], "gap_after")
        .merge_ties()
        .with_next(gap_before="gap_after")
        .rows.selectExpr(
            "gap_after", "gap_before", "gap_before - gap_after - 1 AS missing_count"
        )
        .filter("missing_count > 0")
        .orderBy(*sort_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("gap_rank"), "*")
    )


def find_duplicate_conflicts(
    feed: DataFrame,
    event_key_cols: Sequence[str],
    compare_cols: Sequence[str],
    file: str,
) -> DataFrame:
    """Report row, file and variant counts and conflicting columns for each duplicated event key.

    Duplicates are first identified from the key columns alone, so the expensive distinct
    counts run only on duplicate rows.
    """
    keyed_rows = feed.dropna(subset=quoted(event_key_cols)).select(
        *quoted([*event_key_cols, *compare_cols, file])
    )
    key_counts = keyed_rows.groupBy(*quoted(event_key_cols)).agg(
        count("*").alias("__copies")
    )
    duplicate_keys = cut_lineage(key_counts.filter("__copies > 1").drop("__copies"))
    conflict_exprs = [
        when(F.min(struct(column)) != F.max(struct(column)), name)
        for name, column in zip(compare_cols, quoted(compare_cols))
    ]
    return (
        salted_join(keyed_rows, duplicate_keys, event_key_cols, "left_semi")
        .groupBy(*quoted(event_key_cols))
        .agg(
            count("*").alias("copies"),
            count_distinct(quote(file)).alias("file_count"),
            count_distinct(struct(*quoted(compare_cols))).alias("variants"),
            concat_ws(",", *conflict_exprs).alias("differing_columns"),
        )
    )


def count_row_outcomes(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Count feed rows by SCD Type 2 processing outcome. The counts sum to the input row count."""
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in quoted(spec.keys))
    row_counts = feed.withColumn("__usable", spec.is_usable()).selectExpr(f"""stack(3,
            'no_key', count_if(NOT ({has_key})),
            'no_sequence', count_if({has_key} AND NOT __usable),
            'repeat', count_if(__usable)) AS (outcome, row_count)""")
    events = (
        build_presence_timeline(feed, spec).with_next(__delete_follows=DELETED).rows
    )
    closing_deletes = f"count_if(NOT {DELETED} AND __delete_follows)"
    # Subtract the distinct events from the usable rows so that 'repeat' counts only duplicates.
    event_counts = events.selectExpr(f"""stack(5,
            'repeat', -count(*),
            'current_version', count_if(NOT {DELETED} AND {END_AT} IS NULL),
            'closed_version', count_if(NOT {DELETED} AND {END_AT} IS NOT NULL),
            'closing_delete', {closing_deletes},
            'idle_delete', count_if({DELETED}) - {closing_deletes})""")
    return (
        row_counts.union(event_counts)
        .groupBy("outcome")
        .agg(F.sum("row_count").alias("row_count"))
    )


def find_hot_keys(feed: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Return the exact ``count`` of each key with at least 1/``one_in`` of non-null-key rows."""
    keyed_rows = feed.dropna(subset=quoted(keys))
    total = keyed_rows.select(count("*")).scalar()
    return (
        keyed_rows.groupBy(*quoted(keys)).count().filter(col("count") * one_in >= total)
    )


def find_out_of_order_keys(
    feed: DataFrame, spec: ChangeSpec, arrival_col: str
) -> DataFrame:
    """Find keys that a last-write-wins load in arrival order would leave stale.

    Returns each key's ``highest_sequence`` and its lower ``last_delivered_sequence``.
    """
    return (
        feed.filter(spec.is_usable())
        .withColumn(SEQUENCE, spec.sequence())
        .groupBy(*quoted(spec.keys))
        .agg(
            F.max(SEQUENCE).alias("highest_sequence"),
            F.max(struct(quote(arrival_col), SEQUENCE))[SEQUENCE].alias(
                "last_delivered_sequence"
            ),
        )
        .filter("last_delivered_sequence < highest_sequence")
    )
