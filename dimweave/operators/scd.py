"""Build slowly changing dimensions from a full change feed in a single batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from dimweave.functions.columns import orderable, quote, quoted
from dimweave.operators.events import (
    DELETED,
    END_AT,
    SEQUENCE,
    START_AT,
    ChangeSpec,
    build_event_timeline,
    select_valid_events,
    winning_event_agg,
    deduplicate_events,
)
from dimweave.operators.skew import salted_join
from dimweave.operators.timeline import EARLIER


def scd1(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build a Type 1 dimension: the latest row for each key whose last event is not a delete."""
    latest = deduplicate_events(select_valid_events(feed, spec), spec.keys)
    return latest.filter(f"NOT {DELETED}").select(*quoted(spec.columns(feed)))


def scd1_partial(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build a Type 1 dimension from partial updates, where a null keeps the previous value.

    Each attribute takes its latest non-null value since the key's last delete.
    """
    attributes = spec.attributes(feed)
    upserted_at = f"if({DELETED}, NULL, {SEQUENCE})"
    aggregates = [
        f"max({upserted_at}) AS __upserted_at",
        f"max(if({DELETED}, {SEQUENCE}, NULL)) AS __deleted_at",
    ]
    for name in quoted(attributes):
        update = f"named_struct('at', {SEQUENCE}, 'value', {name})"
        aggregates.append(
            f"max_by({update}, if({name} IS NULL, NULL, {upserted_at})) AS {name}"
        )

    def is_after_last_delete(position: str) -> str:
        return f"(__deleted_at IS NULL OR {position} > __deleted_at)"

    current_values = {
        name: expr(
            f"if({is_after_last_delete(f'{quote(name)}.at')}, {quote(name)}.value, NULL)"
        )
        for name in attributes
    }
    return (
        deduplicate_events(select_valid_events(feed, spec), [*spec.keys, SEQUENCE])
        .groupBy(*quoted(spec.keys))
        .agg(*map(expr, aggregates))
        .filter(is_after_last_delete("__upserted_at"))
        .withColumns(current_values)
        .select(*quoted(spec.columns(feed)))
    )


def scd1_merge(target: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Merge a feed into a Type 1 table that has no sequence values, treating every event as newer.

    All target rows for a key with events are replaced or deleted. Other rows are unchanged,
    including duplicates. ``merge_action`` records whether a row was kept, updated or inserted.
    """
    keys = list(spec.keys)
    columns = quoted(spec.columns(feed))
    events = select_valid_events(feed, spec)
    affected_keys = events.select(*quoted(keys)).distinct()
    unchanged = salted_join(target.select(*columns), affected_keys, keys, "left_anti")
    existing_keys = target.selectExpr(*quoted(keys), "true AS __known").distinct()
    upserted = scd1(feed, spec).join(existing_keys, keys, "left")
    return unchanged.selectExpr(*columns, "'kept' AS merge_action").union(
        upserted.selectExpr(*columns, "if(__known, 'updated', 'inserted')")
    )


def scd2(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build a Type 2 dimension with one version per upsert, valid over ``[START_AT, END_AT)``.

    A version ends at its key's next event, or stays open with a null end if there is none.
    A delete only closes the preceding version.
    """
    return events_to_versions(build_event_timeline(feed, spec).rows, spec.columns(feed))


def events_to_versions(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert events that already have an END_AT column to Type 2 rows."""
    return events.filter(f"NOT {DELETED}").selectExpr(
        *quoted(columns), f"{SEQUENCE} AS {START_AT}", END_AT
    )


def scd2_tracked(
    feed: DataFrame, spec: ChangeSpec, untracked: Sequence[str] = ()
) -> DataFrame:
    """Build a Type 2 dimension that opens a version only when a tracked attribute changes.

    An upsert that changes only ``untracked`` attributes overwrites them in the enclosing version.
    If all attributes are tracked, this just collapses no-op upserts.
    """
    attributes = spec.attributes(feed)
    if unknown := sorted(set(untracked) - set(attributes)):
        raise ValueError(f"not attributes of the dimension: {unknown}")
    tracked = [
        orderable(feed.schema[name]) for name in attributes if name not in untracked
    ]
    state = struct(DELETED, *tracked)
    ends_version = ~state.eqNullSafe(col("__next_state"))
    # Keep each version's last upsert and backdate its start to the end of the previous version.
    events = (
        build_event_timeline(feed, spec)
        .with_next(__next_state=state)
        .with_aggregates(
            __last_end=EARLIER.max(when(ends_version, col(END_AT))),
            __first_event=EARLIER.min(SEQUENCE),
        )
        .rows.filter(ends_version)
        .withColumn(SEQUENCE, coalesce("__last_end", "__first_event", SEQUENCE))
    )
    return events_to_versions(events, spec.columns(feed))


def scd2_at(feed: DataFrame, spec: ChangeSpec, position: object) -> DataFrame:
    """Return :func:`scd2` rows as of ``position`` in one aggregation, without building history."""
    events = select_valid_events(feed, spec)
    is_at_or_before = col(SEQUENCE) <= lit(position)
    snapshot = events.groupBy(*quoted(spec.keys)).agg(
        winning_event_agg(events, spec.keys, among=is_at_or_before).alias("__event"),
        F.min(when(~is_at_or_before, col(SEQUENCE))).alias(END_AT),
    )
    return events_to_versions(snapshot.select("*", "__event.*"), spec.columns(feed))


def deleted_keys(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the keys whose last event is a delete, with its sequence value as ``deleted_at``."""
    events = select_valid_events(feed, spec).drop(*spec.attributes(feed))
    tombstones = deduplicate_events(events, spec.keys).filter(DELETED)
    return tombstones.selectExpr(*quoted(spec.keys), f"{SEQUENCE} AS deleted_at")


def deleted_versions(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the :func:`scd2` rows closed by a delete, which hold each key's state at deletion."""
    events = build_event_timeline(feed, spec).with_next(__delete_follows=DELETED).rows
    return events_to_versions(events.filter("__delete_follows"), spec.columns(feed))
