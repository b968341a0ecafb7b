"""Diff two tables, or two snapshots of a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from dimweave.functions.columns import differing_fields, quoted
from dimweave.operators.events import (
    DELETED,
    SEQUENCE,
    START_AT,
    ChangeSpec,
    select_valid_events,
    winning_event_agg,
)


def table_diff(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return rows that occur more often in one table, with that ``side`` and the ``surplus`` count.

    The comparison is null-safe. A single aggregation covers both directions, and duplicates are
    partially aggregated before the shuffle.
    """
    columns = quoted(left.columns)
    count_diff = col("__balance")
    side = when(count_diff > 0, sides[0]).otherwise(sides[1])
    return (
        left.selectExpr(*columns, "1L AS __balance")
        .union(right.selectExpr(*columns, "-1L"))
        .groupBy(*columns)
        .agg(F.sum(count_diff).alias("__balance"))
        .filter(count_diff != 0)
        .select(side.alias("side"), *columns, F.abs(count_diff).alias("surplus"))
    )


def changed_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the versions that differ between two snapshots of a history.

    The leading ``change_kind`` column is removed, restored or changed. Removed versions take their
    values from ``before``, and all others from ``after``.
    """
    join_keys = [*keys, START_AT]

    def pack_versions(history: DataFrame, name: str) -> DataFrame:
        return history.select(*quoted(join_keys), struct("*").alias(name))

    pairs = pack_versions(before, "before").join(
        pack_versions(after, "after"), join_keys, "full"
    )
    classified = classify_pairs(pairs, (), ("restored", "removed", "changed"))
    changes = classified.selectExpr(
        "kind AS change_kind", "coalesce(after, before) AS version"
    )
    return changes.select("change_kind", "version.*")


def classify_pairs(
    pairs: DataFrame, attributes: Sequence[str], kinds: tuple[str, str, str]
) -> DataFrame:
    """Keep rows whose ``before`` and ``after`` structs differ, and classify each change.

    ``kind`` is ``kinds[0]`` if ``before`` is null, ``kinds[1]`` if ``after`` is null, and otherwise
    ``kinds[2]``, in which case ``differing`` lists the changed attributes.
    """
    before, after = col("before"), col("after")
    kind = (
        when(before.isNull(), kinds[0])
        .when(after.isNull(), kinds[1])
        .otherwise(kinds[2])
    )
    changed_fields = when(kind == kinds[2], differing_fields(before, after, attributes))
    changed_pairs = pairs.filter(~before.eqNullSafe(after))
    return changed_pairs.withColumns({"kind": kind, "differing": changed_fields})


def net_changes(
    feed: DataFrame, spec: ChangeSpec, since: object, until: object
) -> DataFrame:
    """Return keys added, removed or changed between two positions, ignoring reverted changes."""
    events = select_valid_events(feed, spec)
    attributes = spec.attributes(feed)

    def get_state_as_of(position: object, name: str) -> Column:
        event = winning_event_agg(
            events, spec.keys, among=col(SEQUENCE) <= lit(position)
        )
        values = struct(
            *[event[attribute].alias(attribute) for attribute in attributes]
        )
        return when(~event[DELETED], values).alias(name)

    pairs = (
        events.filter(col(SEQUENCE) <= greatest(lit(since), lit(until)))
        .groupBy(*quoted(spec.keys))
        .agg(get_state_as_of(since, "before"), get_state_as_of(until, "after"))
    )
    return classify_pairs(
        pairs, attributes, ("added", "removed", "changed")
    ).selectExpr(
        *quoted(spec.keys), "kind AS change_kind", "differing AS changed_columns"
    )
