"""Change feed semantics: keys, ordering, deletes and tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructField

from dimweave.functions.columns import (
    all_present,
    expression,
    is_orderable,
    is_true,
    orderable,
    quote,
    quoted,
)
from dimweave.operators.timeline import Timeline

START_AT = "__START_AT"
END_AT = "__END_AT"

SEQUENCE = "__sequence"
TIEBREAKER = "__tie_break"
DELETED = "__deleted"
_METADATA_COLUMNS = (SEQUENCE, TIEBREAKER, DELETED)
_WINNER = "__winner"


@dataclass(frozen=True, eq=False)
class ChangeSpec:
    """Configuration for a change feed in which each row holds a key's full state after a change.

    Rows with a null key or sequence column are skipped. Rows with the same key and sequence are
    deduplicated by preferring the greatest ``tie_break``, then deletes, then the greatest
    attributes in column order, with nulls lowest. Results are therefore independent of arrival
    order and redelivery.

    Args:
        keys: the columns that identify a dimension member.
        sequence_by: the columns that order a key's events, of any orderable types. Multiple
            columns are compared lexicographically, and version bounds become structs of them.
        delete_when: a Column or SQL predicate. Rows for which it is false or null are upserts.
        exclude: the feed columns to omit from the dimension.
        tie_break: Column or SQL expressions that break ties before the default rules apply.
    """

    keys: str | Sequence[str]
    sequence_by: str | Sequence[str]
    delete_when: Column | str | None = None
    exclude: str | Sequence[str] = ()
    tie_break: Sequence[Column | str] = ()

    def __post_init__(self) -> None:
        for name in ("keys", "sequence_by", "exclude", "tie_break"):
            value = getattr(self, name)
            object.__setattr__(
                self, name, (value,) if isinstance(value, str) else tuple(value)
            )
        if not self.keys or not self.sequence_by:
            raise ValueError("a change feed needs a key and a sequence")
        if set(self.keys) & set(self.exclude):
            raise ValueError("key columns cannot be excluded")

    def sequence(self) -> Column:
        """Return an event's position: the sequence column, or a struct if there are several."""
        names = quoted(self.sequence_by)
        return col(names[0]) if len(names) == 1 else struct(*names)

    def is_usable(self) -> Column:
        """Return a predicate that is true when all key and sequence columns are non-null."""
        return all_present([*self.keys, *self.sequence_by])

    def columns(self, feed: DataFrame) -> list[str]:
        """Return the dimension's column names in feed order."""
        return [name for name in feed.columns if name not in self.exclude]

    def attributes(self, feed: DataFrame) -> list[str]:
        """Return the dimension's non-key column names."""
        return [name for name in self.columns(feed) if name not in self.keys]


def select_valid_events(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Select the dimension and metadata columns of rows with a non-null key and sequence."""
    is_delete = (
        lit(False)
        if spec.delete_when is None
        else is_true(expression(spec.delete_when))
    )
    metadata_cols = [spec.sequence().alias(SEQUENCE), is_delete.alias(DELETED)]
    if spec.tie_break:
        tiebreakers = [
            expression(expr).alias(f"rank{i}") for i, expr in enumerate(spec.tie_break)
        ]
        metadata_cols.append(struct(*tiebreakers).alias(TIEBREAKER))
    return feed.filter(spec.is_usable()).select(
        *quoted(spec.columns(feed)), *metadata_cols
    )


def winning_event_agg(
    events: DataFrame, group_cols: Sequence[str], among: Column | None = None
) -> Column:
    """Build an aggregate that selects the highest-precedence event in a group.

    The result is a struct of the non-grouping columns. ``among`` filters the candidate events; if
    none match, the result is null.
    """
    fields = _precedence_fields(events, group_cols)

    def mask_ineligible(value: Column) -> Column:
        return value if among is None else when(among, value)

    event = struct(*quoted(field.name for field in fields))
    if all(is_orderable(field.dataType) for field in fields):
        return F.max(mask_ineligible(event))
    return max_by(event, mask_ineligible(struct(*map(orderable, fields))))


def deduplicate_events(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep the highest-precedence event per group, with partial aggregation before the shuffle."""
    return (
        events.groupBy(*quoted(group_cols))
        .agg(winning_event_agg(events, group_cols).alias(_WINNER))
        .select(*quoted(group_cols), f"{_WINNER}.*")
        .select(*quoted(events.columns))
    )


def resolve_ties(
    timeline: Timeline, carry: Sequence[str] = (), next_position: str = END_AT
) -> Timeline:
    """Keep the highest-precedence row at each position, and add its key's ``next_position``.

    The ``carry`` columns are excluded from tie-breaking; each takes its minimum at the position.
    """
    group_cols = [*timeline.slices.columns, timeline.slices.position]
    carry_aggs = {name: F.min(quote(name)) for name in carry}
    if timeline.slices.crowded:
        winner = winning_event_agg(timeline.sliced, [*group_cols, *carry]).alias(
            _WINNER
        )
        return (
            timeline.merge_ties(
                winner, *[agg.alias(name) for name, agg in carry_aggs.items()]
            )
            .transform(lambda df: df.select("*", f"{_WINNER}.*").drop(_WINNER))
            .with_next(**{next_position: quote(timeline.slices.position)})
        )
    sort_keys = [
        orderable(field)
        for field in _precedence_fields(timeline.sliced, [*group_cols, *carry])
    ]
    return timeline.keep_greatest(sort_keys, next_position, **carry_aggs)


def build_event_timeline(feed: DataFrame, spec: ChangeSpec) -> Timeline:
    """Build a timeline of events deduplicated by key and sequence, each with its END_AT."""
    return resolve_ties(
        Timeline.of(select_valid_events(feed, spec), spec.keys, SEQUENCE)
    )


def build_presence_timeline(feed: DataFrame, spec: ChangeSpec) -> Timeline:
    """Build a timeline like :func:`build_event_timeline`, without reading attribute columns."""
    events = select_valid_events(feed, spec).drop(*spec.attributes(feed))
    return resolve_ties(Timeline.of(events, spec.keys, SEQUENCE))


def _precedence_fields(
    events: DataFrame, group_cols: Sequence[str]
) -> list[StructField]:
    """Return the fields that rank events within a group, highest precedence first."""
    ordered = [name for name in _METADATA_COLUMNS if name in events.columns]
    ordered += [name for name in events.columns if name not in _METADATA_COLUMNS]
    return [events.schema[name] for name in ordered if name not in group_cols]
