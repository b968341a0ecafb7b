"""Skew-resistant window functions that avoid sorting an entire hot key in one task.

``Window.partitionBy(key)`` sends all of a key's rows to one task. This module samples *cut points*:
positions that range-partition each hot key into *slices* of about one share of the table (see
:mod:`dimweave.operators.skew`). Other keys have a single slice. Windows run per slice and get
data from other slices in two ways:

* rows at a cut point are copied to the preceding slice, so every row can see its successor;
* partial aggregates are computed per slice and broadcast back, one row per slice of a hot key.

Cut points at 30 and 60 split a key's rows into three slices, with overlap rows in parentheses::

    10 20 (30)  |  30 40 50 (60)  |  60 70

Results match those of a regular window regardless of the cut points.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    assert_true,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from dimweave.functions.columns import quote, quoted
from dimweave.operators.skew import SAMPLED_PER_SHARE, join_null_safe, sample_rows

SLICE_END = "__slice_end"

_CUTS = "__cuts"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeySlices:
    """Slice boundaries for a table's hot keys.

    ``cuts`` has one row per hot key with its sorted cut points, or is None if no key is hot.
    ``crowded`` is true if a single key and position has a full share of rows, which cannot be split.
    """

    keys: tuple[str, ...]
    position: str
    cuts: DataFrame | None = None
    most_cuts: int = 0
    crowded: bool = False

    @classmethod
    def sample(
        cls, tables: Sequence[DataFrame], keys: Sequence[str], position: str
    ) -> HotKeySlices:
        """Choose cut points that limit each slice to about one share of any of ``tables``.

        Reads only the key and position columns, and collects at most one cut point per share.
        """
        samples = [sample_rows(df, [*keys, position]) for df in tables]
        key_cols, sort_col = quoted(keys), quote(position)
        cuts_df = (
            reduce(DataFrame.union, samples)
            .withColumn(
                "__rank",
                row_number().over(Window.partitionBy(key_cols).orderBy(sort_col)),
            )
            .filter(f"__rank % {SAMPLED_PER_SHARE} = 0")
            .groupBy(*key_cols)
            .agg(
                sort_array(collect_set(sort_col)).alias(_CUTS),
                count("*").alias("__picks"),
            )
            .withColumn("__distinct", size(_CUTS))
        )
        table = cuts_df.toArrow()
        if not table.num_rows:
            return cls(tuple(keys), position)
        n_total = table["__picks"].to_pylist()
        n_distinct = table["__distinct"].to_pylist()
        _logger.info(
            "cutting %d hot keys at %d positions", table.num_rows, sum(n_distinct)
        )
        cuts = cuts_df.sparkSession.createDataFrame(table, cuts_df.schema).select(
            *key_cols, _CUTS
        )
        return cls(
            tuple(keys),
            position,
            broadcast(cuts),
            max(n_distinct),
            n_total != n_distinct,
        )

    @property
    def columns(self) -> list[str]:
        """The columns that identify a slice once rows are assigned."""
        return list(self.keys) if self.cuts is None else [*self.keys, SLICE_END]

    def assign(self, df: DataFrame) -> DataFrame:
        """Tag each row with its slice's upper bound. Rows at a cut point go in both slices."""
        if self.cuts is None:
            return df
        pos = quote(self.position)
        # Binary search for the number of cut points at or before the row. One projection per step
        # stays in codegen; a higher-order function would copy the cut points into every row.
        df = join_null_safe(df, self.cuts, self.keys, "left").withColumn(
            "__passed", lit(0)
        )
        for step in (1 << bit for bit in reversed(range(self.most_cuts.bit_length()))):
            index = f"if(get({_CUTS}, __passed + {step - 1}) <= {pos}, __passed + {step}, __passed)"
            df = df.withColumn("__passed", expr(index))
        start = f"get({_CUTS}, __passed - 1)"
        end = f"get({_CUTS}, __passed)"
        slice_ends = expr(
            f"explode(if({start} = {pos}, array({start}, {end}), array({end})))"
        )
        return df.withColumn(SLICE_END, slice_ends).drop(_CUTS, "__passed")


class WindowFrame(NamedTuple):
    """A window frame over a key's rows: ``EARLIER``, ``LATER`` or ``ALL``."""

    order: Callable[[Column | str], Column]
    last_row: int

    def max(self, value: Column | str) -> WindowAggregate:
        """Compute the maximum non-null value in the frame."""
        return WindowAggregate(self, F.max(value), F.max, greatest)

    def min(self, value: Column | str) -> WindowAggregate:
        """Compute the minimum non-null value in the frame."""
        return WindowAggregate(self, F.min(value), F.min, least)

    def rows(self, column: Column | str = "*") -> WindowAggregate:
        """Count the rows in the frame, or only those where ``column`` is not null."""

        def add_counts(within_slice: str, across_slices: str) -> Column:
            return col(within_slice) + zeroifnull(across_slices)

        return WindowAggregate(self, count(column), F.sum, add_counts)

    def last(self, agg: Column) -> WindowAggregate:
        """Wrap ``agg``, an aggregate that returns the last matching row, or null if none match."""
        return WindowAggregate(self, agg, partial(F.last, ignorenulls=True), coalesce)

    def window(
        self, partition_cols: Sequence[str], position: Column | str
    ) -> WindowSpec:
        """Build the window spec for this frame, partitioned by ``partition_cols``."""
        window_spec = Window.partitionBy(quoted(partition_cols)).orderBy(
            self.order(position)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, self.last_row)


EARLIER = WindowFrame(asc, -1)
LATER = WindowFrame(desc, -1)
ALL = WindowFrame(asc, Window.unboundedFollowing)


class WindowAggregate(NamedTuple):
    """An aggregate that can be computed per slice and then merged."""

    span: WindowFrame
    of_rows: Column
    of_slices: Callable[[str], Column]
    of_both: Callable[[str, str], Column]

    def combine(self, within_slice: str, across_slices: str) -> Column:
        """Merge the partial results. For ``ALL``, ``across_slices`` includes the current slice."""
        if self.span == ALL:
            return coalesce(across_slices, within_slice)
        return self.of_both(within_slice, across_slices)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by a position within each key. Chained steps share one shuffle.

    Apply steps in this order: resolve ties, add lead values, compute aggregates.
    """

    sliced: DataFrame
    slices: HotKeySlices

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], position: str) -> Timeline:
        """Order ``df`` by ``position``, a non-null column of any orderable type. Keys may be null.

        Sampling scans the key and position columns two extra times, so materialize expensive
        inputs first.
        """
        return cls.cut(df, HotKeySlices.sample([df], keys, position))

    @classmethod
    def cut(cls, df: DataFrame, slices: HotKeySlices) -> Timeline:
        """Build a timeline like :meth:`of`, using slices sampled from the sources of ``df``."""
        return cls(slices.assign(df), slices)

    @property
    def rows(self) -> DataFrame:
        """The result rows, including all columns added so far."""
        return self._own_rows().drop(SLICE_END)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply ``func``, which must preserve the slice and position columns."""
        return replace(self, sliced=func(self.sliced))

    def merge_ties(self, *aggregates: Column) -> Timeline:
        """Merge rows with the same key and position into one row using ``aggregates``.

        This normally reuses the window shuffle. If a single position is heavily skewed, it uses a
        separate shuffle with map-side partial aggregation instead.
        """
        slice_cols = quoted(self.slices.columns)
        group_cols = [*slice_cols, self._at]
        df = (
            self.sliced if self.slices.crowded else self.sliced.repartition(*slice_cols)
        )
        if not aggregates:
            return replace(self, sliced=df.select(*group_cols).distinct())
        return replace(self, sliced=df.groupBy(*group_cols).agg(*aggregates))

    def keep_greatest(
        self,
        tiebreakers: Sequence[Column | str],
        next_position: str,
        **aggregates: Column,
    ) -> Timeline:
        """Keep the row with the greatest ``tiebreakers`` per position, and add the next position.

        One window does both by keeping the last row before the position changes. That row also gets
        ``aggregates`` over all rows at its position. This is faster than :meth:`merge_ties` for
        wide rows, but sorts every duplicate, so avoid it when ``slices.crowded`` is true.
        """
        position_window = Window.partitionBy(*quoted(self.slices.columns), self._at)
        deduplicated = (
            self.sliced.withColumn(next_position, self._next(self._at, tiebreakers))
            .withColumns(
                {name: agg.over(position_window) for name, agg in aggregates.items()}
            )
            .filter(f"NOT {quote(next_position)} <=> {self._at}")
        )
        return replace(self, sliced=deduplicated)

    def with_next(self, **values: Column | str) -> Timeline:
        """Add each value from the key's next row, or null. No position may have been removed."""
        lead_cols = {name: self._next(value) for name, value in values.items()}
        return replace(self, sliced=self.sliced.withColumns(lead_cols))

    def with_aggregates(self, **aggregates: WindowAggregate) -> Timeline:
        """Add each aggregate by computing it within the slice and merging in the other slices."""
        slices, df = self.slices, self._own_rows()
        within_slice = df.withColumns(
            {
                name: agg.of_rows.over(agg.span.window(slices.columns, self._at))
                for name, agg in aggregates.items()
            }
        )
        if slices.cuts is None:
            return replace(self, sliced=within_slice)

        aliases = {name: f"__across_{index}" for index, name in enumerate(aggregates)}
        per_slice = (
            join_null_safe(df, slices.cuts, slices.keys, "left_semi")
            .groupBy(*quoted(slices.columns))
            .agg(
                *[agg.of_rows.alias(aliases[name]) for name, agg in aggregates.items()]
            )
        )
        slice_order = struct(isnull(SLICE_END), SLICE_END)
        across_slices = per_slice.withColumns(
            {
                column: agg.of_slices(column).over(
                    agg.span.window(slices.keys, slice_order)
                )
                for column, agg in zip(aliases.values(), aggregates.values())
            }
        )
        joined = join_null_safe(
            within_slice, broadcast(across_slices), slices.columns, "left"
        )
        merged = {
            name: agg.combine(quote(name), aliases[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=joined.withColumns(merged).drop(*aliases.values()))

    @property
    def _at(self) -> str:
        return quote(self.slices.position)

    def _next(
        self, value: Column | str, tiebreakers: Sequence[Column | str] = ()
    ) -> Column:
        window = Window.partitionBy(quoted(self.slices.columns)).orderBy(
            self._at, *tiebreakers
        )
        next_value = lead(value).over(window)
        if self.slices.cuts is None:
            return next_value
        # A bounded slice must end in an overlap row; any other would be treated as its key's last.
        boundary_check = assert_true(
            expr(f"{SLICE_END} IS NULL OR {SLICE_END} = {self._at}"),
            "the rows changed after they were sampled; store them first",
        )
        has_next = lead(lit(True)).over(window)
        return when(has_next, next_value).otherwise(boundary_check)

    def _own_rows(self) -> DataFrame:
        """Return the sliced rows without the overlap rows copied from the next slice."""
        if self.slices.cuts is None:
            return self.sliced
        return self.sliced.filter(f"NOT {self._at} <=> {SLICE_END}")
