"""Downstream tables derived from each batch's changes to a dimension.

Each class provides a ``record(commit)`` callback for ``Dimension.follow(after_batch=...)``. It
reads the stored commit and writes once per batch, so it is idempotent and safe to retry.
After its first commit, a table must receive every later commit of its dimension, in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, to_json, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimweave.functions.columns import is_orderable, quote, quoted
from dimweave.operators.events import DELETED, END_AT, SEQUENCE, START_AT
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.runtime import cut_lineage
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Commit
from dimweave.streaming.dimensions import HistoryDimension, LatestDimension
from dimweave.streaming.runs import BATCH_NO

_LIVE_BEFORE = f"before.{DELETED} IS FALSE"
_LIVE_AFTER = f"after.{DELETED} IS FALSE"


class ChangeFeed:
    """A CDC feed of the inserts, updates and deletes needed to replicate a Type 1 dimension."""

    def __init__(self, dimension: LatestDimension, table: Table):
        self._dimension = dimension
        self._row_type = dimension.table.read().schema
        metadata_fields = [
            StructField(BATCH_NO, LongType()),
            StructField("change_kind", StringType()),
        ]
        self.changes = AppendTable(
            table, StructType([*metadata_fields, *self._row_type])
        )

    def record(self, commit: Commit) -> None:
        """Append one row per changed key: the after image, or the before image for a delete."""
        before = self._row("before")
        after = self._row("after")
        change_kind = (
            when(expr(f"{_LIVE_AFTER} AND NOT {_LIVE_BEFORE}"), "INSERT")
            .when(expr(f"{_LIVE_BEFORE} AND NOT {_LIVE_AFTER}"), "DELETE")
            .when(expr(_LIVE_AFTER) & self._differ(before, after), "UPDATE")
        )
        classified = self._dimension.state.changes(commit).select(
            expr(_build_batch_no_expr(commit)),
            change_kind.alias("change_kind"),
            when(expr(_LIVE_AFTER), after).otherwise(before).alias("row"),
        )
        changed = classified.filter("change_kind IS NOT NULL").select(
            BATCH_NO, "change_kind", "row.*"
        )
        self.changes.write(changed, commit.batch)

    def _row(self, side: str) -> Column:
        return struct(*[f"{side}.{name}" for name in quoted(self._row_type.names)])

    def _differ(self, before: Column, after: Column) -> Column:
        if is_orderable(self._row_type):
            return before != after
        return to_json(before) != to_json(after)


class CorrectionFeed:
    """A feed of the retroactive corrections that late events make to a Type 2 dimension."""

    def __init__(self, dimension: HistoryDimension, table: Table):
        self._dimension = dimension
        corrections = dimension.table.read().selectExpr(
            f"0L AS {BATCH_NO}",
            *quoted(dimension.spec.keys),
            START_AT,
            "'' AS correction",
            f"{END_AT} AS old_end_at",
            f"{END_AT} AS new_end_at",
        )
        self.corrections = AppendTable(table, corrections.schema)

    def record(self, commit: Commit) -> None:
        """Append the versions that the batch backfilled, shortened or removed.

        Adding versions after a key's latest event, which closes its open version, does not count
        as a correction.
        """
        state = self._dimension.state
        keys = self._dimension.spec.keys
        written = state.written_by(commit).select(
            *quoted(keys), SEQUENCE, DELETED, END_AT
        )
        pruning = self._dimension.reach_of(written)
        previously_open = state.unmerged(
            f"{END_AT} IS NULL AND {pruning.buckets}", before=commit
        )
        if not pruning.bulk:
            previously_open = filter_likely_matches(previously_open, written, keys)
        max_sequences = previously_open.groupBy(*quoted(keys)).agg(
            F.max(SEQUENCE).alias("__highest")
        )
        retroactive = salted_join(written, max_sequences, keys, "inner").filter(
            f"{SEQUENCE} < __highest OR ({SEQUENCE} = __highest AND {DELETED})"
        )
        correction_expr = f"""CASE
            WHEN {_LIVE_BEFORE} AND NOT {_LIVE_AFTER} THEN 'removed'
            WHEN {_LIVE_BEFORE} AND after.{END_AT} < before.{END_AT} THEN 'shortened'
            WHEN {_LIVE_AFTER} AND NOT {_LIVE_BEFORE} THEN 'backfilled'
        END"""
        corrections = state.changes(
            commit, cut_lineage(retroactive), pruning
        ).selectExpr(
            _build_batch_no_expr(commit),
            *quoted(keys),
            f"{SEQUENCE} AS {START_AT}",
            f"{correction_expr} AS correction",
            f"if({_LIVE_BEFORE}, before.{END_AT}, NULL) AS old_end_at",
            f"if({_LIVE_AFTER}, after.{END_AT}, NULL) AS new_end_at",
        )
        self.corrections.write(
            corrections.filter("correction IS NOT NULL"), commit.batch
        )


class IncrementalCounts:
    """Incrementally maintained row counts per group for a Type 1 dimension.

    Each batch rewrites all the counts, so group by low-cardinality columns.
    """

    def __init__(
        self,
        dimension: LatestDimension,
        table: Table,
        by: Sequence[str],
        count: str = "members",
    ):
        self._dimension = dimension
        self._by = list(by)
        self._count = quote(count)
        counts = dimension.table.read().selectExpr(*quoted(by), f"0L AS {self._count}")
        self.counts = AppendTable(table, counts.schema)

    def record(self, commit: Commit) -> None:
        """Count the whole dimension on the first call, then update the counts incrementally."""
        if self.counts.version:
            counts = self._adjusted_groups(commit)
        else:
            snapshot = self._dimension.read(as_of=commit)
            counts = snapshot.groupBy(*quoted(self._by)).agg(
                expr(f"count(*) AS {self._count}")
            )
        self.counts.replace(counts, commit.batch)

    def _adjusted_groups(self, commit: Commit) -> DataFrame:
        """For each changed row, decrement its old group's count and increment its new group's."""
        group_cols = quoted(self._by)
        count_col = self._count

        def build_delta_expr(side: str, live_predicate: str, delta: int) -> str:
            group_sql = ", ".join(f"{side}.{name}" for name in group_cols)
            return f"struct({group_sql}, if({live_predicate}, {delta}L, 0L) AS {count_col})"

        decrement = build_delta_expr("before", _LIVE_BEFORE, -1)
        increment = build_delta_expr("after", _LIVE_AFTER, 1)
        changes = self._dimension.state.changes(commit)
        return (
            changes.selectExpr(f"inline(array({decrement}, {increment}))")
            .unionByName(self.counts.read())
            .groupBy(*group_cols)
            .agg(expr(f"sum({count_col}) AS {count_col}"))
            .filter(f"{count_col} != 0")
        )


def _build_batch_no_expr(commit: Commit) -> str:
    return f"{commit.batch.number}L AS {BATCH_NO}"
