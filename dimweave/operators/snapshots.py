"""Full snapshots of a source table, used to derive a change feed or to reconcile against one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_set,
    explode,
    get,
    isnull,
    sort_array,
    struct,
)

from dimweave.functions.columns import quote, quoted
from dimweave.operators.diff import classify_pairs
from dimweave.operators.events import END_AT, START_AT


@dataclass(frozen=True)
class Snapshots:
    """Snapshots stored in one table, each identified by the log ``position`` it was taken at.

    Rows with a null key are skipped. Duplicate keys within a snapshot resolve to the row with the
    greatest attribute values.
    """

    rows: DataFrame
    keys: Sequence[str]
    position: str

    @property
    def attributes(self) -> list[str]:
        """The columns other than the keys and the position."""
        return [
            name
            for name in self.rows.columns
            if name not in (*self.keys, self.position)
        ]

    def only(self, positions: DataFrame) -> Snapshots:
        """Filter to the snapshots taken at ``positions``, a DataFrame of the position column."""
        is_selected = array_contains(
            self._positions(positions), col(quote(self.position))
        )
        return replace(self, rows=self.rows.filter(is_selected))

    def with_those_behind(self, history: DataFrame, positions: DataFrame) -> Snapshots:
        """Reconstruct the snapshots at ``positions`` from ``history`` and union them with these."""
        rebuilt = self._in_force(history, positions).withColumnRenamed(
            "__at", self.position
        )
        return replace(
            self, rows=self.rows.union(rebuilt.select(*quoted(self.rows.columns)))
        )

    def changes(
        self, op_col: str, sequence_col: str, base: DataFrame | None = None
    ) -> DataFrame:
        """Derive change events between consecutive snapshots, starting from ``base`` if given.

        Each row is the *after* image for its own snapshot and the *before* image for the next, so
        a single aggregation compares all consecutive snapshots without a per-key window.
        """
        position = col(quote(self.position))
        positions = self._positions(self.rows)
        next_position = get(positions, array_position(positions, position).cast("int"))
        before = self._side(self.rows, next_position, "before").filter(
            position.isNotNull()
        )
        if base is not None:
            baseline = self._side(base, get(positions, 0), "before").filter(
                position.isNotNull()
            )
            before = before.union(baseline)
        diff = classify_pairs(self._pairs(before), (), ("INSERT", "DELETE", "UPDATE"))
        return diff.select(
            *quoted(self.keys),
            "after.*",
            col("kind").alias(op_col),
            position.alias(sequence_col),
        )

    def disagreements(self, history: DataFrame) -> DataFrame:
        """Return mismatches between each snapshot and the SCD Type 2 history as of its position."""
        pairs = self._pairs(
            self._side(self._in_force(history, self.rows), col("__at"), "before")
        )
        mismatch_types = ("only_snapshot", "only_dimension", "different")
        return classify_pairs(pairs, self.attributes, mismatch_types).selectExpr(
            *quoted([self.position, *self.keys]),
            "kind AS finding",
            "differing AS differing_columns",
        )

    def _positions(self, df: DataFrame) -> Column:
        """Return a sorted array of positions: one per snapshot, regardless of snapshot size."""
        return df.agg(sort_array(collect_set(quote(self.position)))).scalar()

    def _in_force(self, history: DataFrame, positions: DataFrame) -> DataFrame:
        """Explode each version into one row per position ``__at`` in its validity interval."""

        def is_active_at(position: Column) -> Column:
            return (col(START_AT) <= position) & (
                isnull(END_AT) | (position < col(END_AT))
            )

        with_positions = history.withColumn("__positions", self._positions(positions))
        return with_positions.withColumn(
            "__at", explode(F.filter("__positions", is_active_at))
        )

    def _side(self, df: DataFrame, position: Column, struct_name: str) -> DataFrame:
        values = struct(*quoted(self.attributes)).alias(struct_name)
        valid_df = df.dropna(subset=quoted(self.keys))
        return valid_df.select(
            *quoted(self.keys), position.alias(self.position), values
        )

    def _pairs(self, before: DataFrame) -> DataFrame:
        after = self._side(self.rows, col(quote(self.position)), "after")
        return (
            after.unionByName(before, allowMissingColumns=True)
            .groupBy(*quoted([*self.keys, self.position]))
            .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        )
