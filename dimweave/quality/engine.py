"""Apply quality rules to a DataFrame, deriving all results from one failure flag per rule."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from dimweave.functions.columns import all_present, quoted
from dimweave.operators.key_filter import flag_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.quality.rules import ERROR, UNIQUE, WARN, Rule, validate_rules
from dimweave.runtime import ScratchSpace, cut_lineage

Store = Callable[[DataFrame], DataFrame]

ERRORS = "_errors"
WARNINGS = "_warnings"

_FINDINGS_COLUMNS = {ERROR: ERRORS, WARN: WARNINGS}


def check(df: DataFrame, rules: Sequence[Rule]) -> CheckResults:
    """Validate ``rules`` against the schema of ``df`` without reading data, then apply them."""
    validate_rules(df.sparkSession, rules, df.schema, streaming=df.isStreaming)
    return CheckResults(df, rules)


@dataclass(frozen=True)
class CheckResults:
    """The results of applying already validated ``rules`` to ``rows``.

    Row-level rules are evaluated in a single projection. Each uniqueness rule adds a join with
    its duplicate keys, which are computed once and shared by all results.
    """

    rows: DataFrame
    rules: Sequence[Rule]
    stored_flags: DataFrame | None = None

    def valid(self) -> DataFrame:
        """Return the rows that pass every error rule, with only their original columns."""
        return self._flagged.filter(f"NOT {self._any(ERROR)}").drop(*self._flags)

    def annotated(self) -> DataFrame:
        """Return all rows with ``_errors`` and ``_warnings`` as arrays of rule name and message."""
        return self._annotate(self._flagged)

    def quarantined(self) -> DataFrame:
        """Return the annotated rows that fail any rule. Rows with only warnings are also valid."""
        return self._annotate(self._flagged.filter(self._any(ERROR, WARN)))

    def findings(self) -> DataFrame:
        """Return one row per rule violation with ``rule_name``, ``criticality`` and ``message``."""
        failures = inline(self._failed(("name", "criticality", "message"), ERROR, WARN))
        return (
            self._flagged.filter(self._any(ERROR, WARN))
            .select("*", failures.alias("rule_name", "criticality", "message"))
            .drop(*self._flags)
        )

    def metrics(self) -> DataFrame:
        """Count the input, valid, error and warning rows, and the failures per rule.

        Returns ``(metric, row_count)`` rows.
        """
        conditions = [
            ("input_rows", "true"),
            ("valid_rows", f"NOT {self._any(ERROR)}"),
            ("error_rows", self._any(ERROR)),
            ("warning_rows", self._any(WARN)),
            *[(rule.name, flag) for flag, rule in self._flags.items()],
        ]
        counts = _count_condition_hits(
            self._flagged, [(name, F.expr(expr)) for name, expr in conditions]
        )
        return counts.selectExpr("__name AS metric", "__hits AS row_count")

    def evaluated(self, scratch: ScratchSpace) -> CheckResults:
        """Return results backed by materialized flags, so reusing them does not repeat the joins.

        Without uniqueness rules, returns ``self``: row-level flags are cheaper to recompute.
        """
        if all(rule.function != UNIQUE for rule in self.rules):
            return self
        return replace(
            self, stored_flags=scratch.store(self._with_flags(scratch.store))
        )

    def failures_per_rule(self, by: Sequence[str] = ()) -> DataFrame:
        """Return ``(rule_name, row_count, failed_rows)`` per rule, grouped by the ``by`` columns.

        Rules are counted independently, so duplicate keys need not be joined back to the rows.
        """
        conditions = [
            (rule.name, lit(False) if rule.function == UNIQUE else rule.fails())
            for rule in self.rules
        ]
        counts = [_count_condition_hits(self.rows, conditions, by)]
        counts += [
            _count_duplicates(self.rows, r, by)
            for r in self.rules
            if r.function == UNIQUE
        ]
        return (
            reduce(DataFrame.unionByName, counts)
            .groupBy(*quoted(by), col("__name").alias("rule_name"))
            .agg(
                F.sum("__rows").alias("row_count"), F.sum("__hits").alias("failed_rows")
            )
        )

    @cached_property
    def _flags(self) -> dict[str, Rule]:
        return {f"__failed_{index}": rule for index, rule in enumerate(self.rules)}

    @cached_property
    def _flagged(self) -> DataFrame:
        return (
            self._with_flags(cut_lineage)
            if self.stored_flags is None
            else self.stored_flags
        )

    def _with_flags(self, materialize: Store) -> DataFrame:
        df = self.rows.withColumns(
            {
                flag: rule.fails()
                for flag, rule in self._flags.items()
                if rule.function != UNIQUE
            }
        )
        unique_rules = {
            flag: rule for flag, rule in self._flags.items() if rule.function == UNIQUE
        }
        return (
            self._flag_duplicates(df, unique_rules, materialize) if unique_rules else df
        )

    def _flag_duplicates(
        self, df: DataFrame, rules_by_flag: dict[str, Rule], materialize: Store
    ) -> DataFrame:
        """Flag rows that are duplicates on a rule's key columns, ignoring keys that contain a null.

        A window count would send all rows of a key to one task, so keys are partially aggregated
        before the shuffle instead. A Bloom filter of the duplicate keys rules out most rows without
        a shuffle, even if there are too many keys to broadcast. Only the remaining candidates are
        joined with the duplicate keys.
        """
        joins = []
        for flag, rule in rules_by_flag.items():
            keys = _unique_key_columns(rule)
            keys_df = self.rows.withColumns(keys).select(*keys)
            counts = keys_df.filter(all_present(keys)).groupBy(*keys).count()
            duplicates = materialize(
                counts.filter("count > 1").select(*keys, lit(True).alias(flag))
            )
            df = flag_likely_matches(
                df.withColumns(keys), duplicates, [*keys], flag
            ).drop(*keys)
            joins.append((flag, keys, keys_df, duplicates))
        is_candidate = F.expr(" OR ".join(rules_by_flag))
        candidates = df.filter(is_candidate)
        for flag, keys, keys_df, duplicates in joins:
            keyed_df = candidates.drop(flag).withColumns(keys)
            joined_df = salted_join(
                keyed_df, duplicates, [*keys], "left", sampled=keys_df
            )
            candidates = joined_df.withColumn(flag, isnotnull(flag)).drop(*keys)
        return df.filter(~is_candidate).union(candidates)

    def _any(self, *criticalities: str) -> str:
        flags = [
            flag
            for flag, rule in self._flags.items()
            if rule.criticality in criticalities
        ]
        return f"({' OR '.join(flags) or 'false'})"

    def _failed(self, fields: Sequence[str], *criticalities: str) -> Column:
        """Build an array with a struct of ``fields`` for each failed rule."""
        failure_structs = [
            when(col(flag), struct(*[lit(getattr(rule, name)) for name in fields]))
            for flag, rule in self._flags.items()
            if rule.criticality in criticalities
        ]
        fields_ddl = ", ".join(f"{field} string" for field in fields)
        return array_compact(
            array(*failure_structs).cast(f"array<struct<{fields_ddl}>>")
        )

    def _annotate(self, flagged_df: DataFrame) -> DataFrame:
        fields = ("name", "message")
        findings = {
            column: self._failed(fields, level)
            for level, column in _FINDINGS_COLUMNS.items()
        }
        return flagged_df.withColumns(findings).drop(*self._flags)


def _unique_key_columns(rule: Rule) -> dict[str, Column]:
    """Map top-level aliases to a uniqueness rule's key columns, which may be nested fields."""
    return {
        f"__unique_{n}": col(name) for n, name in enumerate(rule.arguments["columns"])
    }


def _count_condition_hits(
    df: DataFrame, conditions: Sequence[tuple[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows matching each condition per group, in a single aggregation.

    Returns the condition's ``__name``, its match count ``__hits`` and the group size ``__rows``.
    """
    counts = [struct(lit(name), count_if(condition)) for name, condition in conditions]
    counts_array = array(*counts).cast("array<struct<__name string, __hits bigint>>")
    return (
        df.groupBy(*quoted(by))
        .agg(count("*").alias("__rows"), counts_array.alias("__counts"))
        .select(*quoted(by), "__rows", inline("__counts"))
    )


def _count_duplicates(df: DataFrame, rule: Rule, by: Sequence[str]) -> DataFrame:
    """Count a uniqueness rule's failures, with the same columns as :func:`_count_condition_hits`.

    Duplicates of a key may span several groups.
    """
    keys = _unique_key_columns(rule)
    counts = (
        df.withColumns(keys)
        .filter(all_present(keys))
        .groupBy(*keys, *quoted(by))
        .agg(count("*").alias("__copies"))
    )
    total_per_key = (
        F.sum("__copies").over(Window.partitionBy(*keys)) if by else col("__copies")
    )
    return (
        counts.withColumn("__overall", total_per_key)
        .filter("__overall > 1")
        .groupBy(*quoted(by))
        .agg(F.sum("__copies").alias("__hits"))
        .withColumns({"__name": lit(rule.name), "__rows": lit(0)})
    )
