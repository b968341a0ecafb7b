"""User-defined rule sets stored in a table, one row per rule.

Each set is accepted or rejected as a whole, independently of the others. A set is rejected if any
of its rules is invalid: either the rule fails validation before any data is read, or it raises a
runtime error on some row, as ``state > 5`` does on a non-numeric state.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

from dimweave.quality.engine import CheckResults
from dimweave.quality.rules import REGEX, SQL, Rule, find_rule_problems
from dimweave.sources.catalog import create_empty_df, create_local_df

APPLIED = "applied"
INVALID = "invalid"
SET_REJECTED = "set_rejected"

# Rules beyond this limit run in additional passes over the table, to keep each query plan small.
RULES_PER_PASS = 200

ARGUMENTS = ("column", "regex", "expression", "msg", "columns")
RULE_COLUMNS = """rule_id bigint, rule_set string, target_table string, rule_name string,
    criticality string, check_kind string, arg_column string, arg_regex string,
    arg_expression string, arg_msg string, arg_columns array<string>"""

_logger = logging.getLogger(__name__)


@dataclass
class _StoredRule:
    rule_id: int
    rule_set: str
    target: str
    rule: Rule
    problems: list[str]
    counts: tuple[int, int] | None = None


class RuleSets:
    """Stored rules, validated against the schemas of ``tables`` without reading their rows.

    ``rejections`` maps each rule set rejected so far to its rejection reasons.
    """

    def __init__(self, rules: DataFrame, tables: Mapping[str, DataFrame]):
        self._spark = rules.sparkSession
        self._tables = tables
        empty_dfs = {
            name: create_empty_df(self._spark, df.schema) for name, df in tables.items()
        }
        # Collect to the driver: rules are hand-written config used to build plan expressions.
        self._stored = [
            _validate_stored_rule(row, empty_dfs) for row in rules.collect()
        ]
        self.rejections: dict[str, list[str]] = {}
        for stored in self._stored:
            self._reject_for_problems(stored)

    def findings(self, target: str) -> DataFrame:
        """Return one row per violation in ``target``, with ``rule_id``, criticality and message.

        SQL and regex rules are first run on all rows, so their runtime errors cannot fail the
        returned query.
        """
        self._count(target, only=(SQL, REGEX))
        batches = list(batched(self._standing(target), RULES_PER_PASS)) or [()]
        df = reduce(
            DataFrame.union,
            [self._check(target, batch).findings() for batch in batches],
        )
        return df.selectExpr("bigint(rule_name) AS rule_id", "* EXCEPT (rule_name)")

    def metrics(self) -> DataFrame:
        """Return each rule's ``status``, with a ``reason`` if invalid and row counts if applied."""
        for target in self._tables:
            self._count(target)
        schema = """rule_id bigint, rule_set string, status string, reason string,
            checked_rows bigint, failed_rows bigint"""
        rows = [(s.rule_id, s.rule_set, *self._outcome(s)) for s in self._stored]
        return create_local_df(self._spark, rows, schema)

    def _outcome(self, stored: _StoredRule) -> tuple:
        if stored.problems:
            return INVALID, "; ".join(stored.problems), None, None
        if stored.rule_set in self.rejections:
            return SET_REJECTED, None, None, None
        return APPLIED, None, *stored.counts

    def _reject_for_problems(self, stored: _StoredRule) -> None:
        for problem in stored.problems:
            reason = f"rule {stored.rule_id}: {problem}"
            self.rejections.setdefault(stored.rule_set, []).append(reason)
            _logger.warning("rule set %s is rejected: %s", stored.rule_set, reason)

    def _standing(self, target: str) -> Iterator[_StoredRule]:
        return (
            s
            for s in self._stored
            if s.target == target and s.rule_set not in self.rejections
        )

    def _check(self, target: str, rules: Sequence[_StoredRule]) -> CheckResults:
        return CheckResults(self._tables[target], [stored.rule for stored in rules])

    def _count(self, target: str, only: Collection[str] | None = None) -> None:
        """Evaluate the pending rules, optionally restricted to the check functions in ``only``."""
        pending_rules = [s for s in self._standing(target) if s.counts is None]
        selected_rules = [
            s for s in pending_rules if only is None or s.rule.function in only
        ]
        for batch in batched(selected_rules, RULES_PER_PASS):
            self._count_together(target, batch)

    def _count_together(self, target: str, rules: Sequence[_StoredRule]) -> None:
        """Count failures in one pass. On an error, bisect the rules to isolate those that raise."""
        try:
            rows = self._check(target, rules).failures_per_rule().collect()
        except (PySparkException, Py4JJavaError) as error:
            if len(rules) > 1:
                self._count_together(target, rules[: len(rules) // 2])
                self._count_together(target, rules[len(rules) // 2 :])
                return
            # A table or cluster failure also fails this scan, so the rule is not marked invalid.
            self._tables[target].write.format("noop").mode("append").save()
            rules[0].problems.append(
                str(getattr(error, "java_exception", error)).splitlines()[0]
            )
            self._reject_for_problems(rules[0])
            return
        counts = {name: (checked, failed) for name, checked, failed in rows}
        for stored in rules:
            stored.counts = counts[stored.rule.name]


def _validate_stored_rule(row: Row, empty_dfs: Mapping[str, DataFrame]) -> _StoredRule:
    # User-supplied rule names may not be unique, so use the rule ID as the name.
    arguments = {name: row[f"arg_{name}"] for name in ARGUMENTS}
    rule = Rule(str(row.rule_id), row.criticality, row.check_kind, arguments)
    problems = find_rule_problems(rule, empty_dfs.get(row.target_table))
    if row.target_table not in empty_dfs:
        problems.append(f"unknown table {row.target_table!r}")
    return _StoredRule(row.rule_id, row.rule_set, row.target_table, rule, problems)
