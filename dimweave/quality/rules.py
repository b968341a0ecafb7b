r"""Declarative quality rules, validated before any data is read.

A rule file is a YAML list::

    - name: position_plausible
      criticality: error            # or warn
      check:
        function: sql_expression
        arguments: {expression: sequence_num > 0, msg: the log starts at 1}

Like a SQL ``CHECK`` constraint, a rule passes when it evaluates to null; only the two not-null
checks fail on nulls. Patterns are Java regular expressions that may match anywhere in a value;
anchor them with ``\A`` and ``\z``, because ``$`` allows a trailing newline. Predicates must be
deterministic. They run under the session's ANSI mode, so use ``try_cast`` and ``try_divide`` on
values that may be invalid.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from typing import Any

import yaml
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.types import StructType

from dimweave.functions.columns import is_true
from dimweave.sources.catalog import create_empty_df

ERROR = "error"
WARN = "warn"

NOT_NULL = "is_not_null"
NOT_EMPTY = "is_not_null_and_not_empty"
REGEX = "regex_match"
SQL = "sql_expression"
UNIQUE = "is_unique"

# Each check function's required arguments, and the default message for rules without a ``msg``.
_CHECKS = {
    NOT_NULL: (("column",), "{column} is null"),
    NOT_EMPTY: (("column",), "{column} is null or empty"),
    REGEX: (("column", "regex"), "{column} does not match {regex}"),
    SQL: (("expression",), "does not hold: {expression}"),
    UNIQUE: (("columns",), "another row has the same {columns}"),
}


class InvalidRules(ValueError):
    """Raised when a rule set cannot be applied. ``problems`` lists every reason."""

    def __init__(self, problems: Sequence[str]):
        super().__init__("invalid quality rules: " + "; ".join(problems))
        self.problems = list(problems)


@dataclass(frozen=True)
class Rule:
    """A named check. Failing an error rule makes a row invalid; warnings are only reported."""

    name: str
    criticality: str
    function: str
    arguments: Mapping[str, Any]

    @property
    def message(self) -> str:
        """The failure message: the ``msg`` argument, or the check function's default."""
        msg = self.arguments.get("msg")
        return (
            _CHECKS[self.function][1].format_map(self.arguments)
            if msg is None
            else str(msg)
        )

    def fails(self) -> Column:
        """Return a non-null boolean column that is true for rows that fail the rule.

        Raises :class:`InvalidRules` for uniqueness rules, which cannot be evaluated row by row.
        """
        if self.function == UNIQUE:
            raise InvalidRules([f"{self.name}: {UNIQUE} needs the whole table"])
        if self.function == SQL:
            return is_true(~expr(self.arguments["expression"]))
        value = col(self.arguments["column"])
        if self.function == REGEX:
            return is_true(~value.cast("string").rlike(self.arguments["regex"]))
        if self.function == NOT_EMPTY:
            return ~is_true(value.cast("string") != "")
        return value.isNull()


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from a YAML document. Raises :class:`InvalidRules` if any are malformed."""
    try:
        entries = yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise InvalidRules([f"not YAML: {error}"]) from error
    return rules_from_entries(entries)


def load_bundled_rules(name: str) -> list[Rule]:
    """Load rules from one of the YAML files bundled with the library in ``rule_files``."""
    rule_file = files(__package__) / "rule_files" / f"{name}.yml"
    return parse_rules(rule_file.read_text(encoding="utf-8"))


def rules_from_entries(entries: Sequence[Mapping[str, Any]]) -> list[Rule]:
    """Build rules from a list of dictionaries in the rule file format."""
    if not isinstance(entries, (list, tuple)):
        raise InvalidRules(["expected a list of rules"])
    rules = []
    for entry in map(_as_mapping, entries):
        check = _as_mapping(entry.get("check"))
        function = check.get("function")
        arguments = _as_mapping(check.get("arguments"))
        rules.append(
            Rule(entry.get("name"), entry.get("criticality"), function, arguments)
        )
    _require_valid(rules, None)
    return rules


def dump_rules(rules: Sequence[Rule]) -> str:
    """Serialize rules to a YAML document that :func:`parse_rules` can read."""
    entries = [
        {
            "name": rule.name,
            "criticality": rule.criticality,
            "check": {"function": rule.function, "arguments": dict(rule.arguments)},
        }
        for rule in rules
    ]
    return yaml.safe_dump(entries, sort_keys=False, allow_unicode=True)


def validate_rules(
    spark: SparkSession,
    rules: Sequence[Rule],
    schema: StructType,
    streaming: bool = False,
) -> None:
    """Raise :class:`InvalidRules` if any rule is invalid for a table or stream with ``schema``."""
    _require_valid(rules, create_empty_df(spark, schema))
    if streaming and (
        unique_rules := [rule for rule in rules if rule.function == UNIQUE]
    ):
        raise InvalidRules(
            [f"{rule.name}: a stream cannot check {UNIQUE}" for rule in unique_rules]
        )


def find_rule_problems(rule: Rule, empty_df: DataFrame | None = None) -> list[str]:
    """Return a rule's validation errors, also checking it against ``empty_df``'s schema if set."""
    problems = list(_find_definition_problems(rule))
    if problems or empty_df is None:
        return problems
    try:
        _dry_run_rule(rule, empty_df)
    except PySparkException as error:
        return str(error).strip().splitlines()[:1]
    except Py4JJavaError as error:
        # A regex inside a predicate is compiled only when a task starts.
        if regex_error := re.search("PatternSyntaxException: .*", str(error)):
            return [regex_error[0]]
        raise
    return []


def _require_valid(rules: Sequence[Rule], empty_df: DataFrame | None) -> None:
    problems = [
        f"{rule.name}: {msg}"
        for rule in rules
        for msg in find_rule_problems(rule, empty_df)
    ]
    name_counts = Counter(str(rule.name) for rule in rules)
    problems += [
        f"{name}: the name is used {n} times"
        for name, n in name_counts.items()
        if n > 1
    ]
    if problems:
        raise InvalidRules(problems)


def _find_definition_problems(rule: Rule) -> Iterator[str]:
    if not _is_non_empty_string(rule.name):
        yield "a rule needs a name"
    if rule.criticality not in (ERROR, WARN):
        yield f"criticality must be {ERROR} or {WARN}, not {rule.criticality!r}"
    if not _is_non_empty_string(rule.function) or rule.function not in _CHECKS:
        yield f"unknown check function {rule.function!r}"
        return
    for name in _CHECKS[rule.function][0]:
        value = rule.arguments.get(name)
        if name == "columns":
            if not (
                isinstance(value, (list, tuple))
                and value
                and all(map(_is_non_empty_string, value))
            ):
                yield "argument columns must be a non-empty list of names"
        elif not _is_non_empty_string(value):
            yield f"argument {name} is missing or empty"


def _dry_run_rule(rule: Rule, empty_df: DataFrame) -> None:
    """Have Spark resolve and compile the rule to validate its columns, patterns and SQL."""
    if rule.function == SQL:
        # Aggregating makes Spark reject non-deterministic predicates.
        empty_df.filter(rule.arguments["expression"]).agg(
            count_if(rule.fails())
        ).collect()
        return
    # Look up columns on the DataFrame: a bare name could resolve to a function such as ``user``.
    names = (
        rule.arguments["columns"]
        if rule.function == UNIQUE
        else [rule.arguments["column"]]
    )
    columns = [empty_df[name] for name in names]
    if rule.function == UNIQUE:
        empty_df.orderBy(*columns)
    elif rule.function == REGEX:
        empty_df.select(rule.fails(), lit("").rlike(rule.arguments["regex"])).collect()
    else:
        empty_df.select(rule.fails())


def _as_mapping(value: object) -> Mapping[str, Any]:
    return value if isinstance(value, Mapping) else {}


def _is_non_empty_string(value: object) -> bool:
    return isinstance(value, str) and value != ""
