"""Infer candidate data quality rules from a mostly clean table.

A rule is suggested when its failure rate is within ``tolerance``, so a few bad records do not
prevent it from being found. Spark aggregates the table into a few statistics per column, which are
used to generate candidates; the rule engine then counts exactly how many rows fail each. If a
column is empty by design for one category of row (e.g. attributes of a delete), it is exempt there.

Patterns are inferred from *shapes* (character-class masks). ``Ab-12`` has the shape ``Aa-99``,
which suits codes, and the loose shape ``a-9``, where a word of any script and length is one symbol.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, combinations, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from dimweave.functions.columns import all_present, is_orderable, quote, quoted
from dimweave.functions.text import LOOSE_EMAIL, is_full_match
from dimweave.quality.engine import check
from dimweave.quality.profile import value_counts
from dimweave.quality.rule_sets import ARGUMENTS, RULE_COLUMNS
from dimweave.quality.rules import (
    ERROR,
    NOT_EMPTY,
    NOT_NULL,
    REGEX,
    SQL,
    UNIQUE,
    WARN,
    Rule,
)
from dimweave.runtime import run_concurrently
from dimweave.sources.catalog import create_local_df

# Margin for underestimation in the approximate distinct counts used to preselect keys.
_SKETCH_ERROR = 0.05

# Symbol-to-regex mappings for the two shape types, strictest first.
_SHAPE_CHAR_CLASSES = {
    "shape": {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"},
    "loose_shape": {"a": r"[\p{L}\p{M}]+", "9": "[0-9]+"},
}


class Suggestion(NamedTuple):
    """A candidate rule with its checked and failed row counts on the source table."""

    rule: Rule
    checked_rows: int
    failed_rows: int


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds a rule must meet to be suggested.

    Args:
        tolerance: Maximum fraction of rows that may fail a suggested rule.
        error_tolerance: Failure rate above which a rule is downgraded to a warning.
        min_share: Minimum relative frequency of an allowed value or shape within its column.
        min_rows: Minimum row count for a pattern, and minimum average count per allowed value.
        min_lift: Minimum ratio of a column's missing rate in an exempt category to that elsewhere.
    """

    tolerance: float = 0.1
    error_tolerance: float = 0.01
    min_share: float = 0.01
    min_rows: int = 20
    min_lift: float = 10.0


def suggest_rules(
    rows: DataFrame, evidence: SuggestionThresholds = SuggestionThresholds()
) -> list[Suggestion]:
    """Suggest required, unique (one or two columns), allowed-value, regex and positivity rules."""
    row_suggestions, key_suggestions = run_concurrently(
        rows.sparkSession,
        lambda: _evaluate_candidates(
            rows, _generate_row_rules(rows, evidence), evidence
        ),
        lambda: _suggest_unique_keys(rows, evidence),
    )
    return row_suggestions + key_suggestions


def suggest_rule_sets(
    tables: Mapping[str, DataFrame],
    evidence: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Suggest one rule set per table in ``RuleSets`` format, with checked and failed row counts."""
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, *[partial(suggest_rules, df, evidence) for df in tables.values()]
    )
    records = []
    for target, suggestions in zip(tables, results):
        for rule, checked_rows, failed_rows in suggestions:
            metadata = (
                len(records) + 1,
                f"suggested_{target}",
                target,
                rule.name,
                rule.criticality,
            )
            arguments = [rule.arguments.get(name) for name in ARGUMENTS]
            records.append(
                (*metadata, rule.function, *arguments, checked_rows, failed_rows)
            )
    return create_local_df(
        spark, records, f"{RULE_COLUMNS}, checked_rows bigint, failed_rows bigint"
    )


def _evaluate_candidates(
    rows: DataFrame, candidates: Iterable[Rule], evidence: SuggestionThresholds
) -> list[Suggestion]:
    """Return candidates within ``tolerance``; those above ``error_tolerance`` become warnings."""
    rules = {rule.name: rule for rule in candidates}
    results = (
        check(rows, list(rules.values())).failures_per_rule().collect() if rules else []
    )

    def adjust_criticality(rule: Rule, failure_rate: float) -> Rule:
        return (
            rule
            if failure_rate <= evidence.error_tolerance
            else replace(rule, criticality=WARN)
        )

    return [
        Suggestion(
            adjust_criticality(rules[name], failed_rows / row_count),
            row_count,
            failed_rows,
        )
        for name, row_count, failed_rows in sorted(results)
        if row_count and failed_rows <= evidence.tolerance * row_count
    ]


def _generate_row_rules(
    rows: DataFrame, evidence: SuggestionThresholds
) -> Iterator[Rule]:
    """Yield allowed-value or regex rules for string columns, then required and positivity rules."""
    coverage, categories = 1 - evidence.tolerance, {}
    for name, format_counts in _count_frequent_formats(
        rows, evidence.min_share
    ).items():
        non_empty_count = format_counts["is_email"].total()
        values = format_counts["value"]
        if non_empty_count < evidence.min_rows:
            continue
        if values.total() >= max(
            coverage * non_empty_count, evidence.min_rows * len(values)
        ):
            categories[name] = sorted(values)
            expression = f"{_sql_identifier(name)} IN ({', '.join(map(_sql_string_literal, categories[name]))})"
            yield Rule(f"{name}_allowed", WARN, SQL, {"expression": expression})
        elif pattern := _infer_pattern(
            format_counts, needed=coverage * non_empty_count
        ):
            arguments = {
                "column": _sql_identifier(name),
                "regex": rf"\A(?:{pattern})\z",
            }
            yield Rule(f"{name}_pattern", WARN, REGEX, arguments)
    exemptions = _find_exemptions(rows, categories, evidence)
    for field in rows.schema:
        yield _required(field, exemptions[_required(field).name])
        if isinstance(field.dataType, IntegralType):
            expression = f"{_sql_identifier(field.name)} > 0"
            yield Rule(f"{field.name}_positive", WARN, SQL, {"expression": expression})


def _required(field: StructField, exemptions: Sequence[str] = ()) -> Rule:
    """Build a rule that requires a value unless one of the SQL ``exemptions`` is true."""
    name = f"{field.name}_required"
    column = _sql_identifier(field.name)
    is_string = isinstance(field.dataType, StringType)
    if not exemptions:
        return Rule(
            name, ERROR, NOT_EMPTY if is_string else NOT_NULL, {"column": column}
        )
    has_value = (
        f"coalesce({column}, '') != ''" if is_string else f"{column} IS NOT NULL"
    )
    return Rule(name, ERROR, SQL, {"expression": " OR ".join([*exemptions, has_value])})


def _find_exemptions(
    rows: DataFrame, categories: Mapping[str, list[str]], evidence: SuggestionThresholds
) -> dict[str, list[str]]:
    """Map each required rule to SQL predicates for the categories where its failures cluster."""
    exemptions = defaultdict(list)
    required_rules = [_required(field) for field in rows.schema]
    for column, values in categories.items():
        frequent_df = rows.withColumn("__kind", col(quote(column))).filter(
            col("__kind").isin(values)
        )
        counts = sorted(
            check(frequent_df, required_rules)
            .failures_per_rule(by=["__kind"])
            .collect()
        )
        total_rows, total_failed = Counter(), Counter()
        for _, name, row_count, failed in counts:
            total_rows[name] += row_count
            total_failed[name] += failed
        for value, name, row_count, failed in counts:
            # Add-one smoothing of the baseline stops an isolated failure from causing an exemption.
            baseline_rate = (total_failed[name] - failed + 1) / (
                total_rows[name] - row_count + 1
            )
            if failed / row_count >= max(
                evidence.min_lift * baseline_rate, evidence.error_tolerance
            ):
                exemptions[name].append(
                    f"{_sql_identifier(column)} <=> {_sql_string_literal(value)}"
                )
    return exemptions


def _suggest_unique_keys(
    rows: DataFrame, evidence: SuggestionThresholds
) -> list[Suggestion]:
    """Suggest nearly unique columns and pairs, excluding pairs with a fully unique column."""
    names = [field.name for field in rows.schema if is_orderable(field.dataType)]
    groups = [*combinations(names, 1), *combinations(names, 2)]
    suggestions = _evaluate_candidates(
        rows, _find_candidate_keys(rows, groups, 1 - evidence.tolerance), evidence
    )
    exact_keys = [
        set(key.rule.arguments["columns"]) for key in suggestions if not key.failed_rows
    ]
    return [
        key
        for key in suggestions
        if not any(
            exact_key < set(key.rule.arguments["columns"]) for exact_key in exact_keys
        )
    ]


def _find_candidate_keys(
    rows: DataFrame, groups: list[tuple[str, ...]], coverage: float
) -> Iterator[Rule]:
    """Yield uniqueness rules for high-cardinality column groups, using HLL sketches in one scan."""
    hashes = [when(all_present(group), xxhash64(*quoted(group))) for group in groups]
    estimates = [hll_sketch_estimate(hll_sketch_agg(key_hash)) for key_hash in hashes]
    total, *distinct_counts = rows.select(F.count("*"), *estimates).first()
    for group, count in zip(groups, distinct_counts):
        if count >= (coverage - _SKETCH_ERROR) * total:
            columns = [_sql_identifier(name) for name in group]
            yield Rule(f"{'_'.join(group)}_unique", ERROR, UNIQUE, {"columns": columns})


def _count_frequent_formats(
    rows: DataFrame, min_share: float
) -> dict[str, dict[str, Counter]]:
    """Count rows by frequent value, frequent shape and email match for each string column.

    A value or shape must cover ``min_share`` of the non-empty rows, so at most ``1 / min_share``
    of each are collected to the driver per column.
    """
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        return {}
    value = col("value")
    formats = {
        format_name: _text_to_shape(value, symbols)
        for format_name, symbols in _SHAPE_CHAR_CLASSES.items()
    }
    formats["is_email"] = is_full_match(value, LOOSE_EMAIL).cast("string")
    non_empty_counts = rows.select(
        *[count_if(col(name) != "") for name in quoted(string_columns)]
    ).first()
    min_counts = map_from_arrays(
        lit(string_columns), lit([min_share * count for count in non_empty_counts])
    )
    frequent_df = (
        value_counts(rows.select(*quoted(string_columns)))
        .filter(value != "")
        .withColumns(formats)
        .unpivot(["column_name", "count"], ["value", *formats], "form", "text")
        .groupBy("column_name", "form", "text")
        .agg(F.sum("count").alias("rows"))
        .filter(
            (col("rows") >= min_counts[col("column_name")])
            | (col("form") == "is_email")
        )
    )
    counts_by_column = defaultdict(lambda: defaultdict(Counter))
    for row in sorted(frequent_df.collect()):
        counts_by_column[row.column_name][row.form][row.text] = row.rows
    return counts_by_column


def _infer_pattern(format_counts: Mapping[str, Counter], needed: float) -> str | None:
    """Infer a regex covering ``needed`` rows: email first, then the fewest, strictest shapes."""
    if format_counts["is_email"]["true"] >= needed:
        return LOOSE_EMAIL
    for format_name, symbols in _SHAPE_CHAR_CLASSES.items():
        shapes = [shape for shape, _ in format_counts[format_name].most_common()]
        for num_shapes, covered_rows in enumerate(
            accumulate(map(format_counts[format_name].get, shapes)), start=1
        ):
            if covered_rows >= needed:
                return "|".join(
                    _shape_to_regex(shape, symbols) for shape in shapes[:num_shapes]
                )
    return None


def _text_to_shape(text: Column, symbols: Mapping[str, str]) -> Column:
    for symbol, pattern in symbols.items():
        text = regexp_replace(text, pattern, symbol)
    return text


def _shape_to_regex(shape: str, symbols: Mapping[str, str]) -> str:
    runs = [(symbol, len(list(run))) for symbol, run in groupby(shape)]
    return "".join(
        symbols.get(symbol, re.escape(symbol)) + (f"{{{length}}}" if length > 1 else "")
        for symbol, length in runs
    )


def _sql_identifier(name: str) -> str:
    return name if re.fullmatch(r"[a-zA-Z_][a-zA-Z0-9_]*", name) else quote(name)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
