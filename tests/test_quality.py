"""Tests for data quality rule validation, check results and audit tables."""

import pytest

from dimweave import InvalidRules, Rule, audit_stream, audit_table, check, parse_rules
from dimweave.plans.validation import get_layer_rules
from dimweave.quality.audit import AuditTables
from dimweave.quality.rules import dump_rules
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows

SCHEMA = "id string, n int, code string"

RULES = parse_rules("""
    - name: id_given
      criticality: error
      check: {function: is_not_null_and_not_empty, arguments: {column: id}}
    - name: n_given
      criticality: warn
      check: {function: is_not_null, arguments: {column: n}}
    - name: n_positive
      criticality: error
      check: {function: sql_expression, arguments: {expression: n > 0, msg: too small}}
    - name: code_has_digit
      criticality: warn
      check: {function: regex_match, arguments: {column: code, regex: '\\d'}}
    - name: pair_unique
      criticality: error
      check: {function: is_unique, arguments: {columns: [id, n]}}
    """)

# Each case is (input row, expected errors, expected warnings).
VALIDATION_CASES = [
    (("a", 1, "x1x"), [], []),
    ((" ", 1, None), [], []),
    (("A", 1, ""), [], ["code_has_digit"]),
    (("", 0, "x"), ["id_given", "n_positive"], ["code_has_digit"]),
    *[((None, 1, "1"), ["id_given"], [])] * 2,
    *[(("b", None, "1"), [], ["n_given"])] * 2,
    *[(("hot", 1, str(n // 2)), ["pair_unique"], []) for n in range(40)],
]
ROWS = [row for row, _, _ in VALIDATION_CASES]

EXPECTED_METRICS = {
    "input_rows": 48,
    "valid_rows": 5,
    "error_rows": 43,
    "warning_rows": 4,
    "id_given": 3,
    "n_given": 2,
    "n_positive": 1,
    "code_has_digit": 2,
    "pair_unique": 40,
}


def test_all_check_outputs_are_consistent(either):
    result = check(create_local_df(either, ROWS, SCHEMA), RULES)
    exprs = [
        "struct(id, n, code)",
        "_errors.name AS errors",
        "_warnings.name AS warnings",
    ]
    assert_same_rows(result.annotated().selectExpr(*exprs), VALIDATION_CASES)
    assert_same_rows(result.quarantined().selectExpr(*exprs), VALIDATION_CASES[2:])
    assert_same_rows(
        result.valid(), [row for row, errors, _ in VALIDATION_CASES if not errors]
    )
    findings = [
        (*row, name)
        for row, errors, warnings in VALIDATION_CASES
        for name in errors + warnings
    ]
    assert_same_rows(result.findings().drop("criticality", "message"), findings)
    assert dict(result.metrics().collect()) == EXPECTED_METRICS
    expected_counts = [
        (rule.name, len(ROWS), EXPECTED_METRICS[rule.name]) for rule in RULES
    ]
    assert_same_rows(result.failures_per_rule(), expected_counts)


def test_findings_use_custom_or_default_message(spark):
    findings_df = check(
        create_local_df(spark, [("", 0, "1")], SCHEMA), RULES
    ).findings()
    expected = [("error", "id is null or empty"), ("error", "too small")]
    assert_same_rows(findings_df.select("criticality", "message"), expected)


def test_duplicates_across_groups_count_as_failures_in_each_group(spark):
    df = create_local_df(
        spark, [("a", 1, "mon"), ("a", 1, "tue"), ("b", 1, "tue")], SCHEMA
    )
    counts_df = check(df, RULES[-1:]).failures_per_rule(by=["code"])
    assert_same_rows(
        counts_df, [("mon", "pair_unique", 1, 1), ("tue", "pair_unique", 2, 1)]
    )


def test_all_rows_are_valid_without_rules(spark):
    result = check(create_local_df(spark, ROWS, SCHEMA), [])
    assert_same_rows(result.valid(), ROWS)
    assert result.quarantined().isEmpty() and result.findings().isEmpty()


@pytest.mark.parametrize(
    "criticality, function, arguments",
    [
        ("fatal", "is_not_null", {"column": "id"}),
        ("error", "is_lucky", {"column": "id"}),
        ("error", "is_not_null", {}),
        ("error", "is_not_null", {"column": "elsewhere"}),
        ("error", "regex_match", {"column": "id", "regex": ""}),
        ("error", "regex_match", {"column": "id", "regex": "[a"}),
        ("error", "sql_expression", {"expression": "id < < 1"}),
        ("error", "sql_expression", {"expression": "id + 1"}),
        ("error", "sql_expression", {"expression": "count(*) > 1"}),
        ("error", "sql_expression", {"expression": "id RLIKE '[a'"}),
        ("error", "is_unique", {"columns": []}),
        ("error", "is_unique", {"columns": ["id", None]}),
        ("error", "is_unique", {"columns": ["*"]}),
        ("error", "is_unique", {"columns": ["id", "elsewhere"]}),
    ],
)
def test_invalid_rule_is_rejected_before_reading_data(
    spark, criticality, function, arguments
):
    unreadable_df = spark.range(1).selectExpr("raise_error('was read')::bigint AS id")
    with pytest.raises(InvalidRules, match="doubtful"):
        check(unreadable_df, [Rule("doubtful", criticality, function, arguments)])


@pytest.mark.parametrize(
    "text", ["", "a: b", "- [", "- just text", dump_rules(RULES[:1] * 2)]
)
def test_invalid_rule_file_is_rejected(text):
    with pytest.raises(InvalidRules):
        parse_rules(text)


def test_rule_serialization_round_trips():
    for rules in (
        RULES,
        get_layer_rules("bronze"),
        get_layer_rules("silver", 2),
        get_layer_rules("gold"),
    ):
        assert parse_rules(dump_rules(rules)) == rules


def test_audit_overwrites_rows_and_appends_metrics(namespace):
    spark = namespace.spark
    table = namespace.table("layer", "things")
    table.overwrite(create_local_df(spark, ROWS, SCHEMA))
    audit_tables = audit_table(table, RULES, "nightly", run_id="dirty")
    assert [
        result_table.name.removeprefix(table.name) for result_table in audit_tables
    ] == [
        "__dq_output",
        "__dq_quarantine",
        "__dq_metrics",
    ]
    assert_same_rows(table.read(), ROWS)
    assert audit_tables.quarantine.read().count() == 46

    table.overwrite(create_local_df(spark, ROWS[:1], SCHEMA))
    audit_table(table, RULES, "nightly", run_id="clean")
    assert_same_rows(audit_tables.output.read(), ROWS[:1])
    assert audit_tables.quarantine.read().isEmpty()
    assert dict(audit_tables.run_metrics("dirty").collect()) == EXPECTED_METRICS
    clean_metrics = dict.fromkeys(EXPECTED_METRICS, 0) | {
        "input_rows": 1,
        "valid_rows": 1,
    }
    assert dict(audit_tables.run_metrics("clean").collect()) == clean_metrics


def test_audit_stream_rejects_uniqueness_rules_before_starting(namespace):
    table = namespace.table("layer", "things")
    table.append(create_local_df(namespace.spark, ROWS, SCHEMA))
    audit_tables = AuditTables.beside(table)
    with pytest.raises(InvalidRules, match="pair_unique"):
        audit_stream(table.read_stream(), RULES, audit_tables, "stream")
    assert not any(result_table.exists() for result_table in audit_tables)
