"""Tests for rule sets stored in a table and rule sets inferred from data."""

import re
from collections import Counter
from operator import itemgetter

import pytest

from dimweave import check
from dimweave.customers import FEED_COLUMNS
from dimweave.jobs import quality
from dimweave.jobs.inputs import read_table
from dimweave.quality import rule_sets
from dimweave.quality.rule_sets import RULE_COLUMNS, RuleSets
from dimweave.quality.suggest import suggest_rules
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_edge_case_tables, write_tables

FEED, CURRENT, HISTORY = quality.RULE_TARGETS


def make_rule_row(
    rule_id, rule_set, target_table, check_type, criticality="error", **arguments
):
    values = [
        arguments.get(name)
        for name in ("column", "regex", "expression", "msg", "columns")
    ]
    return (
        rule_id,
        rule_set,
        target_table,
        "a name that recurs",
        criticality,
        check_type,
        *values,
    )


STORED_RULES = [
    make_rule_row(
        1, "feed", FEED, "is_not_null", column="sequence_num", msg="no position"
    ),
    make_rule_row(2, "feed", FEED, "is_not_null_and_not_empty", "warn", column="city"),
    make_rule_row(3, "feed", FEED, "regex_match", column="customer_id", regex="U[0-9]"),
    make_rule_row(4, "feed", FEED, "sql_expression", expression="sequence_num > 0"),
    make_rule_row(
        5, "keys", FEED, "is_unique", columns=["customer_id", "sequence_num"]
    ),
    make_rule_row(6, "keys", FEED, "is_unique", columns=["email", "file_id"]),
    make_rule_row(7, "keys", CURRENT, "is_unique", columns=["customer_id"]),
    make_rule_row(8, "typo", FEED, "is_not_null", column="province"),
    make_rule_row(9, "typo", FEED, "is_not_null", column="state"),
    make_rule_row(10, "lost", "another_table", "is_not_null", column="state"),
    make_rule_row(11, "lost", HISTORY, "is_not_null", column="state"),
    make_rule_row(12, "bracket", FEED, "regex_match", column="state", regex="[A-Z"),
]


def find_duplicate_rows(rows, *columns):
    keys = [tuple(row[name] for name in columns) for row in rows]
    counts = Counter(keys)
    return [row for row, key in zip(rows, keys) if None not in key and counts[key] > 1]


def test_stored_rule_results_match_row_by_row_reference(either, tmp_path, caplog):
    data_dir = write_tables(
        either,
        str(tmp_path),
        generate_edge_case_tables() | {"quality_rules": STORED_RULES},
    )
    feed_rows, current_rows = (
        read_table(either, data_dir, name).collect() for name in (FEED, CURRENT)
    )
    rows_with_id = [row for row in feed_rows if row.customer_id is not None]
    failures_by_rule = {
        1: [row for row in feed_rows if row.sequence_num is None],
        2: [row for row in feed_rows if not row.city],
        3: [row for row in rows_with_id if not re.search("U[0-9]", row.customer_id)],
        4: [row for row in feed_rows if row.sequence_num in (0, -1)],
        5: find_duplicate_rows(feed_rows, "customer_id", "sequence_num"),
        6: find_duplicate_rows(feed_rows, "email", "file_id"),
    }
    findings_df = quality.apply_rules(either, data_dir)
    get_row_key = itemgetter("customer_id", "sequence_num", "file_id")
    expected_findings = [
        (n, *get_row_key(row)) for n, rows in failures_by_rule.items() for row in rows
    ]
    assert_same_rows(findings_df.drop("criticality", "message"), expected_findings)
    labels = {
        row.rule_id: (row.criticality, row.message) for row in findings_df.collect()
    }
    assert (labels[1], labels[2]) == (
        ("error", "no position"),
        ("warn", "city is null or empty"),
    )
    assert re.search("rule set typo is rejected: rule 8: .*province", caplog.text)

    expected = [
        (n, "applied", len(feed_rows), len(rows))
        for n, rows in failures_by_rule.items()
    ]
    expected.append(
        (
            7,
            "applied",
            len(current_rows),
            len(find_duplicate_rows(current_rows, "customer_id")),
        )
    )
    rejected = {
        8: "invalid",
        9: "set_rejected",
        10: "invalid",
        11: "set_rejected",
        12: "invalid",
    }
    expected += [(n, status, None, None) for n, status in rejected.items()]
    assert_same_rows(quality.rule_catalog_metrics(either, data_dir), expected)


def test_rule_runtime_error_rejects_only_its_own_rule_set(spark, monkeypatch):
    monkeypatch.setattr(rule_sets, "RULES_PER_PASS", 3)
    versions = [("TX", -1, 2**63 - 1), (None, 1, 2)]
    history_df = create_local_df(
        spark, versions, "state string, start_at bigint, end_at bigint"
    )
    rule_rows = [
        make_rule_row(1, "sound", HISTORY, "is_not_null", column="state"),
        make_rule_row(2, "cast", HISTORY, "sql_expression", expression="state > 5"),
        make_rule_row(3, "cast", HISTORY, "is_not_null", column="state"),
        make_rule_row(
            4, "span", HISTORY, "sql_expression", expression="end_at - start_at >= 1000"
        ),
        make_rule_row(5, "dice", HISTORY, "sql_expression", expression="rand() < 2"),
        make_rule_row(6, "who", HISTORY, "is_not_null", column="user"),
        make_rule_row(7, "when", HISTORY, "is_unique", columns=["current_date"]),
        make_rule_row(8, "sound", HISTORY, "sql_expression", expression="start_at > 0"),
    ]

    def load_rule_sets():
        return RuleSets(
            create_local_df(spark, rule_rows, RULE_COLUMNS), {HISTORY: history_df}
        )

    assert_same_rows(
        load_rule_sets().findings(HISTORY).select("rule_id", "start_at"),
        [(1, 1), (8, -1)],
    )
    metrics = {row.rule_id: row for row in load_rule_sets().metrics().collect()}
    valid_rule_statuses = {1: "applied", 3: "set_rejected", 8: "applied"}
    expected_statuses = dict.fromkeys(range(1, 9), "invalid") | valid_rule_statuses
    assert {n: row.status for n, row in metrics.items()} == expected_statuses
    assert "CAST_INVALID_INPUT" in metrics[2].reason and "OVERFLOW" in metrics[4].reason


def test_table_read_error_propagates_instead_of_invalidating_rules(spark):
    unreadable_df = spark.range(1).selectExpr(
        "if(id < 0, id, raise_error('disk on fire')) AS n"
    )
    rule_rows = [make_rule_row(1, "sound", FEED, "is_not_null", column="n")]
    with pytest.raises(Exception, match="disk on fire"):
        RuleSets(
            create_local_df(spark, rule_rows, RULE_COLUMNS), {FEED: unreadable_df}
        ).metrics()


@pytest.fixture(scope="module")
def orders(spark):
    """Return order lines with a few invalid rows. The email addresses are synthetic."""
    sizes = ["it's big", "back\\slash", "S"]
    rows = [
        (f"OR-{n // 4:04d}", n % 4 + 1, sizes[n % 3], f"user{n // 8}@x.example", None)
        for n in range(400)
    ]
    rows += [(None, -1, "huge", "nobody", "fragile")] * 3
    schema = "`order id` string, line int, size string, email string, note string"
    return create_local_df(spark, rows, schema)


def test_suggested_rules_match_data_profile_and_flag_invalid_rows(orders):
    rules = [suggestion.rule for suggestion in suggest_rules(orders)]
    required_rules = {
        f"{name}_required" for name in ("order id", "line", "size", "email")
    }
    other_rules = {"order id_line_unique", "line_positive", "size_allowed"}
    pattern_rules = {"order id_pattern", "email_pattern"}
    assert {rule.name for rule in rules} == required_rules | other_rules | pattern_rules
    findings_df = check(orders, rules).findings()
    assert findings_df.filter("note IS NULL").isEmpty()
    failed_rules = {row.rule_name for row in findings_df.collect()}
    assert failed_rules == {
        "order id_required",
        "line_positive",
        "size_allowed",
        "email_pattern",
    }


def test_suggested_rule_sets_run_unmodified_and_match_reported_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    suggested_df = quality.suggest_quality_rules(spark, data_dir)
    rules_df = suggested_df.select(*create_local_df(spark, [], RULE_COLUMNS).columns)
    tables = {name: read_table(spark, data_dir, name) for name in (FEED, CURRENT)}
    columns = ["rule_id", "checked_rows", "failed_rows"]
    assert_same_rows(
        RuleSets(rules_df, tables).metrics().select(columns),
        suggested_df.select(columns),
    )
    table_rule_pairs = {
        (row.target_table, row.rule_name) for row in suggested_df.collect()
    }
    assert {
        (FEED, "operation_allowed"),
        (CURRENT, "customer_id_unique"),
    } <= table_rule_pairs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_suggested_feed_rules_detect_unique_key_and_allow_deletes(
    spark, data_root, scale
):
    feed_df = read_table(spark, f"{data_root}/{scale}", FEED).select(*FEED_COLUMNS)
    rules = {
        suggestion.rule.name: suggestion.rule for suggestion in suggest_rules(feed_df)
    }
    assert "customer_id_sequence_num_unique" in rules
    assert (
        rules["city_required"]
        .arguments["expression"]
        .startswith("operation <=> 'DELETE' OR")
    )
    deletes_df = feed_df.filter(
        "operation = 'DELETE' AND customer_id != '' AND sequence_num IS NOT NULL"
    )
    assert_same_rows(check(deletes_df, list(rules.values())).valid(), deletes_df)


def test_suggested_rules_support_many_allowed_values(spark):
    df = spark.range(2_000).selectExpr("'code' || id % 40 AS code")
    (allowed_values_rule,) = [
        s.rule for s in suggest_rules(df) if s.rule.name == "code_allowed"
    ]
    assert allowed_values_rule.arguments["expression"].count("'code") == 40
