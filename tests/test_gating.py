"""Test that history validation quarantines only conflicts and adds little shuffle overhead."""

from dimweave import check, parse_rules
from dimweave.customers import ATTRIBUTES, CUSTOMER_CHANGES
from dimweave.operators.scd import scd2
from dimweave.plans.gating import write_validated_history
from dimweave.plans.validation import get_layer_rules
from dimweave.sources.catalog import Namespace, create_local_df
from tests.comparing import assert_same_rows
from tests.costs import measure_cost


def test_valid_event_payloads_are_shuffled_only_once(large, tmp_path):
    attribute_exprs = [
        f"sha2(concat(id, '{name}'), 256) AS {name}" for name in ATTRIBUTES
    ]
    events_df = large.range(10_000).selectExpr(
        "string(id % 2000) AS customer_id",
        *attribute_exprs,
        "'UPDATE' AS operation",
        "id sequence_num",
    )
    conflicts_df = events_df.filter("sequence_num < 10").replace("UPDATE", "DELETE")
    feed_df = events_df.union(events_df.filter("sequence_num < 50")).union(conflicts_df)
    namespace = Namespace.scratch(large)
    rules = get_layer_rules("bronze")
    baseline, validated, quarantine = (
        namespace.table("silver", n) for n in ("plain", "gated", "withheld")
    )

    expected_df = scd2(events_df.filter("sequence_num >= 10"), CUSTOMER_CHANGES)
    baseline_cost = measure_cost(
        large, lambda: baseline.overwrite(expected_df), tmp_path / "plain"
    )
    validated_cost = measure_cost(
        large,
        lambda: write_validated_history(
            feed_df, CUSTOMER_CHANGES, rules, validated, quarantine
        ),
        tmp_path / "gated",
    )
    assert_same_rows(validated.read(), baseline.read())
    assert_same_rows(
        quarantine.read().select("sequence_num"), [(n,) for n in range(10)] * 2
    )
    assert validated_cost.shuffled_bytes < 1.5 * baseline_cost.shuffled_bytes


def test_uniqueness_rules_flag_duplicates_independently_and_respect_collation(large):
    rules = parse_rules("""
        - name: code_unique
          criticality: error
          check: {function: is_unique, arguments: {columns: [code]}}
        - name: n_unique
          criticality: warn
          check: {function: is_unique, arguments: {columns: [n]}}
        """)
    values = [("a", 1.0), ("A", 2.0), ("b", 2.0), (None, 3.0), (None, 0.0), ("c", -0.0)]
    df = create_local_df(
        large, [(i, *v) for i, v in enumerate(values)], "i int, c string, n double"
    )
    df = df.selectExpr("i", "c COLLATE UTF8_LCASE AS code", "n")
    expected = [
        (0, "code_unique"),
        (1, "code_unique"),
        *[(i, "n_unique") for i in (1, 2, 4, 5)],
    ]
    assert_same_rows(check(df, rules).findings().select("i", "rule_name"), expected)
