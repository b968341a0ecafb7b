"""Run a ten-event golden dataset through all four pipeline variants and their audits."""

import pytest

from dimweave import Medallion, Variant
from dimweave.customers import FEED_SCHEMA
from dimweave.plans.validation import validate_layers
from dimweave.sources.landing import build_json_writer
from tests.comparing import assert_same_rows

# Synthetic customers, their events in arrival order, and the expected SCD2 versions.
NAMES = {
    "C001": "Alice Nguyen",
    "C002": "Bob Carter",
    "C003": "Carol Diaz",
    "C004": "Dan Lee",
}
EVENTS = [
    ("C001", "Chicago", "IL", "INSERT", 1000),
    ("C002", "Austin", "TX", "INSERT", 1001),
    ("C003", "Denver", "CO", "INSERT", 1002),
    ("C001", "Houston", "TX", "UPDATE", 1005),
    ("C002", "Dallas", "TX", "UPDATE", 1004),
    ("C001", "Dallas", "TX", "UPDATE", 1003),
    ("C003", "Boulder", "CO", "UPDATE", 1006),
    ("C002", None, None, "DELETE", 1010),
    ("C004", "Seattle", "WA", "INSERT", 1011),
    ("C004", None, None, "DELETE", 1012),
]
EXPECTED_VERSIONS = [
    ("C001", "Chicago", 1000, 1003),
    ("C001", "Dallas", 1003, 1005),
    ("C001", "Houston", 1005, None),
    ("C002", "Austin", 1001, 1004),
    ("C002", "Dallas", 1004, 1010),
    ("C003", "Denver", 1002, 1006),
    ("C003", "Boulder", 1006, None),
    ("C004", "Seattle", 1011, 1012),
]
EXPECTED_CURRENT_ROWS = [("C001", "Houston"), ("C003", "Boulder")]


@pytest.mark.parametrize("variant", Variant)
def test_golden_feed_produces_expected_tables(spark, namespace, variant):
    rows = [
        (
            key,
            *NAMES[key].split(),
            f"{NAMES[key].lower().replace(' ', '.')}@example.com",
            *rest,
        )
        for key, *rest in EVENTS
    ]
    landing_dir = namespace.folder("landing")
    medallion = Medallion(namespace, variant)
    build_json_writer(spark.createDataFrame(rows, FEED_SCHEMA)).save(landing_dir)
    medallion.refresh(landing_dir)

    expected_silver = (
        EXPECTED_VERSIONS if variant.scd_type == 2 else EXPECTED_CURRENT_ROWS
    )
    ignored_cols = ("first_name", "last_name", "email", "state")
    assert_same_rows(medallion.silver.read().drop(*ignored_cols), expected_silver)
    assert_same_rows(medallion.gold.read().drop(*ignored_cols), EXPECTED_CURRENT_ROWS)
    row_counts = {"bronze": 10, "silver": len(expected_silver), "gold": 2}
    expected_metrics = [
        (layer, m, n)
        for layer, n in row_counts.items()
        for m in ("input_rows", "valid_rows")
    ]
    assert_same_rows(
        validate_layers(medallion).filter("row_count > 0"), expected_metrics
    )
