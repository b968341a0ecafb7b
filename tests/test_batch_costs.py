"""Tests that batch cost scales with affected rows, not table size, even without auto-broadcast."""

import pytest
from pyspark.sql.functions import expr, lit

from dimweave import Batch, Medallion, Namespace, Variant, audit_table
from dimweave.customers import ATTRIBUTES
from dimweave.jobs.tables import open_history_dimension
from dimweave.plans.validation import get_layer_rules
from dimweave.streaming.dedup import append_distinct
from dimweave.streaming.dimensions import SurrogateKeyDimension
from dimweave.streaming.downstream import CorrectionFeed
from tests.comparing import assert_same_rows
from tests.costs import measure_cost

EVENTS, CUSTOMERS = 400_000, 5_000


def events(spark, start, end):
    """Generate update events assigned to customers round-robin."""
    attribute_exprs = [f"'some' AS {name}" for name in ATTRIBUTES]
    key_expr = f"string(id % {CUSTOMERS}) AS customer_id"
    df = spark.range(start, end, numPartitions=2)
    return df.selectExpr(
        key_expr, *attribute_exprs, "'UPDATE' AS operation", "id AS sequence_num"
    )


def load(dimension):
    """Populate the dimension with a large commit followed by a smaller one."""
    for batch_id, bounds in enumerate(
        [(0, EVENTS - 10_000), (EVENTS - 10_000, EVENTS)]
    ):
        dimension.apply(events(dimension.table.spark, *bounds), Batch("load", batch_id))
    return dimension


@pytest.mark.parametrize("variant", Variant)
def test_single_event_shuffles_under_one_percent_of_state(large, tmp_path, variant):
    dimension = load(Medallion(Namespace.scratch(large), variant).dimension)
    event = events(large, EVENTS, EVENTS + 1)
    cost = measure_cost(
        large, lambda: dimension.apply(event, Batch("one")), tmp_path / "log"
    )
    assert 0 < cost.shuffled < CUSTOMERS / 100
    assert cost.read < EVENTS / 10


@pytest.mark.parametrize("variant", [Variant.TYPE1_SQL, Variant.TYPE2_PYTHON])
def test_gold_and_compaction_do_not_shuffle_unchanged_rows(large, tmp_path, variant):
    namespace = Namespace.scratch(large)
    medallion = Medallion(namespace, variant)
    source = namespace.table("landing", "events")

    def ingest(start, end):
        source.append(events(large, start, end))
        medallion.follow(source.read_stream())

    ingest(0, CUSTOMERS)
    ingest_cost = measure_cost(
        large, lambda: ingest(CUSTOMERS, CUSTOMERS + 1), tmp_path / "run"
    )
    assert medallion.gold.read().count() == CUSTOMERS
    rows = medallion.silver.read().collect()
    compaction_cost = measure_cost(
        large, medallion.dimension.state.compact, tmp_path / "compaction"
    )
    assert_same_rows(medallion.silver.read(), rows)
    assert max(ingest_cost.shuffled, compaction_cost.shuffled) < CUSTOMERS / 50


def test_surrogate_keys_and_corrections_skip_closed_history_despite_late_event(
    large, tmp_path
):
    namespace = Namespace.scratch(large)
    history = load(open_history_dimension(namespace, SurrogateKeyDimension))
    correction_feed = CorrectionFeed(history, namespace.table("silver", "corrections"))
    late_event = events(large, 7, 8).replace("UPDATE", "DELETE")
    batch = events(large, EVENTS, EVENTS + 300).union(late_event)

    apply_cost = measure_cost(
        large, lambda: history.apply(batch, Batch("next")), tmp_path / "applying"
    )
    commit = history.state.find(Batch("next"))
    correction_cost = measure_cost(
        large, lambda: correction_feed.record(commit), tmp_path / "noticing"
    )
    assert apply_cost.read < EVENTS / 5 and correction_cost.read < EVENTS / 2
    assert max(apply_cost.shuffled, correction_cost.shuffled) < EVENTS / 50
    corrections_df = correction_feed.corrections.read().select(
        "__START_AT", "correction"
    )
    assert_same_rows(corrections_df, [(7, "removed")])


def test_deduplication_reads_only_sequence_ranges_in_batch(namespace, tmp_path):
    spark = namespace.spark
    source = namespace.table("bronze", "events")
    target = namespace.table("bronze", "distinct")

    def deduplicate():
        append_distinct(source.read_stream(), target, position="sequence_num")

    source.append(events(spark, 0, EVENTS))
    deduplicate()
    source.append(events(spark, EVENTS - 50, EVENTS + 50).union(events(spark, 7, 8)))
    assert measure_cost(spark, deduplicate, tmp_path / "log").read < EVENTS / 20
    assert target.read().count() == EVENTS + 50


def test_audit_joins_rows_once_and_is_idempotent(large, tmp_path):
    table = Namespace.scratch(large).table("bronze", "events")
    rules = get_layer_rules("bronze")
    table.append(events(large, 0, 100_000).union(events(large, 0, 10)))
    cost = measure_cost(
        large, lambda: audit_table(table, rules, "nightly", "1"), tmp_path / "log"
    )
    # One shuffle to count the keys and another to flag the rows.
    assert cost.shuffled < 2.1 * 100_000
    metrics = audit_table(table, rules, "nightly", "1").metrics.read()
    assert (
        metrics.count() == metrics.select("metric").distinct().count() == 4 + len(rules)
    )


def test_compacting_large_batches_avoids_broadcasting_keys_and_shuffling_last_batch(
    large, tmp_path
):
    history = open_history_dimension(Namespace.scratch(large))
    history.apply(events(large, 0, 20_000), Batch("load", 0))
    history.apply(events(large, 20_000, 100_000), Batch("load", 1))
    cost = measure_cost(large, history.state.compact, tmp_path / "log")
    assert cost.fetched_bytes < 50_000
    # Only the first batch's rows and the second batch's row keys are shuffled.
    assert cost.shuffled < 110_000
    counts = history.read().selectExpr(
        "count(*)", f"count_if(__END_AT = __START_AT + {CUSTOMERS})"
    )
    assert_same_rows(counts, [(100_000, 100_000 - CUSTOMERS)])


def create_customer_updates(spark, sequence_num, n_customers=50_000):
    """Create one update event per customer at the given sequence number."""
    df = events(spark, 0, n_customers).withColumn(
        "customer_id", expr("string(sequence_num)")
    )
    return df.withColumn("sequence_num", lit(sequence_num).cast("bigint"))


@pytest.mark.parametrize("variant", [Variant.TYPE2_SQL, Variant.TYPE2_PYTHON])
def test_large_batch_keys_are_not_collected_to_driver(large, tmp_path, variant):
    history = Medallion(Namespace.scratch(large), variant).dimension
    for batch_id in range(2):
        history.apply(create_customer_updates(large, batch_id), Batch("load", batch_id))
    batch = create_customer_updates(large, 2)
    cost = measure_cost(
        large, lambda: history.apply(batch, Batch("next")), tmp_path / "log"
    )
    assert cost.fetched_bytes < 50_000
    version_counts = history.read().groupBy("__START_AT", "__END_AT").count()
    assert_same_rows(
        version_counts, [(0, 1, 50_000), (1, 2, 50_000), (2, None, 50_000)]
    )


def test_large_batch_corrections_broadcast_only_late_events(large, tmp_path):
    namespace = Namespace.scratch(large)
    history = open_history_dimension(namespace)
    correction_feed = CorrectionFeed(history, namespace.table("silver", "corrections"))
    for sequence_num in (0, 10):
        history.apply(
            create_customer_updates(large, sequence_num), Batch("load", sequence_num)
        )
    commit = history.apply(
        create_customer_updates(large, 20).union(create_customer_updates(large, 5, 1)),
        Batch("next"),
    )
    cost = measure_cost(large, lambda: correction_feed.record(commit), tmp_path / "log")
    assert cost.fetched_bytes < 50_000
    corrections_df = correction_feed.corrections.read().drop("batch_no")
    assert_same_rows(
        corrections_df, [("0", 0, "shortened", 10, 5), ("0", 5, "backfilled", None, 10)]
    )
