"""Test that incrementally loaded dimensions match a full backfill, regardless of batching."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from dimweave import Batch, HistoryDimension, LatestDimension, Namespace
from dimweave.operators import key_filter
from dimweave.operators.snapshots import Snapshots
from dimweave.plans.takeover import migrate_scd1_table, apply_snapshots, seed_history
from dimweave.sources.catalog import create_local_df
from dimweave.sources.incremental import KeyedTable
from dimweave.streaming.dedup import append_distinct
from dimweave.streaming.dimensions import SurrogateKeyDimension
from dimweave.streaming.downstream import ChangeFeed, IncrementalCounts
from tests.comparing import assert_same_rows, count_rows
from tests.feeds import (
    HISTORY_SCHEMA,
    SPEC,
    Event,
    generate_exhaustive_feed,
    create_events_df,
    history_of,
    latest_of,
    random_feed,
)

REFERENCE_MODELS = {LatestDimension: latest_of, HistoryDimension: history_of}

BATCH_SCENARIOS = {
    "every short series": generate_exhaustive_feed(),
    "hot key": [
        random_feed(1),
        random_feed(2, size=15),
        [],
        random_feed(3, copies=300),
    ],
}


def open_dimension(namespace, dimension_cls):
    return dimension_cls(
        namespace.table("silver", "things"),
        SPEC,
        create_events_df(namespace.spark, []).schema,
    )


@pytest.mark.parametrize("batches", BATCH_SCENARIOS.values(), ids=BATCH_SCENARIOS)
@pytest.mark.parametrize("kind", REFERENCE_MODELS)
def test_dimension_matches_reference_after_each_batch(either, kind, batches):
    dimension = open_dimension(Namespace.scratch(either), kind)
    applied_events = []
    for batch_id, events in enumerate(batches):
        dimension.apply(create_events_df(either, events), Batch("load", batch_id))
        applied_events += events
        assert_same_rows(dimension.table.read(), REFERENCE_MODELS[kind](applied_events))


@pytest.mark.parametrize("kind", REFERENCE_MODELS)
def test_key_filter_false_positives_are_left_unchanged(large, monkeypatch, kind):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    dimension = open_dimension(Namespace.scratch(large), kind)
    batches = [
        random_feed(1),
        [e for e in random_feed(2, size=70) if e.seq and e.seq > 4],
    ]
    for batch_id, events in enumerate(batches):
        commit = dimension.apply(
            create_events_df(large, events), Batch("load", batch_id)
        )
    assert dimension.state.written_by(commit).count() <= 2 * len(batches[1])
    assert_same_rows(dimension.read(), REFERENCE_MODELS[kind](sum(batches, [])))


@pytest.mark.parametrize("kind", REFERENCE_MODELS)
def test_redelivery_is_noop_and_compaction_preserves_tombstones(namespace, kind):
    dimension = open_dimension(namespace, kind)
    events = random_feed(seed=4)
    for batch_id, is_delete in enumerate((True, False)):
        batch_events = [event for event in events[:300] if event.deleted == is_delete]
        dimension.apply(
            create_events_df(namespace.spark, batch_events), Batch("load", batch_id)
        )
    dimension.state.compact()
    dimension.apply(create_events_df(namespace.spark, events[300:]), Batch("load", 2))
    redelivery_commit = dimension.apply(
        create_events_df(namespace.spark, events), Batch("load", 3)
    )
    assert dimension.state.written_by(redelivery_commit).isEmpty()
    assert_same_rows(dimension.read(), REFERENCE_MODELS[kind](events))


@pytest.mark.parametrize("bulk_rows", [0, 10_000], ids=["bulk", "filtered"])
def test_superseded_rows_do_not_reappear_in_bulk_or_filtered_mode(
    large, monkeypatch, bulk_rows
):
    monkeypatch.setattr(KeyedTable, "bulk_rows", lambda _: bulk_rows)
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    history = open_dimension(Namespace.scratch(large), HistoryDimension)
    applied_events = []
    sequenced_events = [
        event for event in random_feed(6, size=900) if event.seq is not None
    ]
    seq_ranges = [(-1, 3), (3, 6), (6, 9), (9, 100)]
    ordered_batches = [
        [e for e in sequenced_events if start <= e.seq < end]
        for start, end in seq_ranges
    ]
    for batch_id, events in enumerate(
        [*ordered_batches, random_feed(7, copies=300), random_feed(8, 70)]
    ):
        rows_before = set(history.state.read().collect())
        commit = history.apply(create_events_df(large, events), Batch("load", batch_id))
        applied_events += events
        assert_same_rows(history.read(), history_of(applied_events))
        assert rows_before.isdisjoint(history.state.written_by(commit).collect())


def test_late_event_for_hot_key_writes_only_two_rows(large):
    history = open_dimension(Namespace.scratch(large), HistoryDimension)
    history.apply(
        create_events_df(large, [("hot", "a", "UPDATE", 2 * n) for n in range(500)]),
        Batch("load"),
    )
    commit = history.apply(
        create_events_df(large, [("hot", "late", "UPDATE", 101)]), Batch("late")
    )
    written_df = history.state.written_by(commit).select("__sequence", "__END_AT")
    assert_same_rows(written_df, [(100, 101), (101, 102)])


@pytest.mark.parametrize("kind", REFERENCE_MODELS)
def test_table_exists_before_first_load_and_schema_evolution_is_additive(
    namespace, kind
):
    spark = namespace.spark
    dimension = open_dimension(namespace, kind)
    validity_cols = ["__START_AT", "__END_AT"] if kind is HistoryDimension else []
    assert dimension.table.read().columns == ["key", "value", *validity_cols]
    dimension.apply(
        create_events_df(spark, [("old", "a", "INSERT", 1)]), Batch("load", 0)
    )

    evolved_df = create_events_df(spark, [("new", "b", "INSERT", 2)]).withColumn(
        "extra", lit(7)
    )
    kind(dimension.table, SPEC, evolved_df.schema).apply(evolved_df, Batch("load", 1))
    assert_same_rows(
        dimension.table.read().drop(*validity_cols),
        [("old", "a", None), ("new", "b", 7)],
    )

    dimension.forget()
    with pytest.raises(ValueError, match="would lose .*extra"):
        open_dimension(namespace, kind)


def test_surrogate_key_of_superseded_version_is_not_reused(namespace):
    history = open_dimension(namespace, SurrogateKeyDimension)

    def apply_and_get_keys(*events):
        history.apply(
            create_events_df(namespace.spark, events), history.state.next_batch("load")
        )
        history.state.compact()
        return {row["__START_AT"]: row.version_key for row in history.read().collect()}

    initial_keys = apply_and_get_keys(("k", "a", "INSERT", 1), ("k", "a", "UPDATE", 5))
    assert apply_and_get_keys(("k", "b", "UPDATE", 1), ("k", None, "DELETE", 5)) == {
        1: initial_keys[1]
    }
    assert (
        apply_and_get_keys(("k", "late", "UPDATE", 3))[3] not in initial_keys.values()
    )


def test_derived_tables_apply_batches_exactly_once_after_failure_at_any_step(namespace):
    spark = namespace.spark
    source = namespace.table("bronze", "events")
    changes_table = namespace.table("gold", "changes")
    counts_table = namespace.table("gold", "counts")

    def inject_failure(commit):
        raise RuntimeError("power cut")

    def run_stream(fail_before_step=None):
        dimension = open_dimension(namespace, LatestDimension)
        derived_tables = ChangeFeed(dimension, changes_table), IncrementalCounts(
            dimension, counts_table, ["value"]
        )
        steps = [table.record for table in derived_tables]
        if fail_before_step is not None:
            steps.insert(fail_before_step, inject_failure)
        dimension.follow(source.read_stream(), after_batch=steps)

    events = random_feed(seed=5, size=150)
    for step in range(3):
        source.append(create_events_df(spark, events[step::3]))
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream(fail_before_step=step)
        run_stream()

    replica = {}
    for change in changes_table.read().orderBy("batch_no").collect():
        assert (change.key in replica) == (change.change_kind != "INSERT")
        replica[change.key] = change.value
        if change.change_kind == "DELETE":
            del replica[change.key]
    assert replica == dict(latest_of(events))
    expected_counts = [
        (value, n)
        for (value,), n in count_rows([(value,) for value in replica.values()]).items()
    ]
    assert_same_rows(counts_table.read(), expected_counts)


def test_incremental_counts_added_later_include_existing_rows(namespace):
    spark = namespace.spark
    dimension = open_dimension(namespace, LatestDimension)
    dimension.apply(
        create_events_df(spark, [(key, "a", "INSERT", 1) for key in "xyz"]),
        Batch("load", 0),
    )
    table = namespace.table("gold", "counts")
    update_commit = dimension.apply(
        create_events_df(spark, [("x", "b", "UPDATE", 2)]), Batch("load", 1)
    )
    IncrementalCounts(dimension, table, ["value"]).record(update_commit)
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])


def test_flows_into_same_dimension_use_separate_checkpoints(namespace):
    events = random_feed(seed=6, size=90)
    for flow, batch_events in (
        ("one", events[:30]),
        ("two", events[30:60]),
        ("one", events[60:]),
    ):
        source = namespace.table("bronze", flow)
        source.append(create_events_df(namespace.spark, batch_events))
        open_dimension(namespace, HistoryDimension).follow(
            source.read_stream(), flow=flow
        )
    assert_same_rows(
        open_dimension(namespace, HistoryDimension).read(), history_of(events)
    )


def test_deduplicates_across_retried_and_new_batches_in_same_run(namespace, tmp_path):
    source = namespace.table("bronze", "events")
    target = namespace.table("bronze", "distinct")
    events = random_feed(seed=7, size=60, copies=30)
    source.append(create_events_df(namespace.spark, events[:50]))
    append_distinct(source.read_stream(), target)
    for commit_file in tmp_path.glob("**/_progress/stream/commits/*0*"):
        commit_file.unlink()
    source.append(create_events_df(namespace.spark, events))
    append_distinct(source.read_stream(), target)
    assert_same_rows(target.read(), list(set(events)))


def test_seeded_history_accepts_out_of_order_events(namespace):
    seed_events = [
        Event("k", "a", "INSERT", 10),
        Event("k", None, "DELETE", 20),
        Event("k", "b", None, 30),
    ]
    new_events = [Event("k", str(seq), "UPDATE", seq) for seq in (35, 5, 20, 15, 25)]
    history = open_dimension(namespace, HistoryDimension)
    seed_history(
        history,
        create_local_df(namespace.spark, history_of(seed_events), HISTORY_SCHEMA),
        "op",
    )
    assert_same_rows(history.read(), history_of(seed_events))
    history.apply(create_events_df(namespace.spark, new_events), Batch("feed"))
    assert_same_rows(history.read(), history_of(seed_events + new_events))


def test_stale_events_do_not_overwrite_or_restore_migrated_rows(namespace):
    spark = namespace.spark
    table = namespace.table("silver", "adopted")
    existing_df = create_local_df(
        spark, [(key, "stored") for key in "kmz"], "key string, value string"
    )
    newer_events = [("k", "new", "UPDATE", 20), ("m", None, "DELETE", 20)]
    older_events = [(key, "old", "UPDATE", 10) for key in "kmn"]
    for events in (newer_events, older_events):
        merged_df = migrate_scd1_table(
            table, existing_df, create_events_df(spark, events), SPEC
        )
    expected = [
        ("k", "new", "updated"),
        ("n", "old", "inserted"),
        ("z", "stored", "kept"),
    ]
    assert_same_rows(merged_df, expected)


SNAPSHOTS = [
    [("k", "a", 1), ("m", "a", 1)],
    [("m", None, 2)],
    [("k", "a", 3), ("m", None, 3)],
]


def apply_snapshot_at(dimension, index):
    schema = "key string, value string, taken bigint"
    snapshot_df = create_local_df(dimension.table.spark, SNAPSHOTS[index], schema)
    apply_snapshots(dimension, Snapshots(snapshot_df, ["key"], "taken"), "op")


@pytest.mark.parametrize("order", [(0, 1, 2, 2), (0, 2, 1, 1), (2, 0, 1)])
def test_applying_snapshots_is_order_independent_and_idempotent(namespace, order):
    history = open_dimension(namespace, HistoryDimension)
    for index in order:
        apply_snapshot_at(history, index)
    expected = [
        ("k", "a", 1, 2),
        ("k", "a", 3, None),
        ("m", "a", 1, 2),
        ("m", None, 2, None),
    ]
    assert_same_rows(history.read(), expected)


def test_late_snapshot_is_rejected_after_cdc_events_and_ignored_by_scd1(namespace):
    history = open_dimension(namespace, HistoryDimension)
    history.apply(
        create_events_df(namespace.spark, [("k", "b", "UPDATE", 9)]), Batch("feed")
    )
    with pytest.raises(ValueError, match="late extract"):
        apply_snapshot_at(history, 0)
    latest = open_dimension(Namespace.scratch(namespace.spark), LatestDimension)
    for index in (1, 0):
        apply_snapshot_at(latest, index)
    assert_same_rows(latest.read(), [("m", None)])


def test_rebuild_preserves_surrogate_keys(namespace):
    history = open_dimension(namespace, SurrogateKeyDimension)
    events_df = create_events_df(
        namespace.spark, [(key, "a", "UPDATE", seq) for key in "km" for seq in (1, 2)]
    )
    history.apply(events_df, Batch("load"))
    original_keys_df = (
        history.read()
        .filter("key = 'm' OR __START_AT = 1")
        .select("key", "version_key")
    )
    history.rebuild(
        events_df.filter("key = 'k'"), events_df.filter("seq = 1"), Batch("repair")
    )
    assert_same_rows(history.read().select("key", "version_key"), original_keys_df)
