"""End-to-end tests from landing files to the Gold layer, using synthetic customer data."""

import json
import os
import shutil
from urllib.parse import urlparse

import pytest

from dimweave import Medallion, Variant
from dimweave.customers import BUSINESS_COLUMNS, FEED_COLUMNS
from tests.comparing import assert_same_rows
from tests.feeds import (
    Event,
    generate_exhaustive_feed,
    history_of,
    latest_of,
    random_feed,
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def write_landing_file(path, events, extra_lines=()):
    columns = ("customer_id", "city", "operation", "sequence_num")
    lines = [json.dumps(dict(zip(columns, event))) for event in events]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([*lines, *extra_lines]), encoding="utf-8")


def assert_medallion_matches_events(medallion, events):
    ignored_columns = ("first_name", "last_name", "email", "state")
    expected_silver = (
        history_of(events) if medallion.variant.scd_type == 2 else latest_of(events)
    )
    assert_same_rows(medallion.silver.read().drop(*ignored_columns), expected_silver)
    assert_same_rows(medallion.gold.read().drop(*ignored_columns), latest_of(events))


@pytest.mark.parametrize("variant", Variant)
def test_refresh_processes_only_new_files_through_all_layers(
    namespace, landing, variant
):
    # Scale the sequence numbers so they fall both within and across the blocks used by the SQL.
    batches = [
        [
            e._replace(seq=e.seq * 700_000) if e.seq and e.seq < 1000 else e
            for e in batch + feed
        ]
        for batch, feed in zip(generate_exhaustive_feed(), map(random_feed, range(3)))
    ]
    write_landing_file(landing / "first.json", batches[0], ["", "cut off {"])
    Medallion(namespace, variant).refresh(str(landing))

    write_landing_file(landing / "first.json", [Event("reread", "x", "INSERT", 1)])
    write_landing_file(landing / "by day" / "second.json", batches[1])
    write_landing_file(landing / "written long ago.json", batches[2])
    os.utime(landing / "written long ago.json", (1e9, 1e9))
    medallion = Medallion(namespace, variant)
    medallion.refresh(str(landing), max_batch_bytes=1)

    events = sum(batches, [])
    assert medallion.dimension.state.version == 3
    assert medallion.bronze.read().count() == len(events) + 1
    assert_medallion_matches_events(medallion, events)


def test_each_variant_initializes_separate_tables_with_comments(namespace):
    medallions = [Medallion(namespace, variant) for variant in Variant]
    tables = [table for medallion in medallions for table in medallion.tables.values()]
    assert len({table.name.split(".")[0] for table in tables}) == 12
    assert all(
        namespace.spark.catalog.getTable(table.name).description for table in tables
    )
    for medallion in medallions:
        assert medallion.bronze.read().columns == list(FEED_COLUMNS)
        assert medallion.gold.read().columns == list(BUSINESS_COLUMNS)


def test_restart_resumes_from_storage_and_noop_refresh_writes_no_files(
    namespace, landing, tmp_path
):
    events = random_feed(seed=1, size=40)
    write_landing_file(landing / "first.json", events)
    original = Medallion(namespace, "type2_python")
    original.refresh(str(landing))
    for entry in (original.gold, original.dimension, original.bronze):
        entry.forget()

    existing_files = set(tmp_path.glob("**/*.parquet"))
    medallion = Medallion(namespace, "type2_python")
    assert_medallion_matches_events(medallion, events)
    medallion.refresh(str(landing))
    assert set(tmp_path.glob("**/*.parquet")) == existing_files


def test_only_full_refresh_drops_rows_from_deleted_files(namespace, landing):
    old_events = [Event("old", "a", "INSERT", 9)]
    new_events = [Event("new", "b", "INSERT", 1)]
    medallion = Medallion(namespace, Variant.TYPE1_SQL)
    write_landing_file(landing / "old.json", old_events)
    medallion.refresh(str(landing))
    (landing / "old.json").unlink()
    write_landing_file(landing / "new.json", new_events)
    medallion.refresh(str(landing))
    with pytest.raises(FileNotFoundError):
        medallion.full_refresh(str(landing / "mistyped"))
    assert_medallion_matches_events(medallion, old_events + new_events)

    medallion.full_refresh(str(landing))
    expired = medallion.expired_folders()
    assert [folder.rsplit("/", 1)[1] for folder in expired] == ["generation-1"] * 3
    for folder in expired:
        shutil.rmtree(urlparse(folder).path)
    reopened = Medallion(namespace, Variant.TYPE1_SQL)
    assert reopened.row_counts().first() == (1, 1, 1)
    assert_medallion_matches_events(reopened, new_events)


@pytest.mark.parametrize("variant", [Variant.TYPE1_SQL, Variant.TYPE2_PYTHON])
def test_withdraw_excludes_events_from_all_layers_until_full_refresh(
    namespace, landing, variant
):
    batch1 = random_feed(seed=1, size=150)
    batch2 = random_feed(seed=2, size=150)
    medallion = Medallion(namespace, variant)
    write_landing_file(landing / "first.json", batch1)
    medallion.refresh(str(landing))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        medallion.withdraw("city > 5")
    for _ in range(2):
        medallion.withdraw("city = 'b'")
        medallion.refresh(str(landing))
    assert medallion.dimension.state.version == 2
    assert_medallion_matches_events(
        medallion, [event for event in batch1 if event.value != "b"]
    )

    write_landing_file(landing / "second.json", batch2)
    reopened = Medallion(namespace, variant)
    reopened.refresh(str(landing))
    remaining = [event for event in batch1 + batch2 if event.value != "b"]
    assert reopened.bronze.read().count() == len(remaining)
    assert_medallion_matches_events(reopened, remaining)

    reopened.full_refresh(str(landing))
    assert_medallion_matches_events(reopened, batch1 + batch2)
