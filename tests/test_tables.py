"""Tests for catalog tables and incremental batch writes."""

import shutil
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from dimweave import Batch, Namespace, Table
from dimweave.sources.catalog import create_local_df
from dimweave.sources.incremental import AppendTable, KeyedTable
from tests.comparing import assert_same_rows


@pytest.fixture
def table(namespace):
    return namespace.table("layer", "things", "It's a table.")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "key string, n bigint")


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that causes a task failure after some rows have been written."""
    n = when(col("id") < 99, col("id")).otherwise(raise_error("disk on fire"))
    return spark.range(100, numPartitions=4).select(lit("a").alias("key"), n.alias("n"))


def delete_folders(folders):
    for folder in folders:
        shutil.rmtree(urlparse(folder).path)


def test_overwrite_replaces_data_and_schema_and_preserves_comment(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    assert_same_rows(
        table.overwrite(table.read().withColumn("n", col("n") + 1)), [("a", 2)]
    )
    assert_same_rows(table.overwrite(rows()), [])
    assert table.overwrite(rows(("a", 1)).drop("key")).columns == ["n"]
    assert spark.catalog.getTable(table.name).description == "It's a table."


def test_failed_overwrite_preserves_existing_rows(table, rows, failing_rows):
    table.overwrite(rows(("a", 0)))
    table.overwrite(rows(("a", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(failing_rows)
    table.forget()
    table.declare(rows().schema)
    assert len(table.expired_folders()) == 2
    delete_folders(table.expired_folders())
    assert_same_rows(table.read(), [("a", 1)])


def test_overwrite_is_idempotent_per_edition(table, rows, failing_rows):
    table.overwrite(rows(("a", 1)), edition=3)
    assert_same_rows(table.overwrite(failing_rows, edition=3), [("a", 1)])
    assert_same_rows(table.overwrite(rows(("a", 2)), edition=4), [("a", 2)])


def test_append_matches_columns_by_name(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)).select("n", "key"))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_root_path_allows_spaces_and_quotes_but_rejects_wildcards(
    spark, namespace, tmp_path, rows
):
    with pytest.raises(ValueError, match="wildcard"):
        Namespace(spark, namespace.name, str(tmp_path / "data [v2]"))
    special_ns = Namespace(
        spark, namespace.name, f"file://{tmp_path}/team's data, 100%/"
    )
    assert_same_rows(
        special_ns.table("layer", "whole").overwrite(rows(("a", 1))), [("a", 1)]
    )
    table = special_ns.table("layer", "batched")
    for _ in range(2):
        AppendTable(table, rows().schema).write(rows(("a", 1)), Batch("load"))
    assert_same_rows(table.read(), [("a", 1)])
    assert Table.named(spark, table.name).location == table.location


def test_namespace_rejects_conflicting_root_path(spark, namespace, table, tmp_path):
    with pytest.raises(ValueError, match="another root"):
        Namespace(spark, namespace.name, str(tmp_path / "elsewhere")).table(
            "layer", "things"
        )


def test_rejects_invalid_identifiers(namespace, table, rows):
    with pytest.raises(ValueError):
        namespace.table("layer", "things; DROP TABLE others")
    with pytest.raises(ValueError):
        AppendTable(table, rows().schema).write(rows(), Batch("../elsewhere"))


def test_batch_append_is_idempotent_after_catalog_loss(table, rows):
    target = AppendTable(table, rows().schema)
    assert_same_rows(table.read(), [])
    first_commit = target.write(rows(("a", 1)), Batch("load", 0))
    target.forget()

    reopened = AppendTable(table, rows().schema)
    assert reopened.write(rows(("a", 1)), Batch("load", 0)) == first_commit
    reopened.write(rows(("a", 1)), Batch("other", 0))
    assert_same_rows(table.read(), [("a", 1)] * 2)
    assert_same_rows(reopened.read(as_of=first_commit), [("a", 1)])


def test_failed_batch_is_not_visible_and_can_be_retried(table, rows, failing_rows):
    AppendTable(table, rows().schema).write(rows(("a", 1)), Batch("load", 0))
    with pytest.raises(Exception, match="disk on fire"):
        AppendTable(table, rows().schema).write(failing_rows, Batch("load", 1))
    reopened = AppendTable(table, rows().schema)
    assert_same_rows(table.read(), [("a", 1)])
    reopened.write(rows(("b", 2)), Batch("load", 1))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_stale_writer_fails_on_write_conflict(table, rows):
    writer = AppendTable(table, rows().schema)
    stale_writer = AppendTable(table, rows().schema)
    writer.write(rows(("a", 1)), Batch("first"))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.write(rows(("b", 2)), Batch("second"))


def test_upsert_keeps_latest_rows_before_and_after_compaction(table, rows):
    target = KeyedTable(table, rows().schema, ["key"])
    target.write(rows(("a", 1), ("b", 1), (None, 1)), Batch("load", 1))
    target.write(rows(("a", 2), (None, 2)), Batch("load", 2))
    last_commit = target.write(rows(("a", 0), ("c", 3)), Batch("load", 3))
    expected = [("a", 0), ("b", 1), (None, 2), ("c", 3)]
    expected_changes = [("a", ("a", 0), ("a", 2)), ("c", ("c", 3), None)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(target.without_replaced(target.unmerged("n = 1")), [("b", 1)])

    assert not target.compact_if_due()
    assert target.compact_if_due(max_batches=1)
    assert_same_rows(target.changes(last_commit), expected_changes)
    assert len(target.expired_folders()) == 3
    delete_folders(target.expired_folders())
    assert_same_rows(KeyedTable(table, rows().schema, ["key"]).read(), expected)
