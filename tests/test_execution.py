"""Tests for scans, shuffles, task retries and checkpointing in large-table query plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from dimweave import Batch, HistoryDimension, Namespace
from dimweave.customers import FEED_SCHEMA, SEQUENCE_NUM
from dimweave.jobs import dimensions, feed_health, insights
from dimweave.jobs.inputs import read_table
from dimweave.operators.layers import current_members
from dimweave.runtime import ScratchSpace, cut_lineage, get_shared_folder
from dimweave.sources.folders import Folder
from dimweave.sources.json_lines import conform_lines
from tests.comparing import assert_same_rows
from tests.feeds import SPEC, create_events_df, history_of, random_feed


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize(
    "job",
    [
        dimensions.scd1_apply,
        dimensions.scd2_apply,
        dimensions.scd2_as_of,
        dimensions.upsert_history,
        insights.attribute_change_log,
        insights.net_changes_between,
    ],
)
def test_dimension_plan_has_one_shuffle_and_no_python_udfs(large, data_root, plan, job):
    plan_text = plan(job(large, f"{data_root}/sf0.001"))
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "job",
    [insights.customer_lifecycle, feed_health.late_event_report, feed_health.hot_keys],
)
def test_unused_attribute_columns_are_pruned(large, data_root, plan, job):
    schemas = re.findall("ReadSchema: .*", plan(job(large, f"{data_root}/sf0.001")))
    assert schemas and not any("email" in schema for schema in schemas)


def test_json_is_parsed_once_despite_downstream_filters(spark, data_root, plan):
    raw_df = read_table(spark, f"{data_root}/sf0.001", "feed_lines")
    parsed_df = conform_lines(raw_df, FEED_SCHEMA, SEQUENCE_NUM)
    assert (
        plan(parsed_df.filter("problem IS NULL AND city > state")).count("from_json")
        == 1
    )


def test_current_version_filter_is_pushed_down_to_history_scan(namespace, plan):
    spark = namespace.spark
    history = HistoryDimension(
        namespace.table("silver", "things"), SPEC, create_events_df(spark, []).schema
    )
    for batch_id in range(2):
        history.apply(
            create_events_df(spark, random_feed(batch_id, size=20)),
            Batch("load", batch_id),
        )
    assert "IsNull(__END_AT)" in plan(current_members(history.table.read()))


def test_task_retries_do_not_change_result(large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    schema = create_events_df(large, []).schema
    events = random_feed(seed=1)
    history = HistoryDimension(
        Namespace.scratch(large).table("silver", "things"), SPEC, schema
    )
    history.apply(create_events_df(large, events[::2]), Batch("steady"))
    flaky_df = (
        create_events_df(large, events[1::2])
        .coalesce(2)
        .mapInArrow(fail_first_attempt, schema)
    )
    history.apply(flaky_df, Batch("flaky"))
    assert_same_rows(history.read(), history_of(events))


def test_cut_lineage_writes_to_checkpoint_dir(spark):
    files = cut_lineage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_space_deletes_intermediate_tables_and_keeps_result(spark):
    with ScratchSpace(spark) as scratch:
        intermediate_df = scratch.store(spark.range(3))
        result_df = cut_lineage(intermediate_df)
    assert not any(
        Folder(spark, path).exists() for path in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
