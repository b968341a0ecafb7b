"""CLI tests, from landing a feed to auditing its layers."""

import json
import re

import pytest

from dimweave import cli
from dimweave.jobs import dimensions_sql
from dimweave.jobs.index import get_all_jobs
from dimweave.sources.landing import read_lines
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""
    monkeypatch.setattr(cli, "_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_lands_refreshes_and_audits_feed(spark, run, namespace, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    landing_dir = tmp_path / "landing"
    table_args = [
        "--root",
        tmp_path,
        "--namespace",
        namespace.name,
        "--variant",
        "type2_sql",
    ]
    gold_table = f"{namespace.name}__gold__type_2__sql.customer_current"

    run(
        "land",
        "--events",
        f"{data_dir}/customer_cdc.parquet",
        "--destination",
        landing_dir,
    )
    assert "silver_rows" in run("refresh", *table_args, "--source", landing_dir)
    assert_matches_sql(
        spark.table(gold_table), dimensions_sql.LATEST_CUSTOMERS, data_dir
    )

    assert re.search(
        r"silver\| *version_window_valid\| *0\|", run("validate", *table_args)
    )
    assert run("expired", *table_args) == ""
    assert "customer_name_present" in run(
        "audit", *table_args, "--layer", "gold", "--table", gold_table
    )
    runs = (
        spark.table(f"{gold_table}__dq_metrics")
        .select("run_name", "run_id")
        .distinct()
        .collect()
    )
    assert [row.run_name for row in runs] == ["type2_sql_gold"] * 2
    assert len(run("expired", *table_args).splitlines()) == 2


def test_land_overwrites_unless_append_is_set(spark, run, data_root, tmp_path):
    events_path = f"{data_root}/sf0.001/customer_cdc.parquet"
    for options, copies in (([], 1), ([], 1), (["--append"], 2)):
        run("land", "--events", events_path, "--destination", tmp_path, *options)
        assert (
            read_lines(spark, tmp_path).count()
            == copies * spark.read.parquet(events_path).count()
        )


def test_ingests_and_audits_arbitrary_table_by_name(spark, run, namespace, tmp_path):
    table = namespace.table("raw", "readings")
    rules_path = tmp_path / "readings.yml"
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "first.json").write_text('{"n": 1}\n{"n": 1}\n{"n": 2}')
    check = "{function: is_unique, arguments: {columns: [n]}}"
    rules_path.write_text(f"- {{name: once, criticality: error, check: {check}}}")
    for _ in range(2):
        assert "n: long" in run(
            "ingest", "--source", tmp_path / "landing", "--table", table.name
        )

    def get_catalog_names():
        tables = spark.catalog.listTables(table.name.split(".")[0])
        schemas = spark.catalog.listDatabases(f"{namespace.name}*")
        return {entry.name for entry in [*tables, *schemas]}

    names_before = get_catalog_names()
    assert re.search(
        r"once\| *2\|", run("audit", "--table", table.name, "--rules", rules_path)
    )
    assert get_catalog_names() - names_before == {
        f"readings__dq_{suffix}" for suffix in ("output", "quarantine", "metrics")
    }


def test_refreshes_and_withdraws_configured_feed_with_inferred_schema(
    run, namespace, tmp_path
):
    landing_dir = tmp_path / "landing"
    feed_config = tmp_path / "feed.yml"
    feed_config.write_text(
        "{subject: shelf, keys: [shop, place], sequence_by: at, exclude: at}"
    )
    table_args = [
        "--root",
        tmp_path,
        "--namespace",
        namespace.name,
        "--variant",
        "type1_python",
    ]
    gold_table = f"{namespace.name}__gold__type_1__pyspark.shelf_current"
    landing_dir.mkdir()
    for seq in (9, 10):
        event = {"shop": 1, "place": "top", "at": seq, "stock": {"items": [seq]}}
        (landing_dir / f"{seq}.json").write_text(json.dumps(event))
        run("refresh", *table_args, "--feed", feed_config, "--source", landing_dir)
    assert namespace.spark.table(gold_table).collect() == [("top", 1, ([10],))]
    run("withdraw", *table_args, "--feed", feed_config, "--where", "at = 10")
    assert namespace.spark.table(gold_table).collect() == [("top", 1, ([9],))]


def test_audit_exits_with_errors_for_invalid_rule_file(run, tmp_path):
    rules_path = tmp_path / "rules.yml"
    rules_path.write_text(
        "- {name: lucky, criticality: fatal, check: {function: is_lucky}}"
    )
    with pytest.raises(SystemExit, match="(?s)criticality.*is_lucky"):
        run(
            "audit",
            "--root",
            tmp_path,
            "--variant=type1_sql",
            "--layer=gold",
            "--rules",
            rules_path,
        )


def test_lists_and_runs_jobs_by_name(spark, run, data_root, tmp_path):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(
        get_all_jobs()
    )
    data_dir = f"{data_root}/sf0.001"
    output_dir = str(tmp_path / "result")
    run("run", "scd1_apply", "--data", data_dir, "--output", output_dir)
    assert_matches_sql(
        spark.read.parquet(output_dir), dimensions_sql.LATEST_CUSTOMERS, data_dir
    )
