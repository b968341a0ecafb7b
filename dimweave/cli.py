"""The command line: one command for each job that a scheduler would start.

Commands take their Spark settings from spark-submit or spark-defaults.conf.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimweave.customers import CUSTOMER_FEED, FEED_SCHEMA
from dimweave.feeds import Feed
from dimweave.jobs.index import get_all_jobs
from dimweave.operators.layers import conform_to_schema
from dimweave.plans.inferring import ingest_with_inferred_schema
from dimweave.plans.medallion import LAYERS, Medallion, Variant
from dimweave.plans.validation import audit_layer, compare_variants, validate_layers
from dimweave.quality.audit import AuditTables, audit_table
from dimweave.quality.rules import InvalidRules, parse_rules
from dimweave.sources.catalog import Namespace, Table
from dimweave.sources.landing import LandingZone, build_json_writer

_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Bad data is reported; only bad rules and unequal variants fail."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dimweave").setLevel(logging.INFO)
    try:
        options.run(options)
    except InvalidRules as error:
        raise SystemExit(
            "\n  ".join(["invalid quality rules:", *error.problems])
        ) from error


def land(options: argparse.Namespace) -> None:
    """Make a table of change events the content of a landing folder, as JSON-lines files."""
    spark = _session()
    events = conform_to_schema(
        spark.read.load(options.events, options.format), FEED_SCHEMA
    )
    landing = LandingZone(spark, options.destination)
    if options.append:
        build_json_writer(events).save(landing.current())
    else:
        landing.seed(build_json_writer(events))
    print(landing.current())


def ingest(options: argparse.Namespace) -> None:
    """Append newly landed JSON files to a table, under a schema inferred from all of them."""
    table = Table.named(_session(), options.table)
    print(ingest_with_inferred_schema(options.source, table).treeString())


def refresh(options: argparse.Namespace) -> None:
    """Take the newly landed files through Bronze, Silver and Gold."""
    medallion = _build_medallion(options)
    catch_up = medallion.full_refresh if options.full else medallion.refresh
    catch_up(options.source, options.max_batch_bytes)
    _show(medallion.row_counts())


def withdraw(options: argparse.Namespace) -> None:
    """Back faulty events out of Bronze, Silver and Gold, keeping saved progress."""
    medallion = _build_medallion(options)
    medallion.withdraw(options.where)
    _show(medallion.row_counts())


def audit(options: argparse.Namespace) -> None:
    """Check any table, or a variant's layer, and store valid rows, quarantine and metrics."""
    is_layer = bool(options.variant and options.layer)
    if not (
        options.table and options.rules or is_layer and (options.table or options.root)
    ):
        raise SystemExit(
            "give --table and --rules, or --variant, --layer and --root or --table"
        )
    rules = (
        parse_rules(options.rules.read_text(encoding="utf-8"))
        if options.rules
        else None
    )
    spark = _session()
    run_id = options.run_id or uuid.uuid4().hex
    table = options.table or _build_medallion(options).tables[options.layer].name
    if is_layer:
        results = audit_layer(
            spark, options.variant, options.layer, table, run_id, rules
        )
    else:
        results = audit_table(
            Table.named(spark, table), rules, options.rules.stem, run_id
        )
    _show(results.run_metrics(run_id))


def validate(options: argparse.Namespace) -> None:
    """Audit Bronze, Silver and Gold in turn."""
    _show(validate_layers(_build_medallion(options)))


def compare(options: argparse.Namespace) -> None:
    """Refresh all four variants from one folder, and fail unless their Gold tables agree."""
    summary = compare_variants(_build_namespace(options), options.source)
    _show(summary)
    if not summary.filter("differing_rows > 0").isEmpty():
        raise SystemExit("the variants publish different Gold tables")


def expired(options: argparse.Namespace) -> None:
    """List the folders that a variant no longer reads, for their owner to clear away."""
    medallion = _build_medallion(options)
    folders = medallion.expired_folders()
    if options.source:
        folders += LandingZone(_session(), options.source).expired()
    for table in medallion.tables.values():
        for result in AuditTables.beside(Table.named(table.spark, table.name)):
            folders += result.expired_folders()
    for folder in folders:
        print(folder)


def jobs(options: argparse.Namespace) -> None:
    """List the ready-to-run jobs."""
    print(
        "\n".join(
            f"{name:28}{_get_doc_summary(job)}" for name, job in get_all_jobs().items()
        )
    )


def run(options: argparse.Namespace) -> None:
    """Run one of the ready-to-run jobs over a folder of Parquet tables."""
    spark = _session()
    schemas_before = spark.catalog.listDatabases()
    result = get_all_jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)
    for schema in sorted(set(spark.catalog.listDatabases()) - set(schemas_before)):
        print(f"stored the tables of {schema.name} in {schema.locationUri}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dimweave", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *parents: argparse.ArgumentParser) -> Callable:
        summary = _get_doc_summary(action)
        own = commands.add_parser(
            action.__name__, help=summary, description=summary, parents=parents
        )
        own.set_defaults(run=action)
        return own.add_argument

    stored, variant, source = _build_parent_parsers(required=True)
    any_stored, any_variant, any_source = _build_parent_parsers(required=False)

    option = command(land)
    option(
        "--events",
        required=True,
        help="the files of a table with the eight feed fields",
    )
    option("--format", default="parquet", help="the format of those files")
    option("--destination", required=True, help="the landing folder")
    option(
        "--append",
        action="store_true",
        help="add a delivery instead of replacing the content",
    )

    option = command(ingest, source)
    option(
        "--table", required=True, help="the table to append to, in a schema that exists"
    )

    option = command(refresh, stored, variant, source)
    option(
        "--full",
        action="store_true",
        help="start over, and replay the whole landing folder",
    )
    option(
        "--max-batch-bytes",
        type=int,
        help="apply Bronze to Silver in batches of this size",
    )

    option = command(withdraw, stored, variant)
    option(
        "--where", required=True, help="a SQL predicate for the faulty rows of Bronze"
    )

    option = command(audit, any_stored, any_variant)
    option("--layer", choices=LAYERS)
    option("--table", help="a catalog table to audit instead of the variant's own")
    option("--rules", type=Path, help="a rule file to use instead of the layer's own")
    option(
        "--run-id",
        help="a name for this run, under which its metrics are recorded once",
    )

    command(validate, stored, variant)
    command(compare, stored, source)
    command(expired, stored, variant, any_source)
    command(jobs)

    option = command(run)
    option(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name from the list of jobs",
    )
    option("--data", required=True, help="the folder of the input tables")
    option(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    return parser


def _build_parent_parsers(required: bool) -> list[argparse.ArgumentParser]:
    """The options that say where the tables lie, which they are, and where their files land."""
    stored, variant, source = groups = [
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    ]
    stored.add_argument(
        "--root", required=required, help="the folder under which the tables lie"
    )
    stored.add_argument(
        "--namespace", default="", help="a prefix for the names of the schemas"
    )
    variant.add_argument(
        "--variant", required=required, choices=[each.value for each in Variant]
    )
    feed = variant.add_mutually_exclusive_group()
    feed.add_argument(
        "--feed", type=Path, help="a file that describes another feed than customers"
    )
    feed.add_argument(
        "--extra-fields", help="attributes beyond the usual, like 'phone string'"
    )
    source.add_argument("--source", required=required, help="the landing folder")
    return groups


def _session() -> SparkSession:
    return SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()


def _build_namespace(options: argparse.Namespace) -> Namespace:
    return Namespace(_session(), options.namespace, options.root)


def _build_medallion(options: argparse.Namespace) -> Medallion:
    namespace = _build_namespace(options)
    if options.feed:
        feed = Feed.parse(options.feed.read_text(encoding="utf-8"))
    else:
        extra_fields = (
            StructType.fromDDL(options.extra_fields) if options.extra_fields else ()
        )
        feed = replace(CUSTOMER_FEED, schema=StructType([*FEED_SCHEMA, *extra_fields]))
    return Medallion(
        namespace, options.variant, feed, infer_from=getattr(options, "source", None)
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)
