"""Data quality jobs that validate tables and streams against rules and infer rules from data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dimweave.analytics.deliveries import compute_failure_trend, with_arrival_day
from dimweave.customers import (
    ATTRIBUTES,
    BUSINESS_COLUMNS,
    CUSTOMER_CHANGES,
    FEED_COLUMNS,
    FEED_SCHEMA,
    KEY,
    SEQUENCE_NUM,
)
from dimweave.jobs.inputs import (
    read_customer_feed,
    iter_run_batches,
    flatten_addresses,
    iter_incremental_streams,
    create_input_view,
    read_table,
    stream_table,
    rename_validity_columns,
)
from dimweave.jobs.tables import bronze_table, open_latest_dimension
from dimweave.operators.events import END_AT, START_AT
from dimweave.plans.gating import OperationValidator
from dimweave.plans.medallion import Medallion, Variant
from dimweave.plans.validation import audit_layer, get_layer_rules, validate_layers
from dimweave.quality.audit import AuditTables, audit_stream, audit_table
from dimweave.quality.engine import ERRORS, WARNINGS, check
from dimweave.quality.lineage import trace_findings
from dimweave.quality.profile import profile_columns
from dimweave.quality.rule_sets import RuleSets
from dimweave.quality.rules import (
    NOT_EMPTY,
    NOT_NULL,
    REGEX,
    SQL,
    UNIQUE,
    load_bundled_rules,
)
from dimweave.quality.suggest import suggest_rule_sets
from dimweave.sources.catalog import Namespace, Table
from dimweave.sources.incremental import Batch

RULE_TARGETS = ("customer_cdc", "legacy_current", "legacy_history")


def contract_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CDC events against the Bronze rules and return the valid and quarantined rows."""
    table = create_input_view(
        Namespace.scratch(spark), data_dir, "customer_cdc", FEED_COLUMNS
    )
    return _read_routed_rows(
        audit_layer(spark, Variant.TYPE1_PYTHON, "bronze", table.name)
    )


def contract_silver_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy SCD Type 1 table and return the valid and quarantined rows."""
    table = create_input_view(
        Namespace.scratch(spark), data_dir, "legacy_current", BUSINESS_COLUMNS
    )
    return _read_routed_rows(
        audit_layer(spark, Variant.TYPE1_PYTHON, "silver", table.name)
    )


def contract_silver_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy SCD Type 2 table and return each row's result. All rules are error-level."""
    columns = [*BUSINESS_COLUMNS, f"start_at AS {START_AT}", f"end_at AS {END_AT}"]
    table = create_input_view(
        Namespace.scratch(spark), data_dir, "legacy_history", columns
    )
    audit_tables = audit_layer(spark, Variant.TYPE2_PYTHON, "silver", table.name)
    return rename_validity_columns(_read_routed_rows(audit_tables)).drop("warnings")


def contract_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy history's current customers and return the valid and quarantined rows."""
    namespace = Namespace.scratch(spark)
    table = create_input_view(
        namespace, data_dir, "legacy_history", BUSINESS_COLUMNS, "end_at IS NULL"
    )
    return _read_routed_rows(
        audit_layer(spark, Variant.TYPE2_PYTHON, "gold", table.name)
    )


def validate_layers_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Type 1 layers from the customer feed, audit each, and return their metrics."""
    return _run_layer_validation(spark, data_dir, Variant.TYPE1_PYTHON)


def validate_layers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Type 2 layers from the customer feed, audit each, and return their metrics."""
    return _run_layer_validation(spark, data_dir, Variant.TYPE2_PYTHON)


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the Bronze table after appending each batch and return the metrics of all runs."""
    bronze = bronze_table(Namespace.scratch(spark))
    for run_no, batch_df in iter_run_batches(read_customer_feed(spark, data_dir)):
        bronze.append(batch_df.select(*FEED_COLUMNS))
        audit_layer(
            spark, Variant.TYPE1_PYTHON, "bronze", bronze.name, run_id=str(run_no)
        )
    metrics_df = AuditTables.beside(bronze).metrics.read()
    return metrics_df.selectExpr("int(run_id) AS run_no", "metric", "row_count")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row-level Bronze rules to the CDC stream and return the valid and quarantined rows."""
    namespace = Namespace.scratch(spark)
    audit_tables = AuditTables.beside(bronze_table(namespace))
    rules = [rule for rule in get_layer_rules("bronze") if rule.function != UNIQUE]
    for stream in iter_incremental_streams(
        namespace, read_customer_feed(spark, data_dir)
    ):
        audit_stream(stream, rules, audit_tables, run_name="stream_bronze")
    return _read_routed_rows(audit_tables)


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the address feed into valid and quarantined rows using rules on nested fields."""
    check_result = check(
        read_table(spark, data_dir, "address_cdc"), load_bundled_rules("addresses")
    )
    routed_df = _union_valid_and_quarantined(
        check_result.valid(), check_result.quarantined()
    )
    return flatten_addresses(
        routed_df, SEQUENCE_NUM, "destination", "errors", "warnings"
    )


def save_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the purchases before any join and return the stored valid and quarantined rows."""
    table = create_input_view(Namespace.scratch(spark), data_dir, "purchases", ["*"])
    return _read_routed_rows(
        audit_table(table, load_bundled_rules("purchases"), run_name="purchases")
    )


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events with misspelled operations, then repair and replay them.

    Returns the current customers, flagging those that the replay changed.
    """
    namespace = Namespace.scratch(spark)
    dimension = open_latest_dimension(namespace)
    quarantine = namespace.table(
        "silver", "held_events", "Events with an unknown operation."
    )
    validator = OperationValidator(dimension, quarantine, FEED_SCHEMA)
    pre_replay_version = validator.admit(
        read_customer_feed(spark, data_dir), Batch("load")
    )
    validator.replay_repaired()
    attributes_expr = f"struct({', '.join(ATTRIBUTES)})"
    before_df = dimension.read(as_of=pre_replay_version).selectExpr(
        KEY, f"{attributes_expr} AS before"
    )
    return (
        dimension.read()
        .join(before_df, KEY, "left")
        .selectExpr(
            *BUSINESS_COLUMNS, f"NOT before <=> {attributes_expr} AS changed_by_replay"
        )
    )


def audit_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the snapshot and raw line tables by name and count the stored rows by audit result."""
    namespace = Namespace.scratch(spark)

    def audit_and_count(name: str) -> DataFrame:
        table = Table.named(
            spark, create_input_view(namespace, data_dir, name, ["*"]).name
        )
        routed_df = _read_routed_rows(
            audit_table(table, load_bundled_rules(name), run_name=name)
        )
        group_columns = (
            lit(name).alias("table_name"),
            "destination",
            "errors",
            "warnings",
        )
        return routed_df.groupBy(*group_columns).agg(count("*").alias("row_count"))

    return audit_and_count("customer_snapshots").union(audit_and_count("feed_lines"))


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored user-defined rule sets to the customer feed and return all findings."""
    rules_df = read_table(spark, data_dir, "quality_rules").filter(
        "target_table = 'customer_cdc'"
    )
    rule_sets = RuleSets(
        rules_df, {"customer_cdc": read_customer_feed(spark, data_dir)}
    )
    return rule_sets.findings("customer_cdc").select(
        "rule_id", "criticality", KEY, SEQUENCE_NUM, "file_id", "message"
    )


def rule_catalog_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stored rule set on its target table and record each rule's status and failures."""
    tables = {name: read_table(spark, data_dir, name) for name in RULE_TARGETS}
    rule_sets = RuleSets(read_table(spark, data_dir, "quality_rules"), tables)
    metrics = Namespace.scratch(spark).table(
        "quality", "rule_metrics", "Failures per stored rule."
    )
    metrics.append(
        rule_sets.metrics().selectExpr("current_timestamp() AS audited_at", "*")
    )
    return metrics.read().select("rule_id", "status", "checked_rows", "failed_rows")


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bronze rule metrics for the customer feed as a dry run, without writing results."""
    return check(
        read_customer_feed(spark, data_dir), get_layer_rules("bronze")
    ).metrics()


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Bronze rule's failure rate per arrival day with the preceding week's rate."""
    feed_df = with_arrival_day(read_customer_feed(spark, data_dir), "arrived_at")
    return compute_failure_trend(feed_df, get_layer_rules("bronze"))


def gold_finding_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each invalid email or blank name in Gold to its source event and arrival time."""
    rule_names = ("email_format", "customer_name_present")
    rules = [rule for rule in get_layer_rules("gold") if rule.name in rule_names]
    return trace_findings(
        read_customer_feed(spark, data_dir), CUSTOMER_CHANGES, rules, "arrived_at"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: null, empty and distinct counts, lengths, most frequent value."""
    return profile_columns(read_customer_feed(spark, data_dir).select(*FEED_COLUMNS))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from the feed and the legacy SCD Type 1 table, with their failure counts.

    The output has the columns of ``quality_rules``, so the rules can be reviewed and run as is.
    """
    tables = {
        "customer_cdc": read_customer_feed(spark, data_dir).select(*FEED_COLUMNS),
        "legacy_current": read_table(spark, data_dir, "legacy_current"),
    }
    return suggest_rule_sets(tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null sequence value, including their source file for follow-up."""
    return _get_failing_events(spark, data_dir, NOT_NULL)


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events whose customer id is null or empty, each with its file."""
    return _get_failing_events(spark, data_dir, NOT_EMPTY)


def check_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a malformed email, including their source file."""
    return _get_failing_events(spark, data_dir, REGEX)


def check_sql_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-null but unknown operation, including their source file."""
    return _get_failing_events(spark, data_dir, SQL)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events duplicated on customer ID and sequence value, including their source file."""
    return _get_failing_events(spark, data_dir, UNIQUE)


def _get_failing_events(spark: SparkSession, data_dir: str, function: str) -> DataFrame:
    rules = [rule for rule in get_layer_rules("bronze") if rule.function == function]
    findings_df = check(read_customer_feed(spark, data_dir), rules).findings()
    return findings_df.select("rule_name", "file_id", *FEED_COLUMNS)


def _run_layer_validation(
    spark: SparkSession, data_dir: str, variant: Variant
) -> DataFrame:
    medallion = Medallion(Namespace.scratch(spark), variant)
    medallion.follow(stream_table(spark, data_dir, "customer_cdc"))
    return validate_layers(medallion)


def _read_routed_rows(audit_tables: AuditTables) -> DataFrame:
    return _union_valid_and_quarantined(
        audit_tables.output.read(), audit_tables.quarantine.read()
    )


def _union_valid_and_quarantined(
    valid_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Union valid and quarantined rows, with failed rule names sorted and comma-separated."""
    name_exprs = [
        f"array_join(sort_array({column}.name), ',')" for column in (ERRORS, WARNINGS)
    ]
    passed_df = valid_df.selectExpr(
        "'output' AS destination", "*", "'' AS errors", "'' AS warnings"
    )
    failed_df = quarantined_df.selectExpr(
        "'quarantine'", f"* EXCEPT ({ERRORS}, {WARNINGS})", *name_exprs
    )
    return passed_df.union(failed_df)
