"""Jobs that ingest CDC events into Bronze and profile the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from dimweave.analytics.deliveries import ARRIVAL_DAY, with_arrival_day
from dimweave.customers import FEED_COLUMNS, FEED_SCHEMA, KEY, OPERATION, SEQUENCE_NUM
from dimweave.jobs.inputs import (
    read_customer_feed,
    iter_incremental_streams,
    write_landing_files,
    read_table,
)
from dimweave.jobs.tables import bronze_table
from dimweave.operators.layers import (
    conform_to_schema,
    is_known_operation,
    with_monitoring_flags,
)
from dimweave.plans.inferring import ingest_with_inferred_schema
from dimweave.runtime import cut_lineage
from dimweave.sources.catalog import Namespace
from dimweave.sources.json_lines import (
    RAW_LINE,
    conform_lines,
    infer_field_types,
    parse_with_strict_types,
    parse_events,
    detect_schema_drift,
)
from dimweave.sources.json_schema import flatten_scalars
from dimweave.sources.landing import (
    LandingZone,
    build_json_writer,
    read_lines,
    stream_lines,
)
from dimweave.streaming.runs import append_stream


def land_feed(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Seed a landing directory with the customer feed as JSON Lines and read it back unchanged.

    The feed replaces the directory's existing contents; see :mod:`dimweave.sources.landing`.
    """
    landing_zone = LandingZone(
        spark, destination or Namespace.scratch(spark).folder("landing")
    )
    landing_zone.seed(
        build_json_writer(
            conform_to_schema(read_customer_feed(spark, data_dir), FEED_SCHEMA)
        )
    )
    return spark.read.schema(FEED_SCHEMA).json(landing_zone.current())


def json_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into an append-only Bronze table and return its contents."""
    namespace = Namespace.scratch(spark)
    lines = stream_lines(spark, write_landing_files(namespace, data_dir))
    bronze = bronze_table(namespace)
    append_stream(parse_events(lines, FEED_SCHEMA), bronze)
    return bronze.read()


def inferred_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into Bronze with an inferred schema and return one row per value."""
    namespace = Namespace.scratch(spark)
    bronze = bronze_table(namespace)
    schema = ingest_with_inferred_schema(
        write_landing_files(namespace, data_dir), bronze
    )
    customer_id = col(KEY) if KEY in schema.names else lit(None)
    return bronze.read().select(
        customer_id.cast("string").alias(KEY), inline(flatten_scalars(schema))
    )


def streaming_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze from a growing table instead of files, with one triggered run per input batch."""
    namespace = Namespace.scratch(spark)
    feed = read_customer_feed(spark, data_dir)
    bronze = bronze_table(namespace)
    for stream in iter_incremental_streams(namespace, feed, feed.columns):
        append_stream(conform_to_schema(stream, FEED_SCHEMA), bronze)
    return bronze.read()


def declared_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landing files with the declared schema, keeping the raw text of nonconforming lines."""
    landing_dir = write_landing_files(Namespace.scratch(spark), data_dir)
    return parse_with_strict_types(read_lines(spark, landing_dir), FEED_SCHEMA)


def conform_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw lines to the feed schema, flag data loss and quarantine malformed lines."""
    namespace = Namespace.scratch(spark)
    parsed = conform_lines(
        read_table(spark, data_dir, "feed_lines"), FEED_SCHEMA, SEQUENCE_NUM
    )
    is_malformed = col("problem").isin("not_object", "bad_sequence")
    conformed = cut_lineage(
        parsed.withColumn(RAW_LINE, when(is_malformed, col(RAW_LINE)))
    )
    malformed = conformed.filter(is_malformed)
    quarantine_table = namespace.table(
        "bronze", "rejected_lines", "Lines that gave no usable event."
    )
    quarantine_table.overwrite(
        malformed.select("file_id", "line_no", "problem", RAW_LINE)
    )
    return conformed.drop("arrived_at", RAW_LINE)


def json_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field from all lines in the raw feed."""
    return infer_field_types(read_table(spark, data_dir, "feed_lines"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: added fields, missing fields and type mismatches."""
    lines = with_arrival_day(read_table(spark, data_dir, "feed_lines"), "arrived_at")
    return detect_schema_drift(lines, FEED_SCHEMA, by=[ARRIVAL_DAY])


def filter_valid_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose operation is exactly INSERT, UPDATE or DELETE."""
    events = read_customer_feed(spark, data_dir).select(*FEED_COLUMNS)
    return events.filter(is_known_operation(OPERATION))


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add email validity and identity completeness flags to every event."""
    events = read_customer_feed(spark, data_dir).select(*FEED_COLUMNS)
    return with_monitoring_flags(
        events, "email", identity=[KEY, "first_name", "last_name"]
    )
