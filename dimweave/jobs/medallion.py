"""End-to-end medallion jobs: initial loads, incremental runs, full refreshes and parity checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from dimweave.customers import (
    BUSINESS_COLUMNS,
    CUSTOMER_CHANGES,
    CUSTOMER_FEED,
    FEED_COLUMNS,
    FEED_SCHEMA,
    KEY,
    SEQUENCE_NUM,
    build_address_change_spec,
)
from dimweave.feeds import Feed
from dimweave.jobs.inputs import (
    RUN_CUTOFFS,
    read_customer_feed,
    iter_run_batches,
    flatten_addresses,
    create_input_view,
    write_landing_files,
    legacy_history,
    read_table,
    stream_table,
    rename_validity_columns,
)
from dimweave.jobs.tables import gold_table
from dimweave.operators.diff import changed_versions, table_diff
from dimweave.operators.layers import current_members, open_versions
from dimweave.plans.medallion import Medallion, Variant
from dimweave.plans.validation import compare_variants
from dimweave.sources.catalog import Namespace
from dimweave.sources.landing import LandingZone, build_json_writer, build_text_writer

FAULTY_DAYS = (date(2025, 2, 3), date(2025, 2, 27), date(2025, 3, 16))


def scd1_feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD Type 1 Python pipeline and return the Gold table."""
    return _refresh_medallion(spark, data_dir, Variant.TYPE1_PYTHON).gold.read()


def scd1_feed_to_gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD Type 1 SQL pipeline and return the Gold table."""
    return _refresh_medallion(spark, data_dir, Variant.TYPE1_SQL).gold.read()


def scd2_feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD Type 2 Python pipeline and return Silver and Gold rows, tagged by ``layer``."""
    return _union_silver_and_gold(
        _refresh_medallion(spark, data_dir, Variant.TYPE2_PYTHON)
    )


def scd2_feed_to_gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD Type 2 SQL pipeline and return Silver and Gold rows, tagged by ``layer``."""
    return _union_silver_and_gold(
        _refresh_medallion(spark, data_dir, Variant.TYPE2_SQL)
    )


def address_feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nested address feed incrementally as SCD Type 2 and return Silver and Gold rows."""
    namespace = Namespace.scratch(spark)
    events = read_table(spark, data_dir, "address_cdc")
    feed = Feed.of("address", build_address_change_spec(SEQUENCE_NUM), events.schema)
    landing_dir = namespace.folder("landing")
    for _, batch_df in iter_run_batches(events, time="changed_at"):
        build_json_writer(batch_df).save(landing_dir)
        medallion = Medallion(namespace, Variant.TYPE2_PYTHON, feed)
        medallion.refresh(landing_dir)
    layers = flatten_addresses(
        _union_silver_and_gold(medallion), "start_at", "end_at", "layer"
    )
    return layers.selectExpr("layer", "* EXCEPT (layer)")


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD Type 2 pipeline after each batch, then once more with no new data.

    Return a log of each layer's row count after every run.
    """
    namespace = Namespace.scratch(spark)
    landing_dir = namespace.folder("landing")
    run_log = namespace.table(
        "operations", "run_log", "The rows in each layer after each run."
    )

    def refresh_and_log(run_no: int) -> None:
        medallion = Medallion(namespace, Variant.TYPE2_PYTHON)
        rows_before = medallion.bronze.read().count()
        medallion.refresh(landing_dir)
        rows_added = col("bronze_rows") - rows_before
        row_counts = medallion.row_counts()
        run_log.append(
            row_counts.select(
                lit(run_no).alias("run_no"), rows_added.alias("new_rows"), "*"
            )
        )

    for run_no, batch_df in iter_run_batches(read_table(spark, data_dir, "feed_lines")):
        build_text_writer(batch_df).save(landing_dir)
        refresh_and_log(run_no)
    refresh_and_log(run_no + 1)
    return run_log.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch the SCD Type 2 pipeline to new source files with a full refresh and return Silver."""
    namespace = Namespace.scratch(spark)
    landing_dir = namespace.folder("landing")
    medallion = Medallion(namespace, Variant.TYPE2_PYTHON)
    build_json_writer(read_customer_feed(spark, data_dir).select(*FEED_COLUMNS)).save(
        landing_dir
    )
    medallion.refresh(landing_dir)
    LandingZone(spark, landing_dir).seed(
        build_text_writer(read_table(spark, data_dir, "feed_lines"))
    )
    medallion.full_refresh(landing_dir)
    return rename_validity_columns(medallion.silver.read())


def delivery_rollback(
    spark: SparkSession, data_dir: str, days: Sequence[date] = FAULTY_DAYS
) -> DataFrame:
    """Roll back events that arrived on ``days`` in all layers and return the changed versions."""
    events = stream_table(spark, data_dir, "customer_cdc")
    feed = replace(CUSTOMER_FEED, schema=events.schema)
    medallion = Medallion(Namespace.scratch(spark), Variant.TYPE2_PYTHON, feed)
    medallion.follow(events)
    before = medallion.dimension.read()
    medallion.withdraw(
        " OR ".join(f"date(arrived_at) = DATE '{day}'" for day in days) or "false"
    )
    return rename_validity_columns(
        changed_versions(before, medallion.dimension.read(), [KEY])
    )


def scd1_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``phone`` to an existing SCD Type 1 pipeline's schema without a replay and return Gold."""
    namespace = Namespace.scratch(spark)
    landing_dir = namespace.folder("landing")
    evolved_schema = StructType([*FEED_SCHEMA, StructField("phone", StringType())])
    batches = iter_run_batches(
        read_table(spark, data_dir, "feed_lines"), cutoffs=RUN_CUTOFFS[-1:]
    )
    for (_, batch_df), schema in zip(batches, (FEED_SCHEMA, evolved_schema)):
        build_text_writer(batch_df).save(landing_dir)
        medallion = Medallion(
            namespace, "type1_python", replace(CUSTOMER_FEED, schema=schema)
        )
        medallion.refresh(landing_dir)
    return medallion.gold.read()


def variant_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four pipeline variants on the same files and compare their Gold tables."""
    namespace = Namespace.scratch(spark)
    return compare_variants(namespace, write_landing_files(namespace, data_dir))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the legacy SCD Type 1 data as an external table and read it through the catalog."""
    return create_input_view(
        Namespace.scratch(spark), data_dir, "legacy_current", BUSINESS_COLUMNS
    ).read()


def business_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each event's business columns, dropping the CDC and ingestion metadata."""
    feed = read_customer_feed(spark, data_dir)
    return feed.select(*CUSTOMER_CHANGES.columns(feed))


def gold_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the legacy SCD Type 1 table to Gold."""
    return _publish_gold(read_table(spark, data_dir, "legacy_current"))


def gold_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the legacy SCD Type 2 table's open versions to Gold, without validity columns."""
    return _publish_gold(legacy_history(spark, data_dir))


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy SCD Type 2 table's open versions with their starting sequence numbers."""
    return open_versions(read_table(spark, data_dir, "legacy_history"), end="end_at")


def gold_parity_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current customer records of the legacy SCD Type 1 and Type 2 tables."""
    scd1_df = read_table(spark, data_dir, "legacy_current")
    scd2_df = current_members(legacy_history(spark, data_dir))
    return table_diff(scd1_df, scd2_df, sides=("type1", "type2"))


def _refresh_medallion(
    spark: SparkSession, data_dir: str, variant: Variant
) -> Medallion:
    namespace = Namespace.scratch(spark)
    medallion = Medallion(namespace, variant)
    medallion.refresh(write_landing_files(namespace, data_dir))
    return medallion


def _union_silver_and_gold(medallion: Medallion) -> DataFrame:
    silver = medallion.silver.read().selectExpr("'silver' AS layer", "*")
    gold = medallion.gold.read().selectExpr("'gold' AS layer", "*")
    return rename_validity_columns(silver.unionByName(gold, allowMissingColumns=True))


def _publish_gold(dimension: DataFrame) -> DataFrame:
    gold = gold_table(Namespace.scratch(dimension.sparkSession))
    return gold.overwrite(current_members(dimension, BUSINESS_COLUMNS))
