"""Jobs that incrementally update tables as new batches arrive.

The streaming jobs stop after each input batch and reopen their tables for the next one, as a
scheduled job would.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from dimweave.customers import (
    CUSTOMER_CHANGES,
    FEED_SCHEMA,
    KEY,
    OPERATION,
    SEQUENCE_NUM,
    build_address_change_spec,
)
from dimweave.jobs.inputs import (
    read_customer_feed,
    iter_run_batches,
    flatten_addresses,
    iter_incremental_streams,
    read_table,
    rename_validity_columns,
)
from dimweave.jobs.tables import (
    bronze_table,
    open_history_dimension,
    gold_table,
    open_latest_dimension,
    silver_table,
)
from dimweave.operators.events import END_AT, START_AT
from dimweave.operators.scd import scd1
from dimweave.runtime import run_concurrently
from dimweave.sources.catalog import Namespace
from dimweave.sources.incremental import Batch, Commit
from dimweave.sources.json_lines import parse_events
from dimweave.sources.landing import build_text_writer, stream_lines
from dimweave.streaming.dedup import append_distinct
from dimweave.streaming.dimensions import (
    VERSION_KEY,
    SurrogateKeyDimension,
    LatestDimension,
)
from dimweave.streaming.downstream import ChangeFeed, CorrectionFeed, IncrementalCounts
from dimweave.streaming.enrich import enrich_stream
from dimweave.streaming.monitor import record_batch_counts, monitor_feed
from dimweave.streaming.runs import BATCH_NO, append_stream

_INJECTED_FAILURE_MESSAGE = "recovery drill: stopping before progress is saved"


def table_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from a growing table and record row counts per batch and file in an audit table."""
    namespace = Namespace.scratch(spark)
    feed = read_customer_feed(spark, data_dir)
    audit_table = namespace.table(
        "operations", "read_ledger", "The rows read per batch and file."
    )
    for stream in iter_incremental_streams(namespace, feed, ["file_id"]):
        record_batch_counts(stream, audit_table, by=["file_id"])
    return audit_table.read()


def cdc_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an address dimension from the feed schema alone, then load it incrementally."""
    feed = read_table(spark, data_dir, "address_cdc")
    table = Namespace.scratch(spark).table(
        "silver", "address_dim_scd1", "Customers' addresses."
    )
    address_dim = LatestDimension(
        table, build_address_change_spec("changed_at", SEQUENCE_NUM), feed.schema
    )
    for run_no, batch_df in iter_run_batches(feed, time="changed_at"):
        address_dim.apply(batch_df, Batch("run", run_no))
    return flatten_addresses(table.read())


def scd1_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the Type 1 dimension from an event stream and return its final state."""
    namespace = Namespace.scratch(spark)
    silver = open_latest_dimension(namespace).table
    for stream in iter_incremental_streams(
        namespace, read_customer_feed(spark, data_dir)
    ):
        open_latest_dimension(namespace).follow(stream)
    return silver.read()


def scd2_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the Type 2 dimension from an event stream and return its final state."""
    namespace = Namespace.scratch(spark)
    silver = open_history_dimension(namespace).table
    for stream in iter_incremental_streams(
        namespace, read_customer_feed(spark, data_dir)
    ):
        open_history_dimension(namespace).follow(stream)
    return rename_validity_columns(silver.read())


def scd1_two_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one Type 1 dimension from the union of a typed stream and a JSON stream."""
    namespace = Namespace.scratch(spark)
    landing_dir = namespace.folder("landing")
    silver = open_latest_dimension(namespace).table
    typed_streams = iter_incremental_streams(
        namespace, read_customer_feed(spark, data_dir)
    )
    json_batches = iter_run_batches(read_table(spark, data_dir, "feed_lines"))
    for typed_stream, (_, lines) in zip(typed_streams, json_batches):
        build_text_writer(lines).save(landing_dir)
        parsed_stream = parse_events(stream_lines(spark, landing_dir), FEED_SCHEMA)
        open_latest_dimension(namespace).follow(typed_stream.unionByName(parsed_stream))
    return silver.read()


def restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between writing a batch and checkpointing it, then restart the stream.

    Returns a per-customer summary of Bronze and Silver, which the failure must not affect.
    """
    namespace = Namespace.scratch(spark)
    bronze = bronze_table(namespace)
    failures = [RuntimeError(_INJECTED_FAILURE_MESSAGE)]

    def fail_once(_: Commit) -> None:
        if failures:
            raise failures.pop()

    for stream in iter_incremental_streams(
        namespace, read_customer_feed(spark, data_dir)
    ):
        append_stream(stream, bronze)
        try:
            open_history_dimension(namespace).follow(
                bronze.read_stream(), after_batch=[fail_once]
            )
        except StreamingQueryException as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            open_history_dimension(namespace).follow(bronze.read_stream())

    events = bronze.read().dropna(subset=KEY)
    history = silver_table(namespace, 2).read()
    bronze_counts = events.groupBy(KEY).agg(expr("count(*) AS bronze_rows"))
    version_stats = history.groupBy(KEY).agg(
        expr("count(*) AS versions"),
        expr(f"max(if({END_AT} IS NULL, {START_AT}, NULL)) AS open_start"),
    )
    return bronze_counts.join(version_stats, KEY, "left").fillna({"versions": 0})


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the history incrementally and return the past intervals corrected by each run."""
    namespace = Namespace.scratch(spark)
    history_dim = open_history_dimension(namespace)
    table = namespace.table(
        "silver", "corrections", "Past versions that late events changed."
    )
    correction_feed = CorrectionFeed(history_dim, table)
    for run_no, batch_df in iter_run_batches(read_customer_feed(spark, data_dir)):
        correction_feed.record(history_dim.apply(batch_df, Batch("run", run_no)))
    return rename_validity_columns(_with_run_no(table.read()))


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold on every run and return the inserts, updates and deletes from each refresh."""
    namespace = Namespace.scratch(spark)
    customer_dim = open_latest_dimension(namespace)
    gold = gold_table(namespace)
    table = gold.sibling("changes", "What each refresh changed in Gold.")
    change_feed = ChangeFeed(customer_dim, table)
    for run_no, batch_df in iter_run_batches(read_customer_feed(spark, data_dir)):
        commit = customer_dim.apply(batch_df, Batch("run", run_no))
        refresh_gold = partial(gold.overwrite, customer_dim.read())
        run_concurrently(spark, refresh_gold, partial(change_feed.record, commit))
    return _with_run_no(table.read())


def scd2_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a Type 2 dimension and return a snapshot of its surrogate keys after each run."""
    namespace = Namespace.scratch(spark)
    snapshots = []
    for run_no, batch_df in iter_run_batches(read_customer_feed(spark, data_dir)):
        history_dim = open_history_dimension(namespace, SurrogateKeyDimension)
        history_dim.apply(batch_df, Batch("run", run_no))
        keys = history_dim.read().selectExpr(
            f"{run_no} AS run_no", KEY, START_AT, VERSION_KEY
        )
        snapshots.append(keys)
    return rename_validity_columns(reduce(DataFrame.union, snapshots))


def materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize customer counts per city from Silver and refresh them after every run."""
    namespace = Namespace.scratch(spark)
    customer_dim = open_latest_dimension(namespace)
    table = namespace.table(
        "gold", "customers_per_city", "The live customers in each city."
    )
    for run_no, batch_df in iter_run_batches(read_customer_feed(spark, data_dir)):
        commit = customer_dim.apply(batch_df, Batch("run", run_no))
        city_counts = (
            customer_dim.read()
            .groupBy("state", "city")
            .agg(count("*").alias("customers"))
        )
        table.overwrite(city_counts, edition=commit.number)
    return table.read()


def stream_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain active customer counts per state across inserts, updates and deletes."""
    namespace = Namespace.scratch(spark)
    table = namespace.table(
        "gold", "customers_per_state", "The live customers in each state."
    )
    for stream in iter_incremental_streams(
        namespace, read_customer_feed(spark, data_dir)
    ):
        customer_dim = open_latest_dimension(namespace)
        counts = IncrementalCounts(
            customer_dim, table, by=["state"], count="live_customers"
        )
        customer_dim.follow(stream, after_batch=[counts.record])
    return table.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated events to a table, regardless of how late duplicates arrive."""
    namespace = Namespace.scratch(spark)
    table = namespace.table(
        "bronze", "distinct_events", "Each customer change event, once."
    )
    for stream in iter_incremental_streams(
        namespace, read_customer_feed(spark, data_dir)
    ):
        append_distinct(stream, table, position=SEQUENCE_NUM)
    return table.read()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feed volume, unusable events and log position over one-day sliding windows."""
    namespace = Namespace.scratch(spark)
    feed = read_customer_feed(spark, data_dir)
    table = namespace.table(
        "operations", "feed_monitor", "The feed's activity per sliding day."
    )
    for stream in iter_incremental_streams(
        namespace, feed, [KEY, OPERATION, SEQUENCE_NUM, "arrived_at"]
    ):
        monitor_feed(stream, table)
    return table.read()


def stream_enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, then append streamed purchases enriched with current customer attributes."""
    namespace = Namespace.scratch(spark)
    gold = gold_table(namespace)
    gold.overwrite(scd1(read_customer_feed(spark, data_dir), CUSTOMER_CHANGES))
    table = namespace.table(
        "gold", "enriched_purchases", "Purchases with customer attributes."
    )
    purchases = read_table(spark, data_dir, "purchases")
    columns = ["purchase_id", KEY, "amount"]
    for stream in iter_incremental_streams(
        namespace, purchases, columns, "purchases", "purchased_at"
    ):
        enrich_stream(stream, gold, [KEY], ["email", "city", "state"], table)
    return table.read()


def _with_run_no(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(f"int({BATCH_NO}) AS run_no", f"* EXCEPT ({BATCH_NO})")
