"""Read the jobs' input tables and replay them as batches in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from dimweave.customers import ADDRESS_KEY, BUSINESS_COLUMNS, FEED_COLUMNS, FLAT_ADDRESS
from dimweave.operators.events import END_AT, START_AT
from dimweave.quality.rule_sets import RULE_COLUMNS
from dimweave.sources.catalog import Namespace, Table
from dimweave.sources.folders import Folder
from dimweave.sources.landing import build_text_writer

_BUSINESS_COLUMNS_DDL = ", ".join(f"{name} string" for name in BUSINESS_COLUMNS)

TABLE_SCHEMAS = {
    "customer_cdc": f"""{_BUSINESS_COLUMNS_DDL}, operation string, sequence_num bigint,
        file_id bigint, arrived_at timestamp_ntz""",
    "feed_lines": "file_id bigint, line_no bigint, arrived_at timestamp_ntz, raw_line string",
    "legacy_current": _BUSINESS_COLUMNS_DDL,
    "legacy_history": f"{_BUSINESS_COLUMNS_DDL}, start_at bigint, end_at bigint",
    "customer_snapshots": f"{_BUSINESS_COLUMNS_DDL}, snapshot_seq bigint",
    "address_cdc": """customer_id string, address_kind string,
        address struct<street string, city string, state string>, delivery_fee decimal(12,2),
        notes array<string>, is_deleted boolean, changed_at timestamp_ntz, sequence_num bigint""",
    "purchases": """purchase_id bigint, customer_id string, sequence_num bigint,
        purchased_at timestamp_ntz, amount decimal(12,2)""",
    "quality_rules": RULE_COLUMNS,
}

# Incremental jobs run once per arrival cutoff date (exclusive), then once for the remaining rows.
RUN_CUTOFFS = ("2025-02-01", "2025-03-01")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Streaming a single file requires a glob pattern."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def create_input_view(
    namespace: Namespace,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    where: str = "true",
) -> Table:
    """Create a catalog view that projects and filters an input table without copying data."""
    spark = namespace.spark
    location = Folder(spark, table_path(data_dir, name)).uri
    external_table = replace(
        namespace.table("source", name, "An input table."), location=location
    )
    external_table.declare(read_table(spark, data_dir, name).schema)
    view = namespace.table("views", name, f"Part of {external_table.name}.")
    view.declare_view(
        f"SELECT {', '.join(columns)} FROM {external_table.name} WHERE {where}"
    )
    return view


def read_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed customer CDC events, including their source file ID and arrival time."""
    return read_table(spark, data_dir, "customer_cdc")


def legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy SCD Type 2 table, renaming its validity columns to the library's names."""
    history = read_table(spark, data_dir, "legacy_history")
    return history.withColumnsRenamed({"start_at": START_AT, "end_at": END_AT})


def rename_validity_columns(history: DataFrame) -> DataFrame:
    """Rename the validity columns to the names used in input tables and job outputs."""
    return history.withColumnsRenamed({START_AT: "start_at", END_AT: "end_at"})


def flatten_addresses(addresses: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the address key and flattened nested fields, followed by ``extra_columns``."""
    flatten_exprs = [f"{expr} AS {column}" for column, expr in FLAT_ADDRESS.items()]
    return addresses.selectExpr(*ADDRESS_KEY, *flatten_exprs, *extra_columns)


def write_landing_files(namespace: Namespace, data_dir: str) -> str:
    """Write the raw feed to the namespace's landing directory and return its path."""
    landing_dir = namespace.folder("landing")
    build_text_writer(read_table(namespace.spark, data_dir, "feed_lines")).save(
        landing_dir
    )
    return landing_dir


def iter_run_batches(
    df: DataFrame, time: str = "arrived_at", cutoffs: Sequence[str] = RUN_CUTOFFS
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each run's 1-based number and new rows. Null timestamps go in the last batch."""
    remaining = df
    for run_no, cutoff in enumerate(cutoffs, start=1):
        is_before_cutoff = F.expr(f"{time} < TIMESTAMP_NTZ '{cutoff}'")
        yield run_no, remaining.filter(is_before_cutoff)
        remaining = df.filter(~is_before_cutoff | isnull(time))
    yield len(cutoffs) + 1, remaining


def iter_incremental_streams(
    namespace: Namespace,
    df: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    name: str = "customer_cdc",
    time: str = "arrived_at",
) -> Iterator[DataFrame]:
    """Append batches to a source table, yielding a stream over the table after each append."""
    table = namespace.table("source", name, "The rows delivered so far.")
    for _, batch_df in iter_run_batches(df, time):
        table.append(batch_df.select(*columns))
        yield table.read_stream()
