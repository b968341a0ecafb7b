"""Streaming metrics for monitoring a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from dimweave.customers import KEY, OPERATION, SEQUENCE_NUM
from dimweave.functions.columns import quoted
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch
from dimweave.streaming.runs import BATCH_NO, for_each_batch

# Maps each count metric to the SQL predicate for the rows it counts.
_COUNT_CONDITIONS = {
    "row_count": "true",
    "inserts": f"{OPERATION} = 'INSERT'",
    "updates": f"{OPERATION} = 'UPDATE'",
    "deletes": f"{OPERATION} = 'DELETE'",
    "unusable": f"{KEY} IS NULL OR {SEQUENCE_NUM} IS NULL",
}


def monitor_feed(
    stream_df: DataFrame,
    table: Table,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> None:
    """Track operation counts, unusable events and the max sequence number per sliding window.

    Each micro-batch's metrics are merged into the stored totals, one row per window. There is no
    watermark, so late-arriving rows are always counted.
    """

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        counts = [
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        ]
        window_start = window("arrived_at", window_duration, slide_duration)[
            "start"
        ].alias("period_start")
        return df.groupBy(window_start).agg(
            *counts, F.max(SEQUENCE_NUM).alias("max_sequence")
        )

    def update_metrics(batch_df: DataFrame, batch: Batch) -> None:
        sums = [F.sum(name).alias(name) for name in _COUNT_CONDITIONS]
        by_window = (
            aggregate_by_window(batch_df)
            .union(metrics_table.read())
            .groupBy("period_start")
        )
        metrics_table.replace(
            by_window.agg(*sums, F.max("max_sequence").alias("max_sequence")), batch
        )

    metrics_table = AppendTable(table, aggregate_by_window(stream_df).schema)
    for_each_batch(stream_df, metrics_table, update_metrics)


def record_batch_counts(stream_df: DataFrame, table: Table, by: Sequence[str]) -> None:
    """Record each micro-batch's row counts per ``by`` group, for reconciliation with the source."""

    def count_by_group(df: DataFrame, batch_no: int) -> DataFrame:
        counts_df = df.groupBy(*quoted(by)).agg(count("*").alias("row_count"))
        return counts_df.selectExpr(f"{batch_no}L AS {BATCH_NO}", "*")

    def write_counts(batch_df: DataFrame, batch: Batch) -> None:
        counts_table.write(count_by_group(batch_df, batch.number), batch)

    counts_table = AppendTable(table, count_by_group(stream_df, 0).schema)
    for_each_batch(stream_df, counts_table, write_counts)
