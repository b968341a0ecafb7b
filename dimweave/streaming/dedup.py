"""Deduplicate redelivered rows in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from dimweave.functions.columns import quote, quoted
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch
from dimweave.sources.pruning import SortLayout, build_range_predicate
from dimweave.streaming.runs import for_each_batch


def append_distinct(
    stream: DataFrame, table: Table, position: str | None = None
) -> None:
    """Append each distinct row of ``stream`` once, no matter how late its duplicates arrive.

    Rows are deduplicated against the target table. ``dropDuplicates`` would keep a second copy of
    the data as state, reload it on every run, and shuffle all duplicates of a row to one task.

    ``position`` names an integer column that generally increases over time, such as a log offset.
    Duplicates share its value, so a batch reads only the stored rows in its own position ranges.
    """
    target = AppendTable(
        table, stream.schema, SortLayout([quote(position)] if position else ())
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        pruned = target.read().filter(
            build_range_predicate(batch_df, position) if position else "true"
        )
        stored = filter_likely_matches(pruned, batch_df, batch_df.columns)
        deduplicated = (
            batch_df.withColumn("__is_new", lit(True))
            .union(stored.withColumn("__is_new", lit(False)))
            .groupBy(*quoted(batch_df.columns))
            .agg(bool_and("__is_new").alias("__is_new"))
        )
        target.write(deduplicated.filter("__is_new"), batch)

    for_each_batch(stream, target, append_batch)
