"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch

DEFAULT_FLOW = "stream"
BATCH_NO = "batch_no"

_logger = logging.getLogger(__name__)


def append_stream(stream_df: DataFrame, table: Table) -> None:
    """Append a stream's new rows to ``table`` exactly once, using Spark's file sink.

    The table is first created with, or evolved to, the stream's schema and can itself be read as
    a stream. The checkpoint is stored in the table directory, so both are always reset together.
    """
    table.declare(stream_df.schema)
    writer = stream_df.writeStream.format("parquet").option("path", table.location)
    _catch_up(writer, f"{table.location}/_progress")
    table.refresh()


def for_each_batch(
    stream_df: DataFrame,
    target: AppendTable,
    process_batch: Callable[[DataFrame, Batch], object],
    flow: str = DEFAULT_FLOW,
) -> None:
    """Call ``process_batch`` on each new micro-batch, storing the checkpoint with ``target``.

    After a failure, the same rows are replayed with the same :class:`Batch`.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_no: process_batch(df, Batch(flow, batch_no))
    )
    _catch_up(writer, target.progress_folder(flow))


def _catch_up(writer: DataStreamWriter, progress: str) -> None:
    _logger.info("catching up from the progress in %s", progress)
    writer.trigger(availableNow=True).start(
        checkpointLocation=progress
    ).awaitTermination()
