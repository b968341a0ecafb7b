"""Ingest a JSON feed using schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dimweave.runtime import ScratchSpace
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch
from dimweave.sources.json_schema import (
    infer_schema,
    read_preserving_text,
    resolve_case_collisions,
)
from dimweave.sources.landing import read_lines, stream_lines
from dimweave.streaming.runs import for_each_batch


def ingest_with_inferred_schema(source_dir: str, table: Table) -> StructType:
    """Append new files in ``source_dir`` to ``table``, parsing each field as its inferred type.

    Each run infers the schema from all files and returns it. New top-level fields are added as
    columns. A change to a field's type raises ``ValueError`` before anything is appended.
    """
    schema = infer_schema(read_lines(table.spark, source_dir))
    target = AppendTable(table, resolve_case_collisions(schema))

    def append_batch(lines: DataFrame, batch: Batch) -> None:
        with ScratchSpace(table.spark) as scratch:
            target.write(read_preserving_text(lines, schema, scratch), batch)

    for_each_batch(stream_lines(table.spark, source_dir), target, append_batch)
    return schema
