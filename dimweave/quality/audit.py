"""Data quality job: check a table or stream, and write valid rows, quarantined rows and metrics.

Bad data is reported without failing the job, and the audited table is not modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from dimweave.quality.engine import CheckResults, check
from dimweave.quality.rules import Rule
from dimweave.runtime import ScratchSpace, run_concurrently
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch
from dimweave.streaming.runs import for_each_batch


class AuditTables(NamedTuple):
    """The result tables for one audited table."""

    output: Table
    quarantine: Table
    metrics: Table

    @classmethod
    def beside(cls, table: Table) -> AuditTables:
        """Return ``<table>__dq_output``, ``<table>__dq_quarantine`` and ``<table>__dq_metrics``."""
        return cls(
            table.sibling(
                "dq_output", f"The rows of {table.name} that fail no error rule."
            ),
            table.sibling("dq_quarantine", f"The rows of {table.name} with findings."),
            table.sibling(
                "dq_metrics", f"Row and failure counts of each audit of {table.name}."
            ),
        )

    def run_metrics(self, run_id: str) -> DataFrame:
        """Return the ``(metric, row_count)`` rows recorded for ``run_id``."""
        return (
            self.metrics.read()
            .filter(col("run_id") == run_id)
            .select("metric", "row_count")
        )


def audit_table(
    table: Table, rules: Sequence[Rule], run_name: str, run_id: str | None = None
) -> AuditTables:
    """Check ``table``, overwrite its output and quarantine tables, and append this run's metrics.

    Rerunning with the same ``run_id`` does not append duplicate metrics.
    """
    audit_tables = AuditTables.beside(table)
    with ScratchSpace(table.spark) as scratch:
        results = check(table.read(), rules).evaluated(scratch)
        run_concurrently(
            table.spark,
            partial(audit_tables.output.overwrite, results.valid()),
            partial(audit_tables.quarantine.overwrite, results.quarantined()),
        )
        metrics = _with_run_metadata(
            results.metrics(), run_name, run_id or uuid.uuid4().hex
        )
        audit_tables.metrics.declare(metrics.schema)
        if run_id is None or audit_tables.run_metrics(run_id).isEmpty():
            audit_tables.metrics.append(metrics)
    return audit_tables


def audit_stream(
    stream: DataFrame, rules: Sequence[Rule], audit_tables: AuditTables, run_name: str
) -> None:
    """Check a stream's new rows and append to each audit table exactly once per micro-batch.

    Invalid rules and uniqueness rules are rejected before the stream starts.
    """

    def build_outputs(results: CheckResults, run_id: str) -> list[DataFrame]:
        metrics = _with_run_metadata(results.metrics(), run_name, run_id)
        return [results.valid(), results.quarantined(), metrics]

    output_dfs = build_outputs(check(stream, rules), run_id="")
    targets = [
        AppendTable(table, df.schema) for table, df in zip(audit_tables, output_dfs)
    ]

    def write_batch(df: DataFrame, batch: Batch) -> None:
        outputs = zip(
            targets, build_outputs(CheckResults(df, rules), run_id=str(batch.number))
        )
        writes = [
            partial(target.write, output_df, batch) for target, output_df in outputs
        ]
        run_concurrently(df.sparkSession, *writes)

    for_each_batch(stream, targets[0], write_batch)


def _with_run_metadata(metrics: DataFrame, run_name: str, run_id: str) -> DataFrame:
    return metrics.select(
        lit(run_name).alias("run_name"),
        lit(run_id).alias("run_id"),
        current_timestamp().alias("audited_at"),
        "*",
    )
