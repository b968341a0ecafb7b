"""Bronze layer: an append-only event log with streaming reads, writes and soft deletes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr
from pyspark.sql.types import StructType

from dimweave.sources.catalog import Table, create_local_df
from dimweave.sources.folders import Folder

_WITHDRAWALS_SCHEMA = "number int, predicate string"


class EventLog:
    """An event log backed by ``table``, created or recovered on initialization.

    Data files are immutable because reader and writer checkpoints reference them. After the first
    soft delete, they are registered as ``<table>__delivered`` and ``table`` becomes a view of the
    remaining rows.
    """

    def __init__(self, table: Table, schema: StructType):
        self.table = table
        self._schema = schema
        self._ledger = table.sibling(
            "withdrawals", f"What was taken out of {table.name}."
        )
        self.withdrawals: list[str] = []
        if Folder(table.spark, self._ledger.location).exists():
            self._ledger.declare(StructType.fromDDL(_WITHDRAWALS_SCHEMA))
            self.withdrawals = [
                predicate for _, predicate in sorted(self._ledger.read().collect())
            ]
        self._declare()

    @property
    def delivered(self) -> Table:
        """The underlying table of all appended rows, including soft-deleted ones."""
        name = f"{self.table.name}__delivered"
        return replace(self.table, name=name) if self.withdrawals else self.table

    def read_stream(self, **options: object) -> DataFrame:
        """Read the log as a stream, excluding soft-deleted rows."""
        return self.delivered.read_stream(**options).filter(self._is_kept())

    def withdraw(self, predicate: str) -> None:
        """Soft-delete all existing and future rows that match the SQL ``predicate``."""
        if predicate in self.withdrawals:
            return
        # Validate before persisting: the predicate must be deterministic and not raise on any row.
        self.delivered.read().agg(count_if(expr(f"({predicate})"))).collect()
        entries = list(enumerate([*self.withdrawals, predicate]))
        self._ledger.overwrite(
            create_local_df(self.table.spark, entries, _WITHDRAWALS_SCHEMA)
        )
        self.withdrawals.append(predicate)
        self._declare()

    def forget(self) -> None:
        """Drop the log's tables from the catalog without deleting any files."""
        for table in (self.table, self.delivered, self._ledger):
            table.forget()

    def _declare(self) -> None:
        if self.withdrawals and not self.delivered.exists():
            self.table.forget()
        self.delivered.declare(self._schema)
        if self.withdrawals:
            self.table.declare_view(
                f"SELECT * FROM {self.delivered.name} WHERE {self._is_kept()}"
            )

    def _is_kept(self) -> str:
        return (
            " AND ".join(f"({predicate}) IS NOT TRUE" for predicate in self.withdrawals)
            or "true"
        )
