"""Parquet tables with atomic, exactly-once batch writes.

Parquet has no ``MERGE``, and ``foreachBatch`` may deliver a batch more than once. These tables
therefore use the common warehouse pattern of one partition per load with a view on top:

* Each batch is written to a new folder and is committed once Spark writes the ``_SUCCESS`` marker.
* The folder name includes the batch ID, so a retry detects it and skips the write.
* The folder is added as a partition of ``<table>__log``, and the ``<table>`` view is updated.

Readers never see a partial batch, and write cost scales with batch size rather than table size.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from dimweave.functions.columns import quoted
from dimweave.operators.key_filter import filter_definite_misses, filter_likely_matches
from dimweave.operators.skew import join_null_safe
from dimweave.sources.catalog import Table, write_new_folder
from dimweave.sources.folders import Folder
from dimweave.sources.pruning import SortLayout, PruningPredicates

COMMIT_COLUMN = "__commit"

# A key filter broadcasts each key through the driver to every executor. It is only worthwhile if
# the table has at least this many bytes per key that the filter could exclude from a shuffle.
BYTES_PER_FILTERED_ROW = 256

# Commit folders are named <number>-<all or new>-<flow>-<batch number>-<attempt>.
_COMMIT_GLOB = "[0-9]*"

_logger = logging.getLogger(__name__)


class Batch(NamedTuple):
    """The idempotency key of a write: its flow name and batch number."""

    flow: str
    number: int = 0


class Commit(NamedTuple):
    """A successful write. A ``complete`` commit is a full snapshot that supersedes earlier ones."""

    number: int
    complete: bool
    batch: Batch
    folder: str

    @classmethod
    def of_folder(cls, name: str) -> Commit:
        """Parse a commit from its folder name."""
        number, commit_type, flow, batch_number, _ = name.split("-")
        return cls(
            int(number), commit_type == "all", Batch(flow, int(batch_number)), name
        )


class AppendTable:
    """A table that appends each batch. Opening it creates it, recovers it or adds new columns."""

    def __init__(
        self, table: Table, schema: StructType, layout: SortLayout = SortLayout()
    ):
        self.table = table
        self._layout = layout
        self._spark = table.spark
        self._columns = quoted(schema.names)
        self._log = table.sibling("log", f"The batches behind {table.name}.")
        self._folder = Folder(self._spark, self._log.location)
        self._commits = [
            Commit.of_folder(name) for name in self._folder.finished(_COMMIT_GLOB)
        ]
        if self._commits and not self._log.exists():
            last_commit_df = self._spark.read.parquet(self._location(self._commits[-1]))
            self._declare(last_commit_df.drop(*layout.hidden).schema)
        self._declare(schema)
        self._publish(self._commits)

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        return self._commits[-1].number if self._commits else 0

    def progress_folder(self, flow: str) -> str:
        """Return the checkpoint location for a stream that writes to this table.

        It is stored inside the table because a fresh checkpoint restarts batch numbers at zero,
        and an existing table would mistake those batches for retries.
        """
        return f"{self._log.location}/_progress/{flow}"

    def find(self, batch: Batch) -> Commit | None:
        """Return the commit for ``batch``, or ``None`` if it has not been committed."""
        return next((commit for commit in self._commits if commit.batch == batch), None)

    def next_batch(self, flow: str) -> Batch:
        """Return an unused batch ID in ``flow``, for writers that do not track their own."""
        numbers = [
            commit.batch.number for commit in self._commits if commit.batch.flow == flow
        ]
        return Batch(flow, max([self.version, *numbers]) + 1)

    def write(self, rows: DataFrame, batch: Batch) -> Commit:
        """Append ``rows`` unless ``batch`` is already committed."""
        return self.find(batch) or self._commit(rows, batch, complete=not self._commits)

    def replace(self, rows: DataFrame, batch: Batch) -> Commit:
        """Overwrite the table unless ``batch`` is already committed. ``rows`` may read from it."""
        return self.find(batch) or self._commit(rows, batch, complete=True)

    def read(self, as_of: Commit | None = None) -> DataFrame:
        """Read a snapshot as of the given or latest commit. Later writes are not visible."""
        return self._spark.sql(
            self._query(self._needed(as_of.number if as_of else None))
        )

    def written_by(self, commit: Commit) -> DataFrame:
        """Return the rows written by ``commit``."""
        return self._scan([commit]).drop(COMMIT_COLUMN)

    def expired_folders(self) -> list[str]:
        """List the folders of superseded commits and failed writes for the caller to clean up."""
        active_folders = {commit.folder for commit in self._needed()}
        names = self._folder.names(_COMMIT_GLOB)
        return [
            f"{self._log.location}/{name}"
            for name in names
            if name not in active_folders
        ]

    def forget(self) -> None:
        """Drop the table from the catalog without deleting any files."""
        self.table.forget()
        self._log.forget()

    def _declare(self, schema: StructType) -> None:
        hidden_fields = [
            StructField(name, IntegerType())
            for name in (*self._layout.hidden, COMMIT_COLUMN)
        ]
        self._log.declare(StructType([*schema, *hidden_fields]), COMMIT_COLUMN)

    def _commit(self, rows: DataFrame, batch: Batch, complete: bool) -> Commit:
        number = f"{self.version + 1:08d}"
        batch_id = f"{batch.flow}-{batch.number}"
        if not re.fullmatch(r"\w+-\d+", batch_id, re.ASCII):
            raise ValueError(
                f"a batch needs a plain flow name and a number from zero up: {batch}"
            )
        if self._folder.finished(f"{number}-*"):
            raise RuntimeError(
                f"another writer has changed {self.table.name}; open it again"
            )
        prefix = f"{number}-{'all' if complete else 'new'}-{batch_id}"
        rows = self._layout.arrange(rows.select(*self._columns))
        folder = write_new_folder(
            rows, self._log.location, prefix, **self._layout.write_options
        )
        commit = Commit.of_folder(folder)
        self._commits.append(commit)
        self._publish([commit])
        _logger.info("%s: committed %s", self.table.name, folder)
        return commit

    def _publish(self, commits: Sequence[Commit]) -> None:
        if commits:
            partitions = " ".join(
                f"PARTITION ({COMMIT_COLUMN} = {c.number}) LOCATION ?" for c in commits
            )
            alter_sql = f"ALTER TABLE {self._log.name} ADD IF NOT EXISTS {partitions}"
            self._spark.sql(
                alter_sql, args=[self._location(commit) for commit in commits]
            )
        self.table.declare_view(self._query(self._needed()))

    def _location(self, commit: Commit) -> str:
        return f"{self._log.location}/{commit.folder}"

    def _needed(self, max_version: int | None = None) -> list[Commit]:
        """Return the latest full snapshot and subsequent commits, as of ``max_version``."""
        commits = [
            commit
            for commit in self._commits
            if max_version is None or commit.number <= max_version
        ]
        return commits[
            max((i for i, c in enumerate(commits) if c.complete), default=0) :
        ]

    def _source(self, commits: Sequence[Commit], predicate: str = "true") -> str:
        """Build the SQL that selects log rows from a contiguous range of commits."""
        condition = "false"
        if commits:
            condition = f"{COMMIT_COLUMN} BETWEEN {commits[0].number} AND {commits[-1].number} AND ({predicate})"
        return f"SELECT {', '.join(self._columns)}, {COMMIT_COLUMN} FROM {self._log.name} WHERE {condition}"

    def _scan(self, commits: Sequence[Commit], predicate: str = "true") -> DataFrame:
        return self._spark.sql(self._source(commits, predicate))

    def _query(self, commits: Sequence[Commit]) -> str:
        return (
            f"SELECT {', '.join(self._columns)} FROM ({self._source(commits)}) stored"
        )


class KeyedTable(AppendTable):
    """A merge-on-read table that upserts each batch on the ``identity`` key columns.

    Keys must be unique within a batch and are compared with null-safe equality. Reads drop
    superseded rows with an anti join, so filters are still pushed down to the Parquet scan.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType,
        identity: Sequence[str],
        layout: SortLayout = SortLayout(),
    ):
        self.identity = list(identity)
        super().__init__(table, schema, layout)

    def bulk_rows(self) -> int:
        """Return the *bulk* threshold: the row count above which a key filter is not worthwhile."""
        total_bytes = sum(
            self._folder.size_of(commit.folder) for commit in self._needed()
        )
        return total_bytes // BYTES_PER_FILTERED_ROW

    def unmerged(
        self, predicate: str = "true", before: Commit | None = None
    ) -> DataFrame:
        """Scan raw rows with their ``COMMIT_COLUMN``, at the latest version or ``before`` a commit.

        Includes rows superseded since the last compaction. ``predicate`` may reference the
        layout's hidden columns.
        """
        return self._scan(self._needed(before and before.number - 1), predicate)

    def without_replaced(
        self,
        df: DataFrame,
        predicate: str = "true",
        before: Commit | None = None,
        bulk: bool = False,
    ) -> DataFrame:
        """Remove rows superseded by a later batch from ``df``, a subset of :meth:`unmerged`.

        Unless ``bulk`` is set, ``df`` is read twice so that both join sides shuffle only its keys.
        ``predicate`` must match every row that supersedes a row in ``df``.
        """
        commits = self._needed(before and before.number - 1)
        if len(commits) > 1:
            updates_df = self._scan(commits[1:], predicate)
            if not bulk:
                updates_df = filter_likely_matches(updates_df, df, self.identity)
            df = self._surviving(df, updates_df)
        return df.drop(COMMIT_COLUMN)

    def read_in_bulk(self) -> DataFrame:
        """Return the same rows as :meth:`read`, optimized for copying much of the table.

        Scans twice but shuffles only rows that a later batch may have superseded. If the later
        batches exceed :meth:`bulk_rows`, only the last batch's rows bypass the shuffle.
        """
        commits = self._needed()
        if len(commits) < 2:
            return self._scan(commits).drop(COMMIT_COLUMN)
        rows = self._scan(commits[:-1])
        updates_df = self._scan(commits[1:])
        if updates_df.count() > self.bulk_rows():
            rows = self._surviving(rows, updates_df)
        else:
            current_df = self._surviving(
                filter_likely_matches(rows, updates_df, self.identity), updates_df
            )
            rows = filter_definite_misses(rows, updates_df, self.identity).unionByName(
                current_df
            )
        return rows.unionByName(self._scan(commits[-1:])).drop(COMMIT_COLUMN)

    def changes(
        self,
        commit: Commit,
        subset_df: DataFrame | None = None,
        pruning: PruningPredicates = PruningPredicates(),
    ) -> DataFrame:
        """Return the change feed for ``commit``, with ``before`` and ``after`` structs per row.

        ``subset_df`` limits the result to a materialized subset of the commit's rows and columns.
        ``pruning`` narrows the scan for their previous versions.
        """
        written_df = self.written_by(commit) if subset_df is None else subset_df
        key_columns = quoted(self.identity)
        row_struct = struct(
            *[name for name in self._columns if name in quoted(written_df.columns)]
        )
        previous_df = self.unmerged(pruning.versions, commit)
        is_bulk = written_df.count() > self.bulk_rows()
        if not is_bulk:
            previous_df = filter_likely_matches(previous_df, written_df, self.identity)
        replaced_df = self.without_replaced(
            previous_df, pruning.buckets, commit, is_bulk
        )
        after_df = written_df.select(*key_columns, row_struct.alias("after"))
        before_df = replaced_df.select(*key_columns, row_struct.alias("before"))
        return join_null_safe(after_df, before_df, self.identity, "left")

    def compact_if_due(
        self,
        size_ratio: float = 0.25,
        min_bytes: int = 128 << 20,
        max_batches: int = 200,
    ) -> bool:
        """Compact if the incremental batches exceed ``max_batches`` or the size threshold.

        The threshold is ``size_ratio`` of the base snapshot, and at least ``min_bytes``. Scaling it
        with table size keeps amortized write amplification constant as the table grows.
        """
        base_size, *batch_sizes = [
            self._folder.size_of(commit.folder) for commit in self._needed()
        ] or [0]
        should_compact = len(batch_sizes) > max_batches or sum(batch_sizes) > max(
            min_bytes, size_ratio * base_size
        )
        if should_compact:
            self.compact()
        return should_compact

    def compact(self) -> None:
        """Rewrite the current rows as one full snapshot so that reads no longer need a merge."""
        if len(self._needed()) > 1:
            self.replace(self.read_in_bulk(), self.next_batch("compaction"))

    def _surviving(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key has no later commit in ``updates_df``."""
        renamed_df = updates_df.withColumnRenamed(COMMIT_COLUMN, "__later")
        is_newer = col("__later") > col(COMMIT_COLUMN)
        return join_null_safe(rows, renamed_df, self.identity, "left_anti", is_newer)

    def _query(self, commits: Sequence[Commit]) -> str:
        if len(commits) < 2:
            return super()._query(commits)
        join_condition = " AND ".join(
            f"stored.{name} <=> later.{name}" for name in quoted(self.identity)
        )
        return f"""
            {super()._query(commits)}
            LEFT ANTI JOIN ({self._source(commits[1:])}) later
                ON {join_condition} AND later.{COMMIT_COLUMN} > stored.{COMMIT_COLUMN}
        """
