"""Named Parquet tables in the session catalog.

All tables are external: the files are the source of truth, and catalog entries can be rebuilt from
them. This lets a job resume in a new application even when the catalog is not persistent.

Overwrites never delete data. Each writes a new version folder (an *edition*) and repoints the table
only after the write completes, so neither concurrent reads nor failures expose partial data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimweave.functions.columns import quoted
from dimweave.runtime import new_scratch_folder
from dimweave.sources.folders import Folder

# Version folders are named edition-<number>-<attempt>.
_EDITION_GLOB = "edition-*"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame for dry runs. Spark cannot prune it, so it compiles the plan."""
    empty_array = array_repeat(
        lit(None).cast(schema.toNullable()), col("id").cast("int")
    )
    return spark.range(1, numPartitions=1).select(inline(empty_array))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_new_folder(
    rows: DataFrame, parent: str, prefix: str, **options: object
) -> str:
    """Write ``rows`` to a folder unique to this attempt and return its name.

    The folder contains a ``_SUCCESS`` marker if and only if the write completed.
    """
    name = f"{prefix}-{uuid.uuid4().hex[:8]}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**options).parquet(f"{parent}/{name}")
    return name


@dataclass(frozen=True)
class Table:
    """A table's qualified name, location and comment. The table may not exist yet."""

    spark: SparkSession
    name: str
    location: str
    comment: str = ""

    def __post_init__(self) -> None:
        _validate_name(self.name)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Table:
        """Return the table ``name`` under its schema's location. The schema must exist."""
        schema, _, table = name.rpartition(".")
        folder = _get_schema_location(spark, schema or spark.catalog.currentDatabase())
        return cls(spark, name, f"{folder}/{table}")

    def sibling(self, suffix: str, comment: str) -> Table:
        """Return the table ``<name>__<suffix>``, stored next to this one."""
        name = f"{self.name}__{suffix}"
        location = f"{self.location}__{suffix}"
        return replace(self, name=name, location=location, comment=comment)

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.name)

    def read_stream(self, **options: object) -> DataFrame:
        """Read an append-only table as a stream, passing ``options`` to the file source."""
        return self.spark.readStream.options(**options).table(self.name)

    def declare(self, schema: StructType, partitioned_by: str | None = None) -> None:
        """Create the table over any existing files, or add missing columns if it already exists.

        Raises ``ValueError`` if ``schema`` drops an existing column or changes its type.
        """
        if not self.exists():
            self._folder.create()
            partitioning = (
                f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet "
                f"{partitioning} COMMENT :comment LOCATION :location",
                args={"comment": self.comment, "location": self._current_folder()},
            )
            return
        current_types = dict(self.read().dtypes)
        target_types = {field.name: field.dataType.simpleString() for field in schema}
        if incompatible := sorted(current_types.items() - target_types.items()):
            raise ValueError(f"{self.name} would lose the columns {dict(incompatible)}")
        if new_fields := [
            field for field in schema.toNullable() if field.name not in current_types
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def declare_view(self, query: str) -> None:
        """Create a view of ``query``, or update it atomically so readers never find it missing."""
        if self.exists():
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
        else:
            create_sql = f"CREATE VIEW {self.name} COMMENT :comment AS {query}"
            self.spark.sql(create_sql, args={"comment": self.comment})

    def overwrite(self, rows: DataFrame, edition: int | None = None) -> DataFrame:
        """Overwrite the table's schema and data, even with empty input, and return the stored rows.

        ``rows`` may read this table. No data is written if it is already at or past ``edition``.
        """
        current_edition = self._edition()
        if edition is None or edition > current_edition:
            write_new_folder(
                rows, self.location, f"edition-{edition or current_edition + 1:08d}"
            )
        if self.exists() and self.read().dtypes == rows.dtypes:
            alter_sql = f"ALTER TABLE {self.name} SET LOCATION :location"
            self.spark.sql(alter_sql, args={"location": self._current_folder()})
        else:
            self.forget()
            self.declare(rows.schema)
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name. Not idempotent on retry; see ``AppendTable``."""
        self.declare(rows.schema)
        rows.select(*quoted(self.read().columns)).write.insertInto(self.name)
        self.refresh()

    def refresh(self) -> None:
        """Refresh the session's cached table metadata to pick up new files."""
        self.spark.catalog.refreshTable(self.name)

    def expired_folders(self) -> list[str]:
        """List the folders of old versions and failed writes for the caller to clean up."""
        names = self._folder.names(_EDITION_GLOB)
        return sorted(
            {f"{self.location}/{name}" for name in names} - {self._current_folder()}
        )

    def forget(self) -> None:
        """Drop the table or view from the catalog without deleting any files."""
        if not self.exists():
            return
        table_type = self.spark.catalog.getTable(self.name).tableType
        if table_type not in ("VIEW", "EXTERNAL"):
            raise ValueError(
                f"dropping the {table_type.lower()} table {self.name} would delete its data"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.name}"
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)

    def _edition(self) -> int:
        return max(
            [
                0,
                *[
                    int(name.split("-")[1])
                    for name in self._folder.finished(_EDITION_GLOB)
                ],
            ]
        )

    def _current_folder(self) -> str:
        editions = self._folder.finished(_EDITION_GLOB)
        return f"{self.location}/{editions[-1]}" if editions else self.location


@dataclass(frozen=True)
class Namespace:
    """A group of schemas named ``<name>__<schema>`` and stored under ``root``.

    Namespaces isolate teams or environments, such as test and production.
    If ``name`` is empty, schema names have no prefix.
    """

    spark: SparkSession
    name: str
    root: str

    def __post_init__(self) -> None:
        if re.search(r"[*?\[\]{}\\]", self.root):
            raise ValueError(
                f"Spark would take this root for a wildcard pattern: {self.root!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create a unique namespace in the cluster's shared folder."""
        return cls(spark, f"run_{uuid.uuid4().hex[:12]}", new_scratch_folder(spark))

    def folder(self, name: str) -> str:
        """Return the path of a folder in this namespace."""
        return f"{self._root_uri}/{self._prefixed(name)}"

    def table(self, schema: str, name: str, comment: str = "") -> Table:
        """Return a table in ``schema``, creating the schema if it does not exist."""
        schema_name = self._prefixed(schema)
        location = self.folder(schema)
        _validate_name(schema_name)
        create_sql = f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION :location"
        self.spark.sql(create_sql, args={"location": location})
        if (
            actual_location := _get_schema_location(self.spark, schema_name)
        ) != location:
            raise ValueError(
                f"the schema {schema_name} already lies under another root: {actual_location}"
            )
        return Table(self.spark, f"{schema_name}.{name}", f"{location}/{name}", comment)

    @cached_property
    def _root_uri(self) -> str:
        return Folder(self.spark, self.root).uri

    def _prefixed(self, name: str) -> str:
        return f"{self.name}__{name}" if self.name else name


def _get_schema_location(spark: SparkSession, schema: str) -> str:
    return Folder(spark, unquote(spark.catalog.getDatabase(schema).locationUri)).uri


def _validate_name(name: str) -> None:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(
            f"names may hold only letters, digits and underscores: {name!r}"
        )
