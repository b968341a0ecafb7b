"""Change feed definitions for setting up a pipeline entirely through configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import yaml
from pyspark.sql.types import StructType

from dimweave.operators.events import ChangeSpec


class TableName(NamedTuple):
    """An unqualified table name and its table comment."""

    name: str
    comment: str = ""


@dataclass(frozen=True)
class Feed:
    """A feed's change spec and target tables. ``silver`` maps each SCD type to a table name.

    If ``schema`` is omitted, it is inferred from the source files when the tables are created.
    """

    spec: ChangeSpec
    bronze: TableName
    silver: Mapping[int, TableName]
    gold: TableName
    schema: StructType | None = None

    @classmethod
    def of(
        cls, subject: str, spec: ChangeSpec, schema: StructType | None = None
    ) -> Feed:
        """Create a feed with table names derived from ``subject``, such as ``address``."""
        return cls(
            spec,
            TableName(f"{subject}_cdc", f"Every delivered {subject} change event."),
            {
                1: TableName(
                    f"{subject}_dim_scd1", f"The latest state of each {subject}."
                ),
                2: TableName(
                    f"{subject}_dim_scd2", f"Every version of each {subject}."
                ),
            },
            TableName(f"{subject}_current", f"Each {subject} that exists now."),
            schema,
        )

    @classmethod
    def parse(cls, text: str) -> Feed:
        """Parse a feed from YAML: ``subject``, an optional DDL ``schema`` and the spec fields."""
        config = dict(yaml.safe_load(text))
        subject = config.pop("subject")
        schema = config.pop("schema", None)
        return cls.of(
            subject, ChangeSpec(**config), schema and StructType.fromDDL(schema)
        )
