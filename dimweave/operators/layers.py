"""Row-level transformations between medallion layers, for both streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.types import StructField, StructType

from dimweave.functions.columns import all_of, is_true, quote, quoted
from dimweave.functions.text import STRICT_EMAIL, is_full_match
from dimweave.operators.events import END_AT, START_AT

# Valid operation types for a change event.
KNOWN_OPERATIONS = ("INSERT", "UPDATE", "DELETE")


def conform_to_schema(
    df: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Cast to ``schema`` and drop other columns. Failed casts raise, or are null if ``lenient``."""

    def cast_field(field: StructField) -> Column:
        value = col(quote(field.name))
        return value.try_cast(field.dataType) if lenient else value.cast(field.dataType)

    return df.select(*[cast_field(field).alias(field.name) for field in schema])


def is_known_operation(operation_col: str) -> Column:
    """Return a predicate that tests for an exact match in ``KNOWN_OPERATIONS``; false for null."""
    return is_true(col(quote(operation_col)).isin(*KNOWN_OPERATIONS))


def with_monitoring_flags(
    df: DataFrame, email_col: str, identity: Sequence[str]
) -> DataFrame:
    """Add ``is_valid_email`` (null if no email) and ``is_complete`` (no nulls in ``identity``)."""
    return df.withColumns(
        {
            "is_valid_email": is_full_match(col(quote(email_col)), STRICT_EMAIL),
            "is_complete": all_of(map(isnotnull, quoted(identity))),
        }
    )


def open_versions(history: DataFrame, end: str = END_AT) -> DataFrame:
    """Return the versions of a Type 2 table whose ``end`` column is null."""
    return history.filter(f"{quote(end)} IS NULL")


def versions_at(history: DataFrame, position: object) -> DataFrame:
    """Return the versions of a Type 2 table that were valid as of ``position``."""
    as_of = lit(position)
    return history.filter(
        (col(START_AT) <= as_of) & (isnull(END_AT) | (col(END_AT) > as_of))
    )


def current_members(
    dimension: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the gold view of a Type 1 or Type 2 dimension: current rows without version bounds."""
    if END_AT in dimension.columns:
        dimension = open_versions(dimension).drop(START_AT, END_AT)
    return dimension if columns is None else dimension.select(*quoted(columns))
