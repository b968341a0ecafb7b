"""Helpers for quoting, combining and comparing columns of any type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)


def quote(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a single identifier."""
    return [quote(name) for name in names]


def expression(value: Column | str) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def all_present(names: Iterable[str]) -> Column:
    """Check that all of the named columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in quoted(names)))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def is_orderable(data_type: DataType) -> bool:
    """Check whether Spark can sort and hash values of this type."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def orderable(field: StructField) -> Column:
    """Return the column for ``field``, serialized to JSON if Spark cannot compare its type."""
    column = col(quote(field.name))
    return column if is_orderable(field.dataType) else to_json(struct(column))


def content_hash(schema: StructType) -> Column:
    """Compute a row hash over all hashable columns in ``schema``."""
    return xxhash64(
        *quoted(field.name for field in schema if is_orderable(field.dataType))
    )


def differing_fields(left: Column, right: Column, names: Sequence[str]) -> Column:
    """Return the comma-separated ``names`` whose values differ between two structs (null-safe)."""
    diff_exprs = [when(~left[name].eqNullSafe(right[name]), name) for name in names]
    return concat_ws(",", *diff_exprs)
