"""Strict parsing and type inference for JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    element_at,
    from_json,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from dimweave.functions.text import is_full_match

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER = "-?[0-9]+"

# The capture groups match what a skeleton retains: field names, the enclosing quotes of any other
# well-formed string, and the first digit of any number guaranteed to fit in 64 bits.
_PLAIN = r'[^"\\\x00-\x1f]*+'
_CONTENT = rf'{_PLAIN}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_PLAIN})*+'
_NAME = rf'("{_CONTENT}"\s*+:)'
_STRING = rf'("){_CONTENT}(")'
_DIGITS = r"(?<![0-9])([1-9])[0-9]{1,17}+(?![0-9])"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def parse_json_value(text: Column, data_type: DataType) -> Column:
    """Parse the text of a JSON value as ``data_type``, returning null on failure."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(is_full_match(text, _INTEGER), text.try_cast(data_type))
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return from_json(text, data_type, STRICT_JSON)
    return text.try_cast(data_type)


def to_skeleton(line: Column) -> Column:
    """Empty the string values and truncate the numbers in a JSON line: ``{"id":"","n":4}``.

    The skeleton has the same fields and types, and is well-formed only if the line is. A feed has
    few distinct skeletons, so schema analysis can aggregate by skeleton first and parse each once.
    """
    return regexp_replace(line, f"{_NAME}|{_STRING}|{_DIGITS}", "$1$2$3$4")


def deduplicate_fields(field_map: Column) -> Column:
    """Convert a map of field names to value text into an array of ``(field_name, text)``.

    Repeated field names are deduplicated, keeping the last value.
    """
    names = map_keys(field_map)

    def get_last_entry(name: Column) -> Column:
        index_from_end = array_position(reverse(names), name).cast("int")
        text = element_at(map_values(field_map), -index_from_end)
        return struct(name.alias("field_name"), text.alias("text"))

    return transform(array_distinct(names), get_last_entry)


def field_kinds(field_map: Column) -> Column:
    """Infer the types in a skeleton's field map, returning an array of ``(field_name, kind)``."""

    def infer_field_type(field: Column) -> Column:
        value_type = infer_value_type(field["text"])
        return struct(field["field_name"].alias("field_name"), value_type.alias("kind"))

    return transform(deduplicate_fields(field_map), infer_field_type)


def infer_value_type(text: Column) -> Column:
    """Infer the type name of a value in a JSON skeleton.

    Returns null, string, boolean, bigint, decimal (overflows bigint), double, array or struct.
    """
    integer_type = when(text.try_cast("bigint").isNull(), "decimal").otherwise("bigint")
    return (
        when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.startswith("{"), "struct")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(is_full_match(text, _INTEGER), integer_type)
        .otherwise("double")
    )
