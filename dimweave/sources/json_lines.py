"""Parse raw JSON lines into typed events, infer field types and detect schema drift.

Each public function takes a DataFrame with the raw text in ``line_col``. The three parsers support
both streaming and batch DataFrames.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from dimweave.functions.columns import any_of, quoted
from dimweave.functions.json import (
    STRICT_JSON,
    field_kinds,
    parse_json_value,
    is_blank,
    to_skeleton,
)

RAW_LINE = "raw_line"
CORRUPT_LINE = "corrupt_line"

_FIELD_TEXTS = "__texts"


def parse_events(
    lines: DataFrame, schema: StructType, line_col: str = RAW_LINE
) -> DataFrame:
    """Parse each non-blank line into an event, casting values to ``schema`` where possible.

    Missing fields and failed casts become null, and extra fields are dropped. A line that is not
    a JSON object produces an all-null event, so that data quality rules can flag it.
    """
    parsed = _with_field_texts(
        lines.filter(~is_blank(col(line_col))), line_col, schema.names
    )
    return parsed.select(*map(_cast_field, schema))


def parse_with_strict_types(
    lines: DataFrame, schema: StructType, line_col: str = RAW_LINE
) -> DataFrame:
    """Parse each non-blank line using ``schema``, with no type coercion except to string.

    A value of the wrong type, such as a quoted number, becomes null and its full line is kept in
    ``corrupt_line``. Lines that are not JSON objects are also kept there.
    """
    non_string_schema = StructType(
        [field for field in schema if field.dataType != StringType()]
    )
    texts = col(_FIELD_TEXTS)
    values = col("__values")
    parsed = _with_field_texts(
        lines.filter(~is_blank(col(line_col))), line_col, schema.names
    ).withColumn(
        "__values",
        when(texts.isNotNull(), from_json(line_col, non_string_schema, STRICT_JSON)),
    )
    has_type_mismatch = any_of(
        texts[name].isNotNull() & values[name].isNull()
        for name in non_string_schema.names
    )
    return parsed.select(
        *[
            (values if name in non_string_schema.names else texts)[name].alias(name)
            for name in schema.names
        ],
        when(texts.isNull() | has_type_mismatch, col(line_col)).alias(CORRUPT_LINE),
    )


def conform_lines(
    lines: DataFrame, schema: StructType, sequence_field: str, line_col: str = RAW_LINE
) -> DataFrame:
    """Add event columns, parsed as in :func:`parse_events`, and diagnostics to every line.

    ``problem`` is blank, not_object, bad_sequence (``sequence_field`` failed to cast) or null.
    ``dropped_fields`` is a sorted, comma-separated list of the fields not in the schema.
    """
    texts = col(_FIELD_TEXTS)
    problem = (
        when(is_blank(col(line_col)), "blank")
        .when(texts.isNull(), "not_object")
        .when(
            texts[sequence_field].isNotNull()
            & _cast_field(schema[sequence_field]).isNull(),
            "bad_sequence",
        )
    )
    extra_fields = array_except(json_object_keys(line_col), lit(schema.names))
    dropped_fields = concat_ws(",", when(texts.isNotNull(), sort_array(extra_fields)))
    return _with_field_texts(lines, line_col, schema.names).select(
        *quoted(lines.columns),
        *map(_cast_field, schema),
        problem.alias("problem"),
        dropped_fields.alias("dropped_fields"),
    )


def replace_non_objects(lines: DataFrame, line_col: str = RAW_LINE) -> DataFrame:
    """Select only ``line_col``, replacing any line that is not a single JSON object with ``{}``."""
    sanitized_line = when(isnotnull(_FIELD_TEXTS), col(line_col)).otherwise("{}")
    return _with_field_texts(lines, line_col).select(sanitized_line.alias(line_col))


def infer_field_types(lines: DataFrame, line_col: str = RAW_LINE) -> DataFrame:
    """Return the narrowest common type and the non-null count of each top-level field."""
    kinds = col("kinds")

    def has_only_kinds(*allowed: str) -> Column:
        return size(array_except(kinds, lit(list(allowed)))) == 0

    inferred_type = (
        when(size(kinds) == 0, "string")
        .when(size(kinds) == 1, kinds[0])
        .when(has_only_kinds("bigint", "decimal"), "decimal")
        .when(has_only_kinds("bigint", "decimal", "double"), "double")
        .otherwise("string")
    )
    return (
        _count_json_structures(lines, (), line_col)
        .select("__lines", inline("__fields"))
        .groupBy("field_name")
        .agg(
            expr("collect_set(nullif(kind, 'null')) AS kinds"),
            expr("sum(if(kind = 'null', 0, __lines)) AS filled_lines"),
        )
        .select("field_name", inferred_type.alias("inferred_type"), "filled_lines")
    )


def detect_schema_drift(
    lines: DataFrame,
    schema: StructType,
    by: Sequence[str] = (),
    line_col: str = RAW_LINE,
) -> DataFrame:
    """Count objects with added, missing or retyped fields versus ``schema``, per ``by`` group."""
    fields = col("__fields")
    name = col("field_name")
    kind = col("kind")
    missing_fields = transform(
        array_except(lit(schema.names), fields["field_name"]),
        lambda missing: struct(
            missing.alias("field_name"), lit("absent").alias("kind")
        ),
    )
    matches_schema = any_of(
        (name == field.name) & kind.isin("null", *_json_kinds_for(field.dataType))
        for field in schema
    )
    drift = (
        when(kind == "absent", "missing")
        .when(~name.isin(schema.names), "added")
        .when(~matches_schema, "retyped")
    )
    return (
        _count_json_structures(lines, by, line_col)
        .select(*quoted(by), "__lines", inline(concat(fields, missing_fields)))
        .withColumn("drift", drift)
        .filter("drift IS NOT NULL")
        .groupBy(*quoted(by), "field_name", "drift")
        .agg(F.sum("__lines").alias("line_count"))
    )


def _count_json_structures(
    lines: DataFrame, by: Sequence[str], line_col: str
) -> DataFrame:
    """Count ``__lines`` per group and JSON skeleton, adding ``__fields`` (null for non-objects)."""
    grouped = lines.groupBy(*quoted(by), to_skeleton(col(line_col)).alias("__outline"))
    counts = grouped.agg(count("*").alias("__lines"))
    return _with_field_texts(counts, "__outline").withColumn(
        "__fields", field_kinds(col(_FIELD_TEXTS))
    )


def _with_field_texts(
    lines: DataFrame, line_col: str, field_names: Sequence[str] = ()
) -> DataFrame:
    """Add top-level fields as strings: a struct of ``field_names`` if given, else a map of all.

    ``from_json`` stops after the first value, so it would accept an object with trailing content.
    To detect that, the line is wrapped in an array and followed by a sentinel holding its own
    hash. The parser reaches the sentinel only if the entire line is well-formed.
    """
    element_type = StructType([StructField(name, StringType()) for name in field_names])
    if not field_names:
        element_type, field_names = MapType(StringType(), StringType()), ["seal"]
    sentinel = xxhash64(line_col).cast("string")
    wrapped = concat(
        lit("["),
        line_col,
        lit(f',{{{json.dumps(field_names[0])}:"'),
        sentinel,
        lit('"}]'),
    )
    # The generator blocks predicate pushdown, so downstream filters do not parse the line again.
    parsed = explode(array(from_json(wrapped, ArrayType(element_type), STRICT_JSON)))
    validated = when(
        get(_FIELD_TEXTS, 1)[field_names[0]] == sentinel, get(_FIELD_TEXTS, 0)
    )
    return lines.withColumn(_FIELD_TEXTS, parsed).withColumn(_FIELD_TEXTS, validated)


def _cast_field(field: StructField) -> Column:
    return parse_json_value(col(_FIELD_TEXTS)[field.name], field.dataType).alias(
        field.name
    )


def _json_kinds_for(data_type: DataType) -> tuple[str, ...]:
    """Return the JSON value kinds that are compatible with ``data_type``."""
    if isinstance(data_type, IntegralType):
        return ("bigint",)
    if isinstance(data_type, NumericType):
        return ("bigint", "decimal", "double")
    if isinstance(data_type, BooleanType):
        return ("boolean",)
    if isinstance(data_type, ArrayType):
        return ("array",)
    return ("struct",) if isinstance(data_type, (StructType, MapType)) else ("string",)
