"""Infer a nested schema from all lines of a JSON feed, and read the feed with that schema.

A field gets the first of these types that fits all its values: bigint, decimal, double, boolean,
array, struct and string. In a string field, non-string values keep their original JSON text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    inline,
    length,
    lit,
    ltrim,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dimweave.functions.columns import quote
from dimweave.functions.json import (
    STRICT_JSON,
    is_blank,
    infer_value_type,
    deduplicate_fields,
    to_skeleton,
)
from dimweave.runtime import ScratchSpace
from dimweave.sources.json_lines import RAW_LINE, replace_non_objects

MAX_DECIMAL_DIGITS = 38

# A path is a tuple of field names, with None for array elements.
Path = tuple[str | None, ...]

# Scalar types and the value kinds they accept, from narrowest to widest.
_SCALAR_TYPES = (
    (LongType(), {"bigint"}),
    (DecimalType(MAX_DECIMAL_DIGITS, 0), {"bigint", "decimal"}),
    (DoubleType(), {"bigint", "decimal", "double"}),
    (BooleanType(), {"boolean"}),
)
# Parquet cannot store empty structs, so they get this always-null field.
_PLACEHOLDER_FIELD = StructField("_empty", StringType())


def infer_schema(lines: DataFrame, line_col: str = RAW_LINE) -> StructType:
    """Infer the schema of the lines that are JSON objects, with struct fields sorted by name.

    Each pass descends one level into the distinct skeletons and collects a row per path and kind.
    """
    kinds_by_path: dict[Path, set[str]] = defaultdict(set, {(): {"struct"}})
    skeletons = lines.select(to_skeleton(col(line_col)).alias("text")).distinct()
    nodes = replace_non_objects(skeletons, "text").selectExpr(
        "CAST(array() AS array<string>) AS path", "text", "'struct' AS kind"
    )
    with ScratchSpace(lines.sparkSession) as scratch:
        level_kinds = [((), "struct")]
        while any(kind in ("struct", "array") for _, kind in level_kinds):
            nodes = scratch.store(_extract_children(nodes))
            level_kinds = nodes.select("path", "kind").distinct().collect()
            for path, kind in level_kinds:
                kinds_by_path[tuple(path)] |= {kind} - {"null"}
    return _infer_type_at((), dict(kinds_by_path))


def resolve_case_collisions(data_type: DataType) -> DataType:
    """Append underscores to field names until they are non-empty and unique, ignoring case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(resolve_case_collisions(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields: dict[str, StructField] = {}
    for field in data_type:
        name = field.name
        while not name or name.lower() in fields:
            name += "_"
        fields[name.lower()] = StructField(
            name, resolve_case_collisions(field.dataType)
        )
    return StructType(list(fields.values()))


def read_preserving_text(
    lines: DataFrame,
    schema: StructType,
    scratch: ScratchSpace,
    line_col: str = RAW_LINE,
) -> DataFrame:
    """Parse each non-blank line into a row with the schema ``resolve_case_collisions(schema)``.

    Lines that are not JSON objects produce all-null rows.

    Only Spark's file reader preserves a value's original text; ``from_json`` would turn ``1.50``
    into ``1.5``. The lines are therefore staged in ``scratch`` and read back, using a
    case-sensitive session.
    """
    json_path = scratch.new_folder()
    replace_non_objects(lines.filter(~is_blank(col(line_col))), line_col).write.text(
        json_path
    )
    session = lines.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    row = struct("*").cast(resolve_case_collisions(schema)).alias("row")
    parsed = (
        session.read.schema(schema).options(**STRICT_JSON).json(json_path).select(row)
    )
    parquet_path = scratch.new_folder()
    parsed.select("row.*").write.parquet(parquet_path)
    return lines.sparkSession.read.schema(resolve_case_collisions(schema)).parquet(
        parquet_path
    )


def flatten_scalars(schema: StructType) -> Column:
    """Flatten a row from :func:`read_preserving_text` into an array of its non-null leaf values.

    Each entry has a ``field_path``, a ``stored_type``, and a ``text_value`` (``number_value`` for
    doubles). Paths consist of the original field names and array indices, separated by dots.
    """
    columns = [col(quote(name)) for name in resolve_case_collisions(schema).names]
    leaf_arrays = [
        _flatten_value(value, f.dataType, lit(f.name))
        for value, f in zip(columns, schema)
    ]
    return array_compact(concat(*leaf_arrays))


def _flatten_value(value: Column, data_type: DataType, path: Column) -> Column:
    def flatten_child(child: Column, child_type: DataType, segment: Column) -> Column:
        return _flatten_value(child, child_type, concat_ws(".", path, segment))

    if isinstance(data_type, StructType):
        named_fields = zip(data_type, resolve_case_collisions(data_type).names)
        return concat(
            *[
                flatten_child(value[name], f.dataType, lit(f.name))
                for f, name in named_fields
            ]
        )
    if isinstance(data_type, ArrayType):
        leaf_arrays = transform(
            value,
            lambda element, index: flatten_child(element, data_type.elementType, index),
        )
        return coalesce(flatten(leaf_arrays), array())
    is_double = isinstance(data_type, DoubleType)
    leaf = struct(
        path.alias("field_path"),
        lit(data_type.simpleString().partition("(")[0]).alias("stored_type"),
        (lit(None) if is_double else value).cast("string").alias("text_value"),
        (value if is_double else lit(None)).cast("double").alias("number_value"),
    )
    return array(when(value.isNotNull(), leaf))


def _extract_children(nodes: DataFrame) -> DataFrame:
    """Return ``(path, text, kind)`` for the distinct direct children of ``nodes``."""
    fields = deduplicate_fields(from_json("text", "map<string, string>"))
    elements = transform(
        from_json("text", "array<string>"),
        lambda text: struct(
            lit(None).cast("string").alias("field_name"), text.alias("text")
        ),
    )
    children = when(col("kind") == "struct", fields).when(
        col("kind") == "array", elements
    )
    kind = infer_value_type(col("text"))
    overflows = (kind == "decimal") & (
        length(ltrim("text", lit("-"))) > MAX_DECIMAL_DIGITS
    )
    return (
        nodes.select("path", inline(children))
        .select(array_append("path", col("field_name")).alias("path"), "text")
        .distinct()
        .withColumn("kind", when(overflows, "double").otherwise(kind))
    )


def _infer_type_at(path: Path, kinds_by_path: dict[Path, set[str]]) -> DataType:
    kinds = kinds_by_path.get(path)
    if kinds == {"struct"}:
        return StructType(
            list(_infer_fields_at(path, kinds_by_path)) or [_PLACEHOLDER_FIELD]
        )
    if kinds == {"array"}:
        return ArrayType(_infer_type_at((*path, None), kinds_by_path))
    return next(
        (scalar for scalar, accepted in _SCALAR_TYPES if kinds and kinds <= accepted),
        StringType(),
    )


def _infer_fields_at(
    path: Path, kinds_by_path: dict[Path, set[str]]
) -> Iterator[StructField]:
    names = [child[-1] for child in kinds_by_path if child and child[:-1] == path]
    # In a case collision, the lowercase name sorts first so that it is not renamed.
    for name in sorted(names, key=lambda name: (name.lower(), name.swapcase())):
        yield StructField(name, _infer_type_at((*path, name), kinds_by_path))
