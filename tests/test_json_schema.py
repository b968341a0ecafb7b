"""Test inferred schemas and stored values against a reference built on Python's JSON parser."""

import json
from collections import defaultdict

import pytest

from dimweave.jobs import ingestion
from dimweave.jobs.inputs import read_table
from dimweave.plans.inferring import ingest_with_inferred_schema
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_edge_case_tables, write_tables

COMPATIBLE_TYPES = {
    "bigint": {"bigint"},
    "decimal": {"bigint", "decimal"},
    "double": {"bigint", "decimal", "double"},
    "boolean": {"boolean"},
    "list": {"list"},
    "object": {"object"},
}


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def parsed_object(line):
    try:
        value = json.loads(line, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def infer_value_type(value):
    if not isinstance(value, RawJsonNumber):
        return {str: "string", bool: "boolean", list: "list", dict: "object"}[
            type(value)
        ]
    if not value.lstrip("-").isdigit() or abs(int(value)) >= 10**38:
        return "double"
    return "bigint" if -(2**63) <= int(value) < 2**63 else "decimal"


def flatten_values(value, path=()):
    """Recursively yield (path, value) for every non-null nested value."""
    children = value.items() if isinstance(value, dict) else enumerate(value)
    for segment, child in children:
        if child is not None:
            yield (*path, segment), child
        if isinstance(child, (dict, list)):
            yield from flatten_values(child, (*path, segment))


def get_expected_stored_values(lines):
    def to_field_path(path):
        return tuple(segment if isinstance(segment, str) else None for segment in path)

    objects = list(map(parsed_object, lines))
    types_by_field = defaultdict(set)
    for path, value in flatten_values(objects):
        types_by_field[to_field_path(path)].add(infer_value_type(value))
    for path, value in flatten_values(objects):
        candidate_types = (
            name
            for name, allowed in COMPATIBLE_TYPES.items()
            if types_by_field[to_field_path(path)] <= allowed
        )
        stored_type = next(candidate_types, "string")
        if stored_type not in ("list", "object"):
            text = value if isinstance(value, str) else json.dumps(value)
            output_values = (
                (None, float(text)) if stored_type == "double" else (text, None)
            )
            yield objects[path[0]].get("customer_id"), ".".join(
                map(str, path[1:])
            ), stored_type, *output_values


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
def test_values_are_stored_as_narrowest_compatible_type(
    spark, data_root, tmp_path, tables
):
    data_dir = f"{data_root}/sf0.01"
    if tables != "ordinary":
        data_dir = write_tables(
            spark, str(tmp_path), generate_edge_case_tables() if tables == "odd" else {}
        )
    lines = [
        row.raw_line for row in read_table(spark, data_dir, "feed_lines").collect()
    ]
    assert_same_rows(
        ingestion.inferred_schema_ingest(spark, data_dir),
        list(get_expected_stored_values(lines)),
    )


def test_mixed_types_keep_raw_text_and_edge_case_fields_become_columns(
    namespace, tmp_path
):
    lines = [
        '{"mixed": {"a":  1.50}, "id": 1, "ID": 2, "none": {}, "deep": [[{"n": 1}], []]}',
        f'{{"mixed": 1e3, "huge": {10**38}, "deep": [[{{"n": 0.5}}]]}}',
        "[1]",
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "first.json").write_text("\n".join(lines))
    table = namespace.table("bronze", "events")
    ingest_with_inferred_schema(str(tmp_path / "landing"), table)
    assert table.read().columns == ["deep", "huge", "id", "ID_", "mixed", "none"]
    expected = [
        ([[(1.0,)], []], None, 1, 2, '{"a":  1.50}', (None,)),
        ([[(0.5,)]], 1e38, None, None, "1e3", None),
        (None,) * 6,
    ]
    assert_same_rows(table.read(), expected)
