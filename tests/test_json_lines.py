"""Tests for JSON Lines parsing. The malformed lines are synthetic test data."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructType

from dimweave.sources.catalog import create_local_df
from dimweave.sources.json_lines import (
    conform_lines,
    infer_field_types,
    parse_with_strict_types,
    parse_events,
    detect_schema_drift,
)
from dimweave.sources.landing import build_json_writer, read_lines
from tests.comparing import assert_same_rows

SCHEMA = StructType().add("id", StringType()).add("seq", LongType())

NON_OBJECT_LINES = [
    "plain text",
    "17",
    "null",
    '"id"',
    '[{"id": "a"}]',
    '{"id": "a"',
    '{"id": "a"} trailing',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"}]',
    '{"id": "a"},null]',
    '{"id": "a",}',
    "{'id': 'a'}",
    '{"id": "bad \\q escape"}',
    '{"id": "raw\ttab"}',
    '{"seq": NaN}',
    '{"seq": 007}',
]

SEQUENCE_PARSE_CASES = {
    "7": 7,
    '"7"': 7,
    '"-7"': -7,
    str(2**63 - 1): 2**63 - 1,
    str(-(2**63)): -(2**63),
    **dict.fromkeys([str(2**63), "7.0", "7e0", '" 7"', '"7\\n"', '""', "true", "[7]"]),
}


def create_lines_df(spark, lines):
    return create_local_df(spark, [(line,) for line in lines], "raw_line string")


def test_parses_each_line_and_classifies_errors(spark):
    expected = [
        ("", None, None, "blank", ""),
        (" \t", None, None, "blank", ""),
        (" {} ", None, None, None, ""),
        ('{"id": 17, "seq": null}', "17", None, None, ""),
        (
            '{"z": null, "ID": "a", "o": {"id": "b"}, "id": false}',
            "false",
            None,
            None,
            "ID,o,z",
        ),
        ('{"\\u0069d": " \\u00e9\\n"}', " é\n", None, None, ""),
        *[(line, None, None, "not_object", "") for line in NON_OBJECT_LINES],
    ]
    for raw_seq, seq in SEQUENCE_PARSE_CASES.items():
        problem = "bad_sequence" if seq is None else None
        expected.append((f'{{"seq": {raw_seq}, "id": "a"}}', "a", seq, problem, ""))
    lines_df = create_lines_df(spark, [row[0] for row in expected])
    assert_same_rows(conform_lines(lines_df, SCHEMA, "seq"), expected)
    assert_same_rows(parse_events(lines_df, SCHEMA), [row[1:3] for row in expected[2:]])


def test_strict_parsing_keeps_raw_line_on_type_mismatch(spark):
    valid_cases = {
        '{"id": 1, "seq": 7}': ("1", 7),
        '{"seq": null, "more": 1}': (None, None),
    }
    mismatched_lines = [
        f'{{"seq": {raw_seq}, "id": "a"}}'
        for raw_seq in ('"7"', '""', "7.5", "{}", str(2**63))
    ]
    expected = [(*values, None) for values in valid_cases.values()]
    expected += [("a", None, line) for line in mismatched_lines] + [
        (None, None, line) for line in NON_OBJECT_LINES
    ]
    lines_df = create_lines_df(
        spark, [" ", *valid_cases, *mismatched_lines, *NON_OBJECT_LINES]
    )
    assert_same_rows(parse_with_strict_types(lines_df, SCHEMA), expected)


def test_inferred_types_widen_to_fit_all_values(spark):
    fields = {
        "small": (["1", str(2**63 - 1), "null"], "bigint"),
        "huge": (["1", str(2**63), "9" * 50], "decimal"),
        "whole fraction": (["1", "1.0"], "double"),
        "exponent": ([str(2**63), "1e2"], "double"),
        "quoted": (['"1"', '"2"'], "string"),
        "look-alike": (['"true"', '"[1]"', '"{}"'], "string"),
        "mixed": (["1", "true"], "string"),
        "never": (["null"], "string"),
        "flag": (["true", "false"], "boolean"),
        "list": (["[]", '[1, "a"]'], "array"),
        "record": (["{}", '{"small": "x"}'], "struct"),
    }
    lines = [
        f'{{"{name}": {value}}}'
        for name, (values, _) in fields.items()
        for value in values
    ]
    expected = [
        (name, data_type, len(values) - values.count("null"))
        for name, (values, data_type) in fields.items()
    ]
    lines_df = create_lines_df(
        spark, [*lines, *NON_OBJECT_LINES, '{"twice": "a", "twice": 1}']
    )
    assert_same_rows(infer_field_types(lines_df), [*expected, ("twice", "bigint", 1)])


edge_case_text = st.text('"\\:,{}[] 019eu\né😀', max_size=6)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | edge_case_text,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(edge_case_text, children, max_size=2),
    max_leaves=3,
)
field_names = st.sampled_from(["id", "seq"]) | edge_case_text
json_objects = st.dictionaries(field_names, json_values, max_size=4)


def reference_detect_drift(line):
    try:
        fields = json.loads(line)
    except ValueError:
        return
    if isinstance(fields, dict):
        yield from ((name, "added") for name in fields.keys() - {"id", "seq"})
        yield from ((name, "missing") for name in {"id", "seq"} - fields.keys())
        if not isinstance(fields.get("id"), str | None):
            yield "id", "retyped"
        seq = fields.get("seq")
        if seq is not None and not (type(seq) is int and -(2**63) <= seq < 2**63):
            yield "seq", "retyped"


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_objects, min_size=30, max_size=30))
def test_schema_drift_matches_stdlib_parser_with_any_character_deleted(spark, objects):
    intact_lines = [json.dumps(obj, ensure_ascii=False) for obj in objects]
    mutated_lines = [
        line[:n] + line[n + 1 :] for line in intact_lines for n in range(len(line) + 1)
    ]
    drift_counts = Counter(
        drift for line in mutated_lines for drift in reference_detect_drift(line)
    )
    expected = [(*drift, count) for drift, count in drift_counts.items()]
    assert_same_rows(
        detect_schema_drift(create_lines_df(spark, mutated_lines), SCHEMA), expected
    )


@pytest.mark.parametrize("mode, copies", [("append", 2), ("overwrite", 1)])
def test_events_round_trip_through_landing_files(spark, tmp_path, mode, copies):
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123456)
    rows = [
        (
            ' "a"\r\n 😀\\',
            2**63 - 1,
            timestamp,
            Decimal("0.10"),
            ["x", None],
            {"ok": True},
        ),
        ("", -1, None, None, [], None),
        (None, None, None, None, None, None),
    ]
    schema = """text string, seq bigint, at timestamp_ntz, fee decimal(12,2),
        notes array<string>, flags struct<ok boolean>"""
    events_df = create_local_df(spark, rows, schema)
    landing_dir = str(tmp_path / "landing")
    build_json_writer(events_df).save(landing_dir)
    build_json_writer(events_df).save(landing_dir, mode=mode)
    lines_df = read_lines(spark, landing_dir)
    assert all(
        list(json.loads(row.raw_line)) == events_df.columns
        for row in lines_df.collect()
    )
    assert_same_rows(parse_events(lines_df, events_df.schema), rows * copies)
