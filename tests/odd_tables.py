"""Small synthetic input tables covering the edge cases the jobs must handle.

IDs, sequence numbers and attributes are sampled from short lists, so ties, duplicates and nulls
are common. The data is skewed: one customer accounts for a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from dimweave.customers import FEED_COLUMNS
from dimweave.jobs.inputs import TABLE_SCHEMAS, table_path
from dimweave.sources.catalog import create_local_df

IDS = [
    None,
    "",
    " ",
    "cu1",
    "CU1 ",
    "É",
    "😀",
    "Ａ",
    *[f"CU{n}" for n in range(1, 150)],
]
NAMES = [
    None,
    "",
    " ",
    "\t",
    "Ann",
    "Ann",
    "Anne",
    "Änn",
    "Änn",
    "An😀",
    'say "hi", \\',
]
EMAILS = [
    None,
    "",
    "no-at",
    "a@b.c\n",
    "a b@c.de",
    " P1@X.EXAMPLE ",
    *["filler@x.example"] * 15,
]
EMAILS += [f"p{n}@x.example" for n in range(120)]
CITIES = [None, "", "Ely", "Ely", "Ely", "Ulm", "two\nlines"]
STATES = [None, "", "TX", "TX", "IL", "IL", "tx", "TX\n"]
OPERATIONS = [
    None,
    "",
    "update",
    " DELETE",
    "ınsert",
    "U",
    *["INSERT", "UPDATE", "DELETE"] * 5,
]
POSITIONS = [
    None,
    None,
    0,
    -1,
    2**53 + 1,
    2**53 + 2,
    *range(9 * 10**9, 20 * 10**9, 10**8),
]
POSITIONS += [10**9 * boundary for boundary in (13, 15, 16, 17, 19)] * 8

MALFORMED_LINES = [
    "",
    "  ",
    "{}",
    "17",
    "null",
    '"text"',
    "plain text",
    "[]",
    '{"customer_id": "CU',
]
MALFORMED_LINES += [
    '[{"customer_id": "CU1", "sequence_num": 1}]',
    '{"customer_id": "CU1"} trailing',
]
SCHEMA_DRIFT_FIELDS = [
    {"sequence_num": "15000000000"},
    {"sequence_num": 1.5},
    {"sequence_num": 2**63},
    {"sequence_num": "soon"},
    {"city": 17},
    {"state": False},
    {"phone": "555-0100"},
    {"phone": 5550100},
    {"Email": None},
    {"visits": 2**63, "tags": ["a"], "origin": {"customer_id": "CU2"}},
    {"visits": 3, "points": 0.5},
]


def write_tables(
    spark: SparkSession, data_dir: str, tables: dict[str, list[tuple]]
) -> str:
    """Write every input table to ``data_dir``; those not in ``tables`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        df = create_local_df(spark, tables.get(name, []), schema)
        df.coalesce(2).write.parquet(table_path(data_dir, name))
    return data_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table except the rules table."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_customer_id() -> str | None:
        return "CU0" if rng.random() < 1 / 3 else choice(IDS)

    def make_customer() -> tuple:
        return (
            make_customer_id(),
            choice(NAMES),
            choice(NAMES),
            choice(EMAILS),
            choice(CITIES),
            choice(STATES),
        )

    def make_event() -> tuple:
        return *make_customer(), choice(OPERATIONS), choice(POSITIONS)

    def make_timestamp() -> datetime:
        offset = timedelta(
            hours=6 * rng.randrange(360), microseconds=choice([0, 0, -1, 500_000])
        )
        return datetime(2025, 1, 1) + offset

    def make_feed_line() -> str:
        fields = [
            *dict(
                zip(FEED_COLUMNS, make_event()),
                **choice(SCHEMA_DRIFT_FIELDS + [{}] * 20),
            ).items()
        ]
        sampled_fields = dict(rng.sample(fields, len(fields) - choice([0, 0, 0, 1])))
        json_line = json.dumps(sampled_fields, ensure_ascii=choice([True, False]))
        return choice(MALFORMED_LINES) if rng.random() < 0.1 else json_line

    def make_address_event() -> tuple:
        address_type = choice([None, "home", "home", "work", "HOME"])
        street = choice([None, "", "1 Elm St", "2 Oak St"])
        address_fields = {
            "street": street,
            "city": choice(CITIES),
            "state": choice(STATES),
        }
        address = choice([None, address_fields, address_fields, address_fields])
        notes = choice([None, [], [None], ["b"], ["a", None, "b"], ["a,b"]])
        event_time = choice(
            [None, datetime(2025, 2, 1), make_timestamp().replace(microsecond=0)]
        )
        is_deleted = choice([None, False, False, True])
        return (
            make_customer_id(),
            address_type,
            address,
            make_amount(),
            notes,
            is_deleted,
            event_time,
            choice(POSITIONS),
        )

    def make_amount() -> Decimal | None:
        return choice(
            [None, Decimal("-0.01"), Decimal("12.50"), Decimal("9999999999.99")]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_version() -> tuple:
        return (
            *make_customer(),
            choice(POSITIONS),
            choice([None, choice(POSITIONS), choice(POSITIONS)]),
        )

    events = with_duplicates([make_event() for _ in range(700)])
    versions = [make_version() for _ in range(300)]
    adjacent_versions = [
        (*row[:6], row[7], choice(POSITIONS)) for row in versions[:100]
    ]
    snapshot_customers = [row[:6] for row in events[:120]]
    snapshot_rows = [
        (*choice(snapshot_customers), 10**9 * choice([11, 13, 15, 19]))
        for _ in range(400)
    ]
    return {
        "customer_cdc": with_duplicates(
            [(*row, rng.randrange(9), make_timestamp()) for row in events]
        ),
        "feed_lines": [
            (n % 7, n, make_timestamp(), make_feed_line()) for n in range(1, 500)
        ],
        "legacy_current": with_duplicates([row[:6] for row in versions[:150]]),
        "legacy_history": with_duplicates(versions + adjacent_versions),
        "customer_snapshots": snapshot_rows
        + [(None, *make_customer()[1:], 17 * 10**9)],
        "address_cdc": with_duplicates([make_address_event() for _ in range(500)]),
        "purchases": [
            (
                n,
                make_customer_id(),
                choice(POSITIONS),
                choice([None, make_timestamp(), make_timestamp()]),
                make_amount(),
            )
            for n in range(400)
        ],
    }
