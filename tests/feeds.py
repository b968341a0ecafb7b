"""A minimal change feed and pure-Python reference implementations of its expected results."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dimweave import ChangeSpec
from dimweave.sources.catalog import create_local_df

SCHEMA = "key string, value string, op string, seq bigint"
HISTORY_SCHEMA = "key string, value string, __START_AT bigint, __END_AT bigint"
SPEC = ChangeSpec("key", "seq", delete_when="op = 'DELETE'", exclude=("op", "seq"))


class Event(NamedTuple):
    key: str | None
    value: str | None
    op: str | None
    seq: int | None

    @property
    def deleted(self) -> bool:
        return self.op == "DELETE"


def create_events_df(spark: SparkSession, events: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, events, SCHEMA)


def nulls_first_key(*values: object) -> tuple:
    return tuple((value is not None, value) for value in values)


def random_feed(seed: int, size: int = 600, copies: int = 0) -> list[Event]:
    """Generate random events with many sequence ties and nulls.

    One hot key gets about a third of the events, and one extra event appears ``copies`` times.
    """
    rng = random.Random(seed)
    events = [Event("hot", "copied", "UPDATE", 100)] * copies
    for _ in range(size):
        is_hot = rng.random() < 1 / 3
        key = "hot" if is_hot else rng.choice([None, "", *map(str, range(40))])
        seq = rng.choice([None, -1, 2**62, *range(200 if is_hot else 12)])
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete", None])
        events.append(Event(key, rng.choice([None, "", "a", "b", "é"]), op, seq))
    rng.shuffle(events)
    return events


def generate_exhaustive_feed(length: int = 3) -> list[list[Event]]:
    """Generate batches covering every possible sequence of ``length`` events, one per key."""
    changes = [("a", "UPDATE"), ("b", "UPDATE"), (None, "DELETE")]
    choices = [(value, op, seq) for value, op in changes for seq in range(length)]
    sequences = enumerate(product(choices, repeat=length))
    return list(
        map(
            list,
            zip(*[[Event(str(key), *e) for e in events] for key, events in sequences]),
        )
    )


def get_effective_events(events: Iterable[Event]) -> dict[str, list[Event]]:
    """Return each key's valid events, deduplicated and ordered by sequence number."""
    timelines = defaultdict(dict)
    for event in sorted(
        events, key=lambda e: nulls_first_key(e.seq, e.deleted, e.value)
    ):
        if event.key is not None and event.seq is not None:
            timelines[event.key][event.seq] = event
    return {key: list(timeline.values()) for key, timeline in timelines.items()}


def history_of(events: Iterable[Event]) -> list[tuple]:
    return [
        (event.key, event.value, event.seq, next_event and next_event.seq)
        for timeline in get_effective_events(events).values()
        for event, next_event in zip(timeline, [*timeline[1:], None])
        if not event.deleted
    ]


def latest_of(events: Iterable[Event]) -> list[tuple]:
    return [(key, value) for key, value, _, end in history_of(events) if end is None]


def get_versions_as_of(history: Iterable[tuple], seq: int) -> list[tuple]:
    started_versions = [row for row in history if row[-2] <= seq]
    return [row for row in started_versions if row[-1] is None or seq < row[-1]]
