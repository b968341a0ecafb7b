"""Log compaction and key sampling, which reduce data volume while preserving its semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64

from dimweave.functions.columns import quoted
from dimweave.operators.events import (
    SEQUENCE,
    ChangeSpec,
    select_valid_events,
    deduplicate_events,
)

_HASH_RANGE = 1 << 32


def compact_log(feed: DataFrame, spec: ChangeSpec, horizon: object) -> DataFrame:
    """Keep valid, deduplicated events after ``horizon``, plus each key's latest at or before it.

    That latest event is kept even if it is a delete, so a late upsert cannot recreate the key.
    All feed columns are preserved, with the excluded columns used as the final tiebreaker.
    """
    excluded_cols = [name for name in feed.columns if name in spec.exclude]
    reordered = feed.select(*quoted([*spec.columns(feed), *excluded_cols]))
    events = select_valid_events(reordered, replace(spec, exclude=()))
    dedup_key = when(col(SEQUENCE) > lit(horizon), col(SEQUENCE))
    compacted = deduplicate_events(
        events.withColumn("__slot", dedup_key), [*spec.keys, "__slot"]
    )
    return compacted.select(*quoted(feed.columns))


def sample_keys(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the keys and return all of their rows.

    Keys are selected by hashing them with ``seed``, so the sample is consistent across tables and
    reruns and needs no join or shuffle.
    """
    key_hash = pmod(xxhash64(lit(seed), *quoted(keys)), lit(_HASH_RANGE))
    return rows.dropna(subset=quoted(keys)).filter(
        key_hash < int(fraction * _HASH_RANGE)
    )


def rows_per_key(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count rows per key across ``tables``, with one count column named after each table label."""
    tagged_dfs = [
        df.select(*quoted(keys), lit(index).alias("__table"))
        for index, df in enumerate(tables.values())
    ]
    counts = [
        count_if(col("__table") == i).alias(label) for i, label in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy(*quoted(keys)).agg(*counts)
