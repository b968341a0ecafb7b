"""Filter a large table by another table's keys without shuffling it.

A semi join shuffles the large table once the build side has too many keys to broadcast. This module
hashes the keys into a blocked Bloom filter instead (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007): a table of 64-bit words, where each key sets a few bits in
one word. The filter is capped at ``MAX_WORDS`` rows; more keys only raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit

from dimweave.functions.columns import quoted
from dimweave.operators.skew import get_share_count

WORDS_PER_SHARE = 1_024
MAX_WORDS = 1 << 22

# Offsets of the six-bit fields in a key's hash that select which bits to set.
_BIT_OFFSETS = (40, 46, 52)


def filter_likely_matches(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column] = (),
    condition: str = "true",
) -> DataFrame:
    """Return all ``rows`` whose ``keys`` occur in ``build_side``, plus possible false positives.

    Key matching is null-safe. ``condition`` can filter further using ``aggregates``, which are
    computed over all build-side rows that hash to the same word as the key.
    """
    if not _are_keys_hash_compatible(rows, build_side, keys):
        return rows
    return rows.join(
        *_build_bloom_filter(build_side, keys, aggregates, condition), "left_semi"
    )


def filter_definite_misses(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` that :func:`filter_likely_matches` drops; none match ``build_side``."""
    if not _are_keys_hash_compatible(rows, build_side, keys):
        return rows.limit(0)
    return rows.join(*_build_bloom_filter(build_side, keys, (), "true"), "left_anti")


def flag_likely_matches(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` marking the rows that :func:`filter_likely_matches` keeps."""
    if not _are_keys_hash_compatible(rows, build_side, keys):
        return rows.withColumn(name, lit(True))
    joined = rows.join(*_build_bloom_filter(build_side, keys, (), "true"), "left")
    return joined.withColumn(name, isnotnull("__word")).drop("__word", "__bits")


def _are_keys_hash_compatible(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> bool:
    """Check that key types match and are not collated; otherwise equal keys may differ in hash."""
    key_types = rows.select(*quoted(keys)).dtypes
    has_collation = any(" collate " in dtype for _, dtype in key_types)
    return not has_collation and key_types == build_side.select(*quoted(keys)).dtypes


def _build_bloom_filter(
    build_side: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    condition: str,
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter table and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(quoted(keys))})"
    word_index = f"pmod({key_hash}, {min(WORDS_PER_SHARE * get_share_count(build_side.sparkSession), MAX_WORDS)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in _BIT_OFFSETS
    )
    bloom_filter = build_side.groupBy(expr(f"{word_index} AS __word")).agg(
        expr(f"bit_or({mask}) AS __bits"), *aggregates
    )
    might_contain = expr(
        f"{word_index} = __word AND (({mask}) & ~__bits) = 0 AND ({condition})"
    )
    return broadcast(bloom_filter), might_contain
