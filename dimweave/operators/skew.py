"""Skew-resistant joins and row expansion for tables with hot keys.

A table is modeled as a fixed number of equal *shares*, several per shuffle task. A key is hot if
it has at least one share of the rows. Hot keys are detected from a fixed-size sample and cannot
outnumber the shares, so per-hot-key metadata is safe to broadcast regardless of table size.
Sampling only affects how work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from dimweave.functions.columns import content_hash, quote, quoted
from dimweave.runtime import (
    cut_lineage,
    task_count_for_narrow_rows,
    get_shuffle_partitions,
)

SHARES_PER_TASK = 16
MIN_SHARES = 256
MAX_SHARES = 131_072
SAMPLED_PER_SHARE = 16
COPIES_PER_CHUNK = 10_000
TILE_SIDE = 256

SALT = "__salt"

_SALTS = "__salts"


def get_share_count(spark: SparkSession) -> int:
    """Return the number of shares per table, based on the session's shuffle partitions."""
    return min(
        max(SHARES_PER_TASK * get_shuffle_partitions(spark), MIN_SHARES), MAX_SHARES
    )


def sample_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample ``columns`` from about ``SAMPLED_PER_SHARE`` rows per share, or all rows if fewer."""
    sample_size = SAMPLED_PER_SHARE * get_share_count(df.sparkSession)
    return df.select(*quoted(columns)).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"__right_key_{index}" for index, key in enumerate(keys)}
    keys_match = expr(
        " AND ".join(f"{quote(key)} <=> {name}" for key, name in aliases.items())
    )
    on = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(aliases), on, how).drop(*aliases.values())


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and the number of salt buckets for each."""

    keys: tuple[str, ...]
    salts: DataFrame

    @classmethod
    def sample(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys by sampling ``df``. Return None if there are none.

        The keys are collected to the driver and broadcast so both sides of a join see the same set.
        """
        num_salts = expr(f"int(count(*) div {SAMPLED_PER_SHARE}) + 1 AS {_SALTS}")
        hot_df = (
            sample_rows(df, keys)
            .groupBy(*quoted(keys))
            .agg(num_salts)
            .filter(f"{_SALTS} > 1")
        )
        sample_size = SAMPLED_PER_SHARE * get_share_count(df.sparkSession)
        table = hot_df.coalesce(
            task_count_for_narrow_rows(df.sparkSession, sample_size)
        ).toArrow()
        if not table.num_rows:
            return None
        return cls(
            tuple(keys),
            broadcast(df.sparkSession.createDataFrame(table, hot_df.schema)),
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values in the ``SALT`` column."""
        # The salt is deterministic so a retried task sends each row to the same partition. The
        # partition id distinguishes duplicate rows.
        row_hash = xxhash64(spark_partition_id(), content_hash(df.schema))
        salt = when(isnull(_SALTS), 0).otherwise(
            pmod(row_hash, col(_SALTS)).cast("int")
        )
        return self._salted(df, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(
            df, expr(f"explode(sequence(0, coalesce({_SALTS}, 1) - 1))")
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(df, self.salts, self.keys, "left")
        return joined.withColumn(SALT, salt).drop(_SALTS)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, salting the left side's hot keys in proportion to their row counts.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the join
    key, which is the usual case here. Only right-side rows with a hot key are replicated.

    Hot key detection scans the left side's key columns two extra times. If that is expensive, pass
    a cheaper DataFrame with the same keys as ``sampled``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the right side's unmatched rows")
    hot_keys = HotKeys.sample(left if sampled is None else sampled, keys)
    if hot_keys is None:
        return left.join(right, list(keys), how)
    return (
        hot_keys.spread(left)
        .join(hot_keys.replicate(right), [*keys, SALT], how)
        .drop(SALT)
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output row count.

    On each side, a key's rows are hashed into buckets of about ``TILE_SIDE`` rows. Each pair of
    left and right buckets forms a *tile* that can run on any task. Both sides are scanned several
    times, so materialize expensive inputs first.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(quote(key)).agg(
            ceil(count("*") / TILE_SIDE).alias(output_col)
        )

    bucket_counts = count_buckets(left, "__across").join(
        count_buckets(right, "__down"), key
    )
    grid_sizes = cut_lineage(bucket_counts.filter("__across * __down > 1"))
    tile_keys = [key, "__across", "__down"]

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        # Use a fixed partition count, since a small input can produce a very large join output.
        return (
            salted_join(df, grid_sizes, [key], "left")
            .withColumn(
                hash_col, pmod(content_hash(df.schema), coalesce(hash_col, lit(1)))
            )
            .withColumn(
                explode_col,
                expr(f"explode(sequence(0L, coalesce({explode_col}, 1) - 1))"),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *quoted(tile_keys))
        )

    right_df = assign_tiles(right, "__down", "__across").hint("merge")
    return (
        assign_tiles(left, "__across", "__down")
        .join(right_df, tile_keys)
        .drop(*tile_keys[1:])
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    The integer is added as ``output_col``, and rows with an empty range are dropped. Ranges are
    expanded in chunks distributed across tasks.
    """
    chunk_starts = explode(sequence(start, end, lit(COPIES_PER_CHUNK)))
    chunks = df.filter(start <= end).withColumn("__chunk_start", chunk_starts)
    chunk_end = least(end, col("__chunk_start") + (COPIES_PER_CHUNK - 1))
    return (
        chunks.repartition(
            get_shuffle_partitions(df.sparkSession), content_hash(chunks.schema)
        )
        .withColumn(output_col, explode(sequence("__chunk_start", chunk_end)))
        .drop("__chunk_start")
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, distributed across tasks by :func:`explode_range`."""
    return explode_range(df, lit(1), num_copies, "__copy").drop("__copy")
