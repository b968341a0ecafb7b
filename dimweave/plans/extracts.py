"""Key erasure and key sampling, applied consistently across copies of several tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from dimweave.functions.columns import quoted
from dimweave.operators.skew import salted_join
from dimweave.operators.subsets import rows_per_key, sample_keys
from dimweave.runtime import run_concurrently
from dimweave.sources.catalog import Namespace


def erase_keys(
    erasures: DataFrame,
    keys: Sequence[str],
    tables: Mapping[str, DataFrame],
    namespace: Namespace,
) -> DataFrame:
    """Copy each table to the ``retained`` schema without the keys in ``erasures``; return receipts.

    A receipt is a row of ``erasures`` plus ``<label>_rows``, the count removed from each table.
    Receipts are written first, so every copy excludes exactly the recorded keys.
    """
    sources = {f"{label}_rows": df for label, df in tables.items()}
    counts = erasures.join(rows_per_key(sources, keys), list(keys), "left").fillna(
        0, [*sources]
    )
    comment = "The erased keys, and how many rows each had."
    receipts = namespace.table("retained", "erasure_receipts", comment).overwrite(
        counts
    )

    def drop_erased_keys(df: DataFrame) -> DataFrame:
        retained_df = salted_join(df, receipts.select(*quoted(keys)), keys, "left_anti")
        return retained_df.select(*quoted(df.columns))

    _write_filtered_copies(tables, drop_erased_keys, namespace, "retained")
    return receipts


def write_key_sample(
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    fraction: float,
    namespace: Namespace,
    seed: int = 0,
) -> DataFrame:
    """Write the same key sample of each table to the ``sample`` schema; return per-key counts."""
    sample_fn = partial(sample_keys, keys=keys, fraction=fraction, seed=seed)
    samples = _write_filtered_copies(tables, sample_fn, namespace, "sample")
    return rows_per_key(
        {f"{label}_rows": df for label, df in zip(tables, samples)}, keys
    )


def _write_filtered_copies(
    tables: Mapping[str, DataFrame],
    filter_fn: Callable[[DataFrame], DataFrame],
    namespace: Namespace,
    schema: str,
) -> list[DataFrame]:
    targets = {
        label: namespace.table(schema, label, f"The {schema} rows.") for label in tables
    }

    def write_table(label: str) -> DataFrame:
        return targets[label].overwrite(filter_fn(tables[label]))

    return run_concurrently(
        namespace.spark, *[partial(write_table, label) for label in tables]
    )
