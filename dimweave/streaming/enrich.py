"""Enrich a stream of facts by joining it to a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dimweave.functions.columns import quoted
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch
from dimweave.streaming.runs import for_each_batch

IS_LIVE = "is_live"


def enrich_stream(
    facts: DataFrame,
    dimension: Table,
    keys: Sequence[str],
    attributes: Sequence[str],
    table: Table,
) -> None:
    """Append each new fact to ``table`` once, with ``is_live`` and its dimension ``attributes``.

    Every batch rereads ``dimension``. Unmatched facts are kept, with null attributes.
    Joining per batch allows a large dimension to be prefiltered by the batch's keys before the
    shuffle, and hot keys to be salted across many tasks.
    """

    def read_dimension() -> DataFrame:
        dimension.refresh()
        is_live = lit(True).alias(IS_LIVE)
        return dimension.read().select(*quoted(keys), is_live, *quoted(attributes))

    columns = quoted([*facts.columns, IS_LIVE, *attributes])
    target = AppendTable(
        table, facts.join(read_dimension(), list(keys), "left").select(*columns).schema
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        candidates = filter_likely_matches(read_dimension(), batch_df, keys)
        target.write(
            salted_join(batch_df, candidates, keys, "left").fillna({IS_LIVE: False}),
            batch,
        )

    for_each_batch(facts, target, append_batch)
