"""Validate events against data quality rules before loading them into a dimension."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, trim
from pyspark.sql.types import StructType

from dimweave.customers import OPERATION
from dimweave.functions.columns import quoted
from dimweave.functions.text import ascii_upper
from dimweave.operators.events import ChangeSpec
from dimweave.operators.key_filter import filter_definite_misses, filter_likely_matches
from dimweave.operators.layers import is_known_operation
from dimweave.operators.scd import scd2
from dimweave.quality.engine import check
from dimweave.quality.rules import ERROR, Rule
from dimweave.runtime import cut_lineage, run_concurrently
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch, Commit
from dimweave.streaming.dimensions import Dimension


def write_validated_history(
    feed: DataFrame,
    spec: ChangeSpec,
    rules: Sequence[Rule],
    table: Table,
    quarantine: Table,
) -> DataFrame:
    """Write and return the SCD Type 2 history of the events that pass all error-level rules.

    Redelivered events are deduplicated first, so a uniqueness rule rejects only real conflicts.
    Rejected events are written to ``quarantine`` with the rules they failed.
    """
    error_rules = [rule for rule in rules if rule.criticality == ERROR]
    result = check(_drop_duplicate_events(feed, spec), error_rules)
    valid_df = result.valid()
    quarantined_df = result.quarantined()
    history, _ = run_concurrently(
        feed.sparkSession,
        lambda: table.overwrite(scd2(valid_df, spec)),
        lambda: quarantine.overwrite(quarantined_df),
    )
    return history


def _drop_duplicate_events(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Drop exact duplicate rows.

    Only rows that may share a key and sequence are shuffled and materialized.
    """
    event_keys = list(dict.fromkeys([*spec.keys, *spec.sequence_by]))
    counts = feed.groupBy(*quoted(event_keys)).agg(count("*").alias("__rows"))
    duplicate_keys = cut_lineage(counts.filter("__rows > 1"))
    deduplicated = cut_lineage(
        filter_likely_matches(feed, duplicate_keys, event_keys).distinct()
    )
    return filter_definite_misses(feed, duplicate_keys, event_keys).union(deduplicated)


class OperationValidator:
    """Quarantines events with an unknown operation, which a dimension would treat as upserts."""

    def __init__(
        self, dimension: Dimension, quarantine: Table, feed_schema: StructType
    ):
        self._dimension = dimension
        self.quarantine = AppendTable(quarantine, feed_schema)

    def admit(self, feed: DataFrame, batch: Batch) -> Commit:
        """Apply the events with a known operation and quarantine the others."""
        is_known = is_known_operation(OPERATION)
        commit, _ = run_concurrently(
            feed.sparkSession,
            partial(self._dimension.apply, feed.filter(is_known), batch),
            partial(self.quarantine.write, feed.filter(~is_known), batch),
        )
        return commit

    def replay_repaired(self) -> Commit:
        """Replay quarantined events whose operation is valid after trimming and uppercasing.

        They are removed from quarantine afterwards, so a failure in between at worst replays them
        twice.
        """
        df = self.quarantine.read().withColumn(
            "__respelt", ascii_upper(trim(OPERATION))
        )
        is_repairable = is_known_operation("__respelt")
        repaired = (
            df.filter(is_repairable)
            .drop(OPERATION)
            .withColumnRenamed("__respelt", OPERATION)
        )
        commit = self._dimension.apply(
            repaired, self._dimension.state.next_batch("replay")
        )
        self.quarantine.replace(
            df.filter(~is_repairable), self.quarantine.next_batch("replay")
        )
        return commit
