"""Build persisted dimensions from legacy tables and snapshots instead of a clean change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dimweave.functions.columns import is_true, quote
from dimweave.operators.events import DELETED, SEQUENCE, TIEBREAKER, ChangeSpec
from dimweave.operators.history import (
    find_dropped_versions,
    history_as_events,
    repair_history,
)
from dimweave.operators.layers import current_members
from dimweave.operators.scd import scd1_merge
from dimweave.operators.snapshots import Snapshots
from dimweave.runtime import ScratchSpace
from dimweave.sources.catalog import Table
from dimweave.sources.incremental import AppendTable, Batch
from dimweave.streaming.dimensions import Dimension, HistoryDimension, LatestDimension


def migrate_scd1_table(
    table: Table, seed_df: DataFrame, feed: DataFrame, spec: ChangeSpec
) -> DataFrame:
    """Seed ``table`` with legacy SCD Type 1 rows, merge ``feed`` into it, and return the result.

    The seed and the latest event per key, including deletes, are stored in sibling tables. Later
    feeds can therefore be merged in any order: an old event neither overwrites a newer one nor
    restores a deleted key. Each step is one atomic commit, and only the first call's ``seed_df``
    rows are used.
    """
    seed = AppendTable(
        table.sibling("seed", f"The rows {table.name} began with."), seed_df.schema
    )
    seed.write(seed_df, Batch("seed"))
    changes_table = table.sibling(
        "changed", f"The rows of {table.name} that events have set."
    )
    dimension = LatestDimension(changes_table, spec, feed.schema)
    dimension.apply(feed, dimension.state.next_batch("merge"))

    state_spec = ChangeSpec(
        spec.keys, SEQUENCE, DELETED, exclude=(SEQUENCE, DELETED, TIEBREAKER)
    )
    merged_df = scd1_merge(seed.read(), dimension.state.read(), state_spec)
    target = AppendTable(table, merged_df.schema)
    target.replace(merged_df, target.next_batch("merge"))
    return target.read()


def seed_history(
    dimension: HistoryDimension, history: DataFrame, operation_col: str
) -> None:
    """Seed ``dimension`` with a legacy SCD Type 2 history, which events of any age can correct.

    The dimension's feed must have one sequence column and mark deletes with DELETE in
    ``operation_col``.
    """
    (sequence_col,) = dimension.spec.sequence_by
    events = history_as_events(
        history, dimension.spec.keys, operation_col, sequence_col
    )
    dimension.apply(events, Batch("seed"))


def apply_snapshots(
    dimension: Dimension, snapshots: Snapshots, operation_col: str
) -> None:
    """Merge all snapshots not yet applied to ``dimension``, including late-arriving ones.

    Applied positions are tracked in ``<table>__extracts``. A late snapshot causes a Type 2
    dimension to be rebuilt from all snapshots, which raises ``ValueError`` if the dimension also
    holds events from another source. Late snapshots have no effect on a Type 1 dimension.

    The dimension's feed must have one sequence column and mark deletes with DELETE in
    ``operation_col``.
    """
    (sequence_col,) = dimension.spec.sequence_by
    position = col(quote(snapshots.position))
    log_table = dimension.table.sibling(
        "extracts", "The positions of the extracts applied so far."
    )
    applied = AppendTable(log_table, snapshots.rows.select(position).schema)
    with ScratchSpace(log_table.spark) as scratch:
        new_positions = scratch.store(
            snapshots.rows.select(position).dropna().subtract(applied.read())
        )
        if new_positions.isEmpty():
            return
        new_snapshots = snapshots.only(new_positions)
        stored_sequences = dimension.state.unmerged().select(SEQUENCE)
        is_late = is_true(position <= stored_sequences.agg(F.max(SEQUENCE)).scalar())
        batch = dimension.state.next_batch("snapshots")
        if (
            isinstance(dimension, HistoryDimension)
            and not new_positions.filter(is_late).isEmpty()
        ):
            if not stored_sequences.subtract(
                applied.read().union(new_positions)
            ).isEmpty():
                raise ValueError(
                    "a late extract cannot be merged with events of another origin"
                )
            all_snapshots = new_snapshots.with_those_behind(
                dimension.read(), applied.read()
            )
            events = scratch.store(all_snapshots.changes(operation_col, sequence_col))
            dimension.rebuild(events, events, batch)
        else:
            on_time = new_snapshots.only(scratch.store(new_positions.filter(~is_late)))
            events = on_time.changes(
                operation_col, sequence_col, base=current_members(dimension.read())
            )
            dimension.apply(scratch.store(events), batch)
        applied.write(new_positions, applied.next_batch("snapshots"))


def write_repaired_history(
    history: DataFrame, keys: Sequence[str], table: Table, quarantine: Table
) -> DataFrame:
    """Write and return the repaired history, and quarantine the dropped rows with the reason."""
    repaired_df = table.overwrite(repair_history(history, keys))
    quarantine.overwrite(find_dropped_versions(history, repaired_df, keys))
    return repaired_df
