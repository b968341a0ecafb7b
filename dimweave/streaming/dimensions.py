"""Incrementally maintained dimension tables.

Consumers read a view over ``<table>__state``, which also stores tombstones and sequence values.
State never expires, so events can arrive arbitrarily late. Regardless of batching, ordering or
redelivery, the result matches running :mod:`dimweave.operators.scd` on the whole feed.
A batch looks up only its own keys and writes only changed rows. A *bulk* batch, one that is large
relative to the state, is sorted together with the state instead, so its keys are never broadcast.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64
from pyspark.sql.types import DataType, LongType, StructType

from dimweave.functions.columns import quoted
from dimweave.operators.events import (
    DELETED,
    END_AT,
    SEQUENCE,
    START_AT,
    ChangeSpec,
    build_event_timeline,
    resolve_ties,
    select_valid_events,
    deduplicate_events,
)
from dimweave.operators.key_filter import filter_definite_misses, filter_likely_matches
from dimweave.operators.layers import conform_to_schema
from dimweave.operators.skew import salted_join, get_share_count
from dimweave.operators.timeline import HotKeySlices, Timeline
from dimweave.runtime import ScratchSpace
from dimweave.sources.catalog import Table, create_empty_df
from dimweave.sources.incremental import COMMIT_COLUMN, Batch, Commit, KeyedTable
from dimweave.sources.pruning import SortLayout, PruningPredicates
from dimweave.streaming.runs import DEFAULT_FLOW, for_each_batch

VERSION_KEY = "version_key"
VERSION_KEYS_PER_COMMIT = 1 << 41

# Final tie-breaker column: a stored event takes precedence over its redelivered duplicate.
_STORED = "__stored"


class Dimension(ABC):
    """A dimension table fed by change events, created on instantiation if it does not exist.

    Its columns are derived from ``feed_schema``. Instantiating it with a wider schema adds the
    new attributes, which are null in existing rows.
    """

    def __init__(self, table: Table, spec: ChangeSpec, feed_schema: StructType):
        self.table = table
        self.spec = spec
        feed = create_empty_df(table.spark, feed_schema)
        self._feed_schema = feed.schema
        self.columns = spec.columns(feed)
        self.state = KeyedTable(
            table.sibling(
                "state", f"The events that {table.name} rests on, deletes included."
            ),
            self._with_state_columns(select_valid_events(feed, spec)).schema,
            self._identity(),
            self._layout(),
        )
        select_list = ", ".join(self._shown())
        table.declare_view(
            f"SELECT {select_list} FROM {self.state.table.name} WHERE NOT {DELETED}"
        )

    def read(self, as_of: Commit | None = None) -> DataFrame:
        """Read the current rows, or the snapshot at commit ``as_of``."""
        return self._visible(self.state.read(as_of))

    def read_in_bulk(self) -> DataFrame:
        """Read all rows for a bulk copy, without shuffling those unaffected by recent batches."""
        return self._visible(self.state.read_in_bulk())

    def apply(self, feed: DataFrame, batch: Batch) -> Commit:
        """Atomically merge a batch of events into the table."""
        commit = self.state.find(batch)
        if commit is None:
            with ScratchSpace(feed.sparkSession) as scratch:
                changed = self.changed_state(
                    conform_to_schema(feed, self._feed_schema), scratch
                )
                commit = self.state.write(changed, batch)
        self.state.compact_if_due()
        return commit

    def rebuild(self, keys: DataFrame, feed: DataFrame, batch: Batch) -> Commit:
        """Replace the state of ``keys`` by recomputing it from their full history in ``feed``.

        Unlike :meth:`apply`, this can retract events. Other keys are copied but not shuffled.
        """
        if commit := self.state.find(batch):
            return commit
        key_cols = list(self.spec.keys)
        stored = self.state.read()
        with ScratchSpace(feed.sparkSession) as scratch:
            keys = scratch.store(keys.select(*quoted(key_cols)).distinct())
            events = filter_likely_matches(
                conform_to_schema(feed, self._feed_schema), keys, key_cols
            )
            events = scratch.store(salted_join(events, keys, key_cols, "left_semi"))
            candidates = scratch.store(filter_likely_matches(stored, keys, key_cols))
            new_state = (
                filter_definite_misses(stored, keys, key_cols)
                .unionByName(salted_join(candidates, keys, key_cols, "left_anti"))
                .unionByName(self._rebuilt_state(events, candidates))
            )
            return self.state.replace(new_state, batch)

    def follow(
        self,
        stream: DataFrame,
        after_batch: Sequence[Callable[[Commit], object]] = (),
        flow: str = DEFAULT_FLOW,
    ) -> None:
        """Apply new events from ``stream``, then stop. Each ``flow`` has its own checkpoint.

        ``after_batch`` callbacks run before the checkpoint is saved, so they rerun after a failure.
        """

        def process_batch(feed: DataFrame, batch: Batch) -> None:
            commit = self.apply(feed, batch)
            for callback in after_batch:
                callback(commit)

        for_each_batch(stream, self.state, process_batch, flow)

    def forget(self) -> None:
        """Drop the table and its state from the catalog without deleting any files."""
        self.table.forget()
        self.state.forget()

    @abstractmethod
    def changed_state(self, feed: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the state rows that ``feed`` inserts or updates."""

    @abstractmethod
    def _first_state(self, feed: DataFrame) -> DataFrame:
        """Build the initial state from ``feed`` alone."""

    @abstractmethod
    def _identity(self) -> list[str]:
        """Return the primary key columns of the state table."""

    @abstractmethod
    def _shown(self) -> list[str]:
        """Return the SQL expressions for the columns exposed to consumers."""

    def _visible(self, state: DataFrame) -> DataFrame:
        return state.filter(f"NOT {DELETED}").selectExpr(*self._shown())

    def _layout(self) -> SortLayout:
        """Return the sort layout of the state files."""
        return SortLayout()

    def _rebuilt_state(self, feed: DataFrame, stored: DataFrame) -> DataFrame:
        """Build state rows from ``feed`` to replace the ``stored`` rows."""
        return self._first_state(feed)

    def _state_columns(self, events: DataFrame) -> dict[str, DataType]:
        """Return the columns that the state table adds to those of ``events``."""
        return {}

    def _with_state_columns(self, events: DataFrame) -> DataFrame:
        missing = {
            name: lit(None).cast(data_type)
            for name, data_type in self._state_columns(events).items()
            if name not in events.columns
        }
        return events.withColumns(missing)


class LatestDimension(Dimension):
    """SCD Type 1. Stores the latest event per key, so a stale upsert cannot undo a delete."""

    def changed_state(self, feed: DataFrame, scratch: ScratchSpace) -> DataFrame:
        if not self.state.version:
            return self._first_state(feed)
        events = select_valid_events(feed, self.spec)
        combined = _union_with_stored(events, self._rivals_of(events))
        return (
            deduplicate_events(combined, self.spec.keys)
            .filter(f"NOT {_STORED}")
            .drop(_STORED)
        )

    def _rivals_of(self, events: DataFrame) -> DataFrame:
        """Return stored events for the same keys. Deduplication later drops any superseded ones."""
        return filter_likely_matches(
            self.state.unmerged().drop(COMMIT_COLUMN), events, self.spec.keys
        )

    def _first_state(self, feed: DataFrame) -> DataFrame:
        return deduplicate_events(select_valid_events(feed, self.spec), self.spec.keys)

    def _identity(self) -> list[str]:
        return list(self.spec.keys)

    def _shown(self) -> list[str]:
        return quoted(self.columns)


class HistoryDimension(Dimension):
    """SCD Type 2. Stores every event and its end, so a late event can split a closed version."""

    def changed_state(self, feed: DataFrame, scratch: ScratchSpace) -> DataFrame:
        if not self.state.version:
            return self._first_state(feed)
        events = select_valid_events(feed, self.spec)
        incoming = self._with_state_columns(events)
        pruning = self.reach_of(events)
        if pruning.bulk:
            # Superseded rows are included, but the later commit takes precedence. If the newer row
            # was pruned, the end computed here for the superseded row fails the predicate too.
            stored = self.state.unmerged(pruning.versions)
            incoming_with_commit = self._with_state_columns(
                events.withColumn(COMMIT_COLUMN, lit(0))
            )
            slices = HotKeySlices.sample([events, stored], self.spec.keys, SEQUENCE)
            combined = slices.assign(_union_with_stored(incoming_with_commit, stored))
        else:
            slices, stored = self._within_reach(events, scratch, pruning)
            combined = _union_with_stored(slices.assign(incoming), stored)
        timeline = Timeline(combined.withColumnRenamed(END_AT, "__stored_end"), slices)
        carryover_cols = [
            name for name in incoming.columns if name not in (*events.columns, END_AT)
        ]
        return (
            resolve_ties(timeline, carryover_cols)
            .rows.filter(f"NOT ({_STORED} AND {END_AT} <=> __stored_end)")
            .filter(pruning.versions if pruning.bulk else "true")
            .select(*quoted(incoming.columns))
        )

    def reach_of(self, events: DataFrame) -> PruningPredicates:
        """Build pruning predicates for the state rows that ``events`` can affect."""
        return PruningPredicates.of(
            events, self.spec.keys, SEQUENCE, END_AT, self.state.bulk_rows()
        )

    def _within_reach(
        self,
        events: DataFrame,
        scratch: ScratchSpace,
        pruning: PruningPredicates | None = None,
    ) -> tuple[HotKeySlices, DataFrame]:
        """Return slices and the stored events that new events can shorten, tie with or precede.

        The state is scanned once, skipping versions that ended earlier. For a hot key, only slices
        with new events are shuffled, so one very late event does not shuffle the entire history.
        False positives from the filters form a contiguous suffix of a slice, so they come out
        unchanged. Bulk batches skip the key filters.
        """
        keys = self.spec.keys
        min_sequence = F.min(SEQUENCE).alias("__earliest")
        overlap_predicate = f"{END_AT} IS NULL OR {END_AT} > __earliest"
        pruning = pruning or self.reach_of(events)
        pruned = self.state.unmerged(pruning.versions)
        if pruning.bulk:
            slices = HotKeySlices.sample([events, pruned], keys, SEQUENCE)
            return slices, slices.assign(self.state.without_replaced(pruned, bulk=True))
        candidates = scratch.store(
            filter_likely_matches(
                pruned, events, keys, [min_sequence], overlap_predicate
            )
        )
        slices = HotKeySlices.sample([events, candidates], keys, SEQUENCE)
        sliced = slices.assign(candidates), slices.assign(events)
        matches = filter_likely_matches(
            *sliced, slices.columns, [min_sequence], overlap_predicate
        )
        return slices, self.state.without_replaced(matches, pruning.buckets)

    def _first_state(self, feed: DataFrame) -> DataFrame:
        return self._with_state_columns(build_event_timeline(feed, self.spec).rows)

    def _layout(self) -> SortLayout:
        return SortLayout.of_history(self.spec.keys, END_AT)

    def _identity(self) -> list[str]:
        return [*self.spec.keys, SEQUENCE]

    def _state_columns(self, events: DataFrame) -> dict[str, DataType]:
        return {END_AT: events.schema[SEQUENCE].dataType}

    def _shown(self) -> list[str]:
        return [*quoted(self.columns), f"{SEQUENCE} AS {START_AT}", END_AT]


class SurrogateKeyDimension(HistoryDimension):
    """SCD Type 2 with a surrogate key, ``version_key``, for fact tables to reference.

    Late events never change a version's key. Keys are never reused, because each commit allocates
    from its own range. 64-bit hashes would collide at a few billion versions.
    """

    def changed_state(self, feed: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return self._with_fresh_keys(super().changed_state(feed, scratch))

    def _rebuilt_state(self, feed: DataFrame, stored: DataFrame) -> DataFrame:
        existing_keys = stored.select(*quoted(self._identity()), VERSION_KEY)
        events = self._first_state(feed).drop(VERSION_KEY)
        return self._with_fresh_keys(
            events.join(existing_keys, self._identity(), "left")
        )

    def _with_fresh_keys(self, df: DataFrame) -> DataFrame:
        key_offset = self.state.version * VERSION_KEYS_PER_COMMIT
        # Number each bucket independently, with a stride of the bucket count. Hashing fills the
        # buckets evenly, so the keys stay nearly contiguous without a global sort.
        num_buckets = get_share_count(self.table.spark)
        primary_key = quoted(self._identity())
        bucket = pmod(xxhash64(*primary_key), lit(num_buckets))
        needs_key = expr(f"{VERSION_KEY} IS NULL AND NOT {DELETED}")
        row_number = F.row_number().over(
            Window.partitionBy(bucket, needs_key).orderBy(*primary_key)
        )
        new_key = (
            (row_number - 1).cast("bigint") * num_buckets + bucket + (key_offset + 1)
        )
        version_key = when(needs_key, new_key).otherwise(col(VERSION_KEY))
        return df.withColumn(VERSION_KEY, version_key)

    def _state_columns(self, events: DataFrame) -> dict[str, DataType]:
        return {**super()._state_columns(events), VERSION_KEY: LongType()}

    def _shown(self) -> list[str]:
        return [*super()._shown(), VERSION_KEY]


def _union_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    flagged = incoming.withColumn(_STORED, lit(False))
    return flagged.unionByName(stored.withColumn(_STORED, lit(True)))
