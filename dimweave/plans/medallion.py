"""Medallion pipeline from landed JSON files to Bronze, Silver and Gold, in four variants.

Bronze logs every event, Silver is an SCD Type 1 or Type 2 dimension, and Gold holds the current
members. The layers are defined either in Python or by the statements in ``plans/sql``. Each
variant has its own schemas and checkpoints, and all four produce the same Gold data.
"""

from __future__ import annotations

from dataclasses import replace
from enum import Enum
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from dimweave.customers import CUSTOMER_FEED
from dimweave.feeds import Feed
from dimweave.functions.columns import any_of
from dimweave.operators.events import SEQUENCE, select_valid_events
from dimweave.operators.layers import conform_to_schema, current_members
from dimweave.operators.timeline import SLICE_END, HotKeySlices
from dimweave.runtime import ScratchSpace
from dimweave.sources.catalog import Namespace, Table, create_empty_df
from dimweave.sources.event_log import EventLog
from dimweave.sources.folders import Folder
from dimweave.sources.incremental import Batch
from dimweave.sources.json_lines import parse_events
from dimweave.sources.json_schema import infer_schema
from dimweave.sources.landing import LandingZone, read_lines, stream_lines
from dimweave.streaming.dimensions import HistoryDimension, LatestDimension
from dimweave.streaming.runs import append_stream

LAYERS = ("bronze", "silver", "gold")


class Variant(Enum):
    """The SCD type of the Silver dimension, and the language in which the layers are defined."""

    TYPE1_SQL = "type1_sql"
    TYPE1_PYTHON = "type1_python"
    TYPE2_SQL = "type2_sql"
    TYPE2_PYTHON = "type2_python"

    @property
    def scd_type(self) -> int:
        """The SCD type: 1 for the latest state, 2 for the full history."""
        return 1 if self.value.startswith("type1") else 2

    @property
    def in_sql(self) -> bool:
        """Whether the layers are defined in SQL."""
        return self.value.endswith("sql")

    def schema(self, layer: str) -> str:
        """Return the catalog schema name for one of the variant's layers."""
        return f"{layer}__type_{self.scd_type}__{'sql' if self.in_sql else 'pyspark'}"


class Medallion:
    """The Bronze, Silver and Gold tables of one variant, created on initialization if missing.

    The Python variants accept any ``feed``; the SQL variants hard-code the customer feed's
    columns. Columns may be added to a feed's schema between runs, which evolves all three tables
    and preserves their rows. A feed without a schema uses that of its Bronze table or, on the
    first run, infers one from the files in the ``infer_from`` folder.
    """

    def __init__(
        self,
        namespace: Namespace,
        variant: Variant | str,
        feed: Feed = CUSTOMER_FEED,
        infer_from: str | None = None,
    ):
        self.namespace = namespace
        self.variant = Variant(variant)
        if self.variant.in_sql and feed != CUSTOMER_FEED:
            raise ValueError("the SQL variants read the standard customer feed only")
        self._spark = namespace.spark
        generation = self._last_generation()
        self.feed = replace(
            feed, schema=feed.schema or self._schema(feed, generation, infer_from)
        )
        self._open(generation)

    @property
    def tables(self) -> dict[str, Table]:
        """The tables by layer, from Bronze to Gold."""
        return dict(zip(LAYERS, (self.bronze, self.silver, self.gold)))

    def row_counts(self) -> DataFrame:
        """Return a single row with ``bronze_rows``, ``silver_rows`` and ``gold_rows``."""
        counts = [
            f"(SELECT count(*) FROM {t.name}) AS {n}_rows"
            for n, t in self.tables.items()
        ]
        return self._spark.sql(f"SELECT {', '.join(counts)}")

    def refresh(self, source: str, max_batch_bytes: int | None = None) -> None:
        """Incrementally load new files from the ``source`` folder into all layers, then stop."""
        self.follow(self._events(source), max_batch_bytes)

    def follow(self, events: DataFrame, max_batch_bytes: int | None = None) -> None:
        """Like :meth:`refresh`, for any stream of typed events. Every run must use the same source.

        With ``max_batch_bytes``, Silver processes a large backlog in several micro-batches, so only
        one is reprocessed after a failure. Gold is rewritten only if Silver has changed.
        """
        append_stream(conform_to_schema(events, self.feed.schema), self._log.delivered)
        read_options = (
            {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        )
        self.dimension.follow(self._log.read_stream(**read_options))
        self._publish()

    def withdraw(self, predicate: str) -> None:
        """Retract the Bronze rows that match a SQL ``predicate`` from all layers.

        Only the affected keys are recomputed, and checkpoints are preserved. The operation is
        idempotent, and if it fails partway, the next call or run completes it.
        """
        self._log.withdraw(predicate)
        self._publish()

    def full_refresh(self, source: str, max_batch_bytes: int | None = None) -> None:
        """Reset checkpoints, state and all three tables together, and replay ``source``.

        All of them are stored in the folders of one *generation*. Starting the next generation is
        atomic, so a failure cannot pair old checkpoints with new tables. The old files are left
        for their owner to clean up, and audit results are preserved.
        """
        events = self._events(source)
        self.gold.forget()
        self.dimension.forget()
        self._log.forget()
        self._open(self._last_generation() + 1)
        self.follow(events, max_batch_bytes)

    def expired_folders(self) -> list[str]:
        """List the folders that the three tables no longer read. Call only between runs."""
        old_folders = [
            self._generation_folder(layer, generation)
            for generation in range(1, self._last_generation())
            for layer in LAYERS
        ]
        superseded = (
            self.dimension.state.expired_folders() + self.gold.expired_folders()
        )
        return [
            path for path in old_folders if Folder(self._spark, path).exists()
        ] + superseded

    def _publish(self) -> None:
        """Apply pending Bronze withdrawals to Silver, then refresh Gold."""
        if withdrawals := self._log.withdrawals:
            withdrawn_df = self._log.delivered.read().filter(
                any_of(map(expr, withdrawals))
            )
            batch = Batch("withdrawal", len(withdrawals))
            self.dimension.rebuild(withdrawn_df, self.bronze.read(), batch)
        self.gold.overwrite(
            self._current_members(), edition=self.dimension.state.version
        )

    def _schema(self, feed: Feed, generation: int, source: str | None) -> StructType:
        bronze_path = (
            f"{self._generation_folder('bronze', generation)}/{feed.bronze.name}"
        )
        if Folder(self._spark, bronze_path).names("_spark_metadata/[0-9]*"):
            return self._spark.read.parquet(bronze_path).schema
        if source is None:
            raise ValueError(
                "a new feed needs a schema, or a landing folder to infer one from"
            )
        return infer_schema(read_lines(self._spark, source))

    def _generation_folder(self, layer: str, generation: int) -> str:
        return f"{self.namespace.folder(self.variant.schema(layer))}/generation-{generation}"

    def _last_generation(self) -> int:
        folder = Folder(
            self._spark, self.namespace.folder(self.variant.schema("bronze"))
        )
        return max(
            [1, *[int(name.split("-")[1]) for name in folder.names("generation-*")]]
        )

    def _open(self, generation: int) -> None:
        def get_table(layer: str, name: str, comment: str) -> Table:
            table = self.namespace.table(self.variant.schema(layer), name, comment)
            return replace(
                table, location=f"{self._generation_folder(layer, generation)}/{name}"
            )

        feed = self.feed
        self.bronze = get_table("bronze", *feed.bronze)
        self.silver = get_table("silver", *feed.silver[self.variant.scd_type])
        self.gold = get_table("gold", *feed.gold)

        self._log = EventLog(self.bronze, feed.schema)
        self.dimension = _DIMENSION_BY_VARIANT[self.variant](
            self.silver, feed.spec, feed.schema
        )
        self.gold.declare(
            StructType([feed.schema[name] for name in self.dimension.columns])
        )

    def _events(self, source: str) -> DataFrame:
        folder = Folder(self._spark, source)
        if not folder.exists():
            raise FileNotFoundError(f"there is no landing folder {folder.uri}")
        if not self.variant.in_sql:
            return parse_events(stream_lines(self._spark, source), self.feed.schema)
        landing = self.namespace.table(self.variant.schema("bronze"), "landing")
        landing.forget()
        args = {
            "landing": landing.name,
            "source_path": LandingZone(self._spark, source).current(),
        }
        self._spark.sql(_load_sql("landing"), args)
        return self._spark.sql(_load_sql("bronze"), args)

    def _current_members(self) -> DataFrame:
        silver_df = self.dimension.read_in_bulk()
        if not self.variant.in_sql:
            return current_members(silver_df)
        return self._spark.sql(
            _load_sql(f"gold_type{self.variant.scd_type}"), silver=silver_df
        )


class _SqlLatestDimension(LatestDimension):
    def changed_state(self, feed: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return _changed_state_in_sql("silver_type1", feed, self._rivals_of(feed))


class _SqlHistoryDimension(HistoryDimension):
    def changed_state(self, feed: DataFrame, scratch: ScratchSpace) -> DataFrame:
        events = select_valid_events(feed, self.spec)
        if self.state.version:
            slices, state_df = self._within_reach(events, scratch)
        else:
            slices = HotKeySlices.sample([events], self.spec.keys, SEQUENCE)
            state_df = self.state.read()
        sliced_df = slices.assign(feed.withColumn(SEQUENCE, self.spec.sequence()))
        return _changed_state_in_sql(
            "silver_type2", *map(_with_slice_end, (sliced_df, state_df))
        )


_DIMENSION_BY_VARIANT = {
    Variant.TYPE1_SQL: _SqlLatestDimension,
    Variant.TYPE1_PYTHON: LatestDimension,
    Variant.TYPE2_SQL: _SqlHistoryDimension,
    Variant.TYPE2_PYTHON: HistoryDimension,
}


def _with_slice_end(rows: DataFrame) -> DataFrame:
    """Add a null ``SLICE_END`` if missing: unsliced rows form one open-ended slice per key."""
    return rows if SLICE_END in rows.columns else rows.withColumn(SLICE_END, lit(None))


def _changed_state_in_sql(
    query_name: str, feed: DataFrame, state_df: DataFrame
) -> DataFrame:
    # Micro-batches run in their own Spark session, and the query needs both inputs in that session.
    state_df = (
        create_empty_df(feed.sparkSession, state_df.schema).limit(0).union(state_df)
    )
    return feed.sparkSession.sql(
        _load_sql(query_name), bronze_batch=feed, stored=state_df
    )


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
