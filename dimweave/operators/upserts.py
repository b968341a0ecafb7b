"""Upsert-only views of a change feed, covering every key ever upserted and ignoring deletes.

Unlike a dimension, these views keep rows with a null key or sequence: null is a valid key, and a
null sequence sorts first. Rows are included only where ``delete_when`` is false, not null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from dimweave.functions.columns import expression, quoted
from dimweave.operators.events import (
    END_AT,
    SEQUENCE,
    START_AT,
    ChangeSpec,
    deduplicate_events,
)
from dimweave.operators.skew import repeat_rows
from dimweave.operators.timeline import Timeline


def get_latest_upserts(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest upsert for each key, even if the key was later deleted."""
    return deduplicate_events(_select_upserts(feed, spec), spec.keys).drop(SEQUENCE)


def build_upsert_intervals(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return one row per upsert, including duplicates, valid until the key's next upsert.

    Ties on sequence are ordered by attribute values; all but the last get a zero-length interval.
    """
    columns = quoted([*spec.columns(feed), START_AT, END_AT])
    upsert = struct(SEQUENCE, *quoted(spec.attributes(feed)))
    upserts = _select_upserts(feed, spec).select(
        *quoted(spec.keys), upsert.alias("__upsert")
    )
    timeline = Timeline.of(upserts, spec.keys, "__upsert")
    if not timeline.slices.crowded:
        return _timeline_to_intervals(timeline).select(*columns)

    # Too many duplicates to sort: count them, then regenerate all but one as zero-length intervals.
    deduped = _timeline_to_intervals(timeline.merge_ties(count("*").alias("__copies")))
    duplicates = repeat_rows(
        deduped.withColumn(END_AT, col(START_AT)), col("__copies") - 1
    )
    return deduped.union(duplicates).select(*columns)


def _timeline_to_intervals(timeline: Timeline) -> DataFrame:
    df = timeline.with_next(**{END_AT: col("__upsert")[SEQUENCE]}).rows
    return (
        df.select("*", "__upsert.*")
        .drop("__upsert")
        .withColumnRenamed(SEQUENCE, START_AT)
    )


def _select_upserts(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    upserts = (
        feed if spec.delete_when is None else feed.filter(~expression(spec.delete_when))
    )
    return upserts.select(*quoted(spec.columns(feed)), spec.sequence().alias(SEQUENCE))
