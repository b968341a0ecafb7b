"""Change history analytics for dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    try_subtract,
    when,
)

from dimweave.functions.columns import quote, quoted
from dimweave.operators.events import (
    DELETED,
    END_AT,
    SEQUENCE,
    START_AT,
    ChangeSpec,
    build_event_timeline,
    build_presence_timeline,
)

# The rank error of a KLL sketch of this size is about 0.1%; smaller groups are exact.
_KLL_SKETCH_SIZE = 2_000
_MAX_DURATION = 2**63 - 1


def get_attribute_changes(
    feed: DataFrame, spec: ChangeSpec, sequence_col: str
) -> DataFrame:
    """Return one row per attribute changed between consecutive upserts, with values as strings."""
    attributes = spec.attributes(feed)
    change_structs = [
        struct(
            lit(name).alias("column_name"),
            expr(f"string({column}) AS old_value"),
            expr(f"string(__after.{column}) AS new_value"),
        )
        for name, column in zip(attributes, quoted(attributes))
    ]
    return (
        _get_consecutive_upserts(feed, spec, attributes)
        .select(
            *quoted(spec.keys),
            col(END_AT).alias(sequence_col),
            inline(array(*change_structs)),
        )
        .filter("NOT old_value <=> new_value")
    )


def get_transitions(feed: DataFrame, spec: ChangeSpec, attribute: str) -> DataFrame:
    """Return one row per change of ``attribute`` between consecutive upserts.

    The output columns are the keys, ``from_<attribute>`` and ``to_<attribute>``.
    """
    old = col(quote(attribute))
    new = col("__after")[attribute]
    return (
        _get_consecutive_upserts(feed, spec, [attribute])
        .filter(~old.eqNullSafe(new))
        .select(
            *quoted(spec.keys),
            old.alias(f"from_{attribute}"),
            new.alias(f"to_{attribute}"),
        )
    )


def summarize_lifecycles(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return each key's sequence range, version, delete and reinsert counts, and active status."""
    is_live = f"bool_or({END_AT} IS NULL AND NOT {DELETED})"
    after_last_delete = f"max(if({DELETED}, {END_AT}, NULL))"
    agg_exprs = [
        f"min({SEQUENCE}) AS first_sequence",
        f"max({SEQUENCE}) AS last_sequence",
        f"count_if(NOT {DELETED}) AS versions",
        f"count_if({DELETED}) AS deletes",
        f"count_if({DELETED} AND NOT __delete_follows) AS revivals",
        f"{is_live} AS is_live",
        f"if({is_live}, coalesce({after_last_delete}, min({SEQUENCE})), NULL) AS live_since",
    ]
    events = (
        build_presence_timeline(feed, spec).with_next(__delete_follows=DELETED).rows
    )
    return events.groupBy(*quoted(spec.keys)).agg(*map(expr, agg_exprs))


def count_members_over_time(
    history: DataFrame, group_cols: Sequence[str], as_of_range: range
) -> DataFrame:
    """Count active versions (``members``) per group at each ``as_of`` value in ``as_of_range``.

    Versions are pre-aggregated by the index range they cover before the ranges are exploded.
    """
    start = as_of_range.start
    step = as_of_range.step
    count = len(as_of_range)

    def ceil_index_sql(bound: str) -> str:
        clamped = f"greatest(least({bound}, {start + count * step}L), {start}L)"
        return f"({clamped} - ({start}L) + {step - 1}L) div {step}L"

    index_ranges = history.selectExpr(
        *quoted(group_cols),
        f"{ceil_index_sql(START_AT)} AS __first",
        f"{ceil_index_sql(END_AT)} - 1 AS __last",
    )
    return (
        index_ranges.filter("__first <= __last")
        .groupBy(*quoted(index_ranges.columns))
        .count()
        .selectExpr("*", "explode(sequence(__first, __last)) AS __index")
        .groupBy(expr(f"{start}L + __index * {step}L AS as_of"), *quoted(group_cols))
        .agg(F.sum("count").alias("members"))
    )


def estimate_duration_quantiles(
    history: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate duration percentiles for the closed versions in each group.

    A KLL sketch preserves 64-bit precision, whereas ``percentile_approx`` converts to doubles.
    """
    duration = coalesce(try_subtract(END_AT, START_AT), lit(_MAX_DURATION))

    def build_quantile_struct(percent: int) -> Column:
        value = kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        return struct(lit(percent).alias("pct"), "span_count", value.alias("span"))

    sketch = kll_sketch_agg_bigint(duration, _KLL_SKETCH_SIZE)
    return (
        history.filter(f"{END_AT} IS NOT NULL")
        .groupBy(*quoted(group_cols))
        .agg(F.count("*").alias("span_count"), sketch.alias("sketch"))
        .select(
            *quoted(group_cols), inline(array(*map(build_quantile_struct, percents)))
        )
    )


def _get_consecutive_upserts(
    feed: DataFrame, spec: ChangeSpec, attributes: Sequence[str]
) -> DataFrame:
    """Return upserts followed by another upsert, with its ``attributes`` in struct ``__after``."""
    after_image = when(~col(DELETED), struct(*quoted(attributes)))
    events = build_event_timeline(feed, spec).with_next(__after=after_image).rows
    return events.filter(f"NOT {DELETED} AND __after IS NOT NULL")
