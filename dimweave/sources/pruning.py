"""Data skipping, so that a batch reads only the relevant part of a stored table.

Rows are sorted within their files, and Parquet keeps min/max statistics for each page. Predicates
on literals are pushed down to the scan, which skips pages that cannot match. The literals are
derived from the batch, and their number is bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2, percentile_approx, signum
from pyspark.sql.types import DatetimeType, NumericType, StructType

from dimweave.functions.columns import quote, quoted

ROWS_PER_PAGE = 1_000
KEY_BUCKETS = 64
MAX_RANGES = 32

_BUCKET = "__bucket"


@dataclass(frozen=True)
class SortLayout:
    """Sort order within files, as SQL expressions that may use ``hidden`` integer columns."""

    order: Sequence[str] = ()
    hidden: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of_history(cls, keys: Sequence[str], end_col: str) -> SortLayout:
        """Separate open from closed versions, and sort each by key bucket and then ``end_col``."""
        # Spark sorts fastest on the first expression, so encode both the open flag and bucket in it.
        sort_prefix = f"if({end_col} IS NULL, {KEY_BUCKETS}, 0) + {_BUCKET}"
        return cls((sort_prefix, end_col), {_BUCKET: _build_bucket_expr(keys)})

    @property
    def write_options(self) -> dict[str, int]:
        """Parquet options that keep pages small for data skipping, if a sort order is set."""
        return {"parquet.page.row.count.limit": ROWS_PER_PAGE} if self.order else {}

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the hidden columns and sort within partitions for writing. Does not shuffle."""
        extended = df.withColumns(
            {name: expr(value) for name, value in self.hidden.items()}
        )
        return (
            extended.sortWithinPartitions(*map(expr, self.order))
            if self.order
            else extended
        )


class PruningPredicates(NamedTuple):
    """SQL predicates for the rows a batch can affect in a :meth:`SortLayout.of_history` table.

    ``buckets`` matches every version of the batch's keys. ``versions`` matches those that did not
    end before the batch's earliest event in their bucket, so a late event widens the scan of only
    one bucket.

    A ``bulk`` batch affects too many rows to benefit from page skipping. Its ``versions`` uses one
    lookup per row instead of a comparison per bucket, and needs no hidden column.
    """

    buckets: str = "true"
    versions: str = "true"
    bulk: bool = False

    @classmethod
    def of(
        cls,
        events: DataFrame,
        keys: Sequence[str],
        sequence_col: str,
        end_col: str,
        bulk_threshold: float = inf,
    ) -> PruningPredicates:
        """Build the predicates for ``events``, using bulk mode above ``bulk_threshold`` rows.

        Collects one row per bucket to the driver.
        """
        data_type = events.schema[sequence_col].dataType
        if isinstance(data_type, StructType):
            sequence_col, end_col = (
                f"{column}.{quote(data_type[0].name)}"
                for column in (sequence_col, end_col)
            )
            data_type = data_type[0].dataType
        by_bucket = events.groupBy(expr(_build_bucket_expr(keys)))
        bucket_stats = sorted(
            by_bucket.agg(F.min(sequence_col).cast("string"), F.count("*")).collect()
        )
        min_by_bucket = {bucket: lower_bound for bucket, lower_bound, _ in bucket_stats}
        is_bulk = sum(count for *_, count in bucket_stats) > bulk_threshold
        # Files written before this layout was introduced have null buckets.
        bucket_predicate = _join_with_or(
            [f"{_BUCKET} IS NULL", *[f"{_BUCKET} = {n}" for n in min_by_bucket]]
        )
        if not isinstance(data_type, (NumericType, DatetimeType)):
            return (
                cls(bulk=True) if is_bulk else cls(bucket_predicate, bucket_predicate)
            )
        lower_bounds = {
            n: f"CAST('{value}' AS {data_type.simpleString()})"
            for n, value in min_by_bucket.items()
        }
        if is_bulk:
            bounds_sql = ", ".join(
                lower_bounds.get(n, "NULL") for n in range(KEY_BUCKETS)
            )
            lower_bound = f"array({bounds_sql})[{_build_bucket_expr(keys)}]"
            return cls(
                versions=f"{end_col} IS NULL OR {end_col} >= {lower_bound}", bulk=True
            )
        closed_predicates = [
            f"{_BUCKET} = {n} AND {end_col} >= {lower_bound}"
            for n, lower_bound in lower_bounds.items()
        ]
        open_predicate = f"{end_col} IS NULL AND {bucket_predicate}"
        return cls(
            bucket_predicate,
            _join_with_or([f"{_BUCKET} IS NULL", open_predicate, *closed_predicates]),
        )


def build_range_predicate(df: DataFrame, column: str) -> str:
    """Build a SQL predicate matching all values of an integer ``column``, with few false positives.

    Values are grouped into bins that widen with distance from the median, which isolates outliers.
    The bins, about 500 at most, are then merged into ranges split only at the widest gaps.
    """
    name = quote(column)
    distance = (
        col(name).cast("double") - df.agg(percentile_approx(name, 0.5, 100)).first()[0]
    )
    bin_id = signum(distance) * floor(4 * log2(F.abs(distance) + 1))
    bins = df.groupBy(bin_id).agg(F.min(name), F.max(name)).collect()
    bounds = sorted((low, high) for _, low, high in bins if low is not None)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    starts = sorted([0, *indices_by_gap[: MAX_RANGES - 1]]) if bounds else []
    ranges = [
        f"{name} BETWEEN {bounds[start][0]} AND {bounds[next_start - 1][1]}"
        for start, next_start in zip(starts, [*starts[1:], len(bounds)])
    ]
    return _join_with_or(
        [*ranges, f"{name} IS NULL"] if len(bounds) < len(bins) else ranges
    )


def _build_bucket_expr(keys: Sequence[str]) -> str:
    return f"int(pmod(xxhash64({', '.join(quoted(keys))}), {KEY_BUCKETS}))"


def _join_with_or(predicates: Sequence[str]) -> str:
    return f"({' OR '.join(predicates) or 'false'})"
