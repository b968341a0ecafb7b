"""Connected components of similar sets, comparing only sets that share a bucket.

Candidate pairs are never materialized as rows. A task compares the sets in one *tile* of bounded
size, skips those already connected, and emits at most one edge per member. A bucket too large for
one tile is split into blocks and processed in two passes:

1. Compare each block with the next. This connects most of a large duplicate cluster in linear time.
   Such a cluster appears in many buckets, so each member is compared only in its largest few.
2. Compare the *outliers* (members still outside the bucket's main component) with every block. No
   connection is missed, and only outliers incur work proportional to the bucket size, which is
   distributed across many tasks.

A bucket with many outliers is *fragmented*. Its second pass would take quadratic time, so the
caller may supply a fallback for linking its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from dimweave.llm.sketches import SetOverlaps
from dimweave.llm.workers import prepare_workers
from dimweave.operators.graph import connected_components
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.runtime import (
    ScratchSpace,
    task_count_for_narrow_rows,
    get_shuffle_partitions,
)

# Target number of members per block, reduced if their sets would exceed BLOCK_VALUES in total.
BLOCK_MEMBERS = 128
BLOCK_VALUES = 1 << 19
FIRST_PASS_BUCKETS = 3
# Each member is replicated once per outlier block. Buckets above this limit count as fragmented.
MAX_STRAY_BLOCKS = 8

_LINKS_PER_BATCH = 10_000
_TILE_KEY = ("bucket", "first_block", "second_block")

SimilarityPredicate = Callable[[SetOverlaps], np.ndarray]
ComponentResolver = Callable[[DataFrame], DataFrame]


def find_similar_components(
    members: DataFrame,
    sets: DataFrame,
    is_similar: SimilarityPredicate,
    untangle: ComponentResolver | None = None,
) -> DataFrame:
    """Return ``(node, component)`` for all connected nodes except the smallest in each component.

    ``members`` is ``(bucket, node, size)`` and ``sets`` is ``(node, values)``; both must be
    materialized. Each set must be sorted and non-empty, with ``size`` values. A join is skipped if
    ``members`` already has the ``blocks`` column from :func:`bucket_block_count`.

    ``untangle`` receives the members of fragmented buckets as ``(node, main)``, where ``main`` is a
    node in the bucket's main component, and returns their edges. If it is omitted, those members
    are compared exhaustively.
    """
    prepare_workers(members.sparkSession)
    with ScratchSpace(members.sparkSession) as scratch:
        num_tasks = task_count_for_narrow_rows(members.sparkSession, members.count())
        blocked = (
            members
            if "blocks" in members.columns
            else _with_blocks(members, num_tasks, scratch)
        )
        components = connected_components(
            _links(_assign_neighbour_tiles(blocked), blocked, sets, is_similar)
        )
        oversized = blocked.filter("blocks IS NOT NULL")
        if oversized.isEmpty():
            return components
        oversized = oversized.join(components, "node", "left").coalesce(num_tasks)
        oversized = scratch.store(
            oversized.withColumn("label", coalesce("component", "node"))
        )
        layouts = scratch.store(_plan_outlier_layouts(oversized, num_tasks))
        if layouts.isEmpty():
            return components
        with_layout = salted_join(oversized, layouts, ["bucket"], "inner").coalesce(
            num_tasks
        )
        use_fallback = lit(untangle is not None) & (
            col("stray_blocks") > MAX_STRAY_BLOCKS
        )
        new_edges = _links(
            _assign_outlier_tiles(with_layout.filter(~use_fallback)),
            oversized,
            sets,
            is_similar,
        )
        if not layouts.filter(use_fallback).isEmpty():
            new_edges = new_edges.union(
                untangle(with_layout.filter(use_fallback).select("node", "main"))
            )
        new_edges = scratch.store(new_edges)
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )


def bucket_block_count() -> Column:
    """Return an aggregate for a bucket's number of ``blocks``, or null if it fits in one tile."""
    num_blocks = ceil(_fractional_block_count())
    return when(num_blocks > 2, num_blocks).alias("blocks")


def _with_blocks(
    members: DataFrame, num_tasks: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each bucket's ``blocks`` count to its members and materialize the result."""
    large_buckets = (
        members.groupBy("bucket").agg(bucket_block_count()).filter("blocks IS NOT NULL")
    )
    large_buckets = scratch.store(large_buckets.coalesce(num_tasks))
    return scratch.store(
        salted_join(members, large_buckets, ["bucket"], "left").coalesce(num_tasks)
    )


def _fractional_block_count() -> Column:
    """Return an aggregate for the number of blocks the members fill, without rounding."""
    return F.sum(greatest("size", lit(BLOCK_VALUES // BLOCK_MEMBERS))) / BLOCK_VALUES


def _assign_neighbour_tiles(members: DataFrame) -> DataFrame:
    """Assign each member's ``tiles``: its whole bucket, or its block paired with each neighbour."""
    block = pmod(xxhash64("node"), "blocks")
    prev_block, next_block = (pmod(block + step, "blocks") for step in (-1, 1))
    adjacent_pairs = array(array(prev_block, block), array(block, next_block))
    tiles = when(isnull("blocks"), expr("array(array(0L, 0L))")).otherwise(
        adjacent_pairs
    )
    rank_window = Window.partitionBy("node").orderBy(desc("blocks"), "bucket")
    return (
        members.withColumn("rank", row_number().over(rank_window))
        .filter(f"blocks IS NULL OR rank <= {FIRST_PASS_BUCKETS}")
        .select("bucket", "node", col("node").alias("label"), tiles.alias("tiles"))
    )


def _plan_outlier_layouts(labelled_members: DataFrame, num_tasks: int) -> DataFrame:
    """Return the ``main`` label and the main and outlier block counts for buckets with outliers."""
    return (
        labelled_members.groupBy("bucket", "label")
        .agg(_fractional_block_count().alias("filled"))
        .coalesce(num_tasks)
        .groupBy("bucket")
        .agg(
            expr("max(struct(filled, label)).label AS main"),
            expr("ceil(max(filled)) AS main_blocks"),
            expr("ceil(sum(filled) - max(filled)) AS stray_blocks"),
        )
        .filter("stray_blocks > 0")
        .coalesce(num_tasks)
    )


def _assign_outlier_tiles(members_with_layout: DataFrame) -> DataFrame:
    """Assign each member's ``tiles``, covering every block pair that includes an outlier block."""
    is_outlier = col("label") != col("main")
    block = when(is_outlier, expr("pmod(xxhash64(node), stray_blocks)")).otherwise(
        expr("stray_blocks + pmod(xxhash64(node), main_blocks)")
    )
    num_tiles = col("stray_blocks") + when(is_outlier, col("main_blocks")).otherwise(0)
    tiles = transform(
        sequence(lit(0), num_tiles - 1), lambda other: sort_array(array(block, other))
    )
    return members_with_layout.select("bucket", "node", "label", tiles.alias("tiles"))


def _links(
    assignments: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    is_similar: SimilarityPredicate,
) -> DataFrame:
    """Return edges between labels that connect all similar sets within each tile of ``members``."""
    tile_rows = (
        assignments.join(filter_likely_matches(sets, members, ["node"]), "node")
        .select("bucket", explode_outer("tiles").alias("tile"), "label", "values")
        .selectExpr(
            "bucket", "tile[0] first_block", "tile[1] second_block", "label", "values"
        )
        .repartition(get_shuffle_partitions(assignments.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "label")
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for _, tile in groupby(_iter_tile_members(batches), itemgetter(0))
            for edge in _find_spanning_links(*list(zip(*tile))[1:], is_similar)
        )
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(nodes, pa.int64()) for nodes in zip(*chunk)], ["a", "b"]
            )

    return tile_rows.mapInArrow(find_tile_edges, "a bigint, b bigint")


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, int, np.ndarray]]:
    for batch in batches:
        values, offsets = (
            batch["values"].values.to_numpy(),
            batch["values"].offsets.to_pylist(),
        )
        tiles = zip(*[batch[name].to_pylist() for name in _TILE_KEY])
        sets = (values[start:end] for start, end in zip(offsets, offsets[1:]))
        yield from zip(tiles, batch["label"].to_pylist(), sets)


def _find_spanning_links(
    labels: tuple[int, ...],
    sets: tuple[np.ndarray, ...],
    is_similar: SimilarityPredicate,
) -> Iterator[tuple[int, int]]:
    """Yield edges from each component's first label to the rest, comparing only unvisited sets."""
    unvisited = _UnvisitedSets(labels, sets)
    while len(unvisited.labels):
        root = int(unvisited.labels[0])
        stack = unvisited.take([root])
        while stack and len(unvisited.labels):
            neighbours = set(
                unvisited.labels[is_similar(unvisited.overlaps(stack.pop()))].tolist()
            )
            if neighbours:
                stack += unvisited.take(list(neighbours))
                yield from ((root, label) for label in neighbours)


class _UnvisitedSets:
    """Labelled sets in one flat array, with each value encoded as its dense rank in the tile."""

    def __init__(self, labels: tuple[int, ...], sets: tuple[np.ndarray, ...]):
        self.labels = np.array(labels)
        self._sizes = np.array([len(values) for values in sets])
        distinct, self._ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self._rank_count = len(distinct)

    def take(self, labels: list[int]) -> list[np.ndarray]:
        set_mask = np.isin(self.labels, labels)
        value_mask = np.repeat(set_mask, self._sizes)
        sets = np.split(self._ranks[value_mask], np.cumsum(self._sizes[set_mask])[:-1])
        self.labels, self._sizes = self.labels[~set_mask], self._sizes[~set_mask]
        self._ranks = self._ranks[~value_mask]
        return sets

    def overlaps(self, pivot: np.ndarray) -> SetOverlaps:
        in_pivot = np.zeros(self._rank_count, bool)
        in_pivot[pivot] = True
        num_smaller = np.cumsum(in_pivot, dtype=np.int32) - in_pivot
        return SetOverlaps(
            len(pivot), self._sizes, in_pivot[self._ranks], num_smaller[self._ranks]
        )
