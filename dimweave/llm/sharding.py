"""Document sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a score derived from the hash of its name and the document's key.
Scores are exponentially distributed with the child's weight as the rate, and the lowest is selected;
see Weil et al., "CRUSH" (2006). A child's score is independent of its siblings, so changing weights
only moves documents into or out of the affected subtrees.

A tree may contain vacant shards. A document that maps to one falls back to the shard with the next
lowest score anywhere in the tree. The exponential distribution is memoryless, so shard sizes stay
proportional to their weights, and activating or vacating a shard only moves documents into or out
of that shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from dimweave.functions.columns import content_hash
from dimweave.llm.frames import pack, unpack
from dimweave.llm.hashing import mix64
from dimweave.llm.workers import prepare_workers
from dimweave.operators.skew import SALT, HotKeys, get_share_count
from dimweave.runtime import cut_lineage


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Rack and region weights sum over their shards, including vacant ones."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False

    @property
    def path(self) -> tuple[str, str, int]:
        """The path from the root of the tree to this shard."""
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """The shard topology used for document placement."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("two shards have the same number")
        if (
            all(shard.vacant for shard in self.shards)
            or min(s.weight for s in self.shards) <= 0
        ):
            raise ValueError("a tree needs a shard in use, and positive weights")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> ShardTree:
        """Build a tree of ``num_shards`` equally weighted shards.

        Racks and regions are filled in order, and the last region is padded with vacant shards.
        """
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            tuple(
                Shard(
                    f"region-{n // shards_per_region}",
                    f"rack-{n // shards_per_rack}",
                    n,
                    1,
                    n >= num_shards,
                )
                for n in range(num_shards + -num_shards % shards_per_region)
            )
        )

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit key hash."""
        return _select_shards(
            sorted(self.shards, key=attrgetter("path")), hashes, depth=0
        )[0]

    def shard_of(self, key_hash: Column) -> Column:
        """Apply :meth:`place` to a column of signed hashes."""

        def place_batch(hashes: pa.Array) -> pa.Array:
            return pa.array(self.place(hashes.to_numpy().view(np.uint64)))

        return arrow_udf(place_batch, "int")(key_hash)


def assign_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the key and the tree, not on the text. Slots are ordered by key hash,
    which shuffles each shard for training. Null is a valid key; rows with the same key share a shard
    and get different slots. Empty input gives empty output, and existing ``shard`` and ``slot``
    columns are overwritten.

    To avoid numbering a whole shard in one task, each shard is split into subpartitions (the ``lane``
    column) by hash range and, for hot keys, by salt. Row numbers in each subpartition are offset by
    the row count of the preceding ones.
    """
    prepare_workers(docs.sparkSession)
    subpartitions_per_shard = -(-get_share_count(docs.sparkSession) // len(tree.shards))
    packed = pack(
        docs, xxhash64(key).alias("order"), content_hash(docs.schema).alias("content")
    )
    hot_keys = HotKeys.sample(packed, ["order"])
    # Salts depend on partitioning, so truncate the lineage to give counting and numbering the same ones.
    salted = (
        packed.withColumn(SALT, lit(0))
        if hot_keys is None
        else cut_lineage(hot_keys.spread(packed))
    )
    subpartition = struct(
        shiftright("order", 64 - subpartitions_per_shard.bit_length()).alias("range"),
        SALT,
    )
    sharded = salted.withColumns(
        {"shard": tree.shard_of(col("order")), "lane": subpartition}
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    counts = sharded.groupBy("shard", "lane").count()
    # Safe to broadcast: the subpartition count scales with the shard and share counts, not the rows.
    offsets = broadcast(
        counts.select("shard", "lane", (running_total - col("count")).alias("offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("order", "content")
    )
    with_offsets = sharded.join(offsets, ["shard", "lane"], "left")
    return unpack(with_offsets, shard=col("shard"), slot=col("offset") + row_number - 1)


def with_next_shard(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add a ``next_shard`` column with each row's shard assignment under an updated ``tree``."""
    prepare_workers(df.sparkSession)
    return df.withColumn("next_shard", tree.shard_of(xxhash64(key)))


def write_shards(
    docs: DataFrame, tree: ShardTree, output_path: str, key: str = "doc_id"
) -> None:
    """Write Parquet to a new ``output_path``, partitioned by shard with each file sorted by slot."""
    sharded = assign_shards(docs, tree, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_path)


def _select_shards(
    shards: Sequence[Shard], hashes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's shard in this subtree and the score penalty from skipping vacant shards."""
    if depth == len(shards[0].path):
        penalty = np.inf if shards[0].vacant else 0.0
        return np.full(len(hashes), shards[0].number, np.int32), np.full(
            len(hashes), penalty
        )
    children = [
        list(child) for _, child in groupby(shards, lambda shard: shard.path[depth])
    ]
    base_scores = np.array(
        [_rendezvous_scores(child, hashes, depth) for child in children]
    )
    adjusted_scores = base_scores.copy()
    for child_scores, child in zip(adjusted_scores, children):
        if any(shard.vacant for shard in child):
            child_scores += _select_shards(child, hashes, depth + 1)[1]
    selected_children = adjusted_scores.argmin(axis=0)
    shard_numbers = np.empty(len(hashes), np.int32)
    for child_index in np.unique(selected_children):
        mask = selected_children == child_index
        shard_numbers[mask] = _select_shards(
            children[child_index], hashes[mask], depth + 1
        )[0]
    return shard_numbers, adjusted_scores.min(axis=0) - base_scores.min(axis=0)


def _rendezvous_scores(
    subtree: Sequence[Shard], hashes: np.ndarray, depth: int
) -> np.ndarray:
    node_path = "/".join(map(str, subtree[0].path[: depth + 1]))
    uniform = ((mix64(hashes ^ xxh3_64_intdigest(node_path.encode())) >> 12) + 0.5) / (
        1 << 52
    )
    return -np.log(uniform) / sum(shard.weight for shard in subtree)
