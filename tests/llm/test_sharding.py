"""Tests for weighted shard placement, data movement on rebalancing, and contiguous slots."""

import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from dimweave.llm import jobs
from dimweave.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm import corpus

KEYS = np.random.default_rng(0).integers(1 << 64, size=60_000, dtype=np.uint64)


def replace_shard(tree, number, **changes):
    return ShardTree(
        tuple(replace(s, **changes) if s.number == number else s for s in tree.shards)
    )


def assert_distribution_matches_weights(placements, weights):
    expected = len(placements) * np.array(weights) / sum(weights)
    assert all(
        abs(np.bincount(placements, minlength=len(weights)) - expected)
        <= 5 * expected**0.5
    )


def assert_contiguous_slots(assigned_df):
    shard_slots = (
        assigned_df.groupBy("shard").agg(sort_array(collect_list("slot"))).collect()
    )
    assert shard_slots and all(
        slots == list(range(len(slots))) for _, slots in shard_slots
    )


def test_distribution_matches_weights_in_unbalanced_tree():
    shards = [
        Shard(f"r{n % 2}", f"k{n % 5}", n, 1 + n % 3, vacant=n == 4) for n in range(13)
    ]
    weights = [0 if shard.vacant else shard.weight for shard in shards]
    assert_distribution_matches_weights(ShardTree(tuple(shards)).place(KEYS), weights)


def test_adding_a_shard_rebalances_keys_only_to_the_new_shard():
    before = ShardTree.regular(1).place(KEYS)
    for n_shards in range(2, 39):
        after = ShardTree.regular(n_shards).place(KEYS)
        assert set(after[before != after]) == {n_shards - 1}
        assert_distribution_matches_weights(after, [1] * n_shards)
        before = after


def test_reweighting_moves_documents_only_into_changed_subtrees():
    tree = ShardTree.regular(36)
    before = tree.place(KEYS)
    reweighted_tree = replace_shard(tree, 0, weight=1.5)
    after = reweighted_tree.place(KEYS)
    for subtree_size in (12, 4, 1):
        moved = (before // subtree_size != after // subtree_size) & (
            before < 3 * subtree_size
        )
        assert moved.any() and all(after[moved] < subtree_size)
    within_rack = replace_shard(reweighted_tree, 1, weight=0.5).place(KEYS)
    assert all(before // 4 == within_rack // 4) and all(
        before[before != within_rack] < 4
    )


def test_vacating_a_shard_moves_only_its_documents():
    tree = ShardTree.regular(24)
    before = tree.place(KEYS)
    assert all(
        (before != replace_shard(tree, 5, vacant=True).place(KEYS)) == (before == 5)
    )


@pytest.mark.parametrize(
    "shards", [(), (Shard("r", "k", 0, 0),), (Shard("r", "k", 0),) * 2]
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_edge_case_rows_and_hot_keys_get_unique_slots(spark):
    rows = [
        *corpus.build_edge_case_rows(["text"] * 400),
        *[(None, "text")] * 200,
        *[(3, "text")] * 200,
    ]
    docs = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(spark, rows), "shard", "offset"
    )
    assigned_df = assign_shards(docs, ShardTree.regular(5))
    assert_same_rows(assigned_df.select("doc_id", "text"), rows)
    assert assigned_df.select("doc_id", "shard").distinct().count() == len(dict(rows))
    assert_contiguous_slots(assigned_df)
    assert corpus.has_clashing_columns_intact(assigned_df)


def test_written_shards_are_independent_of_shuffle_partition_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    tree = ShardTree.regular(3)
    texts = ["text"] * 500
    output_dir = str(tmp_path / "shards")
    write_shards(corpus.create_documents_df(session, texts), tree, output_dir)
    expected = assign_shards(corpus.create_documents_df(spark, texts), tree)
    assert_same_rows(spark.read.parquet(output_dir).select(*expected.columns), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            corpus.create_documents_df(spark, []), ShardTree.regular(2)
        ).collect()
        == []
    )


def test_job_assigns_every_document_to_a_shard(spark, tables):
    plan = jobs.shard_plan(spark, tables)
    encoded_texts = {
        doc["doc_id"]: doc["text"].encode() for doc in corpus.read_input_rows(tables)
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows(plan.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_same_rows(
        plan.filter("shard != grown_shard").select("grown_shard").distinct(), [(24,)]
    )
    assert_contiguous_slots(plan)
