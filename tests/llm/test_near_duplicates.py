"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from dimweave.llm import jobs, jobs_sql, linking
from dimweave.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from dimweave.llm.sketches import SetOverlaps, SimilarityRule
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.llm import corpus


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(sets):
    """Return the smallest index in each set's component, linking at Jaccard similarity >= 0.8."""
    roots = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            roots[i] != roots[j]
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(corpus.SYLLABLES)
    return " ".join(words)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 8)


@pytest.mark.parametrize("max_stray_blocks", [0, 1_000], ids=["regrouped", "compared"])
def test_groups_match_brute_force_with_large_clusters_chains_and_boilerplate(
    large, small_blocks, monkeypatch, max_stray_blocks
):
    monkeypatch.setattr(linking, "MAX_STRAY_BLOCKS", max_stray_blocks)
    rng = random.Random(0)
    base = corpus.generate_text("base", 150)
    boilerplate = corpus.generate_text("passage", 60)
    cluster = [apply_random_edits(base, rng.randrange(9), rng) for _ in range(150)]
    chain = [corpus.generate_text("chain", 200)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    with_boilerplate = [
        f"{boilerplate} {corpus.generate_text(n, n)}" for n in range(1, 60)
    ]
    near_threshold = [
        corpus.generate_text("tie", num_words) for num_words in (8, 9, 11)
    ]
    length_cases = [
        "Yes",
        "yes",
        " YES\n",
        "a b c",
        "a b",
        "É",
        "é",
        corpus.generate_text("long", 30_000),
    ]
    texts = [
        *cluster,
        *[base] * 100,
        *chain,
        *with_boilerplate,
        *near_threshold,
        *length_cases,
        apply_random_edits(length_cases[-1], 99, rng),
    ]
    texts = rng.sample(
        [*texts, *corpus.EDGE_CASE_TEXTS * 2],
        len(texts) + 2 * len(corpus.EDGE_CASE_TEXTS),
    )
    shingle_sets = [get_shingles(text, 5) for text in texts]
    expected = [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in enumerate(find_connected_components(shingle_sets))
    ]
    assert_same_rows(
        find_near_duplicate_groups(corpus.create_documents_df(large, texts)), expected
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, small_blocks):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingRule(SimilarityRule):
        def sets_resemble(self, overlaps):
            comparisons.add(len(overlaps.sizes))
            return super().sets_resemble(overlaps)

    boilerplate = corpus.generate_text("boilerplate", 70)
    num_pages = 1_500
    pages = [
        f"{boilerplate} {corpus.generate_text(n, 30 + n % 30)}"
        for n in range(num_pages)
    ]
    texts = [*pages, *[f"{page} more" for page in pages[:200]]]
    groups_df = find_near_duplicate_groups(
        corpus.create_documents_df(spark, texts), CountingRule()
    )
    expected = [(n, n % num_pages) for n in range(len(texts))]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)
    num_pairs = num_pages * (num_pages - 1) / 2
    assert 0 < comparisons.value < num_pairs / 5


def test_large_cluster_does_not_inflate_posting_list_size_join(
    spark, small_blocks, monkeypatch
):
    original_join = linking.salted_join
    left_row_counts = []

    def counting_join(left, right, keys, how):
        if how == "left":
            left_row_counts.append(left.count())
        return original_join(left, right, keys, how)

    monkeypatch.setattr(linking, "salted_join", counting_join)
    texts = [
        f"{corpus.generate_text('base', 150)} {corpus.generate_text(n, 8)}"
        for n in range(200)
    ]
    groups_df = find_near_duplicate_groups(corpus.create_documents_df(spark, texts))
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(n, 0) for n in range(len(texts))]
    )
    assert sum(left_row_counts) <= len(texts)


def test_unmatched_members_of_large_bucket_are_linked_across_blocks(
    spark, small_blocks
):
    rng = random.Random(1)
    pairs = [
        {*range(100 * n, 100 * n + 20), -n - offset}
        for n in range(1, 80)
        for offset in (0, 500)
    ]
    sets = [*pairs, *[{*range(20), -1000 - n} for n in range(100)]]
    rng.shuffle(sets)
    rows = [(0, node, len(values), sorted(values)) for node, values in enumerate(sets)]
    df = create_local_df(
        spark, rows, "bucket bigint, node bigint, size int, values array<bigint>"
    )
    members_df = df.drop("values")
    values_df = df.select("node", "values")
    components_df = linking.find_similar_components(
        members_df, values_df, SimilarityRule().sets_resemble
    )
    assert_same_rows(
        components_df,
        [
            (n, root)
            for n, root in enumerate(find_connected_components(sets))
            if n != root
        ],
    )


@pytest.mark.parametrize("size", [10, 60, 70, 100, 2_000])
def test_sketch_estimate_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(size):
    rule = SimilarityRule()
    rng = np.random.default_rng(size)

    def passes_sketch_filter(similarity):
        union = rng.permutation(10 * size)[:size]
        num_shared = round(similarity * size)
        num_pivot_only = (size - num_shared) // 2
        pivot, candidate = (
            np.sort(values)[:64]
            for values in (union[: num_pivot_only + num_shared], union[num_pivot_only:])
        )
        overlap_arrays = np.isin(candidate, pivot), np.searchsorted(pivot, candidate)
        return rule.sketches_resemble(
            SetOverlaps(len(pivot), np.array([len(candidate)]), *overlap_arrays)
        )[0]

    assert all(
        passes_sketch_filter(0.8) and not passes_sketch_filter(0.1) for _ in range(300)
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = (corpus.generate_text(seed, 100) for seed in range(3))
    expected = [
        (1, text_a),
        (None, text_b),
        (7, text_c),
        (7, "apart"),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [
        (1, text_a),
        (5, text_a),
        (None, text_a),
        (2, f"{text_a} more"),
        (None, text_b),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(spark, [*duplicates, *expected]), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert corpus.has_clashing_columns_intact(deduplicated_df)


def test_tie_breaking_is_independent_of_input_order(spark):
    variants = [
        ("web", None, None),
        (None, "web", None),
        (None, None, {"a": 1}),
        (None, None, {}),
    ]
    rows = [(1, "one text under one id", *variant) for variant in variants]
    schema = (
        "doc_id bigint, text string, source string, rank string, tags map<string, int>"
    )
    forward, backward = (
        drop_near_duplicates(
            create_local_df(spark, ordered_rows, schema).coalesce(1)
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward and len(forward) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_groups(corpus.create_documents_df(spark, [])).collect()
        == []
    )


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityRule(sketch_size=8)


def test_job_matches_reference_sql(spark, tables):
    expected = corpus.run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, tables)
    assert_same_rows(jobs.near_duplicates(spark, tables), expected)
