"""Tests for fuzzy string matching, checked against brute-force pairwise comparison."""

from itertools import combinations, product

from pyspark.sql.functions import spark_partition_id

from dimweave.operators.similarity import (
    SEGMENT_LENGTH,
    find_candidate_pairs,
    pairs_within_one_edit,
)
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    deletion_variants = (longer[:n] + longer[n + 1 :] for n in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletion_variants


def test_finds_each_matching_pair_within_block_exactly_once(either):
    texts = [
        "".join(chars) for size in range(4) for chars in product("aé😀", repeat=size)
    ]
    for size in (SEGMENT_LENGTH, 3 * SEGMENT_LENGTH + 5):
        long_text = "".join(chr(ord("a") + n * n % 23) for n in range(size))
        texts.append(long_text)
        for n in [*range(0, size + 1, 4), SEGMENT_LENGTH - 1, size - 1, size]:
            prefix, suffix = long_text[:n], long_text[n:]
            texts += [
                prefix + "!" + suffix,
                prefix + "!" + suffix[1:],
                prefix + suffix[1:],
            ]
    texts_with_block = [(text, "here") for text in texts + ["aa"] * 20] + [
        ("a", "there"),
        ("aa", "there"),
    ]
    rows = [(n, text, block) for n, (text, block) in enumerate(texts_with_block)]
    expected = [
        (a[0], b[0], int(a[1] != b[1]))
        for a, b in combinations(rows, 2)
        if a[2] == b[2] and within_one_edit(a[1], b[1])
    ]
    df = create_local_df(
        either, [*rows, (-1, None, "here")], "id int, text string, block string"
    )
    assert_same_rows(pairs_within_one_edit(df, "id", "text", ["block"]), expected)


def test_long_shared_prefix_alone_produces_no_candidate_pairs(spark):
    spellings_df = spark.range(1000, 2000).selectExpr(
        "id AS spelling", "'here' AS block", "repeat('x', 300) || id || id AS text"
    )
    assert find_candidate_pairs(spellings_df).isEmpty()


def test_hot_key_pairs_in_large_table_are_spread_across_partitions(spark):
    people_df = spark.range(300_000).selectExpr(
        "id", "'A' AS name", "greatest(id, 999) AS city"
    )
    pairs_df = pairs_within_one_edit(people_df, "id", "name", ["city"])
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000 * 999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2
