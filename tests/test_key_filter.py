"""Test that the key filter has no false negatives, even when saturated."""

import pytest

from dimweave.operators import key_filter
from dimweave.operators.key_filter import filter_definite_misses, filter_likely_matches


@pytest.mark.parametrize(
    "words_per_share, most_others", [(1_024, 20), (4, 3_000), (1, 95_000)]
)
def test_no_false_negatives_and_bounded_false_positives(
    large, monkeypatch, words_per_share, most_others
):
    monkeypatch.setattr(key_filter, "WORDS_PER_SHARE", words_per_share)
    df = large.range(100_000).selectExpr(
        "id", "nullif(string(id), '7') AS a", "id div 2 AS b"
    )
    candidates_df = filter_likely_matches(df, df.filter("id < 5000"), ["a", "b"])
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5_000
    assert false_positives <= most_others
    assert (
        filter_definite_misses(df, df.filter("id < 5000"), ["a", "b"]).count()
        == 95_000 - false_positives
    )


def test_keys_of_different_types_still_match(spark):
    int_keys_df = spark.range(3).selectExpr("int(id) AS id")
    assert filter_likely_matches(spark.range(3), int_keys_df, ["id"]).count() == 3
