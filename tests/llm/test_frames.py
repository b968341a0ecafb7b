"""Test that joins using Bloom filters to reduce shuffle match plain joins, even when saturated."""

import pytest

from dimweave.llm.expressions import text_digest
from dimweave.llm.frames import deduplicate_texts, bloom_semi_join, join_on_digest
from dimweave.operators import key_filter
from dimweave.runtime import ScratchSpace
from tests.comparing import assert_same_rows
from tests.llm import corpus


@pytest.mark.parametrize("filter_words", [4, 1 << 22])
def test_bloom_filtered_joins_match_plain_joins(large, monkeypatch, filter_words):
    monkeypatch.setattr(key_filter, "MAX_WORDS", filter_words)
    rows = [
        *[(n, f"text {n % 400}") for n in range(500)],
        *[(3, "hot")] * 250,
        (None, "no id"),
    ]
    docs_df = corpus.create_documents_df_with_ids(large, rows)
    subset_df = docs_df.filter("doc_id % 3 = 0 OR doc_id IS NULL")
    with ScratchSpace(large) as scratch:
        matched_df = bloom_semi_join(docs_df, subset_df, "doc_id", scratch)
        assert_same_rows(matched_df, docs_df.join(subset_df, "doc_id", "semi"))
        deduplicated_df = deduplicate_texts(docs_df, scratch).select("text")
        assert_same_rows(deduplicated_df, docs_df.select("text").distinct())
    lookup_df = subset_df.select(text_digest(), "text").distinct()
    lookup_texts = {row.text for row in subset_df.collect()}
    expected = [
        (doc_id, text, text if text in lookup_texts else None) for doc_id, text in rows
    ]
    assert_same_rows(
        join_on_digest(docs_df, lookup_df).select("row.*", "text"), expected
    )
