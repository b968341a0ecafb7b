"""Tests that token counts match the tokenizer library and cached texts are not re-encoded."""

import pytest
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dimweave.llm import jobs
from dimweave.llm.expressions import text_digest
from dimweave.llm.token_counts import TokenCountCache, count_tokens
from tests.comparing import assert_same_rows
from tests.llm import corpus


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path), corpus.get_tokenizer_path())


def test_tokenizers_sharing_a_cache_directory_match_reference_on_edge_cases(
    spark, tmp_path
):
    rows = corpus.build_edge_case_rows(
        ["It's  a <|endoftext|> text.\n\n", "<s> Another </s>"]
    )
    docs = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(spark, rows), "n_tokens", "n_bytes"
    )
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        path = corpus.get_tokenizer_path(name)
        reference_count = make_reference_token_counter(path)
        expected = [
            (doc_id, len((text or "").encode()), reference_count(text or ""))
            for doc_id, text in rows
        ]
        assert_same_rows(
            count_tokens(docs, TokenCountCache(spark, str(tmp_path), path)), expected
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, cache, tmp_path):
    # Seed the cache with an impossible count to prove that the cached value is used.
    cache.append(
        corpus.create_documents_df(spark, ["known"]).select(
            text_digest(), expr("99L AS n_tokens")
        )
    )
    docs = corpus.create_documents_df(spark, ["known", *["new"] * 300])
    for _ in range(2):
        counts = count_tokens(docs, cache).groupBy("n_tokens").count()
        assert_same_rows(counts, [(99, 1), (1, 300)])
        assert cache.read().count() == len(list(tmp_path.glob("*/run-*"))) == 2


def test_cache_tolerates_uncommitted_runs_and_duplicate_entries(spark, cache, tmp_path):
    docs = corpus.create_documents_df(spark, ["text"])
    cache.append(docs.select(text_digest(), expr("-1L AS n_tokens")))
    next(tmp_path.glob("*/run-*/_SUCCESS")).unlink()
    assert count_tokens(docs, cache).collect() == [(0, 4, 1)]
    cache.append(cache.read())
    assert count_tokens(docs, cache).collect() == [(0, 4, 1)]


def test_empty_input_returns_no_rows(spark, cache):
    assert count_tokens(corpus.create_documents_df(spark, []), cache).collect() == []


def test_job_flags_documents_exceeding_context_length(spark, tables):
    reference_count = make_reference_token_counter(corpus.get_tokenizer_path())
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n_tokens := reference_count(doc["text"]),
            n_tokens > 512,
        )
        for doc in corpus.read_input_rows(tables)
    ]
    assert_same_rows(jobs.token_counts(spark, tables), expected)
