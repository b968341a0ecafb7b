"""Tests for quality measures, likelihood ratios and filtering of low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from dimweave.llm import jobs
from dimweave.llm.quality_rules import (
    LikelihoodRatio,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from tests.comparing import assert_same_rows
from tests.llm import corpus

pytestmark = pytest.mark.usefixtures("without_python")

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = LikelihoodRatio((0,))


def reference_compute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    word_stats = len(words), sum(map(len, words))
    return (
        *word_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_measures_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "ab", "\n", "\r\n", " ", "#<", "é🙂 ", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)
    ]
    repeated = corpus.generate_text(0, 15)
    filler = corpus.generate_text(1, 30)
    boundary_texts = [
        corpus.generate_text(0, 49),
        corpus.generate_text(0, 50),
        f"{repeated} {filler} {repeated}",
    ]
    rows = corpus.build_edge_case_rows([*boundary_texts, *random_texts])
    docs = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(spark, rows), "kept", "N_WORDS"
    )
    expected = [(doc_id, *reference_compute_measures(text)) for doc_id, text in rows]
    assert_same_rows(
        assess_quality(docs, NEUTRAL_MODEL).select("doc_id", *MEASURES), expected
    )
    filtered_df = drop_low_quality(docs, NEUTRAL_MODEL)
    passing_rows = [(doc_id, "kept") for doc_id, *_, failed in expected if not failed]
    assert_same_rows(filtered_df.select("doc_id", "kept"), passing_rows)
    assert corpus.has_clashing_columns_intact(filtered_df)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted = ["a b a", "b c."]
    raw = ["a b a", "b c.", "c!! c!! d", "d"]

    def count_ngrams(texts):
        tokenized = [re.findall(r"\w+|[.!]+", text) for text in texts]
        return Counter(
            ngram
            for tokens in tokenized
            for ngram in [*tokens, *zip(tokens, tokens[1:])]
        )

    def compute_log_ratio(ngram):
        expected = (
            count_ngrams(raw)[ngram]
            / count_ngrams(raw).total()
            * count_ngrams(trusted).total()
        )
        return math.log((count_ngrams(trusted)[ngram] + 0.5) / (expected + 0.5))

    docs = corpus.create_documents_df(spark, raw)
    model = LikelihoodRatio.fit(
        corpus.create_documents_df(spark, trusted), docs, smoothing=0.5
    )
    for row in assess_quality(
        docs, model, QualityRules(min_words=1, min_log_ratio=0)
    ).collect():
        ngrams = list(count_ngrams([row.text]).elements())
        assert row.log_ratio == pytest.approx(
            sum(map(compute_log_ratio, ngrams)) / len(ngrams), abs=1e-4
        )
        assert row.kept == (row.text in trusted)


def test_keeps_unlabelled_prose_when_a_third_of_rows_are_duplicates(spark):
    prose = [corpus.generate_text(n, 300) for n in range(200)]
    # Synthetic low-quality text: prose with a symbol between words.
    low_quality = [
        corpus.generate_text(-n, 300).replace(" ", " | ") for n in range(1, 20)
    ]
    docs = corpus.create_documents_df(spark, [*prose, *[prose[-1]] * 110, *low_quality])
    model = LikelihoodRatio.fit(corpus.create_documents_df(spark, prose[:80]), docs)
    assert_same_rows(
        drop_low_quality(docs, model).select("doc_id"), [(n,) for n in range(310)]
    )


def test_empty_input_returns_neutral_model_and_no_rows(spark):
    empty_df = corpus.create_documents_df(spark, [])
    docs = corpus.create_documents_df(spark, ["a text", None])
    for trusted, raw in ((empty_df, docs), (docs, empty_df)):
        assert not any(LikelihoodRatio.fit(trusted, raw).weights)
    assert assess_quality(empty_df, NEUTRAL_MODEL).collect() == []


def test_job_rejects_low_quality_text_and_keeps_labelled_and_unlabelled_prose(
    spark, tables
):
    verdicts = jobs.quality_verdicts(spark, tables)
    expected = [
        (doc["doc_id"], *reference_compute_measures(doc["text"]))
        for doc in corpus.read_input_rows(tables)
    ]
    assert_same_rows(verdicts.select("doc_id", *MEASURES), expected)
    is_prose = expr("NOT base_failed AND n_symbols < n_words / 10")
    assert verdicts.filter(col("kept") != is_prose).isEmpty()
