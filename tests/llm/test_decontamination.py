"""Test contamination detection against a brute-force comparison of documents and benchmark items."""

import random
import re

import pytest

from dimweave.llm import jobs, jobs_sql
from dimweave.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.comparing import assert_same_rows
from tests.llm import corpus

pytestmark = pytest.mark.usefixtures("without_python")


def create_benchmark_df(spark, texts):
    return corpus.with_clashing_columns(
        corpus.create_documents_df(spark, texts).toDF("item_id", "text")
    )


def get_shingles(text, shingle_size):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*[words[start:] for start in range(shingle_size)]))


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(shingle_words=3, min_percent=50)]
)
def test_flags_match_brute_force_across_item_and_document_sizes(large, rule):
    rng = random.Random(0)
    items = [corpus.generate_text(n, n) for n in (4, 5, 6, 9, 14, 24, 54, 130, 700)]

    def generate_text_with_excerpt(item):
        words = item.split()
        excerpt = words[rng.randrange(len(words) // 3) :]
        excerpt[rng.randrange(len(excerpt))] += rng.choice(["", ",", "x"])
        padding = [
            corpus.generate_text(rng.random(), rng.choice([0, 9, 900]))
            for _ in range(2)
        ]
        return " ".join([padding[0], *excerpt, padding[1]])

    excerpt_texts = [generate_text_with_excerpt(item) for item in items * 25]
    long_text = f"{corpus.generate_text('long', 30_000)} {items[1].upper()}!"
    rows = corpus.build_edge_case_rows(
        [" ".join(items), long_text, *excerpt_texts, *[items[4]] * 100]
    )
    item_shingles = [get_shingles(item, rule.shingle_words) for item in items]

    def build_expected_row(doc_id, text):
        doc_shingles = get_shingles(text, rule.shingle_words)
        containment = {
            item_id: len(doc_shingles & shingles) / len(shingles)
            for item_id, shingles in enumerate(item_shingles)
            if shingles
            and 100 * len(doc_shingles & shingles) >= rule.min_percent * len(shingles)
        }
        return (
            doc_id,
            bool(containment),
            list(containment),
            max(containment.values(), default=0.0),
        )

    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(large, rows), "item_ids"
    )
    result_df = flag_contaminated(
        docs_df, create_benchmark_df(large, [*items, items[5], None, ""]), rule
    )
    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])


def test_drops_only_contaminated_rows(spark):
    item = corpus.generate_text("item", 20)
    contaminated = f"{corpus.generate_text('leak', 200)}\n{item}"
    rows = corpus.build_edge_case_rows(
        [contaminated, corpus.generate_text("clean", 200), item[:40]]
    )
    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(spark, rows)
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [item]))
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[1] != contaminated],
    )
    assert corpus.has_clashing_columns_intact(clean_df)


def test_handles_empty_benchmark_or_documents(spark):
    texts = [corpus.generate_text(0, 20)]
    unflagged_df = flag_contaminated(
        corpus.create_documents_df(spark, texts), create_benchmark_df(spark, [])
    )
    assert unflagged_df.collect() == [(0, False, [], 0.0)]
    assert (
        flag_contaminated(
            corpus.create_documents_df(spark, []), create_benchmark_df(spark, texts)
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, tables):
    expected = corpus.run_sql(jobs_sql.CONTAINED_BENCHMARK_ITEMS, tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, tables), expected)
