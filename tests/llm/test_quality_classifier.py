"""Tests for the factorisation machine: pairwise terms, feature interactions and generalisation."""

from itertools import combinations

import numpy as np
import pytest

from dimweave.llm import jobs
from dimweave.llm.quality_classifier import (
    FactorisationMachine,
    FeatureSpace,
    TrainingConfig,
    compute_margin,
)
from dimweave.sources.catalog import create_local_df
from tests.llm import corpus


def create_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id bigint, label int")


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(30, 5))
    x = rng.normal(size=30)
    weights = parameters[:, 0]
    factors = parameters[:, 1:]
    pairwise_sum = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(30), 2)
    )
    assert compute_margin(parameters, x) == pytest.approx(weights @ x + pairwise_sum)


def test_learns_xor_interaction_between_word_and_metadata(spark):
    rows = [
        (n, ["left", "right"][n % 2], ["wiki", "shop"][n // 2 % 2]) for n in range(800)
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, site string")
    ground_truth = {n: (n + n // 2) % 2 for n in range(800)}
    labels = create_labels_df(spark, list(ground_truth.items())[:700])
    fit_args = FeatureSpace(("site",)), TrainingConfig(rows_per_task=350, epochs=10)
    model = FactorisationMachine.fit(docs, labels, *fit_args)
    held_out = model.score(docs.filter("doc_id >= 700")).collect()
    assert all(round(row.score) == ground_truth[row.doc_id] for row in held_out)
    refit_model = FactorisationMachine.fit(
        docs.repartition(5), labels.repartition(3), *fit_args
    )
    assert np.array_equal(refit_model.parameters, model.parameters)


def test_scores_are_between_0_and_1_for_edge_case_rows_and_labels(spark):
    rows = corpus.build_edge_case_rows([corpus.generate_text(n, 60) for n in range(4)])
    docs = corpus.create_documents_df_with_ids(spark, rows).selectExpr(
        "*", "length(text) AS n_chars"
    )
    docs = corpus.with_clashing_columns(docs, "score")
    labels = create_labels_df(
        spark, [*[(n, n % 2) for n in range(20)], (0, 1), (None, 1), (2, None)]
    )
    scored_df = FactorisationMachine.fit(
        docs, labels, FeatureSpace(("n_chars",))
    ).score(docs)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert scored_df.select("text", "score").distinct().count() == len(
        {text for _, text in rows}
    )
    assert corpus.has_clashing_columns_intact(scored_df)


def test_model_without_labels_scores_one_half_and_handles_empty_input(spark):
    docs = corpus.create_documents_df(spark, ["a text"])
    model = FactorisationMachine.fit(docs, create_labels_df(spark, []))
    assert model.score(docs).first().score == 0.5
    assert model.score(docs.limit(0)).collect() == []


def test_job_has_high_held_out_recall_for_both_classes(spark, tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in corpus.read_input_rows(tables, "labels")
    }
    scores = jobs.quality_scores(spark, tables).collect()
    assert len(scores) == len(corpus.read_input_rows(tables))
    for quality in (0, 1):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert (
            sum(row.predicted == quality for row in held_out) >= 0.9 * len(held_out) > 0
        )
