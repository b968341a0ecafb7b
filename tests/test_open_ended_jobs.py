"""Tests for the accuracy bounds and invariants of approximation, sampling and ML jobs."""

from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql.functions import col, lit

from dimweave.analytics.churn import score_deletion_risk
from dimweave.analytics.imputation import impute_states
from dimweave.jobs import (
    feed_health,
    feed_health_sql,
    incremental,
    incremental_sql,
    insights,
    insights_sql,
    maintenance,
    maintenance_sql,
)
from dimweave.jobs.index import get_all_jobs
from dimweave.jobs.inputs import read_customer_feed, read_table
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_matches_sql, assert_same_rows, count_rows, run_sql
from tests.job_statements import EXPECTED_SQL_BY_JOB
from tests.odd_tables import generate_edge_case_tables, write_tables

CUT, HORIZON = 16 * 10**9, 3 * 10**9


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def case(request, spark, large, data_root, tmp_path_factory):
    if request.param == "ordinary":
        return spark, f"{data_root}/sf0.01"
    return large, write_tables(
        spark, str(tmp_path_factory.mktemp("odd")), generate_edge_case_tables(seed=1)
    )


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, str(tmp_path), {})
    for name, job in get_all_jobs().items():
        if job not in EXPECTED_SQL_BY_JOB:
            assert job(spark, data_dir).collect() == [], name


def test_approx_changed_customers_is_within_five_percent(case):
    exact = {
        row[0]: row
        for row in count_rows(run_sql(feed_health_sql.EXACT_CHANGED_CUSTOMERS, case[1]))
    }
    estimated = feed_health.approx_changed_customers(*case).collect()
    assert len(estimated) == len(exact)
    for day, row_count, *customer_counts in estimated:
        assert row_count == exact[day][1]
        assert customer_counts == pytest.approx(exact[day][2:], rel=0.05, abs=2)


def test_span_quantiles_are_observed_values_within_one_percent_rank_error(case):
    spans_by_state = defaultdict(list)
    for state, span in count_rows(
        run_sql(insights_sql.VERSION_DURATIONS, case[1])
    ).elements():
        spans_by_state[state].append(span)
    quantiles = insights.version_span_quantiles(*case).collect()
    assert Counter(row[:2] for row in quantiles) == {
        (s, pct): 1 for s in spans_by_state for pct in (50, 90, 99)
    }
    for state, pct, count, span in quantiles:
        assert count == len(spans_by_state[state]) and span in spans_by_state[state]
        assert (
            100 * sum(other < span for other in spans_by_state[state])
            <= (pct + 1) * count
        )
        assert (
            100 * sum(other <= span for other in spans_by_state[state])
            >= (pct - 1) * count
        )


def test_sample_is_deterministic_and_keeps_all_rows_for_ten_percent_of_customers(case):
    population = count_rows(run_sql(maintenance_sql.ROWS_PER_CUSTOMER, case[1]))
    sample = count_rows(maintenance.customer_sample(*case))
    assert sample and sample <= population
    assert abs(len(sample) - len(population) / 10) <= 1 + 1.5 * sqrt(len(population))
    assert sample == count_rows(maintenance.customer_sample(*case))


def test_surrogate_keys_are_unique_and_stable_across_runs(case):
    keys_df = incremental.scd2_surrogate_keys(*case)
    assert_matches_sql(
        keys_df.drop("version_key"), incremental_sql.VERSION_STARTS_PER_RUN, case[1]
    )
    pairs = {
        ((row.customer_id, row.start_at), row.version_key) for row in keys_df.collect()
    }
    versions, surrogate_keys = zip(*pairs)
    assert None not in surrogate_keys
    assert len(set(versions)) == len(set(surrogate_keys)) == len(pairs)


def test_purchases_get_surrogate_key_of_effective_version(case):
    purchases_df = insights.purchase_version_keys(*case)
    expected_sql = insights_sql.PURCHASE_VERSION_STARTS
    assert_matches_sql(purchases_df.drop("version_key"), expected_sql, case[1])
    rows = purchases_df.collect()
    assert all((row.start_at is None) == (row.version_key is None) for row in rows)
    pairs = {(row[1:3], row.version_key) for row in rows if row.version_key is not None}
    assert len(dict(pairs)) == len({key for _, key in pairs}) == len(pairs)


def test_deletion_risk_scores_all_active_customers_without_data_leakage(case):
    risks_df = insights.deletion_risk(*case)
    assert_matches_sql(
        risks_df.drop("risk"), insights_sql.DELETES_AFTER_CUTOFF, case[1]
    )
    pre_cutoff_df = (
        read_customer_feed(*case).where(col("sequence_num") <= CUT).repartition(5)
    )
    expected = {
        row.customer_id: row.risk
        for row in score_deletion_risk(pre_cutoff_df, CUT, HORIZON).collect()
    }
    assert {row.customer_id: row.risk for row in risks_df.collect()} == expected
    assert all(0 < risk < 1 for risk in expected.values())


@pytest.mark.parametrize("scale, least_area", [("sf0.01", 0.55), ("sf0.1", 0.63)])
def test_deletion_risk_meets_holdout_auc_and_calibration(
    spark, data_root, scale, least_area
):
    risks_pdf = insights.deletion_risk(spark, f"{data_root}/{scale}").toPandas()
    n_deleted = risks_pdf.deleted_later.sum()
    n_retained = (~risks_pdf.deleted_later).sum()
    rank_sum = risks_pdf.risk.rank()[risks_pdf.deleted_later].sum()
    assert (rank_sum - n_deleted * (n_deleted + 1) / 2) / (
        n_deleted * n_retained
    ) >= least_area
    assert risks_pdf.risk.sum() == pytest.approx(n_deleted, rel=0.5)


def test_imputation_recovers_held_out_states(spark, data_root):
    current_df = read_table(spark, f"{data_root}/sf0.1", "legacy_current")
    valid_df = current_df.where("state RLIKE '^[A-Z]{2}$'").withColumn(
        "truth", col("state")
    )
    train_df, holdout_df = valid_df.randomSplit([0.9, 0.1], seed=1)
    imputed_pdf = impute_states(
        train_df.union(holdout_df.withColumn("state", lit(None)))
    ).toPandas()
    is_correct = imputed_pdf.proposed_state == imputed_pdf.truth
    is_known_city = imputed_pdf.city.isin(train_df.toPandas().city.dropna())
    assert is_correct[is_known_city].mean() > 0.9
    assert imputed_pdf.confidence[~is_known_city].max() < 0.5
    assert imputed_pdf.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.1)


def test_imputation_handles_duplicate_null_and_unknown_cities(either):
    valid_rows = (
        [("Ely", "TX")] * 9 + [("Ely", "IL")] + [("Ulm", "IL")] * 20 + [(None, "NY")]
    )
    invalid_rows = [("Ely", "tx")] * 40 + [("Ely", "TX\n"), ("ely", None), (None, "")]
    schema = "city string, state string"
    imputed_df = impute_states(
        create_local_df(either, valid_rows + invalid_rows, schema)
    )
    expected = [
        (city, state, "TX" if city == "Ely" else "IL") for city, state in invalid_rows
    ]
    assert_same_rows(imputed_df.drop("confidence"), expected)
    assert all(0.5 < row.confidence < 0.95 for row in imputed_df.collect())
    untrained_df = impute_states(create_local_df(either, invalid_rows, schema))
    assert_same_rows(untrained_df, [(*row, None, None) for row in invalid_rows])
