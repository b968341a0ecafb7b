"""Customer churn prediction based on historical deletes.

The model is a scorecard: each feature value shifts the log-odds of a delete by its weight of
evidence. It is fitted from counts alone, so training is a single, deterministic aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    inline,
    lit,
    log,
    struct,
    to_json,
    when,
)

from dimweave.customers import CUSTOMER_CHANGES, KEY
from dimweave.operators.events import (
    DELETED,
    SEQUENCE,
    select_valid_events,
    winning_event_agg,
)
from dimweave.operators.skew import salted_join
from dimweave.runtime import cut_lineage

# Weight of each feature in the score. Pairs of correlated features get half the weight each.
_FEATURE_WEIGHTS = {
    "email_domain": 0.5,
    "email_ending": 0.5,
    "idle": 0.5,
    "recent_events": 0.5,
    "age": 1.0,
    "deleted_before": 1.0,
}
# Intercept term: a constant feature whose weight is the overall log-odds.
_BASELINE = "baseline"
# Smoothing strength: at this many customers, a value's deletion rate and the overall rate
# are weighted equally.
_PRIOR_CUSTOMERS = 50


def score_deletion_risk(feed: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """Score the ``risk`` of a delete within ``horizon`` for each customer active at ``cutoff``.

    Both are measured in sequence values. The scorecard is trained on customers active one horizon
    earlier and their outcomes up to the cutoff, so later events cannot leak into training.
    ``deleted_later`` is the ground-truth label for evaluating the model.
    """
    events = select_valid_events(feed, CUSTOMER_CHANGES)
    training_features = _build_features(
        events.filter(col(SEQUENCE) <= cutoff), cutoff - horizon, horizon
    )
    scoring_features = cut_lineage(_build_features(events, cutoff, horizon))
    log_odds = coalesce(F.sum(col("vote") * col("weight")), lit(0))
    return (
        salted_join(
            scoring_features,
            _fit_scorecard(training_features),
            ["trait", "value"],
            "left",
        )
        .groupBy(KEY, "deleted_later")
        .agg(F.round(1 / (1 + exp(-log_odds)), 9).alias("risk"))
        .select(KEY, "risk", "deleted_later")
    )


def _fit_scorecard(training_features: DataFrame) -> DataFrame:
    """Fit the scorecard on labelled customers and return ``(trait, value, weight)`` rows."""
    deleted_count = col("deleted")
    customer_count = col("customers")
    overall_rate = col("overall_rate")
    counts = training_features.groupBy("trait", "value").agg(
        count_if("deleted_later").alias("deleted"), count("*").alias("customers")
    )
    feature_rates = counts.groupBy("trait").agg(
        ((F.sum(deleted_count) + 1) / (F.sum(customer_count) + 2)).alias("overall_rate")
    )
    smoothed_rate = (deleted_count + _PRIOR_CUSTOMERS * overall_rate) / (
        customer_count + _PRIOR_CUSTOMERS
    )
    weight = when(col("trait") == _BASELINE, _logit(overall_rate)).otherwise(
        _logit(smoothed_rate) - _logit(overall_rate)
    )
    counts_with_rates = counts.join(broadcast(feature_rates), "trait")
    return counts_with_rates.select("trait", "value", weight.alias("weight"))


def _build_features(events: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """Return one labelled row per active customer and feature, as of ``cutoff``."""
    is_observed = f"{SEQUENCE} <= {cutoff}"

    def elapsed_bucket_sql(sequence_col: str) -> str:
        return f"least(floor(3 * ({cutoff}D - {sequence_col}) / {horizon}), 5)"

    def build_feature_struct(feature: str, weight: float) -> Column:
        # Encode as JSON so that all types fit in one column and null is an ordinary category.
        value = to_json(array(feature)).alias("value")
        return struct(lit(feature).alias("trait"), lit(weight).alias("vote"), value)

    features = [
        build_feature_struct(feature, weight)
        for feature, weight in {_BASELINE: 1.0, **_FEATURE_WEIGHTS}.items()
    ]
    return (
        events.filter(f"{SEQUENCE} <= {cutoff + horizon}")
        .groupBy(KEY)
        .agg(
            winning_event_agg(events, [KEY], among=expr(is_observed)).alias("last"),
            expr(f"min({SEQUENCE}) AS first_seen"),
            expr(
                f"count_if({is_observed} AND {SEQUENCE} > {cutoff - horizon}) AS recent"
            ),
            expr(f"bool_or({DELETED} AND {is_observed}) AS deleted_before"),
            expr(f"bool_or({DELETED} AND NOT {is_observed}) AS deleted_later"),
        )
        .filter(f"NOT last.{DELETED}")
        .selectExpr(
            "*",
            f"true AS {_BASELINE}",
            "substring_index(lower(trim(last.email)), '@', -1) AS email_domain",
            "substring_index(email_domain, '.', -1) AS email_ending",
            f"{elapsed_bucket_sql(f'last.{SEQUENCE}')} AS idle",
            f"{elapsed_bucket_sql('first_seen')} AS age",
            "least(floor(log2(recent + 1)), 5) AS recent_events",
        )
        .select(KEY, "deleted_later", inline(array(*features)))
    )


def _logit(rate: Column) -> Column:
    return log(rate / (1 - rate))
