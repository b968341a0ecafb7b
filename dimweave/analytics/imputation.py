"""Imputation of missing or malformed customer state codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, struct

from dimweave.functions.columns import is_true, quoted
from dimweave.functions.text import STATE_CODE, is_full_match
from dimweave.operators.skew import salted_join

# Pseudo-count, in rows, for smoothing a city's state distribution towards the overall one.
_PRIOR_WEIGHT = 0.5


def impute_states(customers: DataFrame) -> DataFrame:
    """Return rows without a valid state code, adding a ``proposed_state`` and its ``confidence``.

    The proposed state is the most frequent one among the city's valid rows. The confidence is its
    share of those rows, smoothed towards its overall share when the city has few rows. Cities
    without valid rows fall back to the most frequent state overall.
    """
    has_valid_state = is_true(is_full_match(col("state"), STATE_CODE))
    valid_rows = customers.filter(has_valid_state)
    # State codes are two uppercase letters, so this table has at most 676 rows.
    state_priors = valid_rows.groupBy("state").agg(
        (count("*") / valid_rows.select(count("*")).scalar()).alias("share")
    )
    fallback = state_priors.select(
        F.max(struct(col("share").alias("confidence"), "state"))
    ).scalar()

    smoothed_count = f"count + {_PRIOR_WEIGHT}D * share"
    city_modes = (
        valid_rows.filter("city IS NOT NULL")
        .groupBy("city", "state")
        .count()
        .join(broadcast(state_priors), "state")
        .groupBy("city")
        .agg(
            expr(f"max(struct({smoothed_count}, state)).state AS __state"),
            expr(
                f"max({smoothed_count}) / (sum(count) + {_PRIOR_WEIGHT}D) AS __confidence"
            ),
        )
    )
    return salted_join(
        customers.filter(~has_valid_state), city_modes, ["city"], "left"
    ).select(
        *quoted(customers.columns),
        coalesce("__state", fallback["state"]).alias("proposed_state"),
        coalesce("__confidence", fallback["confidence"]).alias("confidence"),
    )
