"""Entity resolution for duplicate customers that a key uniqueness rule cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, trim, when

from dimweave.customers import CUSTOMER_CHANGES, KEY
from dimweave.functions.columns import all_of
from dimweave.functions.text import (
    LOOSE_EMAIL,
    ascii_lower,
    is_not_blank,
    is_full_match,
)
from dimweave.operators.events import (
    DELETED,
    SEQUENCE,
    select_valid_events,
    deduplicate_events,
)
from dimweave.operators.graph import find_chain_ends, connected_components
from dimweave.operators.similarity import pairs_within_one_edit
from dimweave.operators.skew import salted_join
from dimweave.operators.timeline import LATER, Timeline
from dimweave.runtime import cut_lineage


def cluster_by_email(df: DataFrame, max_customers_per_email: int = 20) -> DataFrame:
    """Cluster customers transitively by shared email, with ``cluster_id`` and ``cluster_size``.

    Emails shared by more than ``max_customers_per_email`` customers are ignored as placeholders.
    """
    keyed_rows = df.filter(is_not_blank(col(KEY)))
    customer_emails = keyed_rows.select(KEY, "email").distinct()
    email = ascii_lower(trim("email"))
    valid_email = when(is_full_match(email, LOOSE_EMAIL), email)
    customer_emails = cut_lineage(
        customer_emails.withColumn("email", valid_email).distinct()
    )

    customers_with_email = customer_emails.filter("email IS NOT NULL")
    shared_emails = (
        customers_with_email.groupBy("email")
        .agg(count("*").alias("sharing"), F.min(KEY).alias("first_user"))
        .filter(col("sharing").between(2, max_customers_per_email))
    )
    edges = salted_join(customers_with_email, shared_emails, ["email"], "inner").select(
        KEY, "first_user"
    )

    components = connected_components(edges).toDF(KEY, "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = salted_join(
        components, cluster_sizes, ["cluster_id"], "inner"
    ).unionByName(cluster_sizes.withColumn(KEY, col("cluster_id")))
    return (
        customer_emails.select(KEY)
        .distinct()
        .join(clustered, KEY, "left")
        .selectExpr(
            KEY,
            f"coalesce(cluster_id, {KEY}) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def find_successors(feed: DataFrame) -> DataFrame:
    """Map deleted customers recreated under a new id to that id and the final id in the chain.

    The successor is the first customer created with the same email after the delete.
    """
    upsert = f"if({DELETED}, NULL, struct({SEQUENCE} AS at, email))"
    lifecycles = cut_lineage(
        deduplicate_events(select_valid_events(feed, CUSTOMER_CHANGES), [KEY, SEQUENCE])
        .groupBy(KEY)
        .agg(
            expr(f"min({upsert}) AS first"),
            expr(f"max({upsert}).email AS last_email"),
            expr(
                f"if(max_by({DELETED}, {SEQUENCE}), max({SEQUENCE}), NULL) AS gone_at"
            ),
        )
    )
    # Within an email's timeline, deletions sort after creations with the same sequence value.
    creations = lifecycles.selectExpr(
        "first.email", f"struct(first.at, false AS leaves, {KEY}) AS move"
    )
    deletions = lifecycles.filter("gone_at IS NOT NULL").selectExpr(
        "last_email", f"struct(gone_at AS at, true AS leaves, {KEY})"
    )
    edges = (
        Timeline.of(creations.union(deletions).filter("email != ''"), ["email"], "move")
        .with_aggregates(next_arrival=LATER.min(expr("if(move.leaves, NULL, move)")))
        .rows.filter("move.leaves AND next_arrival IS NOT NULL")
        .select(f"move.{KEY}", f"next_arrival.{KEY}")
    )
    return find_chain_ends(edges).selectExpr(
        f"node AS {KEY}",
        "successor AS successor_id",
        "last AS final_id",
        "int(hops) AS hops",
    )


def find_fuzzy_name_matches(customers: DataFrame) -> DataFrame:
    """Find customer pairs in the same city and state with full names within edit distance 1."""
    required_cols = ("first_name", "last_name", "city", "state")
    complete_rows = customers.filter(
        all_of(is_not_blank(col(name)) for name in required_cols)
    )
    candidates = complete_rows.withColumn(
        "full_name", concat_ws(" ", "first_name", "last_name")
    )
    return pairs_within_one_edit(candidates, KEY, "full_name", block=["city", "state"])
