"""Customer table definitions that several jobs use within their own namespace."""

from __future__ import annotations

from dimweave.customers import CUSTOMER_CHANGES, CUSTOMER_FEED, FEED_SCHEMA
from dimweave.sources.catalog import Namespace, Table
from dimweave.streaming.dimensions import HistoryDimension, LatestDimension


def bronze_table(namespace: Namespace) -> Table:
    """Return the Bronze table of CDC events."""
    return namespace.table("bronze", *CUSTOMER_FEED.bronze)


def silver_table(namespace: Namespace, scd_type: int) -> Table:
    """Return the Silver dimension table for SCD Type 1 or 2."""
    return namespace.table("silver", *CUSTOMER_FEED.silver[scd_type])


def gold_table(namespace: Namespace) -> Table:
    """Return the Gold table of current customers."""
    return namespace.table("gold", *CUSTOMER_FEED.gold)


def open_latest_dimension(namespace: Namespace) -> LatestDimension:
    """Open the SCD Type 1 dimension for applying CDC events."""
    return LatestDimension(silver_table(namespace, 1), CUSTOMER_CHANGES, FEED_SCHEMA)


def open_history_dimension(
    namespace: Namespace, dimension_cls: type[HistoryDimension] = HistoryDimension
) -> HistoryDimension:
    """Open the SCD Type 2 dimension for applying CDC events."""
    return dimension_cls(silver_table(namespace, 2), CUSTOMER_CHANGES, FEED_SCHEMA)
