"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against."""

from __future__ import annotations

from dimweave import customers
from dimweave.jobs.inputs import RUN_CUTOFFS

ADDRESS_COLUMNS_SQL = ", ".join([*customers.ADDRESS_KEY, *customers.FLAT_ADDRESS])
ATTRIBUTE_COLUMNS_SQL = ", ".join(customers.ATTRIBUTES)
BUSINESS_COLUMNS_SQL = ", ".join(customers.BUSINESS_COLUMNS)
FEED_COLUMNS_SQL = ", ".join(customers.FEED_COLUMNS)
ATTRIBUTE_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in customers.ATTRIBUTES
)

EMAIL_IS_VALID = r"regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')"
OPERATION_IS_KNOWN = "operation IN ('INSERT', 'UPDATE', 'DELETE')"

RUN_NO = "1" + "".join(
    f" + (arrived_at >= TIMESTAMP '{day}')::INT" for day in RUN_CUTOFFS
)
RUNS = range(1, len(RUN_CUTOFFS) + 2)


def delivered_by(run_no: int, feed: str = "customer_cdc") -> str:
    """Return a subquery for the rows of ``feed`` that arrived before run ``run_no`` started."""
    return f"(SELECT * FROM {feed} WHERE {RUN_NO} <= {run_no})"


def deduplicated_events(
    feed: str = "customer_cdc", last_resort: str = "operation"
) -> str:
    """Return a subquery that deduplicates ``feed`` by customer ID and sequence value.

    Adds a ``deleted`` flag and ``end_at``, the customer's next sequence value. ``last_resort`` is
    the final tiebreaker column.
    """
    return f"""(
        SELECT *, lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS end_at
        FROM (SELECT *, coalesce(operation = 'DELETE', false) AS deleted
              FROM {feed} WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
              QUALIFY row_number() OVER (
                  PARTITION BY customer_id, sequence_num
                  ORDER BY deleted DESC, {ATTRIBUTE_TIEBREAK_ORDER},
                           {last_resort} DESC NULLS LAST) = 1))"""


def versions(feed: str = "customer_cdc") -> str:
    """Return a subquery for the SCD Type 2 history of ``feed``."""
    columns = f"{BUSINESS_COLUMNS_SQL}, sequence_num AS start_at, end_at"
    return f"(SELECT {columns} FROM {deduplicated_events(feed)} WHERE NOT deleted)"


def live_customers(feed: str = "customer_cdc") -> str:
    """Return a subquery for the SCD Type 1 dimension of ``feed``."""
    return f"(SELECT {BUSINESS_COLUMNS_SQL} FROM {versions(feed)} WHERE end_at IS NULL)"


def differing_attributes(left: str, right: str) -> str:
    """Return SQL for the comma-separated names of attributes that differ between two relations."""
    case_exprs = [
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in customers.ATTRIBUTES
    ]
    return f"concat_ws(',', {', '.join(case_exprs)})"


EVENTS = deduplicated_events()
CUSTOMER_VERSIONS = versions()
LIVE_CUSTOMERS = live_customers()

FLAT_ADDRESS_EVENTS = """(
    SELECT customer_id, address_kind, address.street, address.city, address.state, delivery_fee,
           CASE WHEN notes IS NOT NULL THEN coalesce(list_aggr(notes, 'string_agg', ','), '') END
               AS notes_text,
           coalesce(is_deleted, false) AS deleted, changed_at, sequence_num
    FROM address_cdc)"""

LINE_OBJECTS = r"""(
    SELECT *, regexp_full_match(raw_line, '[\s\v]*') AS blank,
           CASE WHEN json_valid(raw_line)
                THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line::JSON END END AS object
    FROM feed_lines)"""

_TEXT_FIELDS = (*customers.BUSINESS_COLUMNS, "operation", "phone")

LINE_FIELDS = f"""(
    SELECT *, {", ".join(f"object ->> '{name}' AS {name}" for name in _TEXT_FIELDS)},
           CASE WHEN regexp_full_match(object ->> 'sequence_num', '-?[0-9]+')
                THEN try_cast(object ->> 'sequence_num' AS BIGINT) END AS sequence_num
    FROM {LINE_OBJECTS})"""

LINE_EVENTS = f"(SELECT * FROM {LINE_FIELDS} WHERE NOT blank)"
