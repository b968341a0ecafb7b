"""DuckDB SQL queries for the expected results of the ``insights`` jobs."""

from dimweave import customers
from dimweave.jobs.shared_sql import (
    CUSTOMER_VERSIONS,
    EMAIL_IS_VALID,
    EVENTS,
    LIVE_CUSTOMERS,
    differing_attributes,
    live_customers,
    versions,
)

PURCHASES_WITH_VERSION = f"""
    SELECT purchase_id,
           CASE WHEN NOT e.deleted THEN 'matched' WHEN e.deleted THEN 'deleted'
                WHEN p.sequence_num IS NOT NULL
                    AND p.customer_id IN (SELECT customer_id FROM {EVENTS}) THEN 'early'
                ELSE 'unknown' END AS match_kind,
           CASE WHEN NOT e.deleted THEN e.sequence_num END AS start_at,
           CASE WHEN NOT e.deleted THEN e.email END AS email,
           CASE WHEN NOT e.deleted THEN e.city END AS city,
           CASE WHEN NOT e.deleted THEN e.state END AS state
    FROM purchases p
    ASOF LEFT JOIN {EVENTS} e ON p.customer_id = e.customer_id AND p.sequence_num >= e.sequence_num
"""

MONTHLY_SPEND = f"""
    SELECT basis, date_trunc('month', purchased_at)::DATE AS purchase_month, state,
           count(*) AS purchase_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
    FROM (SELECT 'as_was' AS basis, purchased_at, amount, state
          FROM purchases JOIN ({PURCHASES_WITH_VERSION}) USING (purchase_id)
          UNION ALL
          SELECT 'as_is', purchased_at, amount, state
          FROM purchases LEFT JOIN {LIVE_CUSTOMERS} USING (customer_id))
    GROUP BY ALL
"""

_VERSIONS_AT_PERIOD_CLOSE = versions(
    "(FROM customer_cdc WHERE arrived_at < DATE '2025-03-01')"
)


def _valid_at_purchase(alias: str) -> str:
    return f"""{alias}.customer_id = p.customer_id AND {alias}.start_at <= p.sequence_num
        AND p.sequence_num::HUGEINT < coalesce({alias}.end_at, 1e30::HUGEINT)"""


PURCHASE_VERSION_STARTS = f"""
    SELECT purchase_id, p.customer_id, v.start_at
    FROM purchases p LEFT JOIN {CUSTOMER_VERSIONS} v ON {_valid_at_purchase("v")}
"""

RESTATED_PURCHASES = f"""
    SELECT purchase_id, p.customer_id, amount, b.state AS booked_state, v.state
    FROM purchases p
    LEFT JOIN {_VERSIONS_AT_PERIOD_CLOSE} b ON {_valid_at_purchase("b")}
    LEFT JOIN {CUSTOMER_VERSIONS} v ON {_valid_at_purchase("v")}
    WHERE purchased_at < DATE '2025-03-01' AND b.state IS DISTINCT FROM v.state
"""

PLACEHOLDER_VERSIONS = """
    SELECT customer_id, min(sequence_num) AS start_at,
           (SELECT min(sequence_num) FROM customer_cdc e WHERE e.customer_id = p.customer_id)
               AS end_at
    FROM purchases p
    WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL AND NOT EXISTS (
        FROM customer_cdc e
        WHERE e.customer_id = p.customer_id AND e.sequence_num <= p.sequence_num)
    GROUP BY customer_id
"""

EMAILS_WITH_STREETS = f"""
    WITH addresses AS (
        SELECT *, lead(start_at) OVER (PARTITION BY customer_id, address_kind ORDER BY start_at)
                      AS end_at
        FROM (SELECT customer_id, address_kind, sequence_num AS start_at,
                     coalesce(bool_or(is_deleted), false) AS deleted, max(address.street) AS street
              FROM address_cdc WHERE address_kind IS NOT NULL AND sequence_num IS NOT NULL
              GROUP BY ALL))
    SELECT customer_id, address_kind, greatest(c.start_at, a.start_at) AS start_at,
           least(c.end_at, a.end_at) AS end_at, email, street
    FROM {CUSTOMER_VERSIONS} c JOIN addresses a USING (customer_id)
    WHERE NOT a.deleted
        AND coalesce(greatest(c.start_at, a.start_at) < least(c.end_at, a.end_at), true)
"""

NET_CHANGES = f"""
    SELECT * FROM (
        SELECT customer_id,
               CASE WHEN o.customer_id IS NULL THEN 'added'
                    WHEN n.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
               CASE WHEN change_kind = 'changed' THEN {differing_attributes("o", "n")} END
                   AS changed_columns
        FROM {live_customers("(FROM customer_cdc WHERE sequence_num <= 13000000000)")} o
        FULL JOIN {live_customers("(FROM customer_cdc WHERE sequence_num <= 17000000000)")} n
            USING (customer_id))
    WHERE changed_columns IS DISTINCT FROM ''
"""

_CONSECUTIVE_UPSERTS = f"""
    {CUSTOMER_VERSIONS} o
    JOIN {CUSTOMER_VERSIONS} n ON n.customer_id = o.customer_id AND n.start_at = o.end_at"""

ATTRIBUTE_CHANGES = " UNION ALL ".join(
    f"""SELECT n.customer_id, n.start_at AS sequence_num, '{name}' AS column_name,
               o.{name} AS old_value, n.{name} AS new_value
        FROM {_CONSECUTIVE_UPSERTS} WHERE o.{name} IS DISTINCT FROM n.{name}"""
    for name in customers.ATTRIBUTES
)

MOVES_BETWEEN_STATES = f"""
    SELECT o.state AS from_state, n.state AS to_state, count(*) AS moves,
           count(DISTINCT n.customer_id) AS customers
    FROM {_CONSECUTIVE_UPSERTS}
    WHERE o.state <> n.state AND o.state SIMILAR TO '[A-Z][A-Z]' AND n.state SIMILAR TO '[A-Z][A-Z]'
    GROUP BY ALL
"""

LIFECYCLES = f"""
    SELECT customer_id, min(sequence_num) AS first_sequence, max(sequence_num) AS last_sequence,
           count(*) FILTER (NOT deleted) AS versions, count(*) FILTER (deleted) AS deletes,
           count(*) FILTER (after_delete AND NOT deleted) AS revivals,
           NOT arg_max(deleted, sequence_num) AS is_live,
           min(sequence_num) FILTER (NOT deleted_since) AS live_since
    FROM (SELECT *,
              lag(deleted) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS after_delete,
              bool_or(deleted) OVER (PARTITION BY customer_id ORDER BY sequence_num DESC)
                  AS deleted_since
          FROM {EVENTS})
    GROUP BY customer_id
"""

LIVE_CUSTOMERS_OVER_TIME = f"""
    SELECT as_of, state, count(*) AS live_customers
    FROM generate_series(10000000000, 19000000000, 100000000) positions(as_of)
    JOIN {CUSTOMER_VERSIONS} ON start_at <= as_of AND (end_at IS NULL OR as_of < end_at)
    GROUP BY ALL
"""

CUSTOMERS_BY_LOCATION = f"""
    SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END
               AS grain,
           state, city, count(*) AS customers, count(DISTINCT email) AS distinct_emails
    FROM {LIVE_CUSTOMERS} GROUP BY ROLLUP (state, city)
"""

VERSION_DURATIONS = f"""
    SELECT state, end_at - start_at AS span FROM {CUSTOMER_VERSIONS} WHERE end_at IS NOT NULL
"""

EMAIL_CLUSTERS = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT customer_id,
               translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS email
        FROM customer_cdc WHERE trim(customer_id, ' ') <> ''),
    telling AS (FROM uses WHERE {EMAIL_IS_VALID} QUALIFY count(*) OVER (PARTITION BY email) <= 20),
    links AS (
        SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
        FROM telling a JOIN telling b USING (email)),
    reached AS (
        SELECT customer_id, customer_id AS other FROM uses
        UNION SELECT customer_id, there FROM reached JOIN links ON here = other)
    SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
    FROM reached GROUP BY customer_id
"""

CUSTOMER_SUCCESSORS = f"""
    WITH RECURSIVE upserted AS (
        SELECT customer_id, min(start_at) AS first_at,
               first(email ORDER BY start_at) AS first_email,
               last(email ORDER BY start_at) AS last_email
        FROM {CUSTOMER_VERSIONS} GROUP BY customer_id),
    links AS (
        SELECT e.customer_id,
               first(n.customer_id ORDER BY n.first_at, n.customer_id) AS successor_id
        FROM {EVENTS} e JOIN upserted o USING (customer_id)
        JOIN upserted n ON n.first_email = o.last_email AND n.first_at > e.sequence_num
        WHERE e.deleted AND e.end_at IS NULL AND o.last_email <> '' GROUP BY e.customer_id),
    steps AS (
        SELECT customer_id, successor_id, successor_id AS final_id, 1 AS hops FROM links
        UNION ALL
        SELECT s.customer_id, s.successor_id, l.successor_id, hops + 1
        FROM steps s JOIN links l ON l.customer_id = s.final_id)
    SELECT * FROM steps QUALIFY hops = max(hops) OVER (PARTITION BY customer_id)
"""

FUZZY_NAME_MATCHES = f"""
    WITH named AS (
        SELECT customer_id, city, state, first_name || ' ' || last_name AS name
        FROM {LIVE_CUSTOMERS}
        WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
            AND trim(city, ' ') <> '' AND trim(state, ' ') <> ''),
    neighbours AS (
        SELECT a.customer_id AS left_id, b.customer_id AS right_id, a.name AS x, b.name AS y,
               greatest(length(x), length(y)) AS size
        FROM named a JOIN named b USING (city, state)
        WHERE left_id < right_id AND abs(length(x) - length(y)) <= 1)
    SELECT left_id, right_id, (x <> y)::INT AS edit_distance FROM neighbours
    WHERE list_bool_or([left(x, i) = left(y, i) AND right(x, size - i - 1) = right(y, size - i - 1)
                        FOR i IN range(size)])
"""

DELETES_AFTER_CUTOFF = f"""
    SELECT customer_id, EXISTS (
        FROM {EVENTS} e WHERE e.customer_id = c.customer_id AND e.deleted
            AND e.sequence_num > 16000000000 AND e.sequence_num <= 19000000000) AS deleted_later
    FROM {live_customers("(FROM customer_cdc WHERE sequence_num <= 16000000000)")} c
"""
