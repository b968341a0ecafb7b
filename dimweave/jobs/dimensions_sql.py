"""DuckDB reference queries for the jobs in ``dimensions``."""

from dimweave import customers
from dimweave.jobs.shared_sql import (
    BUSINESS_COLUMNS_SQL,
    CUSTOMER_VERSIONS,
    EVENTS,
    FEED_COLUMNS_SQL,
    FLAT_ADDRESS_EVENTS,
    ATTRIBUTE_TIEBREAK_ORDER,
    LIVE_CUSTOMERS,
    OPERATION_IS_KNOWN,
    live_customers,
    versions,
)

LATEST_CUSTOMERS = f"SELECT * FROM {LIVE_CUSTOMERS}"

CUSTOMER_HISTORY = f"SELECT * FROM {CUSTOMER_VERSIONS}"

VERSIONS_AS_OF_POSITION = f"""
    {CUSTOMER_HISTORY} WHERE start_at <= 15000000000 AND (end_at IS NULL OR end_at > 15000000000)
"""

_LAST_NON_NULL_EXPRS = ", ".join(
    f"arg_max({name}, sequence_num) FILTER ({name} IS NOT NULL) AS {name}"
    for name in customers.ATTRIBUTES
)

LAST_NON_NULL_ATTRIBUTES = f"""
    SELECT customer_id, {_LAST_NON_NULL_EXPRS}
    FROM (SELECT * FROM {EVENTS}
          QUALIFY NOT bool_or(deleted) OVER (PARTITION BY customer_id ORDER BY sequence_num DESC))
    GROUP BY customer_id
"""

HISTORY_IGNORING_EMAIL = f"""
    WITH marked AS (
        SELECT *, [deleted::VARCHAR, first_name, last_name, city, state] AS tracked,
               tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens
        FROM {EVENTS} WINDOW in_order AS (PARTITION BY customer_id ORDER BY sequence_num)),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS version
        FROM marked)
    SELECT {BUSINESS_COLUMNS_SQL}, min(sequence_num) OVER one_version AS start_at, end_at
    FROM numbered WHERE NOT deleted WINDOW one_version AS (PARTITION BY customer_id, version)
    QUALIFY sequence_num = max(sequence_num) OVER one_version
"""

_EVENTS_WITHOUT_PII = """(
    SELECT * REPLACE (NULL AS first_name, NULL AS last_name, NULL AS email) FROM customer_cdc)"""

LATEST_LOCATIONS = (
    f"SELECT customer_id, city, state FROM {live_customers(_EVENTS_WITHOUT_PII)}"
)

DELETED_CUSTOMERS = f"""
    SELECT customer_id, sequence_num AS deleted_at FROM {EVENTS} WHERE deleted AND end_at IS NULL
"""

VERSIONS_CLOSED_BY_DELETE = f"""
    SELECT v.* FROM {CUSTOMER_VERSIONS} v
    JOIN {EVENTS} e ON e.customer_id = v.customer_id AND e.sequence_num = v.end_at AND e.deleted
"""

LAST_UPSERTS = f"""
    SELECT {BUSINESS_COLUMNS_SQL} FROM customer_cdc WHERE operation <> 'DELETE'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sequence_num DESC NULLS LAST, {ATTRIBUTE_TIEBREAK_ORDER}) = 1
"""

_ASCENDING_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in ("sequence_num", *customers.ATTRIBUTES)
)

UPSERT_INTERVALS = f"""
    SELECT {BUSINESS_COLUMNS_SQL}, sequence_num AS start_at,
           lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY {_ASCENDING_ORDER}) AS end_at
    FROM customer_cdc WHERE operation <> 'DELETE'
"""

_VALID_EVENTS = f"""(
    SELECT * FROM (SELECT DISTINCT {FEED_COLUMNS_SQL} FROM customer_cdc)
    QUALIFY count(*) OVER (PARTITION BY customer_id, sequence_num) = 1
        AND customer_id <> '' AND (operation IS NULL OR {OPERATION_IS_KNOWN}))"""

HISTORY_FROM_VALID_EVENTS = f"SELECT * FROM {versions(_VALID_EVENTS)}"

_ADDRESS_EVENTS = f"""(
    FROM {FLAT_ADDRESS_EVENTS}
    WHERE customer_id IS NOT NULL AND address_kind IS NOT NULL AND changed_at IS NOT NULL)"""

_ADDRESS_PRECEDENCE = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("changed_at", "sequence_num", "deleted", *customers.FLAT_ADDRESS)
)

LATEST_ADDRESSES = f"""
    SELECT * EXCLUDE (deleted, changed_at, sequence_num)
    FROM {_ADDRESS_EVENTS} WHERE sequence_num IS NOT NULL
    QUALIFY NOT deleted AND row_number() OVER (
        PARTITION BY customer_id, address_kind ORDER BY {_ADDRESS_PRECEDENCE}) = 1
"""

ADDRESS_HISTORY_BY_TIMESTAMP = f"""
    SELECT * EXCLUDE (deleted, changed_at, sequence_num), changed_at AS start_at,
           lead(changed_at) OVER (PARTITION BY customer_id, address_kind ORDER BY changed_at)
               AS end_at
    FROM (SELECT * FROM {_ADDRESS_EVENTS}
          QUALIFY row_number() OVER (PARTITION BY customer_id, address_kind, changed_at
                                     ORDER BY {_ADDRESS_PRECEDENCE}) = 1)
    QUALIFY NOT deleted
"""

BITEMPORAL_HISTORY = f"""
    WITH usable AS (
        SELECT *, coalesce(operation = 'DELETE', false) AS deleted
        FROM customer_cdc WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL),
    times AS (
        SELECT *, lead(known_from) OVER (PARTITION BY customer_id ORDER BY known_from) AS known_to
        FROM (SELECT DISTINCT customer_id, arrived_at AS known_from FROM usable)),
    counted AS (
        SELECT * FROM usable JOIN times USING (customer_id) WHERE arrived_at <= known_from
        QUALIFY row_number() OVER (PARTITION BY customer_id, known_from, sequence_num
                                   ORDER BY deleted DESC, {ATTRIBUTE_TIEBREAK_ORDER}) = 1),
    histories AS (
        SELECT *, lead(sequence_num) OVER in_order AS end_at FROM counted
        WINDOW in_order AS (PARTITION BY customer_id, known_from ORDER BY sequence_num))
    SELECT {BUSINESS_COLUMNS_SQL}, sequence_num AS start_at, end_at,
           min(known_from) AS known_from, arg_max_null(known_to, known_from) AS known_to
    FROM histories WHERE NOT deleted GROUP BY ALL
"""
