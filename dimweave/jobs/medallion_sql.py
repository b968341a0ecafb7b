"""DuckDB SQL for the expected results of the jobs in ``medallion``."""

from dimweave.customers import FLAT_ADDRESS
from dimweave.jobs.medallion import FAULTY_DAYS
from dimweave.jobs.shared_sql import (
    ADDRESS_COLUMNS_SQL,
    BUSINESS_COLUMNS_SQL,
    FLAT_ADDRESS_EVENTS,
    LINE_EVENTS,
    RUN_NO,
    RUNS,
    deduplicated_events,
    delivered_by,
    live_customers,
    versions,
)

LIVE_CUSTOMERS_FROM_LINES = f"SELECT * FROM {live_customers(LINE_EVENTS)}"

VERSIONS_FROM_LINES = f"SELECT * FROM {versions(LINE_EVENTS)}"

SILVER_AND_GOLD_FROM_LINES = f"""
    SELECT 'silver' AS layer, * FROM ({VERSIONS_FROM_LINES})
    UNION ALL SELECT 'gold', *, NULL, NULL FROM ({LIVE_CUSTOMERS_FROM_LINES})
"""

LAYER_SIZES_PER_RUN = f"WITH feed AS {LINE_EVENTS} " + " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no,
        (SELECT count(*) FROM feed WHERE {RUN_NO} = {run_no}) AS new_rows,
        (SELECT count(*) FROM {delivered_by(run_no, "feed")}) AS bronze_rows,
        (SELECT count(*) FROM {versions(delivered_by(run_no, "feed"))}) AS silver_rows,
        (SELECT count(*) FROM {live_customers(delivered_by(run_no, "feed"))}) AS gold_rows"""
    for run_no in (*RUNS, RUNS[-1] + 1)
)

_PHONE_IN_LAST_RUN = f"""(
    SELECT * REPLACE (CASE WHEN {RUN_NO} = {RUNS[-1]} THEN phone END AS phone)
    FROM {LINE_EVENTS})"""

LIVE_CUSTOMERS_WITH_PHONE = f"""
    SELECT {BUSINESS_COLUMNS_SQL}, phone FROM {deduplicated_events(_PHONE_IN_LAST_RUN, last_resort="phone")}
    WHERE end_at IS NULL AND NOT deleted
"""

LAYER_SIZES_PER_VARIANT = f"""
    SELECT variant, (SELECT count(*) FROM {LINE_EVENTS}) AS bronze_rows,
           if(variant LIKE 'type1%', live, versions) AS silver_rows, live AS gold_rows,
           0::BIGINT AS differing_rows
    FROM (SELECT unnest(['type1_sql', 'type1_python', 'type2_sql', 'type2_python']) AS variant,
                 count(*) AS versions, count(*) FILTER (end_at IS NULL) AS live
          FROM ({VERSIONS_FROM_LINES}))
"""

CUSTOMERS_FROM_EVENTS = f"SELECT {BUSINESS_COLUMNS_SQL} FROM customer_cdc"

STORED_CUSTOMERS = f"SELECT {BUSINESS_COLUMNS_SQL} FROM legacy_current"

STORED_OPEN_VERSIONS = "SELECT * FROM legacy_history WHERE end_at IS NULL"

CUSTOMERS_FROM_OPEN_VERSIONS = (
    f"SELECT {BUSINESS_COLUMNS_SQL} FROM ({STORED_OPEN_VERSIONS})"
)

STORED_GOLD_DIFFERENCES = f"""
    SELECT *, count(*) AS surplus FROM (
        SELECT 'type1' AS side, * FROM ({STORED_CUSTOMERS} EXCEPT ALL {CUSTOMERS_FROM_OPEN_VERSIONS})
        UNION ALL
        SELECT 'type2', * FROM ({CUSTOMERS_FROM_OPEN_VERSIONS} EXCEPT ALL {STORED_CUSTOMERS}))
    GROUP BY ALL
"""

_ADDRESS_TIEBREAK_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in FLAT_ADDRESS)

ADDRESS_SILVER_AND_GOLD = f"""
    WITH counted AS (
        SELECT * FROM {FLAT_ADDRESS_EVENTS}
        WHERE customer_id IS NOT NULL AND address_kind IS NOT NULL AND sequence_num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, address_kind, sequence_num
                                   ORDER BY deleted DESC, {_ADDRESS_TIEBREAK_ORDER}) = 1),
    silver AS (
        SELECT {ADDRESS_COLUMNS_SQL}, sequence_num AS start_at, lead(sequence_num) OVER in_order AS end_at
        FROM counted
        WINDOW in_order AS (PARTITION BY customer_id, address_kind ORDER BY sequence_num)
        QUALIFY NOT deleted)
    SELECT 'silver' AS layer, * FROM silver
    UNION ALL SELECT 'gold', {ADDRESS_COLUMNS_SQL}, NULL, NULL FROM silver WHERE end_at IS NULL
"""

_VALID_DELIVERIES = f"""(
    FROM customer_cdc WHERE arrived_at::DATE::TEXT NOT IN {tuple(map(str, FAULTY_DAYS))})"""

VERSIONS_CHANGED_BY_ROLLBACK = f"""
    WITH whole AS {versions()}, remaining AS {versions(_VALID_DELIVERIES)}
    SELECT 'removed' AS change_kind, * FROM whole ANTI JOIN remaining USING (customer_id, start_at)
    UNION ALL
    SELECT 'restored', * FROM remaining ANTI JOIN whole USING (customer_id, start_at)
    UNION ALL
    SELECT 'changed', *
    FROM (FROM remaining EXCEPT FROM whole) SEMI JOIN whole USING (customer_id, start_at)
"""
