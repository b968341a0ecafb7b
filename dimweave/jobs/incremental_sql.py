"""DuckDB reference queries for the jobs in ``incremental``.

Incremental dimensions end in the same state as a backfill; their queries are in ``dimensions_sql``.
"""

from dimweave import customers
from dimweave.jobs.shared_sql import (
    CUSTOMER_VERSIONS,
    FEED_COLUMNS_SQL,
    LINE_EVENTS,
    LIVE_CUSTOMERS,
    RUN_NO,
    RUNS,
    delivered_by,
    differing_attributes,
    live_customers,
    versions,
)

_BOTH_CHANNELS = f"(SELECT {FEED_COLUMNS_SQL} FROM customer_cdc UNION ALL SELECT {FEED_COLUMNS_SQL} FROM {LINE_EVENTS})"

LIVE_CUSTOMERS_FROM_BOTH_CHANNELS = f"SELECT * FROM {live_customers(_BOTH_CHANNELS)}"

STORED_ROWS_PER_CUSTOMER = f"""
    SELECT customer_id, bronze_rows, count(start_at) AS versions,
           max(start_at) FILTER (end_at IS NULL) AS open_start
    FROM (SELECT customer_id, count(*) AS bronze_rows FROM customer_cdc
          WHERE customer_id IS NOT NULL GROUP BY customer_id)
    LEFT JOIN {CUSTOMER_VERSIONS} USING (customer_id)
    GROUP BY customer_id, bronze_rows
"""

CORRECTIONS_PER_RUN = " UNION ALL ".join(f"""SELECT * FROM (
        SELECT {run_no} AS run_no, customer_id, start_at,
               CASE WHEN n.start_at IS NULL THEN 'removed'
                    WHEN n.end_at < o.end_at THEN 'shortened'
                    WHEN o.start_at IS NULL AND start_at < highest THEN 'backfilled'
               END AS correction,
               o.end_at AS old_end_at, n.end_at AS new_end_at
        FROM {versions(delivered_by(run_no - 1))} o
        FULL JOIN {versions(delivered_by(run_no))} n USING (customer_id, start_at)
        LEFT JOIN (SELECT customer_id, max(sequence_num) AS highest
                   FROM {delivered_by(run_no - 1)} GROUP BY customer_id) USING (customer_id))
        WHERE correction IS NOT NULL""" for run_no in RUNS)

_NEW_OR_OLD_ATTRIBUTES = ", ".join(
    f"if(n.customer_id IS NULL, o.{name}, n.{name}) AS {name}"
    for name in customers.ATTRIBUTES
)

GOLD_CHANGES_PER_RUN = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no,
               CASE WHEN o.customer_id IS NULL THEN 'INSERT'
                    WHEN n.customer_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_kind,
               customer_id, {_NEW_OR_OLD_ATTRIBUTES}
        FROM {live_customers(delivered_by(run_no - 1))} o
        FULL JOIN {live_customers(delivered_by(run_no))} n USING (customer_id)
        WHERE change_kind <> 'UPDATE' OR {differing_attributes("o", "n")} <> ''"""
    for run_no in RUNS
)

VERSION_STARTS_PER_RUN = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, customer_id, start_at FROM {versions(delivered_by(run_no))}"
    for run_no in RUNS
)

LIVE_CUSTOMERS_PER_STATE = f"""
    SELECT state, count(*) AS live_customers FROM {LIVE_CUSTOMERS} GROUP BY state
"""

DISTINCT_EVENTS = f"SELECT DISTINCT {FEED_COLUMNS_SQL} FROM customer_cdc"

ACTIVITY_PER_PERIOD = """
    SELECT time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(hours_back) AS period_start,
           count(*) AS row_count,
           count(*) FILTER (operation = 'INSERT') AS inserts,
           count(*) FILTER (operation = 'UPDATE') AS updates,
           count(*) FILTER (operation = 'DELETE') AS deletes,
           count(*) FILTER (customer_id IS NULL OR sequence_num IS NULL) AS unusable,
           max(sequence_num) AS max_sequence
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM customer_cdc)
    GROUP BY period_start
"""

ENRICHED_PURCHASES = f"""
    SELECT purchase_id, p.customer_id, amount, c.customer_id IS NOT NULL AS is_live,
           email, city, state
    FROM purchases p LEFT JOIN {LIVE_CUSTOMERS} c ON c.customer_id = p.customer_id
"""

ROWS_PER_BATCH_AND_FILE = f"""
    SELECT ({RUN_NO} - 1)::BIGINT AS batch_no, file_id, count(*) AS row_count
    FROM customer_cdc GROUP BY ALL
"""

LIVE_CUSTOMERS_PER_CITY = f"""
    SELECT state, city, count(*) AS customers FROM {LIVE_CUSTOMERS} GROUP BY ALL
"""
