"""DuckDB reference queries for the jobs in ``feed_health``."""

from dimweave import customers
from dimweave.jobs.shared_sql import ATTRIBUTE_COLUMNS_SQL, EVENTS, OPERATION_IS_KNOWN

_USABLE_EVENTS = (
    "(FROM customer_cdc WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL)"
)

PROTOCOL_ANOMALIES = f"""
    SELECT customer_id, sequence_num, CASE lag(kind, 1, 'NONE') OVER in_order || ' ' || kind
        WHEN 'NONE UPDATE' THEN 'update_without_insert'
        WHEN 'NONE DELETE' THEN 'delete_without_insert'
        WHEN 'INSERT INSERT' THEN 'insert_while_live'
        WHEN 'UPDATE INSERT' THEN 'insert_while_live'
        WHEN 'DELETE UPDATE' THEN 'update_after_delete'
        WHEN 'DELETE DELETE' THEN 'repeated_delete' END AS anomaly
    FROM (SELECT customer_id, sequence_num,
                 CASE WHEN bool_or(operation = 'DELETE') THEN 'DELETE'
                      WHEN bool_or(operation = 'INSERT') THEN 'INSERT' ELSE 'UPDATE' END AS kind
          FROM {_USABLE_EVENTS} WHERE {OPERATION_IS_KNOWN} GROUP BY customer_id, sequence_num)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY sequence_num)
    QUALIFY anomaly IS NOT NULL
"""

OUT_OF_ORDER_EVENTS = f"""
    WITH events AS (
        SELECT customer_id, sequence_num, min(arrived_at) AS first_arrived
        FROM {_USABLE_EVENTS} GROUP BY ALL)
    SELECT e.*, max(o.sequence_num) AS highest_seen,
           (epoch_us(e.first_arrived) - epoch_us(min(o.first_arrived))) // 1000000 AS late_seconds
    FROM events e JOIN events o ON o.customer_id = e.customer_id
        AND o.sequence_num > e.sequence_num AND o.first_arrived < e.first_arrived
    GROUP BY e.customer_id, e.sequence_num, e.first_arrived
"""

OUT_OF_ORDER_CUSTOMERS = f"""
    SELECT customer_id, max(sequence_num) AS highest_sequence,
           last(sequence_num ORDER BY arrived_at, sequence_num) AS last_delivered_sequence
    FROM {_USABLE_EVENTS} GROUP BY customer_id HAVING last_delivered_sequence < highest_sequence
"""

LARGEST_SEQUENCE_GAPS = """
    SELECT row_number() OVER (ORDER BY missing_count DESC, gap_after)::INT AS gap_rank, *
    FROM (SELECT sequence_num AS gap_after,
                 lead(sequence_num) OVER (ORDER BY sequence_num) AS gap_before,
                 gap_before - gap_after - 1 AS missing_count
          FROM (SELECT DISTINCT sequence_num FROM customer_cdc WHERE sequence_num > 0))
    WHERE missing_count > 0 QUALIFY gap_rank <= 100
"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in (*customers.ATTRIBUTES, "operation")
)

DUPLICATED_EVENTS = f"""
    SELECT customer_id, sequence_num, count(*) AS copies, count(DISTINCT file_id) AS file_count,
           count(DISTINCT [{ATTRIBUTE_COLUMNS_SQL}, operation]) AS variants,
           concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns
    FROM {_USABLE_EVENTS} GROUP BY customer_id, sequence_num HAVING copies > 1
"""

ROW_OUTCOMES = f"""
    WITH events AS (
        SELECT *,
               lag(deleted, 1, true) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS idle
        FROM {EVENTS})
    SELECT 'no_key' AS outcome, count(*) AS row_count FROM customer_cdc WHERE customer_id IS NULL
    UNION ALL SELECT 'no_sequence', count(customer_id) FROM customer_cdc WHERE sequence_num IS NULL
    UNION ALL SELECT 'repeat', count(*) - (SELECT count(*) FROM events) FROM {_USABLE_EVENTS}
    UNION ALL SELECT 'current_version', count(*) FROM events WHERE NOT deleted AND end_at IS NULL
    UNION ALL SELECT 'closed_version', count(end_at) FROM events WHERE NOT deleted
    UNION ALL SELECT 'closing_delete', count(*) FROM events WHERE deleted AND NOT idle
    UNION ALL SELECT 'idle_delete', count(*) FROM events WHERE deleted AND idle
"""

HOT_CUSTOMER_KEYS = """
    SELECT customer_id, count(*) AS estimated_rows FROM customer_cdc WHERE customer_id IS NOT NULL
    GROUP BY customer_id QUALIFY estimated_rows * 1000 >= sum(count(*)) OVER ()
"""

VOLUME_SCORES = """
    WITH daily AS (
        SELECT arrival_day::DATE AS arrival_day,
               (SELECT count(*) FROM customer_cdc WHERE arrived_at::DATE = arrival_day) AS row_count
        FROM (SELECT unnest(generate_series(
                  min(arrived_at::DATE), max(arrived_at::DATE), INTERVAL 1 DAY)) AS arrival_day
              FROM customer_cdc)),
    baselines AS (
        SELECT d.arrival_day, median(p.row_count::DOUBLE) AS expected_rows,
               mad(p.row_count::DOUBLE) AS usual_deviation
        FROM daily d JOIN daily p ON d.arrival_day - p.arrival_day BETWEEN 1 AND 14
        GROUP BY d.arrival_day HAVING count(*) = 14)
    SELECT *, (row_count - expected_rows) / greatest(usual_deviation, 1) AS score
    FROM daily LEFT JOIN baselines USING (arrival_day)
"""

EXACT_CHANGED_CUSTOMERS = """
    SELECT arrival_day, count(*) FILTER (age = 0) AS row_count,
           count(DISTINCT customer_id) FILTER (age = 0) AS day_customers,
           count(DISTINCT customer_id) FILTER (age < 7) AS week_customers,
           count(DISTINCT customer_id) AS total_customers
    FROM (SELECT *, arrival_day - arrived_at::DATE AS age
          FROM (SELECT DISTINCT arrived_at::DATE AS arrival_day FROM customer_cdc)
          JOIN customer_cdc ON arrived_at::DATE <= arrival_day)
    GROUP BY arrival_day
"""
