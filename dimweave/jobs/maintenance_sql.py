"""DuckDB SQL queries for the expected results of the ``maintenance`` jobs."""

from dimweave.jobs.shared_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    BUSINESS_COLUMNS_SQL,
    CUSTOMER_VERSIONS,
    EVENTS,
    FEED_COLUMNS_SQL,
    ATTRIBUTE_TIEBREAK_ORDER,
    LIVE_CUSTOMERS,
    differing_attributes,
    versions,
)

MERGED_CUSTOMERS = f"""
    SELECT *, 'kept' AS merge_action FROM legacy_current ANTI JOIN {EVENTS} USING (customer_id)
    UNION ALL
    SELECT *, if(EXISTS (FROM legacy_current s WHERE s.customer_id = c.customer_id),
                 'updated', 'inserted')
    FROM {LIVE_CUSTOMERS} c
"""

_FEED_AND_STORED_VERSIONS = f"""(
    SELECT {FEED_COLUMNS_SQL} FROM customer_cdc
    UNION ALL SELECT {BUSINESS_COLUMNS_SQL}, 'UPDATE', start_at FROM legacy_history
    UNION ALL SELECT {BUSINESS_COLUMNS_SQL}, 'DELETE', end_at FROM legacy_history h
    WHERE end_at > start_at AND NOT EXISTS (
        FROM legacy_history later WHERE later.customer_id = h.customer_id
            AND later.start_at > h.start_at AND later.start_at <= h.end_at))"""

MERGED_HISTORY = f"SELECT * FROM {versions(_FEED_AND_STORED_VERSIONS)}"

_NUMBERED_VERSIONS = """(
    SELECT *, row_number() OVER () AS row_id,
           start_at IS NOT NULL AND (end_at IS NULL OR end_at > start_at) AS sound,
           coalesce(end_at::HUGEINT, 1e30::HUGEINT) AS bound
    FROM legacy_history WHERE customer_id IS NOT NULL)"""

HISTORY_DEFECTS = f"""
    WITH stored AS MATERIALIZED {_NUMBERED_VERSIONS}, others AS (FROM stored WHERE sound)
    SELECT customer_id, count(*) AS versions, count(*) FILTER (NOT sound) AS unsound,
           count(*) FILTER (sound AND end_at IS NULL) AS open_versions,
           count(*) FILTER (sound AND meets_another) AS overlapping,
           count(DISTINCT start_at) FILTER (sound AND reach < start_at) AS gaps
    FROM (SELECT *,
              EXISTS (FROM others o WHERE o.customer_id = s.customer_id AND o.row_id <> s.row_id
                      AND o.start_at < s.bound AND s.start_at < o.bound) AS meets_another,
              (SELECT max(o.bound) FROM others o
               WHERE o.customer_id = s.customer_id AND o.start_at < s.start_at) AS reach
          FROM stored s)
    GROUP BY customer_id
"""

COMPACTED_HISTORY = f"""
    WITH marked AS (
        SELECT *, coalesce(start_at > max(bound) OVER (
            PARTITION BY {BUSINESS_COLUMNS_SQL} ORDER BY start_at, row_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
        FROM {_NUMBERED_VERSIONS} WHERE sound)
    SELECT {BUSINESS_COLUMNS_SQL}, min(start_at) AS start_at, try_cast(max(bound) AS BIGINT) AS end_at,
           count(*) AS merged_rows
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY {BUSINESS_COLUMNS_SQL} ORDER BY start_at) AS stretch
          FROM marked)
    GROUP BY {BUSINESS_COLUMNS_SQL}, stretch
"""

_RETAINED_VERSIONS = f"""(
    SELECT *, lead(start_at) OVER (PARTITION BY customer_id ORDER BY start_at) AS next_start
    FROM (SELECT * FROM legacy_history WHERE customer_id IS NOT NULL AND start_at IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY customer_id, start_at
              ORDER BY {ATTRIBUTE_TIEBREAK_ORDER}, end_at DESC NULLS FIRST) = 1))"""

REPAIRED_HISTORY = f"""
    SELECT {BUSINESS_COLUMNS_SQL}, start_at, new_end AS end_at, new_end IS DISTINCT FROM old_end AS repaired
    FROM (SELECT *, end_at AS old_end,
                 least(next_start, CASE WHEN end_at > start_at THEN end_at END) AS new_end
          FROM {_RETAINED_VERSIONS})
"""

EVENTS_FROM_HISTORY = f"""
    WITH kept AS {_RETAINED_VERSIONS},
    events AS (
        SELECT {BUSINESS_COLUMNS_SQL}, start_at AS sequence_num, false AS deleted FROM kept
        UNION ALL BY NAME
        SELECT customer_id, end_at AS sequence_num, true AS deleted FROM kept
        WHERE end_at > start_at AND (next_start IS NULL OR end_at < next_start))
    SELECT {BUSINESS_COLUMNS_SQL},
           CASE WHEN deleted THEN 'DELETE'
                WHEN lag(deleted, 1, true) OVER (PARTITION BY customer_id ORDER BY sequence_num)
                THEN 'INSERT' ELSE 'UPDATE' END AS operation,
           sequence_num
    FROM events
"""

_SNAPSHOTS = """(
    SELECT snapshot_seq, lead(snapshot_seq) OVER in_order AS next_seq,
           row_number() OVER in_order AS extract_no
    FROM (SELECT DISTINCT snapshot_seq FROM customer_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_seq))"""

_SNAPSHOT_ROWS = f"""(
    SELECT * FROM customer_snapshots JOIN {_SNAPSHOTS} USING (snapshot_seq)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_seq ORDER BY {ATTRIBUTE_TIEBREAK_ORDER}) = 1)"""

EVENTS_FROM_SNAPSHOTS = f"""
    SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
           n.first_name, n.last_name, n.email, n.city, n.state,
           CASE WHEN o.customer_id IS NULL THEN 'INSERT'
                WHEN n.customer_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
           coalesce(n.snapshot_seq, o.next_seq) AS sequence_num
    FROM {_SNAPSHOT_ROWS} n
    FULL JOIN (FROM {_SNAPSHOT_ROWS} WHERE next_seq IS NOT NULL) o
        ON o.customer_id = n.customer_id AND o.next_seq = n.snapshot_seq
    WHERE operation <> 'UPDATE' OR {differing_attributes("o", "n")} <> ''
"""

HISTORY_FROM_SNAPSHOTS = f"""
    SELECT {BUSINESS_COLUMNS_SQL}, min(snapshot_seq) AS start_at, last(next_seq ORDER BY snapshot_seq) AS end_at
    FROM (SELECT *, extract_no - row_number() OVER (
              PARTITION BY customer_id, {ATTRIBUTE_COLUMNS_SQL} ORDER BY snapshot_seq) AS stretch
          FROM {_SNAPSHOT_ROWS})
    GROUP BY {BUSINESS_COLUMNS_SQL}, stretch
"""

SNAPSHOT_MISMATCHES = f"""
    SELECT * FROM (
        SELECT snapshot_seq, customer_id,
               CASE WHEN d.customer_id IS NULL THEN 'only_snapshot'
                    WHEN s.customer_id IS NULL THEN 'only_dimension'
                    ELSE 'different' END AS finding,
               CASE WHEN finding = 'different' THEN {differing_attributes("s", "d")} END
                   AS differing_columns
        FROM {_SNAPSHOT_ROWS} s
        FULL JOIN (SELECT * FROM {CUSTOMER_VERSIONS} JOIN {_SNAPSHOTS}
                   ON start_at <= snapshot_seq AND (end_at IS NULL OR snapshot_seq < end_at)) d
            USING (snapshot_seq, customer_id))
    WHERE differing_columns IS DISTINCT FROM ''
"""

COMPACTED_LOG = f"SELECT {FEED_COLUMNS_SQL} FROM {EVENTS} WHERE end_at IS NULL OR end_at > 15000000000"

ERASURE_RECEIPTS = f"""
    SELECT customer_id, sequence_num AS deleted_at,
           (SELECT count(*) FROM customer_cdc t WHERE t.customer_id = e.customer_id) AS cdc_rows,
           (SELECT count(*) FROM legacy_history t WHERE t.customer_id = e.customer_id)
               AS history_rows,
           (SELECT count(*) FROM customer_snapshots t WHERE t.customer_id = e.customer_id)
               AS snapshot_rows
    FROM {EVENTS} e WHERE deleted AND end_at IS NULL AND sequence_num <= 16000000000
"""

ROWS_PER_CUSTOMER = """
    SELECT customer_id, count(*) FILTER (origin = 1) AS cdc_rows,
           count(*) FILTER (origin = 2) AS address_rows,
           count(*) FILTER (origin = 3) AS purchase_rows
    FROM (SELECT customer_id, 1 AS origin FROM customer_cdc
          UNION ALL SELECT customer_id, 2 FROM address_cdc
          UNION ALL SELECT customer_id, 3 FROM purchases)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
