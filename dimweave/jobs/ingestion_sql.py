"""DuckDB SQL queries for the expected results of the ``ingestion`` jobs."""

from dimweave.customers import FEED_COLUMNS
from dimweave.jobs.shared_sql import (
    BUSINESS_COLUMNS_SQL,
    FEED_COLUMNS_SQL,
    LINE_EVENTS,
    LINE_FIELDS,
    LINE_OBJECTS,
    OPERATION_IS_KNOWN,
)

_EXPECTED_FIELDS = str(list(FEED_COLUMNS))

_FIELD_TYPES = f"""(
    SELECT arrived_at, field_name, CASE
        WHEN json_type = 'NULL' THEN NULL
        WHEN json_type = 'VARCHAR' THEN 'string'
        WHEN json_type = 'OBJECT' THEN 'struct'
        WHEN json_type IN ('ARRAY', 'BOOLEAN') THEN lower(json_type)
        WHEN NOT regexp_full_match(text, '-?[0-9]+') THEN 'double'
        WHEN try_cast(text AS BIGINT) IS NULL THEN 'decimal' ELSE 'bigint' END AS kind
    FROM (SELECT *, json_type(object, '/' || field_name) AS json_type,
                 object ->> ('/' || field_name) AS text
          FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM {LINE_OBJECTS})))"""

TYPED_EVENTS = f"SELECT {FEED_COLUMNS_SQL} FROM customer_cdc"

EVENTS_FROM_LINES = f"SELECT {FEED_COLUMNS_SQL} FROM {LINE_EVENTS}"

LINES_WITH_DECLARED_SCHEMA = f"""
    SELECT {BUSINESS_COLUMNS_SQL}, operation, bare AS sequence_num,
           CASE WHEN object IS NULL OR (kind <> 'NULL' AND bare IS NULL) THEN raw_line END
               AS corrupt_line
    FROM (SELECT *, json_type(object, '/sequence_num') AS kind,
                 CASE WHEN kind <> 'VARCHAR' THEN sequence_num END AS bare
          FROM {LINE_EVENTS})
"""

CONFORMED_LINES = f"""
    SELECT file_id, line_no, {FEED_COLUMNS_SQL},
           CASE WHEN blank THEN 'blank' WHEN object IS NULL THEN 'not_object'
                WHEN (object ->> 'sequence_num') IS NOT NULL AND sequence_num IS NULL
                THEN 'bad_sequence' END AS problem,
           coalesce(array_to_string(list_sort(
               [name FOR name IN json_keys(object) IF NOT list_contains({_EXPECTED_FIELDS}, name)]),
               ','), '') AS dropped_fields
    FROM {LINE_FIELDS}
"""

INFERRED_FIELD_TYPES = f"""
    SELECT field_name,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'decimal')) THEN 'decimal'
                WHEN bool_and(kind IN ('bigint', 'decimal', 'double')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(kind) AS filled_lines
    FROM {_FIELD_TYPES} GROUP BY field_name
"""

DRIFT_PER_DAY = f"""
    SELECT arrived_at::DATE AS arrival_day, field_name, drift, count(*) AS line_count
    FROM (SELECT arrived_at, field_name, CASE
              WHEN NOT list_contains({_EXPECTED_FIELDS}, field_name) THEN 'added'
              WHEN kind <> if(field_name = 'sequence_num', 'bigint', 'string') THEN 'retyped'
              END AS drift
          FROM {_FIELD_TYPES}
          UNION ALL
          SELECT arrived_at,
                 unnest([name FOR name IN {_EXPECTED_FIELDS} IF NOT json_exists(object, '/' || name)]),
                 'missing'
          FROM {LINE_OBJECTS} WHERE object IS NOT NULL)
    WHERE drift IS NOT NULL GROUP BY ALL
"""

EVENTS_WITH_KNOWN_OPERATION = (
    f"SELECT {FEED_COLUMNS_SQL} FROM customer_cdc WHERE {OPERATION_IS_KNOWN}"
)

FLAGGED_EVENTS = rf"""
    SELECT {FEED_COLUMNS_SQL},
           regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}')
               AS is_valid_email,
           customer_id || first_name || last_name IS NOT NULL AS is_complete
    FROM customer_cdc
"""
