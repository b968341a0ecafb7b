"""DuckDB SQL for the expected results of the jobs in ``quality``."""

from __future__ import annotations

from typing import NamedTuple

from dimweave.jobs.shared_sql import (
    ADDRESS_COLUMNS_SQL,
    BUSINESS_COLUMNS_SQL,
    CUSTOMER_VERSIONS,
    EMAIL_IS_VALID,
    EVENTS,
    FEED_COLUMNS_SQL,
    FLAT_ADDRESS_EVENTS,
    LIVE_CUSTOMERS,
    OPERATION_IS_KNOWN,
    RUNS,
    delivered_by,
    live_customers,
)


def _duplicate_condition(*columns: str) -> str:
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return f"{all_not_null} AND count(*) OVER (PARTITION BY {', '.join(columns)}) > 1"


_FAILURE_CONDITIONS = {
    "address_kind_known": "coalesce(address_kind, '') NOT SIMILAR TO 'home|shipping|billing|work'",
    "address_sequence_unique": _duplicate_condition(
        "customer_id", "address_kind", "sequence_num"
    ),
    "amount_present": "amount IS NULL",
    "customer_id_required": "coalesce(customer_id, '') = ''",
    "customer_id_unique": _duplicate_condition("customer_id"),
    "customer_name_present": "regexp_full_match(first_name || last_name, ' *')",
    "customer_sequence_unique": _duplicate_condition("customer_id", "sequence_num"),
    "customer_snapshot_unique": _duplicate_condition("customer_id", "snapshot_seq"),
    "customer_version_unique": _duplicate_condition("customer_id", "start_at"),
    "email_format": f"NOT {EMAIL_IS_VALID}",
    "line_braced": "NOT (starts_with(raw_line, '{') AND ends_with(raw_line, '}'))",
    "line_required": "coalesce(raw_line, '') = ''",
    "line_unique": _duplicate_condition("raw_line"),
    "operation_valid": f"NOT {OPERATION_IS_KNOWN}",
    "sequence_required": "sequence_num IS NULL",
    "state_two_letters": "NOT regexp_full_match(state, '[A-Z]{2}')",
    "street_required": "street IS NULL AND NOT deleted",
    "time_present": "purchased_at IS NULL",
    "version_start_required": "start_at IS NULL",
    "version_window_valid": "end_at <= start_at",
}


class _RuleSet(NamedTuple):
    errors: list[str]
    warnings: list[str]

    def flagged(self, table: str) -> str:
        flags = [
            f"coalesce({_FAILURE_CONDITIONS[name]}, false) AS {name}"
            for name in self.errors + self.warnings
        ]
        return f"""(
            SELECT *, {_failed_rule_names(self.errors)} AS errors,
                   {_failed_rule_names(self.warnings)} AS warnings
            FROM (SELECT *, {", ".join(flags)} FROM {table}))"""

    def destinations(self, table: str, columns: str) -> str:
        return f"""
            WITH flagged AS {self.flagged(table)}
            SELECT 'output' AS destination, {columns}, '' AS errors, '' AS warnings
            FROM flagged WHERE errors = ''
            UNION ALL
            SELECT 'quarantine', {columns}, errors, warnings
            FROM flagged WHERE errors || warnings <> ''"""

    def metrics(self, table: str) -> str:
        conditions = {
            "input_rows": "true",
            "valid_rows": "errors = ''",
            "error_rows": "errors <> ''",
            "warning_rows": "warnings <> ''",
            **{name: name for name in self.errors + self.warnings},
        }
        counts = ", ".join(
            f"count(*) FILTER ({condition})" for condition in conditions.values()
        )
        return f"""(SELECT unnest({list(conditions)}) AS metric, unnest([{counts}]) AS row_count
                    FROM {self.flagged(table)})"""


def _failed_rule_names(rule_names: list[str]) -> str:
    case_exprs = "".join(
        f", CASE WHEN {name} THEN '{name}' END" for name in sorted(rule_names)
    )
    return f"concat_ws(',', NULL{case_exprs})"


def _layer_metrics(silver_rules: _RuleSet, silver_sql: str) -> str:
    return f"""
        SELECT 'bronze' AS layer, * FROM {_BRONZE_RULES.metrics("customer_cdc")}
        UNION ALL SELECT 'silver', * FROM {silver_rules.metrics(silver_sql)}
        UNION ALL SELECT 'gold', * FROM {_GOLD_RULES.metrics(LIVE_CUSTOMERS)}"""


def _select_failing_events(rule_name: str) -> str:
    flagged_sql = _BRONZE_RULES.flagged("customer_cdc")
    return f"SELECT '{rule_name}' AS rule_name, file_id, {FEED_COLUMNS_SQL} FROM {flagged_sql} WHERE {rule_name}"


_KEY_AND_SEQUENCE_ERRORS = ["customer_id_required", "sequence_required"]
_ROW_LEVEL_RULES = _RuleSet(
    [*_KEY_AND_SEQUENCE_ERRORS, "operation_valid"], ["email_format"]
)
_BRONZE_RULES = _RuleSet(
    [*_ROW_LEVEL_RULES.errors, "customer_sequence_unique"], _ROW_LEVEL_RULES.warnings
)
_CUSTOMER_ERRORS = ["customer_id_required", "customer_id_unique", "email_format"]
_VERSION_ERRORS = [
    "version_start_required",
    "version_window_valid",
    "customer_version_unique",
]
_TYPE1_RULES = _RuleSet(_CUSTOMER_ERRORS, ["state_two_letters"])
_TYPE2_RULES = _RuleSet(["customer_id_required", "email_format", *_VERSION_ERRORS], [])
_GOLD_RULES = _RuleSet(_CUSTOMER_ERRORS, ["customer_name_present"])
_ADDRESS_RULES = _RuleSet(
    [*_KEY_AND_SEQUENCE_ERRORS, "address_kind_known", "street_required"],
    ["state_two_letters", "address_sequence_unique"],
)
_PURCHASE_RULES = _RuleSet(_KEY_AND_SEQUENCE_ERRORS, ["amount_present", "time_present"])

SPLIT_ADDRESSES = f"""
    SELECT * EXCLUDE (destination, errors, warnings), destination, errors, warnings
    FROM ({_ADDRESS_RULES.destinations(FLAT_ADDRESS_EVENTS, f"{ADDRESS_COLUMNS_SQL}, sequence_num")})
"""

AUDITED_PURCHASES = _PURCHASE_RULES.destinations(
    "purchases", "purchase_id, customer_id, sequence_num, purchased_at, amount"
)

AUDITED_EVENTS = _BRONZE_RULES.destinations("customer_cdc", FEED_COLUMNS_SQL)

ROUTED_EVENTS = _ROW_LEVEL_RULES.destinations("customer_cdc", FEED_COLUMNS_SQL)

AUDITED_CUSTOMERS = _TYPE1_RULES.destinations("legacy_current", BUSINESS_COLUMNS_SQL)

AUDITED_VERSIONS = f"""
    SELECT * EXCLUDE (warnings)
    FROM ({_TYPE2_RULES.destinations("legacy_history", f"{BUSINESS_COLUMNS_SQL}, start_at, end_at")})
"""

AUDITED_GOLD = _GOLD_RULES.destinations(
    "(FROM legacy_history WHERE end_at IS NULL)", BUSINESS_COLUMNS_SQL
)

TYPE1_LAYER_METRICS = _layer_metrics(_TYPE1_RULES, LIVE_CUSTOMERS)

TYPE2_LAYER_METRICS = _layer_metrics(_TYPE2_RULES, CUSTOMER_VERSIONS)

BRONZE_METRICS = f"SELECT * FROM {_BRONZE_RULES.metrics('customer_cdc')}"

BRONZE_METRICS_PER_RUN = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM {_BRONZE_RULES.metrics(delivered_by(run_no))}"
    for run_no in RUNS
)

EVENTS_WITHOUT_SEQUENCE = _select_failing_events("sequence_required")
EVENTS_WITHOUT_CUSTOMER = _select_failing_events("customer_id_required")
EVENTS_WITH_MALFORMED_EMAIL = _select_failing_events("email_format")
EVENTS_WITH_UNKNOWN_OPERATION = _select_failing_events("operation_valid")
EVENTS_WITH_DUPLICATE_SEQUENCE = _select_failing_events("customer_sequence_unique")

_NORMALIZED_EVENTS = f"""(
    FROM (SELECT * REPLACE (translate(trim(operation, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS operation)
          FROM customer_cdc)
    WHERE {OPERATION_IS_KNOWN})"""

CUSTOMERS_AFTER_REPLAY = f"""
    WITH first_pass AS {live_customers(f"(FROM customer_cdc WHERE {OPERATION_IS_KNOWN})")},
         second_pass AS {live_customers(_NORMALIZED_EVENTS)}
    SELECT *, true AS changed_by_replay FROM (FROM second_pass EXCEPT FROM first_pass)
    UNION ALL SELECT *, false FROM (FROM second_pass INTERSECT FROM first_pass)
"""

_BRONZE_RULE_NAMES = _BRONZE_RULES.errors + _BRONZE_RULES.warnings

FAILURE_RATES_PER_DAY = f"""
    WITH daily AS (
        SELECT arrival_day, rule_name, count(*) AS row_count,
               count(*) FILTER (failed) AS failed_rows
        FROM (SELECT arrived_at::DATE AS arrival_day, unnest({_BRONZE_RULE_NAMES}) AS rule_name,
                     unnest([{", ".join(_BRONZE_RULE_NAMES)}]) AS failed
              FROM {_BRONZE_RULES.flagged("customer_cdc")})
        GROUP BY ALL)
    SELECT *, failed_rows / row_count AS failure_rate,
           (SELECT sum(p.failed_rows) / sum(p.row_count) FROM daily p
            WHERE p.rule_name = d.rule_name AND d.arrival_day - p.arrival_day BETWEEN 1 AND 7)
               AS prior_rate
    FROM daily d
"""

FINDING_ORIGINS = f"""
    WITH verdicts AS (
        SELECT customer_id, sequence_num, deleted,
               unnest(['email_format', 'customer_name_present']) AS rule_name,
               unnest([{_FAILURE_CONDITIONS["email_format"]}, {_FAILURE_CONDITIONS["customer_name_present"]}]) AS fails
        FROM {EVENTS}),
    origins AS (
        SELECT customer_id, rule_name, min(sequence_num) AS since_sequence
        FROM (SELECT * FROM verdicts
              QUALIFY bool_and(coalesce(fails AND NOT deleted, false))
                  OVER (PARTITION BY customer_id, rule_name ORDER BY sequence_num DESC))
        GROUP BY ALL)
    SELECT o.*, min(c.arrived_at) AS first_arrived
    FROM origins o
    JOIN customer_cdc c ON c.customer_id = o.customer_id AND c.sequence_num = o.since_sequence
    GROUP BY ALL
"""

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""(WITH texts AS (SELECT {name}::VARCHAR AS text FROM customer_cdc),
         commonest AS (SELECT text, count(*) AS uses FROM texts WHERE text IS NOT NULL
                       GROUP BY text ORDER BY uses DESC, text LIMIT 1)
         SELECT '{name}' AS column_name, count(*) AS row_count,
                count(*) - count(text) AS null_count, count(*) FILTER (text = '') AS empty_count,
                count(DISTINCT text) AS distinct_count,
                min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
                (SELECT text FROM commonest) AS top_value, (SELECT uses FROM commonest) AS top_count
         FROM texts)""" for name in FEED_COLUMNS_SQL.split(", ")
)

_RULES_BY_TABLE = {
    "customer_snapshots": _RuleSet(
        ["customer_id_required", "customer_snapshot_unique"], ["state_two_letters"]
    ),
    "feed_lines": _RuleSet(["line_required", "line_braced"], ["line_unique"]),
}

STORED_ROWS_BY_FINDINGS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, destination, errors, warnings, count(*) AS row_count
        FROM ({rules.destinations(table, "NULL")}) GROUP BY ALL"""
    for table, rules in _RULES_BY_TABLE.items()
)
