"""Reference SQL for each job whose result can be expressed exactly as a query."""

from dimweave.jobs import (
    dimensions,
    dimensions_sql,
    feed_health,
    feed_health_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    insights,
    insights_sql,
    maintenance,
    maintenance_sql,
    medallion,
    medallion_sql,
    quality,
    quality_sql,
)

EXPECTED_SQL_BY_JOB = {
    ingestion.land_feed: ingestion_sql.TYPED_EVENTS,
    ingestion.json_stream_ingest: ingestion_sql.EVENTS_FROM_LINES,
    ingestion.streaming_table_append: ingestion_sql.TYPED_EVENTS,
    ingestion.declared_schema_scan: ingestion_sql.LINES_WITH_DECLARED_SCHEMA,
    ingestion.conform_feed: ingestion_sql.CONFORMED_LINES,
    ingestion.json_infer_types: ingestion_sql.INFERRED_FIELD_TYPES,
    ingestion.schema_drift_report: ingestion_sql.DRIFT_PER_DAY,
    ingestion.filter_valid_operations: ingestion_sql.EVENTS_WITH_KNOWN_OPERATION,
    ingestion.quality_flags: ingestion_sql.FLAGGED_EVENTS,
    medallion.scd1_feed_to_gold: medallion_sql.LIVE_CUSTOMERS_FROM_LINES,
    medallion.scd1_feed_to_gold_sql: medallion_sql.LIVE_CUSTOMERS_FROM_LINES,
    medallion.scd2_feed_to_gold: medallion_sql.SILVER_AND_GOLD_FROM_LINES,
    medallion.scd2_feed_to_gold_sql: medallion_sql.SILVER_AND_GOLD_FROM_LINES,
    medallion.address_feed_to_gold: medallion_sql.ADDRESS_SILVER_AND_GOLD,
    medallion.checkpoint_resume: medallion_sql.LAYER_SIZES_PER_RUN,
    medallion.full_refresh: medallion_sql.VERSIONS_FROM_LINES,
    medallion.delivery_rollback: medallion_sql.VERSIONS_CHANGED_BY_ROLLBACK,
    medallion.scd1_add_column: medallion_sql.LIVE_CUSTOMERS_WITH_PHONE,
    medallion.variant_parity: medallion_sql.LAYER_SIZES_PER_VARIANT,
    medallion.table_scan: medallion_sql.STORED_CUSTOMERS,
    medallion.business_columns: medallion_sql.CUSTOMERS_FROM_EVENTS,
    medallion.gold_scd1: medallion_sql.STORED_CUSTOMERS,
    medallion.gold_scd2: medallion_sql.CUSTOMERS_FROM_OPEN_VERSIONS,
    medallion.scd2_current: medallion_sql.STORED_OPEN_VERSIONS,
    medallion.gold_parity_diff: medallion_sql.STORED_GOLD_DIFFERENCES,
    dimensions.scd1_apply: dimensions_sql.LATEST_CUSTOMERS,
    dimensions.scd2_apply: dimensions_sql.CUSTOMER_HISTORY,
    dimensions.scd2_as_of: dimensions_sql.VERSIONS_AS_OF_POSITION,
    dimensions.bitemporal_history: dimensions_sql.BITEMPORAL_HISTORY,
    dimensions.scd1_partial_updates: dimensions_sql.LAST_NON_NULL_ATTRIBUTES,
    dimensions.scd2_tracked_columns: dimensions_sql.HISTORY_IGNORING_EMAIL,
    dimensions.except_columns: dimensions_sql.LATEST_LOCATIONS,
    dimensions.scd1_delete: dimensions_sql.DELETED_CUSTOMERS,
    dimensions.scd2_delete: dimensions_sql.VERSIONS_CLOSED_BY_DELETE,
    dimensions.latest_upsert_per_key: dimensions_sql.LAST_UPSERTS,
    dimensions.upsert_history: dimensions_sql.UPSERT_INTERVALS,
    dimensions.scd2_quality_gated: dimensions_sql.HISTORY_FROM_VALID_EVENTS,
    dimensions.scd1_composite_key: dimensions_sql.LATEST_ADDRESSES,
    dimensions.scd2_timestamp_sequence: dimensions_sql.ADDRESS_HISTORY_BY_TIMESTAMP,
    incremental.table_stream_scan: incremental_sql.ROWS_PER_BATCH_AND_FILE,
    incremental.cdc_target_table: dimensions_sql.LATEST_ADDRESSES,
    incremental.materialized_view: incremental_sql.LIVE_CUSTOMERS_PER_CITY,
    incremental.scd1_incremental: dimensions_sql.LATEST_CUSTOMERS,
    incremental.scd2_incremental: dimensions_sql.CUSTOMER_HISTORY,
    incremental.scd1_two_feeds: incremental_sql.LIVE_CUSTOMERS_FROM_BOTH_CHANNELS,
    incremental.restart_after_failure: incremental_sql.STORED_ROWS_PER_CUSTOMER,
    incremental.late_events: incremental_sql.CORRECTIONS_PER_RUN,
    incremental.gold_change_feed: incremental_sql.GOLD_CHANGES_PER_RUN,
    incremental.stream_state_counts: incremental_sql.LIVE_CUSTOMERS_PER_STATE,
    incremental.stream_dedup: incremental_sql.DISTINCT_EVENTS,
    incremental.stream_feed_monitor: incremental_sql.ACTIVITY_PER_PERIOD,
    incremental.stream_enrich_purchases: incremental_sql.ENRICHED_PURCHASES,
    quality.contract_bronze: quality_sql.AUDITED_EVENTS,
    quality.contract_silver_scd1: quality_sql.AUDITED_CUSTOMERS,
    quality.contract_silver_scd2: quality_sql.AUDITED_VERSIONS,
    quality.contract_gold: quality_sql.AUDITED_GOLD,
    quality.validate_layers_scd1: quality_sql.TYPE1_LAYER_METRICS,
    quality.validate_layers_scd2: quality_sql.TYPE2_LAYER_METRICS,
    quality.metrics_history: quality_sql.BRONZE_METRICS_PER_RUN,
    quality.stream_quarantine: quality_sql.ROUTED_EVENTS,
    quality.quarantine_split: quality_sql.SPLIT_ADDRESSES,
    quality.save_quality_results: quality_sql.AUDITED_PURCHASES,
    quality.quarantine_repair_replay: quality_sql.CUSTOMERS_AFTER_REPLAY,
    quality.audit_named_table: quality_sql.STORED_ROWS_BY_FINDINGS,
    quality.quality_metrics: quality_sql.BRONZE_METRICS,
    quality.quality_trend: quality_sql.FAILURE_RATES_PER_DAY,
    quality.gold_finding_lineage: quality_sql.FINDING_ORIGINS,
    quality.column_profile: quality_sql.FEED_COLUMN_PROFILE,
    quality.check_not_null: quality_sql.EVENTS_WITHOUT_SEQUENCE,
    quality.check_not_empty: quality_sql.EVENTS_WITHOUT_CUSTOMER,
    quality.check_regex: quality_sql.EVENTS_WITH_MALFORMED_EMAIL,
    quality.check_sql_expression: quality_sql.EVENTS_WITH_UNKNOWN_OPERATION,
    quality.check_unique: quality_sql.EVENTS_WITH_DUPLICATE_SEQUENCE,
    maintenance.scd1_merge_existing: maintenance_sql.MERGED_CUSTOMERS,
    maintenance.scd2_merge_existing: maintenance_sql.MERGED_HISTORY,
    maintenance.history_integrity_audit: maintenance_sql.HISTORY_DEFECTS,
    maintenance.history_repair: maintenance_sql.REPAIRED_HISTORY,
    maintenance.history_compaction: maintenance_sql.COMPACTED_HISTORY,
    maintenance.history_to_changes: maintenance_sql.EVENTS_FROM_HISTORY,
    maintenance.snapshot_changes: maintenance_sql.EVENTS_FROM_SNAPSHOTS,
    maintenance.scd2_from_snapshots: maintenance_sql.HISTORY_FROM_SNAPSHOTS,
    maintenance.snapshot_reconciliation: maintenance_sql.SNAPSHOT_MISMATCHES,
    maintenance.bronze_compaction: maintenance_sql.COMPACTED_LOG,
    maintenance.erase_deleted_customers: maintenance_sql.ERASURE_RECEIPTS,
    insights.point_in_time_join: insights_sql.PURCHASES_WITH_VERSION,
    insights.spend_by_state: insights_sql.MONTHLY_SPEND,
    insights.purchase_restatements: insights_sql.RESTATED_PURCHASES,
    insights.inferred_customers: insights_sql.PLACEHOLDER_VERSIONS,
    insights.customer_address_timeline: insights_sql.EMAILS_WITH_STREETS,
    insights.net_changes_between: insights_sql.NET_CHANGES,
    insights.attribute_change_log: insights_sql.ATTRIBUTE_CHANGES,
    insights.state_moves: insights_sql.MOVES_BETWEEN_STATES,
    insights.customer_lifecycle: insights_sql.LIFECYCLES,
    insights.live_customers_over_time: insights_sql.LIVE_CUSTOMERS_OVER_TIME,
    insights.current_customers_rollup: insights_sql.CUSTOMERS_BY_LOCATION,
    insights.identity_clusters: insights_sql.EMAIL_CLUSTERS,
    insights.customer_succession: insights_sql.CUSTOMER_SUCCESSORS,
    insights.near_duplicate_customers: insights_sql.FUZZY_NAME_MATCHES,
    feed_health.feed_protocol_anomalies: feed_health_sql.PROTOCOL_ANOMALIES,
    feed_health.late_event_report: feed_health_sql.OUT_OF_ORDER_EVENTS,
    feed_health.sequence_ordering: feed_health_sql.OUT_OF_ORDER_CUSTOMERS,
    feed_health.sequence_gaps: feed_health_sql.LARGEST_SEQUENCE_GAPS,
    feed_health.duplicate_event_conflicts: feed_health_sql.DUPLICATED_EVENTS,
    feed_health.layer_reconciliation: feed_health_sql.ROW_OUTCOMES,
    feed_health.hot_keys: feed_health_sql.HOT_CUSTOMER_KEYS,
    feed_health.delivery_anomalies: feed_health_sql.VOLUME_SCORES,
}
