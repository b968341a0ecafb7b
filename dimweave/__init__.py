"""Build slowly changing dimensions from change feeds on Apache Spark, with data quality checks."""

from dimweave.feeds import Feed
from dimweave.operators.events import END_AT, START_AT, ChangeSpec
from dimweave.operators.scd import scd1, scd2
from dimweave.plans.medallion import Medallion, Variant
from dimweave.quality.audit import audit_stream, audit_table
from dimweave.quality.engine import check
from dimweave.quality.rules import InvalidRules, Rule, parse_rules
from dimweave.sources.catalog import Namespace, Table
from dimweave.sources.incremental import Batch
from dimweave.streaming.dimensions import HistoryDimension, LatestDimension

__all__ = [
    "END_AT",
    "START_AT",
    "Batch",
    "ChangeSpec",
    "Feed",
    "HistoryDimension",
    "InvalidRules",
    "LatestDimension",
    "Medallion",
    "Namespace",
    "Rule",
    "Table",
    "Variant",
    "audit_stream",
    "audit_table",
    "check",
    "parse_rules",
    "scd1",
    "scd2",
]
