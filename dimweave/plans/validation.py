"""Audit the layers after a refresh, and reconcile the variants against each other."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimweave.operators.diff import table_diff
from dimweave.plans.medallion import LAYERS, Medallion, Variant
from dimweave.quality.audit import AuditTables, audit_table
from dimweave.quality.rules import Rule, load_bundled_rules
from dimweave.runtime import run_concurrently
from dimweave.sources.catalog import Namespace, Table


def get_layer_rules(layer: str, scd_type: int = 1) -> list[Rule]:
    """Return the bundled quality rules for a layer. Only Silver's depend on the SCD type."""
    if layer not in LAYERS:
        raise ValueError(f"the layers are {', '.join(LAYERS)}, not {layer!r}")
    return load_bundled_rules(f"silver_type{scd_type}" if layer == "silver" else layer)


def audit_layer(
    spark: SparkSession,
    variant: Variant | str,
    layer: str,
    table_name: str,
    run_id: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> AuditTables:
    """Audit a catalog table as one layer of a variant, using that layer's rules by default."""
    variant = Variant(variant)
    rules = get_layer_rules(layer, variant.scd_type) if rules is None else rules
    return audit_table(
        Table.named(spark, table_name), rules, f"{variant.value}_{layer}", run_id
    )


def validate_layers(medallion: Medallion) -> DataFrame:
    """Audit Bronze, Silver and Gold in order, and return this run's metrics by ``layer``.

    Audits do not filter data: quarantined rows remain in their table and in downstream layers.
    """
    spark = medallion.namespace.spark
    run_id = uuid.uuid4().hex
    metrics = []
    for layer, table in medallion.tables.items():
        audit_tables = audit_layer(spark, medallion.variant, layer, table.name, run_id)
        metrics.append(
            audit_tables.run_metrics(run_id).select(lit(layer).alias("layer"), "*")
        )
    return reduce(DataFrame.union, metrics)


def compare_variants(namespace: Namespace, source: str) -> DataFrame:
    """Refresh all variants from one folder, count the rows per layer and diff their Gold tables.

    ``differing_rows`` counts the rows in the symmetric difference between a variant's Gold table
    and the first variant's. A nonzero value indicates a bug.
    """

    def refresh_variant(variant: Variant) -> Medallion:
        medallion = Medallion(namespace, variant)
        medallion.refresh(source)
        return medallion

    medallions = run_concurrently(
        namespace.spark, *[partial(refresh_variant, v) for v in Variant]
    )

    def summarize(medallion: Medallion) -> DataFrame:
        diff_df = table_diff(medallion.gold.read(), medallions[0].gold.read())
        diff_count = diff_df.selectExpr("coalesce(sum(surplus), 0)").scalar()
        variant = lit(medallion.variant.value).alias("variant")
        return medallion.row_counts().select(
            variant, "*", diff_count.alias("differing_rows")
        )

    return reduce(DataFrame.union, map(summarize, medallions))
