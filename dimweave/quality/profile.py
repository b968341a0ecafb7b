"""Profile a table's columns as a basis for writing quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, get, lit, posexplode

from dimweave.functions.columns import quoted


def value_counts(df: DataFrame) -> DataFrame:
    """Return ``(column_name, value, count)`` for each distinct value, cast to string.

    Uses one scan and one shuffle for all columns.
    """
    string_values = array(*[col(name).cast("string") for name in quoted(df.columns)])
    return (
        df.select(posexplode(string_values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .select(get(lit(df.columns), "index").alias("column_name"), "value", "count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact null, empty and distinct counts, string length range and mode."""
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    mode_expr = "min(if(value IS NULL, NULL, struct(-count AS rank, value)))"
    agg_exprs = [
        "sum(count) AS row_count",
        "sum(if(value IS NULL, count, 0)) AS null_count",
        "sum(if(value = '', count, 0)) AS empty_count",
        "count(value) AS distinct_count",
        "min(length(value)) AS min_length",
        "max(length(value)) AS max_length",
        f"{mode_expr}.value AS top_value",
        f"-{mode_expr}.rank AS top_count",
    ]
    return (
        value_counts(df)
        .union(placeholder_df)
        .groupBy("column_name")
        .agg(*map(expr, agg_exprs))
    )
