"""DataFrame helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, explode_outer, isnotnull, struct

from dimweave.llm.expressions import text_digest
from dimweave.operators.key_filter import filter_definite_misses, filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.runtime import ScratchSpace


def pack(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add working ``columns``, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return packed.select(*columns.values())


def optimizer_barrier(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` into downstream filters and projections."""
    return explode(array(value))


def explode_with_columns(
    df: DataFrame, values: Column, name: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode ``values`` into column ``name`` alongside ``keep_cols``, evaluating the array once.

    With a plain ``explode``, the optimizer would evaluate it again to filter out empty arrays.
    """
    arrays = df.select(*keep_cols, values.alias(name))
    return arrays.withColumn(name, explode_outer(name)).filter(isnotnull(name))


def deduplicate_texts(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one ``(digest, text)`` row per distinct text, shuffling only possible duplicates."""
    texts = docs.select(text_digest(), "text")
    duplicates = scratch.store(texts.groupBy("digest").count().filter("count > 1"))
    deduplicated = filter_likely_matches(texts, duplicates, ["digest"]).dropDuplicates(
        ["digest"]
    )
    return filter_definite_misses(texts, duplicates, ["digest"]).union(deduplicated)


def bloom_semi_join(
    docs: DataFrame, lookup: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Semi join ``docs`` with ``lookup`` on ``key``, shuffling very little text.

    The Bloom filter's false positives are identified from the key column alone and used to build a
    second filter. Only documents that pass both filters need an exact join.
    """
    lookup_keys = lookup.select(key).distinct()
    candidates = filter_likely_matches(docs, lookup, [key])
    false_positives = scratch.store(
        candidates.select(key).distinct().join(lookup_keys, key, "anti")
    )
    ambiguous = filter_likely_matches(candidates, false_positives, [key])
    confirmed = salted_join(ambiguous, lookup_keys, [key], "left_semi", sampled=docs)
    return filter_definite_misses(candidates, false_positives, [key]).unionByName(
        confirmed
    )


def join_on_digest(
    docs: DataFrame, lookup: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Pack ``docs`` and left join them with ``lookup`` on the text digest.

    ``lookup`` must be materialized, with at most one row per ``digest``. Only documents that may
    match are shuffled, and frequent digests are salted to avoid skew.
    """
    keyed = pack(docs, text_digest(text_col))
    candidates = filter_likely_matches(keyed, lookup, ["digest"])
    joined = salted_join(candidates, lookup, ["digest"], "left", sampled=keyed)
    return joined.unionByName(
        filter_definite_misses(keyed, lookup, ["digest"]), allowMissingColumns=True
    )
