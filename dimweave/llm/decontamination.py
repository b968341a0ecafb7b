"""Benchmark contamination detection using only built-in Spark functions.

A document *contains* an item if it includes a given fraction of the item's word shingles. Jaccard
similarity cannot detect this when sizes differ by orders of magnitude, so the search is tuned per
size partition, as in Zhu et al., "LSH Ensemble" (2016), and compares MinHash signatures by
containment, as in Broder, "On the Resemblance and Containment of Documents" (1997):

1. Partition items by shingle count, in powers of two. An item's signature is its k smallest hashes,
   where k is slightly above the number of misses allowed for the partition's largest item.
2. Build each document's signature from its hashes up to the maximum signature hash of any partition
   it is long enough to match. The signature grows with the document, so a long text cannot dilute
   a short item.
3. Select candidate pairs whose number of missing item signature hashes is within the allowed
   misses. This produces no false negatives.
4. Verify candidates by counting their common shingles, compared as strings.

Full texts are never shuffled, and only Bloom filters of bounded size are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    size,
    sort_array,
    when,
    xxhash64,
)

from dimweave.llm.expressions import (
    let,
    ngrams,
    percent_of,
    sanitize_text,
    spaced,
    split_words,
    text_digest,
)
from dimweave.llm.frames import (
    explode_with_columns,
    optimizer_barrier,
    unpack,
    join_on_digest,
)
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.runtime import ScratchSpace, cut_lineage

# Candidates share at least this many signature hashes, so a single common phrase is not enough.
EXTRA_SIGNATURE_HASHES = 3

_NON_WORD_CHARS = r"^\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class ContainmentRule:
    """Shingle size and containment threshold. Words are lowercased runs of letters and digits."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("shingles need a word, and min_percent lies from 1 to 100")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, containment)`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. ``item_ids`` is the sorted list of contained
    items, with duplicate texts reported under their smallest id. ``containment`` is the maximum
    containment among them, or 0. The threshold is inclusive, and null item ids are not listed.

    On either side, texts that are null, empty or shorter than one shingle never match. Texts are
    not truncated. Rows with null or duplicate ids are preserved, and other columns are ignored.
    An empty benchmark flags nothing, and empty ``docs`` produce an empty result.
    """
    keys = cut_lineage(docs.select("doc_id", text_digest()))
    return salted_join(
        keys, _find_matches(docs, benchmark, rule), ["digest"], "left"
    ).select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving all columns unchanged."""
    matches = _find_matches(docs, benchmark, rule).select("digest", "containment")
    return unpack(join_on_digest(docs, matches).filter("containment IS NULL"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Materialize ``(digest, item_ids, containment)`` for each text that contains an item."""
    texts = docs.select(text_digest(), "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.store(_build_item_signatures(benchmark, rule))
        candidates = scratch.store(_find_candidate_pairs(texts, items, rule, scratch))
        verified = _verify_candidates(texts, items, candidates, rule, scratch)
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        max_containment = F.max(col("common") / col("size")).alias("containment")
        return cut_lineage(verified.groupBy("digest").agg(item_ids, max_containment))


def _words() -> Column:
    return split_words(lower(sanitize_text()), _NON_WORD_CHARS)


def _shingles(rule: ContainmentRule) -> Column:
    return array_distinct(ngrams(_words(), rule.shingle_words, spaced))


def _hashes(rule: ContainmentRule) -> Column:
    return ngrams(_words(), rule.shingle_words, xxhash64)


def _build_item_signatures(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return each distinct item with its size partition, signature and required shingle count."""
    max_size = expr("shiftleft(1L, partition) - 1")
    signature_length = (
        max_size - percent_of(max_size, rule.min_percent) + EXTRA_SIGNATURE_HASHES
    )
    sorted_hashes = sort_array(array_distinct(_hashes(rule)))
    return (
        benchmark.groupBy(sanitize_text().alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .select(
            "*",
            text_digest().alias("item"),
            optimizer_barrier(_shingles(rule)).alias("shingles"),
        )
        .withColumn("size", size("shingles"))
        .filter("size > 0")
        .withColumn("needed", percent_of(col("size"), rule.min_percent))
        .withColumn("partition", length(F.bin("size")))
        .withColumn(
            "signature", F.slice(sorted_hashes, 1, signature_length.cast("int"))
        )
        .drop("text")
    )


def _document_signature(items: DataFrame, rule: ContainmentRule) -> Column:
    """Return a text's hashes up to the maximum hash of any partition it is long enough to match."""
    bounds = items.groupBy("partition").agg(
        F.min("needed"), F.max(array_max("signature"))
    )
    # Sizes are 32-bit integers, so this collects at most 31 rows.
    partitions = sorted(
        (max_hash, min_shingles) for _, min_shingles, max_hash in bounds.collect()
    )

    def build_signature(hashes: Column) -> Column:
        cutoff = lit(None).cast("long")
        for max_hash, min_shingles in partitions:
            cutoff = when(size(hashes) >= min_shingles, max_hash).otherwise(cutoff)
        return let(
            cutoff,
            lambda upper_bound: F.filter(hashes, lambda value: value <= upper_bound),
        )

    return let(_hashes(rule), build_signature)


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``(digest, item)`` pairs whose signatures overlap enough for a possible match."""
    index = items.selectExpr(
        "item",
        "size(signature) - (size - needed) AS min_hits",
        "explode(signature) AS value",
    )
    signatures = explode_with_columns(
        texts, _document_signature(items, rule), "value", "digest"
    )
    probes = scratch.store(
        filter_likely_matches(signatures, index, ["value"]).distinct()
    )
    hits = salted_join(probes, index, ["value"], "inner").groupBy(
        "digest", "item", "min_hits"
    )
    return hits.count().filter("count >= min_hits").select("digest", "item")


def _verify_candidates(
    texts: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    rule: ContainmentRule,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(digest, item_id, size, common)`` for candidates with enough common shingles."""
    item_shingles = items.selectExpr(
        "item", "item_id", "size", "explode(shingles) AS shingle"
    )
    candidate_shingles = salted_join(candidates, item_shingles, ["item"], "inner")
    candidate_texts = filter_likely_matches(texts, candidates, ["digest"])
    shingles = explode_with_columns(
        candidate_texts, _shingles(rule), "shingle", "digest"
    )
    doc_shingles = filter_likely_matches(
        shingles, item_shingles, ["shingle"]
    ).distinct()
    return (
        candidate_shingles.join(doc_shingles, ["digest", "shingle"])
        .groupBy("digest", "item", "item_id", "size")
        .agg(count("*").alias("common"))
        .filter(col("common") >= percent_of(col("size"), rule.min_percent))
    )
