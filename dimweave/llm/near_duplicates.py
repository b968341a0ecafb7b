"""Near-duplicate document clustering using bottom-k sketches with a single hash function.

1. Compute a sketch for each distinct text: the ``k`` smallest hashes of its shingles.
2. Build an inverted index on the sketch values to find overlapping sketches. Near duplicates share
   many values, so prefix filtering can drop each text's most frequent values and still leave them a
   common posting list (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). This
   keeps boilerplate from inflating the posting lists.
3. Within each posting list, link texts into candidate groups using the similarity estimated from
   the sketch of their union.
4. Within each group, verify candidates by exact Jaccard similarity of the full shingle sets. Only
   texts that belong to a group are shuffled.

Steps 3 and 4 never materialise pairs and can split groups of any size; see
:mod:`dimweave.llm.linking`.

Texts that are half boilerplate are not near duplicates, but are too similar for sketches to
separate. A posting list full of them is passed to step 4 as one group. There they are re-indexed by
the rarest shingles of their full sets, which preserves every link and isolates most of them, and
steps 3 and 4 are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from dimweave.llm.expressions import percent_of, sanitize_text, text_digest
from dimweave.llm.frames import pack, unpack
from dimweave.llm.linking import bucket_block_count, find_similar_components
from dimweave.llm.sketches import SimilarityRule
from dimweave.llm.workers import map_rows
from dimweave.operators.key_filter import filter_definite_misses, filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.runtime import ScratchSpace, cut_lineage, task_count_for_narrow_rows


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    ``kept`` is true if it equals the row's id. The similarity threshold is inclusive. Null texts and
    texts without words have no shingles and are never linked; long texts are not truncated. Rows
    are linked by text only, so null ids are skipped when choosing a ``component_id`` and duplicate
    rows get identical results. Other columns are ignored, and empty input gives empty output.
    """
    doc_keys = cut_lineage(docs.select("doc_id", text_digest()))
    component_id = expr("if(n_shingles = 0, doc_id, component_id)")
    return salted_join(
        doc_keys, _cluster_distinct_texts(docs, rule), ["digest"], "inner"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the row that :func:`find_near_duplicate_groups` keeps per group, with all its columns.

    Exact duplicates of that row are removed. If rows share its id and text but differ in other
    columns, the smallest row hash breaks the tie, regardless of input order. Rows without words are
    always kept.
    """
    clusters = _cluster_distinct_texts(docs, rule).filter("n_shingles > 0")
    duplicate_digests = clusters.filter("copies > 1 OR NOT is_first").select("digest")
    repeated_canonical_keys = clusters.filter("copies > 1 AND is_first").select(
        "digest", "component_id"
    )
    key_cols = text_digest(), col("doc_id").alias("component_id")
    keyed = pack(docs, *key_cols)
    ranked = pack(docs, *key_cols, _row_hash().alias("rank"))

    candidates = filter_likely_matches(keyed, duplicate_digests, ["digest"])
    false_positives = salted_join(
        candidates, duplicate_digests, ["digest"], "left_anti", sampled=keyed
    )
    deduplicated = (
        filter_likely_matches(
            ranked, repeated_canonical_keys, ["digest", "component_id"]
        )
        .groupBy("digest", "component_id")
        .agg(min_by("row", "rank").alias("row"))
        .alias("own")
    )
    is_canonical = expr(
        "own.digest = first.digest AND own.component_id <=> first.component_id"
    )
    canonical_rows = deduplicated.join(
        repeated_canonical_keys.alias("first"), is_canonical, "semi"
    )
    unique_rows = filter_definite_misses(keyed, duplicate_digests, ["digest"])
    return unpack(unique_rows.unionByName(false_positives).unionByName(canonical_rows))


def _row_hash() -> Column:
    """Hash all columns via JSON, which supports every type and distinguishes nulls by column."""
    return xxhash64(to_json(struct("*")))


def _cluster_distinct_texts(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Materialise ``(digest, n_shingles, copies, component_id, is_first)`` per distinct text."""
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.store(_sketch_distinct_texts(docs, rule))
        components = _find_verified_components(docs, texts, rule, scratch)
        num_partitions = task_count_for_narrow_rows(docs.sparkSession, texts.count())
        labelled = (
            texts.drop("sketch")
            .join(components, "node", "left")
            .coalesce(num_partitions)
        )
        labelled = scratch.store(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        canonical_agg = expr("min(struct(isnull(first_id), first_id, digest)) AS first")
        canonical_texts = (
            labelled.groupBy("component").agg(canonical_agg).coalesce(num_partitions)
        )
        clusters = salted_join(
            labelled, canonical_texts, ["component"], "inner"
        ).selectExpr(
            "digest",
            "n_shingles",
            "copies",
            "first.first_id AS component_id",
            "digest = first.digest AS is_first",
        )
        return cut_lineage(clusters.coalesce(num_partitions))


def _sketch_distinct_texts(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one sketch row per distinct text. ``node`` ids are only stable once materialised."""

    def compute_sketch(text: bytes) -> tuple:
        shingles = rule.shingle_set(text)
        return len(shingles), shingles[: rule.sketch_size].copy()

    schema = "n_shingles bigint, sketch array<bigint>"
    sketch_col = map_rows(compute_sketch, schema, sanitize_text().cast("binary")).alias(
        "sketched"
    )
    return (
        docs.select("doc_id", text_digest(), sketch_col)
        .groupBy("digest", "sketched.n_shingles", "sketched.sketch")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_verified_components(
    docs: DataFrame, texts: DataFrame, rule: SimilarityRule, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(node, component)`` for the ``texts`` that have a near duplicate."""
    sketches = texts.select("node", col("sketch").alias("values"))
    index = _build_inverted_index(
        sketches, texts.withColumn("quota", _min_sketch_overlap(rule)), scratch
    )
    candidates = find_similar_components(
        index,
        sketches,
        rule.sketches_resemble,
        untangle=lambda unresolved: unresolved.distinct(),
    )
    groups = scratch.store(_components_to_buckets(candidates, texts))
    shingle_sets = scratch.store(_full_shingle_sets(docs, groups, rule))

    def link_by_rarest_shingles(unresolved: DataFrame) -> DataFrame:
        unresolved_sets = scratch.store(
            filter_likely_matches(shingle_sets, unresolved, ["node"])
        )
        min_overlaps = texts.withColumn(
            "quota", percent_of(col("n_shingles"), rule.min_percent)
        )
        rare_shingle_index = _build_inverted_index(
            unresolved_sets, min_overlaps, scratch
        )
        refined_candidates = find_similar_components(
            rare_shingle_index, sketches, rule.sketches_resemble
        )
        refined_groups = scratch.store(
            _components_to_buckets(refined_candidates, texts).drop("digest")
        )
        return find_similar_components(
            refined_groups, unresolved_sets, rule.sets_resemble
        )

    return find_similar_components(
        groups.drop("digest"),
        shingle_sets,
        rule.sets_resemble,
        untangle=link_by_rarest_shingles,
    )


def _min_sketch_overlap(rule: SimilarityRule) -> Column:
    """Return the minimum number of sketch values a text shares with each near duplicate."""
    # The exact overlap bound applies if a set is so small that all its near duplicates fit
    # entirely in their sketches.
    fits_in_sketch = 100 * col("n_shingles") < rule.min_percent * rule.sketch_size
    min_overlap = percent_of(size("sketch"), rule.min_percent)
    return when(fits_in_sketch, min_overlap).otherwise(
        least(min_overlap, lit(rule.min_common))
    )


def _build_inverted_index(
    value_sets: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(bucket, node, size, blocks)`` for posting lists with at least two texts.

    Posting lists with identical members are deduplicated. Two ``value_sets`` share a posting list
    if their overlap reaches the minimum given for each by the ``quota`` column of ``texts``. The
    result is materialised, and ``size`` is the sketch size.
    """
    min_overlaps = texts.select("node", size("sketch").alias("size"), "quota")
    node_values = value_sets.select("node", explode("values").alias("value"))
    num_partitions = task_count_for_narrow_rows(
        value_sets.sparkSession, node_values.count()
    )
    shared_values = scratch.store(
        node_values.groupBy("value")
        .count()
        .filter("count > 1")
        .coalesce(num_partitions)
    )
    likely_shared = filter_likely_matches(node_values, shared_values, ["value"])
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "value")
    postings = scratch.store(
        salted_join(
            likely_shared, shared_values, ["value"], "inner", sampled=node_values
        )
        .withColumn("rank", row_number().over(frequency_window))
        .join(min_overlaps, "node")
        .filter("rank >= quota")
        .select("value", "node", "size")
        .coalesce(num_partitions)
    )
    fingerprint = bit_xor(xxhash64("node")).alias("bucket")
    size_aggs = count("*").alias("members"), bucket_block_count()
    buckets = (
        postings.groupBy("value")
        .agg(fingerprint, *size_aggs)
        .filter("members > 1")
        .coalesce(num_partitions)
    )
    bucketed_postings = salted_join(postings, buckets, ["value"], "inner").coalesce(
        num_partitions
    )
    members = bucketed_postings.select("bucket", "node", "size", "blocks").distinct()
    return scratch.store(members.coalesce(num_partitions))


def _components_to_buckets(components: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(node, bucket, digest, size)`` per component member; ``size`` counts all shingles."""
    roots = components.select("component", "component").distinct()
    text_sizes = texts.select("node", "digest", col("n_shingles").alias("size"))
    return components.union(roots).toDF("node", "bucket").join(text_sizes, "node")


def _full_shingle_sets(
    docs: DataFrame, groups: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``(node, values)`` with the full shingle set of each text in ``groups``."""
    texts = docs.select(text_digest(), sanitize_text().cast("binary").alias("text"))
    distinct_texts = filter_likely_matches(texts, groups, ["digest"]).dropDuplicates(
        ["digest"]
    )
    shingles = map_rows(rule.shingle_set, "array<bigint>", col("text"))
    return distinct_texts.join(groups, "digest").select(
        "node", shingles.alias("values")
    )
