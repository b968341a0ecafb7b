"""Jobs that run each corpus operator on a directory of tables and report one row per input row.

The tables are described in :mod:`dimweave.llm.inputs`. When an operator outputs texts, ids or
spans, the report contains their counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from dimweave.llm import bpe
from dimweave.llm.decontamination import flag_contaminated
from dimweave.llm.expressions import sanitize_text
from dimweave.llm.inputs import read_table, tokenizer_path, load_trusted_documents
from dimweave.llm.licences import scan_licences
from dimweave.llm.near_duplicates import find_near_duplicate_groups
from dimweave.llm.pii import DISCOVERED_KIND, PII_PATTERNS, find_pii
from dimweave.llm.quality_classifier import FactorisationMachine, FeatureSpace
from dimweave.llm.quality_rules import LikelihoodRatio, assess_quality
from dimweave.llm.sharding import ShardTree, assign_shards, with_next_shard
from dimweave.llm.sketches import SimilarityRule
from dimweave.llm.token_counts import TokenCountCache, count_tokens
from dimweave.llm.warc.reading import read_records
from dimweave.llm.warc.writing import write_packages
from dimweave.runtime import ScratchSpace, new_scratch_folder

CONTEXT_TOKENS = 512
NUM_SHARDS = 24
ID_BYTES = 8
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def token_counts(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    Reuse the same ``cache_folder`` across runs to tokenize only new texts.
    """
    cache = TokenCountCache(
        spark, cache_folder or new_scratch_folder(spark), tokenizer_path()
    )
    counts = count_tokens(_read_texts(spark, data_dir), cache)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts by kind.

    ``base_sha256`` is the digest of the span list, excluding discovered identifiers.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_PATTERNS),
        sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licences per document: ``base_labels`` by name only, ``labels`` by name or notice."""
    return scan_licences(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityRule(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it resembles those labelled high quality."""
    docs = _read_texts(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        model = LikelihoodRatio.fit(
            load_trusted_documents(spark, data_dir, scratch), docs
        )
    return assess_quality(docs, model).drop("text")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its shard after one more shard is added.

    ``law`` marks the assignment as key-based: adding a shard only moves documents to that shard.
    """
    content = sanitize_text().cast("binary")
    docs = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + ID_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(docs, ShardTree.regular(NUM_SHARDS))
    resharded = with_next_shard(sharded, ShardTree.regular(NUM_SHARDS + 1))
    return resharded.withColumnRenamed("next_shard", "grown_shard")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they contain."""
    flagged = flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.withColumn(
        "item_ids", expr("array_join(item_ids::array<string>, ',')")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to a new ``folder``, then read back and return the records."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), folder or new_scratch_folder(spark)
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return read_records(packages).select(*columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, with 20% of labels ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = FactorisationMachine.fit(
        docs, labels.filter(~held_out), FeatureSpace(("n_chars",))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), tokenizer_path(), packed=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
