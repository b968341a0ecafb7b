"""Prepare documents for training: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve the columns of ``docs``, regardless
of their names. Every stage accepts empty input and processes text without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimweave.llm import bpe, cli
from dimweave.llm.decontamination import drop_contaminated
from dimweave.llm.expressions import sanitize_text
from dimweave.llm.inputs import read_table, tokenizer_path, load_trusted_documents
from dimweave.llm.near_duplicates import drop_near_duplicates
from dimweave.llm.pii import redact_pii
from dimweave.llm.quality_rules import LikelihoodRatio, drop_low_quality
from dimweave.runtime import ScratchSpace, cut_lineage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or unlike the trusted documents."""
    with ScratchSpace(spark) as scratch:
        model = LikelihoodRatio.fit(
            load_trusted_documents(spark, sf_dir, scratch), docs
        )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` if present. No rows are dropped."""
    return redact_pii(docs, length="n_chars" if "n_chars" in docs.columns else None)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a lossless round-trip flag per document. Null text has no tokens."""
    is_lossless = (col("decoded") == sanitize_text()).alias("is_lossless")
    encoded = bpe.round_trip(docs.select("doc_id", "text"), tokenizer_path())
    return encoded.select("doc_id", "n_tokens", "token_ids", is_lossless)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return cut_lineage(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    cli.main(job=run)
