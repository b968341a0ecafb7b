"""Input tables and tokenizer location for the corpus jobs.

``documents`` has ``doc_id``, ``text`` and ``n_chars``; ``labels`` has ``doc_id`` and ``quality``
(0 or 1) for a subset of documents; ``benchmark`` has ``item_id`` and ``text``; and ``pages`` has
``page_id``, ``url`` and ``html``. Each table may have additional columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dimweave.llm.frames import bloom_semi_join
from dimweave.runtime import ScratchSpace

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_trusted_documents(
    spark: SparkSession, data_dir: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the ids and texts of documents labelled high quality, materialized in ``scratch``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return scratch.store(bloom_semi_join(docs, positive_labels, "doc_id", scratch))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
