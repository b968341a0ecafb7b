"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimweave.sources.catalog import create_local_df

SYLLABLES = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé 漢字 🙂 İ ß x y\x1cz\x00 \ufeffend",
    "a" * 200_000,
    "word " * 40_000,
]

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = """row digest value count node size label group order lane content component_id
    containment found coded measures discovered bucket __salt __salts __word __bits""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic words deterministically from ``seed``. Word 4-grams almost never repeat."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(SYLLABLES, k=2)) for _ in range(num_words))


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_documents_df_with_ids(spark, list(enumerate(texts)))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with at most three partitions from ``(doc_id, text)`` rows."""
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def build_edge_case_rows(
    texts: Sequence[str | None] = (),
) -> list[tuple[int | None, str | None]]:
    """Build rows from ``texts`` and the edge cases, plus a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns named after the internal ones, plus ``extra_columns``, each set to its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, "a.b c", *extra_columns)}
    )


def has_clashing_columns_intact(df: DataFrame) -> bool:
    """Return whether each column in ``INTERNAL_COLUMN_NAMES`` still contains its own name."""
    return df.select(*INTERNAL_COLUMN_NAMES).distinct().collect() == [
        tuple(INTERNAL_COLUMN_NAMES)
    ]


def read_input_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path to one of the public tokenizer files."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
