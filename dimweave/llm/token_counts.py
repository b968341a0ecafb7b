"""Count tokens with a persistent cache to avoid re-encoding the same text.

Counts are keyed by the digest of the normalised text and the digest of the tokenizer's version.
Each run joins its digests against the cache, encodes one copy of each uncached text and appends
the new counts. An uncached text is shuffled only if it may have duplicates.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dimweave.llm.expressions import sanitize_text, text_digest
from dimweave.llm.tokenizer_files import ChunkCache, TokenizerFile, supports_chunking
from dimweave.llm.workers import map_rows, per_worker
from dimweave.operators.key_filter import filter_definite_misses, filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.runtime import ScratchSpace, cut_lineage
from dimweave.sources.folders import Folder


class TokenCountCache:
    """Cached token counts for one tokenizer, in a shared ``folder`` other tokenizers may also use.

    Each run appends a subfolder, which is read only once complete. Concurrent runs are supported.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str):
        self.tokenizer = TokenizerFile.read(spark, tokenizer_path)
        self._spark = spark
        self._folder = Folder(spark, f"{folder}/{self.tokenizer.version}")

    def read(self) -> DataFrame:
        """Read the cached ``(digest, n_tokens)`` rows. Concurrent runs may leave duplicates."""
        run_paths = [
            f"{self._folder.uri}/{name}" for name in self._folder.finished("run-*")
        ]
        return self._spark.read.schema("digest binary, n_tokens bigint").parquet(
            *run_paths
        )

    def append(self, counts_df: DataFrame) -> None:
        """Append ``(digest, n_tokens)`` rows to the cache."""
        counts_df.write.parquet(f"{self._folder.uri}/run-{uuid.uuid4().hex}")


def count_tokens(docs_df: DataFrame, cache: TokenCountCache) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each document and add new counts to ``cache``.

    Texts are counted without truncation or BOS/EOS tokens. Special token strings get the
    tokenizer library's default handling. Normalisation changes only input that no tokenizer
    accepts: null becomes the empty string (zero tokens) and invalid UTF-8 becomes U+FFFD. Rows
    with null or duplicate ids are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    n_bytes = octet_length(sanitize_text()).cast("long").alias("n_bytes")
    keys_df = cut_lineage(docs_df.select("doc_id", n_bytes, text_digest()))

    def read_cached_counts() -> DataFrame:
        return filter_likely_matches(cache.read(), keys_df, ["digest"])

    with ScratchSpace(docs_df.sparkSession) as scratch:
        occurrences_df = keys_df.selectExpr("digest", "false AS is_stored").union(
            read_cached_counts().selectExpr("digest", "true")
        )
        digests_df = scratch.store(
            occurrences_df.groupBy("digest").agg(
                expr("NOT bool_or(is_stored) AS is_missing"),
                expr("count(*) > 1 AS recurs"),
            )
        )
        if not digests_df.filter("is_missing").isEmpty():
            cache.append(_count_uncached_tokens(docs_df, digests_df, cache.tokenizer))
    counts_df = (
        read_cached_counts().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return salted_join(keys_df, counts_df, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _count_uncached_tokens(
    docs_df: DataFrame, digests_df: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Count tokens for uncached texts. Texts known to be unique are encoded without a shuffle."""
    texts_df = docs_df.select(text_digest(), sanitize_text().alias("text"))
    recurring_df = digests_df.filter("recurs")
    uncached_df = digests_df.filter("is_missing")
    possible_duplicates_df = filter_likely_matches(
        uncached_df, recurring_df, ["digest"]
    )
    # Deduplication also runs map-side, so each task shuffles a frequent text only once.
    deduplicated_df = filter_likely_matches(
        texts_df, possible_duplicates_df, ["digest"]
    ).dropDuplicates(["digest"])
    to_encode_df = filter_definite_misses(texts_df, recurring_df, ["digest"]).union(
        deduplicated_df.join(possible_duplicates_df, "digest", "semi")
    )
    n_tokens = map_rows(
        lambda text: _make_token_counter(tokenizer)(text), "bigint", col("text")
    )
    return to_encode_df.select("digest", n_tokens.alias("n_tokens"))


@per_worker
def _make_token_counter(file: TokenizerFile) -> Callable[[str], int]:
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content.value)
        return lambda text: len(processor.encode(text))

    tokenizer = Tokenizer.from_buffer(file.content.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_text_tokens(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    if not supports_chunking(json.loads(file.content.value)):
        return count_text_tokens
    chunk_cache = ChunkCache(count_text_tokens)
    return lambda text: sum(chunk_cache.over(text))
