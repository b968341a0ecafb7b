"""Quality filtering by similarity to a trusted corpus, using only Spark's built-in functions.

Texts are tokenised into words and punctuation runs, and their unigrams and bigrams are hashed into
buckets. One multinomial over the buckets is fitted on the trusted texts and one on the raw corpus,
as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A document's
score is its log-likelihood ratio per n-gram, which is compared with a fixed threshold. There is no
sampling and the weights are integers, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dimweave.llm.expressions import (
    ASCII_SPACE,
    let,
    ngrams,
    sanitize_text,
    split_words,
)
from dimweave.llm.frames import (
    deduplicate_texts,
    explode_with_columns,
    optimizer_barrier,
    pack,
    unpack,
)
from dimweave.runtime import ScratchSpace

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
WEIGHT_UNITS_PER_NAT = 10_000
MAX_BUCKETS = 1 << 20

_TOKEN_PATTERN = r"[^\s\p{Punct}]++|\p{Punct}++"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    On a clean corpus the two models are identical, and good texts score around zero. By default, the
    score therefore rejects a text only if its n-grams are about 1.5 times as likely in the raw
    corpus, or more.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.4


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratio of trusted to raw probability, scaled by ``WEIGHT_UNITS_PER_NAT``."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        num_buckets: int = 1 << 13,
        smoothing: float = 5.0,
    ) -> LikelihoodRatio:
        """Fit weights from the n-gram counts of distinct texts. Tasks emit only one row per bucket.

        Texts are deduplicated so that a frequent text cannot dominate the raw model. ``smoothing``
        is added to each bucket's trusted count and to its expected count under the raw model. With
        low smoothing or many buckets, the model overfits the trusted texts. If either input has no
        words, all weights are 0.
        """
        if not 0 < num_buckets <= MAX_BUCKETS or smoothing <= 0:
            raise ValueError(
                f"take 1 to {MAX_BUCKETS} buckets and a positive smoothing"
            )
        trusted_total, raw_total = (
            F.sum(name).over(Window.partitionBy()) for name in ("trusted", "raw")
        )
        expected_count = try_divide(col("raw"), raw_total) * trusted_total
        log_ratio = log((col("trusted") + smoothing) / (expected_count + smoothing))
        weight = coalesce(rint(log_ratio * WEIGHT_UNITS_PER_NAT).cast("int"), lit(0))
        with ScratchSpace(raw.sparkSession) as scratch:
            trusted_counts = _bucket_counts(trusted, num_buckets, scratch).toDF(
                "bucket", "trusted"
            )
            raw_counts = _bucket_counts(raw, num_buckets, scratch).toDF("bucket", "raw")
            counts = trusted_counts.join(raw_counts, "bucket", "full").fillna(0)
            weights_by_bucket = dict(counts.select("bucket", weight).collect())
        return cls(
            tuple(weights_by_bucket.get(bucket, 0) for bucket in range(num_buckets))
        )

    def per_ngram(self, text: Column) -> Column:
        """Return the mean log ratio of the n-grams in ``text``, in nats, or 0 if there are none."""
        # Spark constant-folds this, which is far cheaper than one literal per weight.
        weights = from_json(lit(json.dumps(self.weights)), "array<int>")

        def average_weights(buckets: Column) -> Column:
            total = aggregate(
                buckets, expr("0L"), lambda acc, bucket: acc + weights[bucket]
            )
            return total / greatest(size(buckets), lit(1)) / WEIGHT_UNITS_PER_NAT

        return let(_hash_ngrams(text, len(self.weights)), average_weights)


def assess_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add per-row quality metrics and a pass/fail flag to ``docs``, without a shuffle.

    * ``n_words``, ``word_chars``: counts of words (split on ASCII whitespace) and their code points.
    * ``n_symbols``: count of characters matching ``SYMBOLS``.
    * ``n_dup_lines``: count of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: count of words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: whether the text has too few words or too many repeated words.
    * ``log_ratio``, ``kept``: the score, and whether the text meets its threshold and the base rules.

    Thresholds are inclusive. Null and empty texts have all counts 0 and fail. Long texts are not
    truncated, duplicate rows get identical results, and empty input gives empty output. Existing
    columns with these names are overwritten.
    """
    output_cols = (*_COUNT_COLUMNS, "base_failed", "kept", "log_ratio")
    return unpack(
        _with_quality_metrics(docs, model, rules),
        **{name: col(name) for name in output_cols},
    )


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns unchanged."""
    return unpack(_with_quality_metrics(docs, model, rules).filter("kept"))


def _with_quality_metrics(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules
) -> DataFrame:
    def compute_metrics(text: Column, words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOLS)),
            _count_duplicate_lines(text),
            _count_repeated_words(words),
        )
        count_cols = [
            count.cast("long").alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts)
        ]
        return struct(*count_cols, model.per_ngram(text).alias("log_ratio"))

    metrics = let(
        sanitize_text(),
        lambda text: let(split_words(text), lambda w: compute_metrics(text, w)),
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    return (
        pack(docs, optimizer_barrier(metrics).alias("measures"))
        .select("row", "measures.*")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (col("log_ratio") >= rules.min_log_ratio))
    )


def _bucket_counts(
    docs: DataFrame, num_buckets: int, scratch: ScratchSpace
) -> DataFrame:
    texts = deduplicate_texts(docs, scratch)
    occurrences = explode_with_columns(
        texts, _hash_ngrams(sanitize_text(), num_buckets), "bucket"
    )
    return occurrences.groupBy("bucket").count()


def _hash_ngrams(text: Column, num_buckets: int) -> Column:
    def hash_to_bucket(*ngram: Column) -> Column:
        return pmod(F.hash(*ngram), lit(num_buckets))

    def hash_unigrams_and_bigrams(tokens: Column) -> Column:
        return concat(
            transform(tokens, lambda token: hash_to_bucket(token)),
            ngrams(tokens, 2, hash_to_bucket),
        )

    return let(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), hash_unigrams_and_bigrams
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_SPACE}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by a 64-bit hash and sorted so that duplicates are adjacent.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset)["key"] for offset in (-1, 1)
            )
            return (ngram["key"] == prev_hash) | (ngram["key"] == next_hash)

        starts = F.filter(sorted_ngrams, is_repeated)["at"]
        positions = transform(
            starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
        )
        return size(array_distinct(flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        indexed_ngrams = transform(
            hashes, lambda key, start: struct(key.alias("key"), start.alias("at"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(indexed_ngrams), count_covered_words)
        )

    return let(ngrams(words, REPEAT_WINDOW, xxhash64), count_from_hashes)
