"""PII detection and redaction using only Spark's built-in functions.

Emails, IP addresses, card numbers and phone numbers are detected by regex. These matches also seed
a bootstrapping step based on Agichtein and Gravano, "Snowball" (2000):

1. The one or two words before or after an identifier form a context *pattern*, such as
   ``reach me _``. Patterns and the identifiers they occur with form a bipartite graph.
2. A pattern's confidence is the mean confidence of its distinct identifiers, multiplied by the
   fraction of its corpus-wide occurrences that are next to any identifier. This excludes generic
   patterns such as ``the _``.
3. High-confidence patterns propagate confidence to their other identifiers, which may qualify more
   patterns in the next pass.

Every occurrence of a discovered value in the corpus is labelled with the kind ``identifier``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    forall,
    get,
    greatest,
    lit,
    lower,
    product,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from dimweave.llm.expressions import (
    let,
    ngrams,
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
from dimweave.llm.spans import (
    find_match_spans,
    empty_spans,
    replace_spans,
    with_excerpts,
)
from dimweave.operators.key_filter import filter_likely_matches
from dimweave.operators.skew import salted_join
from dimweave.runtime import ScratchSpace, cut_lineage

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"

MIN_IDENTIFIER_CHARS = 6
CONTEXT_CHARS = 64

# Matches a token containing a digit or @, whose parts may be joined by dots, slashes or hyphens.
_IDENTIFIER_PATTERN = r"(?<![\p{L}0-9_@./-])(?=[\p{L}_./-]*+[0-9@])[\p{L}0-9_@]++(?:[./-][\p{L}0-9_@]++)*+"
_DIGIT_OR_AT = "[0-9@]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapped identifier discovery.

    A pattern is accepted if it has at least ``min_support`` known identifiers and reaches
    ``min_confidence``. ``seeds`` optionally supplies additional known PII in a ``value`` column.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    seeds: DataFrame | None = None


def find_pii(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``docs`` with a ``spans`` column locating the PII in each ``text``.

    Spans are ordered by kind (``PII_PATTERNS`` order, with discovered identifiers last), then by
    start offset. Regex spans of different kinds may overlap; discovered spans never overlap another
    span. Null and empty texts have no spans, and long texts are not truncated. Identical texts get
    identical spans regardless of other columns, and empty input gives empty output. An existing
    ``spans`` column is overwritten.
    """
    return unpack(_with_pii_spans(docs, bootstrap), spans=col("spans"))


def redact_pii(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    length: str | None = None,
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. No rows are dropped, and rows without
    spans, including null texts, are unchanged. In other rows, only the text and the optional column
    named by ``length``, which holds the text's length in code points, are updated.
    """

    def build_placeholder(span: Column, covered_end: Column) -> Column:
        placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
        return when(span["start"] >= covered_end, placeholder).otherwise("")

    redacted = when(
        size("spans") > 0,
        replace_spans(sanitize_text("row.text"), col("spans"), build_placeholder),
    )
    updates = {"text": coalesce("redacted", "row.text")}
    if length is not None:
        updates[length] = coalesce(F.length("redacted"), col("row")[length])
    return unpack(
        _with_pii_spans(docs, bootstrap).withColumn("redacted", redacted), **updates
    )


def _with_pii_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    regex_spans = let(sanitize_text("row.text"), _find_regex_spans)
    spans = concat(regex_spans, coalesce("discovered", empty_spans()))
    return join_on_digest(docs, _discover_identifier_spans(docs, bootstrap)).select(
        "row", optimizer_barrier(spans).alias("spans")
    )


def _find_regex_spans(text: Column) -> Column:
    def find_valid_spans(kind: str) -> Column:
        matches = find_match_spans(text, PII_PATTERNS[kind], kind)
        return F.filter(matches, lambda span: _is_valid(kind, span["value"]))

    return when(
        text.rlike(_DIGIT_OR_AT), concat(*map(find_valid_spans, PII_PATTERNS))
    ).otherwise(empty_spans())


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), to_checksum_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _discover_identifier_spans(
    docs: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Materialise ``(digest, discovered)`` for texts with PII that ``PII_PATTERNS`` misses."""
    with ScratchSpace(docs.sparkSession) as scratch:
        mentions = scratch.store(_extract_mentions(docs))
        seeds = mentions.filter(col("kind") != DISCOVERED_KIND).select("value")
        if bootstrap.seeds is not None:
            seeds = seeds.union(bootstrap.seeds.select("value"))
        known_identifiers = seeds = scratch.store(
            seeds.distinct().withColumn("confidence", lit(1.0))
        )
        graph = _build_pattern_graph(docs, mentions, seeds, bootstrap, scratch)
        for _ in range(bootstrap.passes):
            patterns = scratch.store(
                _select_confident_patterns(graph, known_identifiers, bootstrap)
            )
            if patterns.isEmpty():
                break
            known_identifiers = scratch.store(
                _score_identifiers(graph, patterns, seeds)
            )
        candidates = mentions.filter(col("kind") == DISCOVERED_KIND)
        spans = sort_array(collect_list(struct("start", "end", "kind", "value")))
        pii_mentions = salted_join(
            candidates, known_identifiers, ["value"], "left_semi"
        )
        return cut_lineage(
            pii_mentions.groupBy("digest").agg(spans.alias("discovered"))
        )


def _context_words(text: Column) -> Column:
    return split_words(lower(text), r"^\p{L}")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seed and candidate mentions per distinct text, with context patterns and counts."""

    def mask_span(span: Column, covered_end: Column) -> Column:
        return repeat(lit(" "), span["end"] - greatest(span["start"], covered_end))

    def is_identifier(span: Column) -> Column:
        return (F.length(span["value"]) >= MIN_IDENTIFIER_CHARS) & span["value"].rlike(
            _DIGIT_OR_AT
        )

    def build_mentions(text: Column, seeds: Column) -> Column:
        candidates = let(
            replace_spans(text, seeds, mask_span),
            lambda t: find_match_spans(t, _IDENTIFIER_PATTERN, DISCOVERED_KIND),
        )
        spans = concat(seeds, F.filter(candidates, is_identifier))
        return with_excerpts(
            text,
            lambda get_excerpt: transform(
                spans, lambda span: _with_context_patterns(span, get_excerpt)
            ),
        )

    mention_spans = let(
        sanitize_text(),
        lambda t: let(_find_regex_spans(t), lambda seeds: build_mentions(t, seeds)),
    )
    candidate_docs = docs.filter(sanitize_text().rlike(_DIGIT_OR_AT))
    mentions = explode_with_columns(
        candidate_docs, mention_spans, "mention", text_digest()
    ).select("digest", "mention.*")
    return mentions.groupBy(*mentions.columns).agg(count("*").alias("copies"))


def _with_context_patterns(span: Column, get_excerpt: Callable[..., Column]) -> Column:
    def build_left_patterns(words: Column) -> Column:
        last, second_last = (try_element_at(words, lit(n)) for n in (-1, -2))
        unigram_pattern = concat(last, lit(" _"))
        return array(unigram_pattern, concat(second_last, lit(" "), unigram_pattern))

    def build_right_patterns(words: Column) -> Column:
        unigram_pattern = concat(lit("_ "), get(words, 0))
        return array(unigram_pattern, concat(unigram_pattern, lit(" "), get(words, 1)))

    start, end = span["start"], span["end"]
    patterns = concat(
        let(
            _context_words(get_excerpt(start - CONTEXT_CHARS, start)),
            build_left_patterns,
        ),
        let(
            _context_words(get_excerpt(end, end + CONTEXT_CHARS)), build_right_patterns
        ),
    )
    return span.withField("patterns", array_compact(patterns))


def _build_pattern_graph(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame,
    bootstrap: BootstrapConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(pattern, value, specificity)`` for patterns that could yield new identifiers."""
    pattern_mentions = mentions.select(
        explode("patterns").alias("pattern"), "value", "copies"
    )
    edges = scratch.store(
        pattern_mentions.groupBy("pattern", "value").agg(F.sum("copies").alias("uses"))
    )
    candidate_patterns = scratch.store(
        salted_join(edges, seeds, ["value"], "left")
        .groupBy("pattern")
        .agg(
            *map(
                expr,
                ("sum(uses) AS uses", "count(*) AS n", "count(confidence) AS n_seeds"),
            )
        )
        .filter(f"n > {bootstrap.min_support} AND n > n_seeds")
        .select("pattern", "uses", btrim("pattern", lit("_ ")).alias("phrase"))
    )
    phrases = let(
        _context_words(sanitize_text()), lambda w: concat(w, ngrams(w, 2, spaced))
    )
    occurrences = filter_likely_matches(
        explode_with_columns(docs, phrases, "phrase"), candidate_patterns, ["phrase"]
    )
    specific_patterns = (
        candidate_patterns.join(occurrences.groupBy("phrase").count(), "phrase", "left")
        .selectExpr("pattern", "uses / greatest(uses, count) AS specificity")
        .filter(col("specificity") >= bootstrap.min_confidence)
    )
    return scratch.store(
        salted_join(edges.drop("uses"), specific_patterns, ["pattern"], "inner")
    )


def _select_confident_patterns(
    graph: DataFrame, known_identifiers: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return ``(pattern, confidence)`` for patterns meeting the minimum support and confidence."""
    confidence = expr("max(specificity) * sum(confidence) / count(*) AS confidence")
    return (
        salted_join(graph, known_identifiers, ["value"], "left")
        .groupBy("pattern")
        .agg(count("confidence").alias("support"), confidence)
        .filter(col("support") >= bootstrap.min_support)
        .filter(F.round("confidence", 9) >= bootstrap.min_confidence)
        .drop("support")
    )


def _score_identifiers(
    graph: DataFrame, patterns: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return ``(value, confidence)``, combining pattern and seed confidences with a noisy-OR."""
    evidence = salted_join(graph, patterns, ["pattern"], "inner").select(
        "value", "confidence"
    )
    prob_all_wrong = product(1 - col("confidence"))
    return (
        evidence.union(seeds)
        .groupBy("value")
        .agg((1 - prob_all_wrong).alias("confidence"))
    )
