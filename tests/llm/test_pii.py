"""Tests for PII detection by regex and by context. All test data is synthetic."""

import hashlib
import random
import re

import pytest

from dimweave.llm import jobs
from dimweave.llm.pii import DISCOVERED_KIND, BootstrapConfig, find_pii, redact_pii
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.llm import corpus

pytestmark = pytest.mark.usefixtures("without_python")

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits))
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_find_spans(text):
    return [
        (*match.span(), kind, match[0])
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(kind, match[0])
    ]


def collect_detected_values(pii_df):
    spans = pii_df.selectExpr("inline(spans)").filter(f"kind = '{DISCOVERED_KIND}'")
    return {span.value for span in spans.collect()}


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a.@-+ (_%1🙂é",
        "x.y",
        "a@b.c",
        "255",
        "256.",
        "007.",
        "1.2.",
        "+49 30",
        "4111 1111 ",
    ]
    random_texts = [
        "".join(rng.choices([*fragments, "1111-1111"], k=25)) for _ in range(600)
    ]
    ambiguous_texts = [
        "a@b.cd+e@f.gh",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+1 4111 1111 1111 1111",
    ]
    rows = corpus.build_edge_case_rows(
        [*ambiguous_texts, "🙂 4111111111111111", *random_texts]
    )
    docs = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(spark, rows), "spans"
    )
    pii_df = find_pii(docs, BootstrapConfig(passes=0))
    expected = [(doc_id, reference_find_spans(text)) for doc_id, text in rows]
    assert {span[2] for _, spans in expected for span in spans} == set(
        REFERENCE_PATTERNS
    )
    assert_same_rows(pii_df.select("doc_id", "spans"), expected)
    assert corpus.has_clashing_columns_intact(pii_df)


def test_redaction_handles_long_runs_and_many_spans(spark):
    long_runs = [
        "7" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + "@",
        "1." * 3 + "9" * 5_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 50_000, "é a@b.cd" * 20_000]
    redacted_df = redact_pii(corpus.create_documents_df(spark, texts))
    assert_same_rows(
        redacted_df, list(enumerate([*long_runs, "[EMAIL]", "é [EMAIL]" * 20_000]))
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    sentences = [
        *[f"reach me: user{n}@example.org" for n in range(8)],
        *[f"reach me: @handle{n}" for n in range(4)],
        *[f"follow @handle{n}" for n in range(5)],
        *[f"the 10.0.0.{n}" for n in range(9)],
        "the model-t1000",
        *[f"the {corpus.generate_text(n, 1)}" for n in range(40)],
        "somebody wrote @handle4",
    ]
    texts = [
        f"{corpus.generate_text(n, 3)} {sentence} {corpus.generate_text(-n, 3)}"
        for n, sentence in enumerate(sentences)
    ]
    docs = corpus.create_documents_df(spark, texts)
    handles = [f"@handle{n}" for n in range(5)]
    assert collect_detected_values(find_pii(docs, BootstrapConfig(passes=1))) == set(
        handles[:4]
    )
    redacted = dict(redact_pii(docs).collect())
    assert redacted[len(texts) - 1] == texts[-1].replace("@handle4", "[IDENTIFIER]")
    assert "model-t1000" in " ".join(redacted.values()) and "@" not in " ".join(
        redacted.values()
    )


def test_custom_seeds_bootstrap_identifiers_with_no_builtin_regex(spark):
    badges = [f"EMP-{n:05d}" for n in range(6)]
    texts = [f"staff badge {badge}" for badge in badges] + [
        "staff badge EMP-00000"
    ] * 100
    seeds = create_local_df(
        spark, [(badge,) for badge in [*badges[:4], None]], "value string"
    )
    pii_df = find_pii(
        corpus.create_documents_df(spark, texts), BootstrapConfig(passes=1, seeds=seeds)
    )
    assert collect_detected_values(pii_df) == set(badges)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    redactions = {
        "🙂 a@b.cd, then +1 (555) 010-0000.": "🙂 [EMAIL], then [PHONE].",
        "root@10.1.2.3 and 4111 1111 1111 1111": "[EMAIL] and [CARD]",
        "order 4111 1111 1111 1112": "order 4111 1111 1111 1112",
    }
    rows = corpus.build_edge_case_rows(list(redactions))
    docs = corpus.create_documents_df_with_ids(spark, rows).selectExpr(
        "*", "length(text) AS n_chars"
    )
    redacted_df = redact_pii(
        corpus.with_clashing_columns(docs, "spans"), length="n_chars"
    )
    assert redacted_df.filter("NOT n_chars <=> length(text)").isEmpty()
    expected = [(doc_id, redactions.get(text, text), "spans") for doc_id, text in rows]
    assert_same_rows(redacted_df.select("doc_id", "text", "spans"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_pii(corpus.create_documents_df(spark, [])).collect() == []


def test_job_reports_every_document_without_false_positives(spark, tables):
    def build_expected_row(doc):
        spans = reference_find_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )

    expected = list(map(build_expected_row, corpus.read_input_rows(tables)))
    assert_same_rows(jobs.personal_data(spark, tables), expected)
