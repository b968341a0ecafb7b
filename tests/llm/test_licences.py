"""Test detection of licence names at any position and of licence notices, even when edited."""

import random
import re

from dimweave.llm import jobs
from dimweave.llm.licences import (
    PHRASES,
    LicenceScanConfig,
    bundled_templates,
    scan_licences,
)
from tests.comparing import assert_same_rows
from tests.llm import corpus


def reference_split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_find_phrases(text):
    words = reference_split_words(text)
    return [
        (label, start)
        for start in range(len(words))
        for label, phrase in PHRASES
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]


def notices(spark, texts, config=None):
    scanned_df = scan_licences(
        corpus.create_documents_df(spark, texts), config
    ).orderBy("doc_id")
    return [row.notices for row in scanned_df.collect()]


def test_phrases_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    parts = (
        "MIT |mit_|License |license-|apache\n|General |public |the |é|licenses ".split(
            "|"
        )
    )
    rows = corpus.build_edge_case_rows(
        ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    )
    scanned_df = scan_licences(
        corpus.with_clashing_columns(
            corpus.create_documents_df_with_ids(spark, rows), "n_words"
        )
    )
    expected = [
        (doc_id, len(reference_split_words(text)), reference_find_phrases(text))
        for doc_id, text in rows
    ]
    assert_same_rows(scanned_df.select("doc_id", "n_words", "phrases"), expected)
    assert corpus.has_clashing_columns_intact(scanned_df)


def test_each_bundled_template_matches_only_its_own_licence(spark):
    labels, templates = zip(*bundled_templates())
    texts = [
        f"{corpus.generate_text(0, 7)} {template} {corpus.generate_text(1, 7)}"
        for template in templates
    ]
    end_offsets = [7 + len(reference_split_words(template)) for template in templates]
    assert notices(spark, texts) == [
        [(label, 7, end, 1.0)] for label, end in zip(labels, end_offsets)
    ]


def test_notice_requires_word_distinguishing_it_from_similar_licence(spark):
    template = "You may share this work under the terms of the {} Community Licence as it stands today"
    config = LicenceScanConfig(
        (("strict", template.format("Strict")), ("open", f"{template.format('')} " * 2))
    )
    texts = [template.format(""), template.format("Strict").replace("share", "copy")]
    assert [
        [notice.label for notice in doc_notices]
        for doc_notices in notices(spark, texts, config)
    ] == [
        [],
        ["strict"],
    ]


def test_gpl_mentions_are_not_misclassified_as_related_licences(spark):
    texts = [
        "Some software is covered by the GNU General Public License instead.",
        "It is free software, licensed under the GNU General Public License.",
        "See the GNU General Public License for more details.",
    ]
    assert {
        notice.label for doc_notices in notices(spark, texts) for notice in doc_notices
    } <= {"gpl"}


def test_matches_are_chained_across_edits_but_not_large_gaps_or_reordering(spark):
    words = corpus.generate_text("template", 40).split()
    edited = [*words[:10], "Acme", "Inc", *words[11:25], *words[27:]]
    with_gap = [*words[:20], *corpus.generate_text("between", 30).split(), *words[20:]]
    texts = [
        " ".join(variant)
        for variant in (edited, with_gap, words[20:] + words[:20], words * 2)
    ]
    assert notices(
        spark, texts, LicenceScanConfig(templates=(("own", " ".join(words)),))
    ) == [
        [("own", 0, len(edited), 37 / 40)],
        [],
        [],
        [("own", 0, 40, 1.0), ("own", 40, 80, 1.0)],
    ]


def test_finds_all_notices_in_long_document(spark):
    (doc_notices,) = notices(spark, ["Released under the MIT License. " * 10_000])
    assert len(doc_notices) == 10_000


def test_empty_input_returns_no_rows(spark):
    assert notices(spark, []) == []


def test_job_keeps_phrase_labels_and_adds_notice_labels(spark, tables):
    def build_expected_row(doc):
        text = doc["text"]
        phrase_labels, starts = [
            [match[i] for match in reference_find_phrases(text)] for i in (0, 1)
        ]
        label_by_notice = {
            "CC BY-NC 4.0": "cc-by-nc",
            "All rights reserved": "all-rights-reserved",
        }
        all_labels = {
            *phrase_labels,
            *[label for notice, label in label_by_notice.items() if notice in text],
        }
        match_stats = len(starts), min(starts, default=None), max(starts, default=None)
        label_strings = [
            ",".join(sorted(set(labels))) for labels in (phrase_labels, all_labels)
        ]
        return (
            doc["doc_id"],
            len(reference_split_words(text)),
            *match_stats,
            *label_strings,
        )

    scanned_df = jobs.licence_scan(spark, tables)
    assert_same_rows(
        scanned_df.drop("score"),
        list(map(build_expected_row, corpus.read_input_rows(tables))),
    )
    assert scanned_df.filter(
        "(score = 1) != (labels != '') OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
