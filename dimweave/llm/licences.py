"""Licence notice detection that tolerates reworded or truncated notices.

Words are streamed through a single suffix automaton built from all licence templates, which gives
the longest template match ending at each word. Long matches that occur in order in both the text
and the template are chained into a span, which is scored by its coverage of the template.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from importlib import resources
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, col, sort_array

from dimweave.llm.automaton import SuffixAutomaton
from dimweave.llm.expressions import sanitize_text
from dimweave.llm.frames import pack, unpack
from dimweave.llm.workers import map_rows, per_worker

LabelledTexts = tuple[tuple[str, str], ...]

# (label, phrase) pairs that identify a licence anywhere in a text.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

_SEPARATORS = bytes(code for code in range(0x80) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_FINDINGS_SCHEMA = """
    n_words bigint,
    phrases array<struct<label: string, start: bigint>>,
    notices array<struct<label: string, start: bigint, end: bigint, coverage: double>>,
    score double"""


def bundled_templates() -> LabelledTexts:
    """Load ``(label, text)`` for each paragraph in ``licence_texts``, labelled by file name."""
    files = (resources.files(__package__) / "licence_texts").iterdir()
    return tuple(
        (file.name.removesuffix(".txt"), paragraph)
        for file in sorted(files, key=attrgetter("name"))
        for paragraph in file.read_text(encoding="utf-8").split("\n\n")
    )


@dataclass(frozen=True)
class LicenceScanConfig:
    """Templates, phrases and thresholds for licence detection.

    A match needs at least ``min_match`` words. Matches are chained across gaps of up to ``max_gap``
    words. A chain is a notice if it covers at least ``min_coverage`` of its template and is not
    missing all the words that distinguish the template from another licence.
    """

    templates: LabelledTexts = field(default_factory=bundled_templates)
    phrases: LabelledTexts = PHRASES
    min_match: int = 3
    max_gap: int = 8
    min_coverage: float = 0.8


def scan_licences(
    docs: DataFrame, licences: LicenceScanConfig | None = None
) -> DataFrame:
    """Scan each ``text`` for licences and add the findings to ``docs``, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word
    positions are zero-based.

    * ``n_words``: the word count.
    * ``phrases``: every phrase occurrence, with its label and start position.
    * ``notices``: the spans that cover a template, with an exclusive end. Among overlapping spans,
      the one with the most matched words is kept; ties go to higher coverage, then the earlier one.
    * ``labels``: the sorted, distinct labels of all phrases and notices.
    * ``score``: the highest coverage of any template, even if below the notice threshold.

    A null or empty text has no findings and scores 0. Texts are not truncated, duplicate rows get
    identical findings, and empty input produces an empty result. Result columns replace input
    columns of the same name.
    """
    licences = licences or LicenceScanConfig()
    text = sanitize_text().cast("binary")
    scanned = map_rows(
        lambda content: _get_scanner(licences).scan(content), _FINDINGS_SCHEMA, text
    )
    findings = col("found")
    results = {
        name: findings[name] for name in ("n_words", "phrases", "notices", "score")
    }
    labels = array_union(findings["phrases"]["label"], findings["notices"]["label"])
    return unpack(
        pack(docs, scanned.alias("found")), **results, labels=sort_array(labels)
    )


@dataclass
class _Span:
    """A word span matching ``covered`` template words, up to template offset ``end + shift``."""

    template: int
    start: int
    end: int
    shift: int
    covered: int


class _Scanner:
    def __init__(self, licences: LicenceScanConfig):
        self._licences = licences
        phrases = [_tokenize(text.encode()) for _, text in licences.phrases]
        self._templates = [_tokenize(text.encode()) for _, text in licences.templates]
        self._automaton = SuffixAutomaton([*phrases, *self._templates])
        self._shortest = min([licences.min_match, *map(len, phrases)])
        self._vocabularies: dict[str, set[bytes]] = defaultdict(set)
        for (label, _), words in zip(licences.templates, self._templates):
            self._vocabularies[label].update(words)
        self._places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, words in enumerate(self._templates):
            for end, state, length in self._statistics(words):
                if length >= licences.min_match:
                    seed = self._automaton.shortened(state, licences.min_match)
                    self._places[seed].append((template, end))

    def scan(self, text: bytes) -> tuple:
        words = _tokenize(text)
        statistics = self._statistics(words)
        chains = self._chains(self._long_matches(statistics))
        candidates = [chain for chain in chains if self._is_notice(chain, words)]
        notices = [
            (
                self._licences.templates[span.template][0],
                span.start,
                span.end,
                self._coverage(span),
            )
            for span in self._best_of_overlapping(candidates)
        ]
        score = max(map(self._coverage, chains), default=0.0)
        return len(words), list(self._phrases(statistics)), notices, score

    def _statistics(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Return ``(end, state, length)`` at each position whose match meets the minimum length."""
        stats = enumerate(self._automaton.matching_statistics(words), start=1)
        return [
            (end, state, length)
            for end, (state, length) in stats
            if length >= self._shortest
        ]

    def _phrases(
        self, statistics: Iterable[tuple[int, int, int]]
    ) -> Iterator[tuple[str, int]]:
        for end, state, match_length in statistics:
            for length, pattern_index in self._automaton.endings(state):
                if length <= match_length and pattern_index < len(
                    self._licences.phrases
                ):
                    yield self._licences.phrases[pattern_index][0], end - length

    def _long_matches(self, statistics: Iterable[tuple[int, int, int]]) -> list[_Span]:
        """Return the maximal exact matches between the text and the templates, ordered by start."""
        min_len = self._licences.min_match
        matches: list[_Span] = []
        latest_by_diagonal: dict[tuple[int, int], _Span] = {}
        for end, state, length in statistics:
            if length < min_len:
                continue
            for template, offset in self._places.get(
                self._automaton.shortened(state, min_len), ()
            ):
                match = latest_by_diagonal.get((template, offset - end))
                if match and match.end == end - 1:
                    match.end, match.covered = end, match.covered + 1
                else:
                    matches.append(
                        _Span(template, end - min_len, end, offset - end, min_len)
                    )
                    latest_by_diagonal[template, offset - end] = matches[-1]
        return matches

    def _chains(self, matches: list[_Span]) -> list[_Span]:
        """Chain matches greedily: each extends the best compatible chain or starts a new one."""
        chains: list[_Span] = []
        active_by_template: dict[int, list[_Span]] = defaultdict(list)
        for match in matches:
            active = active_by_template[match.template]
            active[:] = [
                span
                for span in active
                if match.start - span.end <= self._licences.max_gap
            ]
            compatible = [span for span in active if self._gain(span, match)]
            if chain := max(compatible, key=attrgetter("covered"), default=None):
                chain.covered += self._gain(chain, match)
                chain.end, chain.shift = match.end, match.shift
            else:
                active.append(match)
                chains.append(match)
        return chains

    def _gain(self, chain: _Span, match: _Span) -> int:
        """Count the template words ``match`` adds to ``chain``; 0 if it cannot extend the chain."""
        text_advance = match.end - chain.end
        template_advance = text_advance + match.shift - chain.shift
        if template_advance - match.covered > self._licences.max_gap:
            return 0
        return max(min(match.covered, text_advance, template_advance), 0)

    def _coverage(self, span: _Span) -> float:
        return span.covered / len(self._templates[span.template])

    def _is_notice(self, span: _Span, words: list[bytes]) -> bool:
        """Check that ``span`` meets the coverage threshold and includes distinguishing words.

        Coverage alone is not enough: a single word, such as Affero, can mean a different licence.
        """
        if self._coverage(span) < self._licences.min_coverage:
            return False
        expected = set(self._templates[span.template])
        present = expected.intersection(words[span.start : span.end])
        return all(
            expected <= vocab
            for vocab in self._vocabularies.values()
            if present <= vocab
        )

    def _best_of_overlapping(self, spans: list[_Span]) -> list[_Span]:
        """Resolve overlapping spans, preferring more matched words, then higher coverage.

        Related licences share most of their wording, so one notice may match several templates.
        """
        selected: list[_Span] = []
        for span in spans:
            if selected and span.start < selected[-1].end:
                selected[-1] = max(
                    selected[-1], span, key=lambda s: (s.covered, self._coverage(s))
                )
            else:
                selected.append(span)
        return selected


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


@per_worker
def _get_scanner(licences: LicenceScanConfig) -> _Scanner:
    return _Scanner(licences)
