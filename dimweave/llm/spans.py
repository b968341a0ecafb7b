"""Find and replace text spans in near-linear time using Spark's built-in functions.

A span is a struct of ``start``, ``end``, ``kind`` and ``value``. Offsets are zero-based and
measured in code points, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from dimweave.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
BLOCK_CHARS = 64


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return the spans of the leftmost non-overlapping matches of ``pattern``.

    ``pattern`` must never produce an empty match.
    """

    def make_span(value: Column, end: Column) -> Column:
        return struct(end - F.length(value), end, lit(kind), value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(matches, prefix_scan(lengths, add), make_span).cast(SPANS_TYPE)
        return when(size(matches) > 0, spans).otherwise(empty_spans())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_excerpts(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` extracts a substring of ``text``.

    A plain ``substring`` would rescan the text from the start on every call. Instead, the text is
    split once into blocks of ``BLOCK_CHARS``, and each excerpt reads only the blocks it overlaps.
    """

    def count_full_blocks(n_chars: Column) -> Column:
        return (n_chars / BLOCK_CHARS).cast("int")

    def apply_body(blocks: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            offset = greatest(start, lit(0))
            length = greatest(end - offset, lit(0))
            block_slice = F.slice(
                blocks, count_full_blocks(offset) + 1, count_full_blocks(length) + 2
            )
            return substring(
                array_join(block_slice, ""), offset % BLOCK_CHARS + 1, length
            )

        return body(excerpt)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0), apply_body
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span, covered_end)``.

    Spans may overlap. ``covered_end`` is the largest end offset among the preceding spans.
    """

    def assemble_text(
        sorted_spans: Column, max_ends: Column, excerpt: Callable[..., Column]
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            covered_end = coalesce(get(max_ends, index - 1), lit(0))
            return concat(
                excerpt(covered_end, span["start"]), replacement(span, covered_end)
            )

        tail = excerpt(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def apply_replacements(sorted_spans: Column) -> Column:
        replaced_text = let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: with_excerpts(
                text, lambda excerpt: assemble_text(sorted_spans, max_ends, excerpt)
            ),
        )
        return when(size(sorted_spans) > 0, replaced_text).otherwise(text)

    return let(sort_array(spans), apply_replacements)
