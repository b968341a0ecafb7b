"""Text and array column expressions that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    concat_ws,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
)

ASCII_SPACE = r"\x20\x09-\x0D"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators do."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest(column: Column | str = "text") -> Column:
    """Return the SHA-256 of :func:`sanitize_text` as ``digest``, the join key for a text."""
    return unhex(sha2(sanitize_text(column), 256)).alias("digest")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def split_words(text: Column, separators: str = ASCII_SPACE) -> Column:
    """Split ``text`` on the regex character class ``separators``, dropping empty tokens."""
    return array_remove(split(text, f"[{separators}]+"), "")


def ngrams(words: Column, n: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``n`` words; fewer words give an empty array."""

    def build_ngrams(tokens: Column) -> Column:
        first_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
        return transform(
            first_tokens,
            lambda first, i: combine(first, *[tokens[i + j] for j in range(1, n)]),
        )

    return let(words, build_ngrams)


def spaced(*words: Column) -> Column:
    """Concatenate ``words``, separated by spaces."""
    return concat_ws(" ", *words)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values``, such as a running sum.

    The offset doubles on each pass. Appending one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)


def percent_of(count: Column, percent: int) -> Column:
    """Return ``ceil(count * percent / 100)`` using exact integer arithmetic."""
    return call_function("div", count.cast("long") * percent + 99, lit(100))
