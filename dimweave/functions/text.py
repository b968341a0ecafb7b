"""String helpers that apply no implicit trimming or case folding."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim

# Email and state code patterns. The loose email pattern only requires one "@" and a dot after it;
# the strict one also restricts the character set and requires a TLD of at least two letters.
LOOSE_EMAIL = r"[^@\s]+@[^@\s]+\.[^@\s]+"
STRICT_EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
STATE_CODE = r"[A-Z]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_not_blank(text: Column) -> Column:
    """Check whether ``text`` contains any character other than a space."""
    return trim(text) != ""


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lowercase, leaving non-ASCII characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert a-z to uppercase, leaving non-ASCII characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)
