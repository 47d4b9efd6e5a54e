"""Word and line helpers that use ASCII-only rules, independent of locale and Unicode version."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName

WHITE_SPACE = " \t\n\x0b\x0c\r"
# In Java regexes, ``\s`` matches exactly the six characters in ``WHITE_SPACE``.
WORD = r"\S+"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is much faster than ``translate``, and equivalent when every character is one byte.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lines(text: Column) -> Column:
    """Split the text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n")
