"""Column expressions for tokenization, word splitting and letter counts."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName

# Matches a token in lowercase text: one punctuation mark, or a word, #tag or @name with an optional
# contraction such as 't or 'll.
TOKEN_PATTERN = r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?"""
# Matches a word, delimited by Unicode whitespace or the separators U+001C to U+001F.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
LETTERS = ascii_lowercase


def tokenize(text: ColumnOrName) -> Column:
    """Extract lowercase tokens in order. Only ASCII is matched, so accented letters are skipped."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def has_token(text: ColumnOrName) -> Column:
    """Return whether ``tokenize`` would find a token, short-circuiting on the first match."""
    return F.lower(text).rlike(TOKEN_PATTERN)


def split_words(text: ColumnOrName) -> Column:
    """Split text into lowercase words, preserving order and attached punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def count_letters(text_col: str) -> Column:
    """Return a 26-element array of a-z counts. The named column must already be lowercase."""
    count_exprs = (
        f"octet_length(`{text_col}`) - octet_length(replace(`{text_col}`, '{letter}'))"
        for letter in LETTERS
    )
    return F.expr(f"array({', '.join(count_exprs)})")
