"""Column expressions for tokenizing text and validating tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_extract_all

from conceptspace.defaults import MIN_TERM_LENGTH

# Runs of letters and digits, optionally joined by a single period, hyphen, underscore or apostrophe.
# The quantifiers are possessive so that a token of any length matches without recursion.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]++(?:[.\-_'][\p{L}\p{Nd}]++)*+"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{Nd}]"


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Extract the tokens of ``text`` in order, without normalizing them."""
    return regexp_extract_all(text, lit(pattern), 0)


def has_min_length(word: Column, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Return whether ``word`` has at least ``min_length`` code points."""
    return length(word) >= min_length


def is_alphanumeric(word: Column) -> Column:
    """Return whether ``word`` contains only Unicode letters and decimal digits."""
    return ~word.rlike(_NON_ALPHANUMERIC_PATTERN)
