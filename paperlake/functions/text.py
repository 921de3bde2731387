"""Column expressions for text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    size,
    zip_with,
)

# Unicode whitespace, including no-break spaces, and the four ASCII separator control characters.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r "

# The only non-ASCII characters that produce ASCII letters when lowercased.
_LOWER_TO_ASCII = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` only removes plain spaces."""
    return btrim(text, lit(characters))


def unwrap_lines(text: Column | str) -> Column:
    """Join wrapped lines by replacing each newline with a space, then strip the result."""
    return strip(replace(empty_if_null(text), lit("\n"), lit(" ")))


def words(text: Column | str) -> Column:
    """Split text on whitespace. Null yields an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(r"(?U)[^\s\x1c-\x1f]+"), 0)


def tokenize(text: Column | str) -> Column:
    """Extract all ASCII alphanumeric tokens, lowercased and in order. Null yields an empty array."""
    cleaned = empty_if_null(text)
    for character in _LOWER_TO_ASCII:
        cleaned = replace(cleaned, lit(character), lit(" "))
    return regexp_extract_all(lower(cleaned), lit("[a-z0-9]+"), 0)


def make_bigrams(tokens: Column) -> Column:
    """Build bigrams by joining each pair of adjacent tokens with a space."""
    bigram_count = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda left, right: concat(left, lit(" "), right),
    )
