"""Whitespace trimming, strict numeric parsing and tokenization for the classifier."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    translate,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?0*[0-9]{1,308}(?:\.[0-9]+)?\z"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits. Return null if the input is invalid or overflows ``sql_type``."""
    return regexp_extract(trim_whitespace(text), INTEGER_PATTERN, 0).try_cast(sql_type)


def parse_decimal(text: Column) -> Column:
    """Parse text like ``7`` or ``-7.5`` as a finite double. Other input, including exponents and NaN, gives null."""
    return regexp_extract(trim_whitespace(text), DECIMAL_PATTERN, 0).try_cast("double")


def parse_dollars(text: Column) -> Column:
    """Parse an amount like ``$1,200`` as a bigint. Return null for invalid input."""
    return parse_integer(translate(text, "$,", ""), "bigint")


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms of two or more letters, numbers or underscores, preserving order."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)
