"""Text cleaning, length buckets and star-score labels as Column expressions.

Cleaning runs in a fixed order: lowercase, replace markup tags with a space,
replace every character other than ``a-z``, ``0-9`` and ASCII white space
with a space, collapse white-space runs to one space, trim. Java regular
expressions match by code point, so an emoji outside the BMP becomes one
space, and ``\\s`` means ASCII white space only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '<', one or more characters other than '>' (newlines included), then '>'.
TAG_PATTERN = r"<[^>]+>"
# Any character that is not a lowercase ASCII letter, digit or ASCII white space. The ranges are
# spelled out, since Java searches several times as long for the same class written as [^a-z0-9\s].
SYMBOL_PATTERN = r"[\x00-\x08\x0E-\x1F!-/:-`{-\x{10FFFF}]"
WHITESPACE_RUN = r"\s+"

# Cleaned-length bounds: below 50 is short, below 200 is medium, else long.
DEFAULT_BOUNDS = (50, 200)
# Scores above this threshold are positive.
DEFAULT_THRESHOLD = 3


def lowercase(c: Column) -> Column:
    """Lowercase by Unicode rules ('İ' becomes 'i' plus a combining dot)."""
    return F.lower(c)


def strip_html_tags(c: Column) -> Column:
    """Replace each markup tag (and any prose between a stray '<' and '>') with a space."""
    return F.regexp_replace(c, TAG_PATTERN, " ")


def strip_symbols(c: Column) -> Column:
    """Replace each character other than a-z, 0-9 and ASCII white space with a space."""
    return F.regexp_replace(c, SYMBOL_PATTERN, " ")


def collapse_whitespace(c: Column) -> Column:
    """Turn each run of ASCII white space into one space."""
    return F.regexp_replace(c, WHITESPACE_RUN, " ")


def trim_text(c: Column) -> Column:
    """Remove leading and trailing spaces."""
    return F.trim(c)


def clean_text(c: Column) -> Column:
    """The full cleaning chain; null stays null."""
    return trim_text(collapse_whitespace(strip_symbols(strip_html_tags(lowercase(c)))))


def text_length(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(c)


def length_bucket(length: Column, bounds: tuple[int, int] = DEFAULT_BOUNDS) -> Column:
    """'short' below the first bound, 'medium' below the second, else 'long' (null included)."""
    low, high = bounds
    return (
        F.when(length < low, F.lit("short"))
        .when(length < high, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def rating_label(score: Column, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """1 when the score is above the threshold, else 0 (null gives 0)."""
    return F.when(score > threshold, F.lit(1)).otherwise(F.lit(0))


def sentiment_text(score: Column, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """'positive' when the score is above the threshold, else 'negative'."""
    return F.when(score > threshold, F.lit("positive")).otherwise(F.lit("negative"))
