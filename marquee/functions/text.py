"""Whitespace, dash and letter-case clean-up of text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex whitespace with UNICODE_CHARACTER_CLASS: tabs, newlines, the
# no-break space and the other Unicode space separators.
_WS = r"(?U)\s"

EN_DASH = "–"


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 spaces from both ends; tabs, newlines and no-break spaces stay."""
    return F.trim(c)


def normalize_dashes(c: Column) -> Column:
    """Replace every en dash with a hyphen, so both spellings of a span agree."""
    return F.translate(c, EN_DASH, "-")


def strip_unicode_whitespace(c: Column) -> Column:
    """Remove Unicode whitespace (spaces, newlines, tabs, no-break spaces) from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


WHITESPACE_MODES = ("space_pairs", "whitespace_pairs", "all", "leading")


def strip_whitespace(c: Column, mode: str) -> Column:
    """Delete whitespace in one of four modes used when cleaning delimited lists.

    ``space_pairs`` deletes each non-overlapping pair of U+0020 spaces, scanning
    left to right (three spaces leave one); ``whitespace_pairs`` does the same
    for any two whitespace characters; ``all`` deletes every whitespace
    character; ``leading`` deletes whitespace at the start.
    """
    if mode == "space_pairs":
        return F.replace(c, F.lit("  "), F.lit(""))
    if mode == "whitespace_pairs":
        return F.regexp_replace(c, _WS + _WS, "")
    if mode == "all":
        return F.regexp_replace(c, _WS, "")
    if mode == "leading":
        return F.regexp_replace(c, r"(?U)^\s+", "")
    raise ValueError(f"unknown whitespace mode {mode!r}; expected one of {WHITESPACE_MODES}")


def split_camel_case(c: Column) -> Column:
    """Insert a space at each lower-to-upper case change: 'AnnLee' becomes 'Ann Lee'."""
    return F.regexp_replace(c, r"(\p{Ll})(\p{Lu})", "$1 $2")
