"""Comma lists held as text: split, de-duplicate and render."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import strip_unicode_whitespace


def split_items(c: Column, sep: str = ",") -> Column:
    """Split at the separator, strip Unicode whitespace from each piece, drop empty pieces.

    NULL or blank text gives an empty array, never NULL.
    """
    pieces = F.split(strip_unicode_whitespace(c), r"(?U)\s*" + sep + r"\s*")
    return F.coalesce(F.array_remove(pieces, ""), F.array().cast("array<string>"))


def dedupe_keep_last(items: Column) -> Column:
    """Drop repeated items, keeping each item's last occurrence: [a, b, c, b] gives [a, c, b]."""
    return F.reverse(F.array_distinct(F.reverse(items)))


def render_list(items: Column, sep: str = " , ") -> Column:
    """Write the items of an array joined by the separator; an empty array gives ''."""
    return F.coalesce(F.array_join(items, sep), F.lit(""))
