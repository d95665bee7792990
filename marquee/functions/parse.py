"""Lenient parsing of numbers that arrive as text, and money formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import MONEY_TYPE, SCRAPED_RATING_TYPE

# A decimal number written plainly: digits, optionally a point and more digits.
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
LEADING_NUMBER = r"^[0-9]+(\.[0-9]+)?"
LEADING_DIGITS = r"^[0-9]+"


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number such as '7', '8.0' or '10.0'."""
    return F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))


def rating_value(c: Column) -> Column:
    """The rating with all its decimals, or NULL when the text is blank, 'N/A' or not a number."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(SCRAPED_RATING_TYPE))


def vote_count(c: Column) -> Column:
    """Votes as a whole number: commas removed, leading digits read, 0 if none, NULL stays NULL."""
    digits = F.regexp_extract(F.translate(c, ",", ""), LEADING_DIGITS, 0)
    return F.when(c.isNull(), F.lit(None).cast("long")).when(digits == "", F.lit(0).cast("long")).otherwise(
        digits.try_cast("long")
    )


def gross_amount(c: Column) -> Column:
    """Earnings as decimal(18,2): '$' and ',' removed, leading number read, 0 when missing.

    A unit suffix is ignored, so '$12.50M' reads as 12.50.
    """
    number = F.regexp_extract(F.translate(c, "$,", ""), LEADING_NUMBER, 0)
    return F.coalesce(
        F.when(number != "", number.try_cast(MONEY_TYPE)), F.lit(0).cast(MONEY_TYPE)
    )


def format_money(c: Column) -> Column:
    """'$' followed by the amount with two decimals and no thousands separators."""
    return F.concat(F.lit("$"), c.cast("string"))


def utc_day(c: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
