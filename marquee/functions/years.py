"""Airing status and first/last year from a free-text year span."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import ON_GOING, SERIES_CONCLUDED, SINGLE, UNKNOWN


def airing_status(year_text: Column) -> Column:
    """Classify a year text; the first matching rule wins.

    A hyphen with at least four characters on each side is a concluded series;
    four characters, a hyphen and a space is an ongoing one; a double hyphen or
    any digit is a single season or a movie; anything else, NULL included, is
    unknown.  The rules are LIKE patterns, so ``_`` matches any character, digit or not.
    """
    return (
        F.when(year_text.like("%____-____%"), F.lit(SERIES_CONCLUDED))
        .when(year_text.like("%____- %"), F.lit(ON_GOING))
        .when(year_text.contains("--"), F.lit(SINGLE))
        .when(year_text.rlike("[0-9]"), F.lit(SINGLE))
        .otherwise(F.lit(UNKNOWN))
    )


def _first_digits(c: Column) -> Column:
    digits = F.regexp_extract(c, "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def year_ended(year_text: Column) -> Column:
    """First run of digits after the last hyphen (the whole text if there is none)."""
    return _first_digits(F.substring_index(year_text, "-", -1))


def year_released(year_text: Column, status: Column) -> Column:
    """First run of digits before the first hyphen; a single-year title copies its last year."""
    return F.when(status == SINGLE, year_ended(year_text)).otherwise(
        _first_digits(F.substring_index(year_text, "-", 1))
    )
