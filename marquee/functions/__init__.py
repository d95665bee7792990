"""Column expressions that turn raw scraped text into typed values.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
Spark's built-in functions, so they run inside whole-stage code generation on
the executors and never call back into Python.
"""

from marquee.functions.credits import (
    blank_mislabeled,
    cast_names,
    cast_segment,
    director_names,
    director_segment,
    split_director_part,
    split_actor_part,
    strip_cast_labels,
    strip_director_labels,
)
from marquee.functions.lists import dedupe_keep_last, render_list, split_items
from marquee.functions.parse import (
    format_money,
    gross_amount,
    is_decimal_text,
    rating_value,
    vote_count,
)
from marquee.functions.text import (
    normalize_dashes,
    split_camel_case,
    strip_unicode_whitespace,
    strip_whitespace,
    trim_spaces,
)
from marquee.functions.years import airing_status, year_ended, year_released

__all__ = [
    "airing_status",
    "blank_mislabeled",
    "cast_names",
    "cast_segment",
    "dedupe_keep_last",
    "director_names",
    "director_segment",
    "format_money",
    "gross_amount",
    "is_decimal_text",
    "normalize_dashes",
    "rating_value",
    "render_list",
    "split_actor_part",
    "split_camel_case",
    "split_director_part",
    "split_items",
    "strip_cast_labels",
    "strip_director_labels",
    "strip_unicode_whitespace",
    "strip_whitespace",
    "trim_spaces",
    "vote_count",
    "year_ended",
    "year_released",
]
