"""Director and cast names from the labelled credits text.

A credits text looks like ``Director: A, B | Stars: C, D``.  Labels may be
singular or plural, in any letter case, in either order, and either part may
be missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.lists import split_items

DIRECTOR_SEGMENT = r"(?i)Directors?:([^|]*)"
CAST_SEGMENT = r"(?i)Stars?:([^|]*)"


def director_segment(stars: Column) -> Column:
    """Text after the first director label, up to the next '|' or the end ('' if unlabelled)."""
    return F.regexp_extract(stars, DIRECTOR_SEGMENT, 1)


def cast_segment(stars: Column) -> Column:
    """Text after the first cast label, up to the next '|' or the end ('' if unlabelled)."""
    return F.regexp_extract(stars, CAST_SEGMENT, 1)


def director_names(stars: Column) -> Column:
    """Director names found by label, stripped of whitespace; an empty array if none."""
    return split_items(director_segment(stars))


def cast_names(stars: Column) -> Column:
    """Cast names found by label, stripped of whitespace; an empty array if none."""
    return split_items(cast_segment(stars))


def split_director_part(stars: Column) -> Column:
    """Positional split: the text before the first '|', or all of it."""
    return F.substring_index(stars, "|", 1)


def split_actor_part(stars: Column) -> Column:
    """Positional split: the text after the last '|', or all of it."""
    return F.substring_index(stars, "|", -1)


def blank_mislabeled(part: Column, other_role_pattern: str) -> Column:
    """Empty a part that carries the other role's label (case ignored); NULL stays NULL."""
    return F.when(part.rlike("(?i)" + other_role_pattern), F.lit("")).otherwise(part)


def strip_director_labels(part: Column) -> Column:
    """Delete every 'Directors:' and 'Director:' (exact case), leaving surrounding whitespace."""
    return F.regexp_replace(part, "Directors?:", "")


def strip_cast_labels(part: Column) -> Column:
    """Delete every 'Stars:' and 'Star:' (exact case), leaving surrounding whitespace."""
    return F.regexp_replace(part, "Stars?:", "")
