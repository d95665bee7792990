"""Row-level cleaning steps, each usable on its own.

The catalog tables find credits by label in one step; these operators offer
the classic multi-step list cleaning for inspection and reuse: the
positional split of the credits text, blanking of mislabelled parts, label
removal, whitespace deletion, list de-duplication and name repair.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions import (
    blank_mislabeled,
    cast_names,
    dedupe_keep_last,
    director_names,
    split_actor_part,
    split_camel_case,
    split_director_part,
    split_items,
    strip_cast_labels,
    strip_director_labels,
    strip_whitespace,
)
from marquee.plans.catalog import CLEAN_ROWS_SQL, SQL_WS, clean_key
from marquee.schema import KEY, RAW_TEXT_COLUMNS


def split_credits(clean: DataFrame) -> DataFrame:
    """Director part before the first '|', cast part after the last '|', nothing trimmed."""
    return clean.select(
        "scrape_id",
        split_director_part(F.col("stars")).alias("director_part"),
        split_actor_part(F.col("stars")).alias("actor_part"),
    )


def blank_mislabeled_roles(parts: DataFrame) -> DataFrame:
    """Empty a part that carries the other role's label, as happens when there is no pipe."""
    return parts.select(
        "scrape_id",
        blank_mislabeled(F.col("director_part"), "Stars?:").alias("director_part"),
        blank_mislabeled(F.col("actor_part"), "Directors?:").alias("actor_part"),
    )


def strip_role_labels(parts: DataFrame) -> DataFrame:
    """Delete role labels, leaving the names text with its whitespace."""
    return parts.select(
        "scrape_id",
        strip_director_labels(F.col("director_part")).alias("director_part"),
        strip_cast_labels(F.col("actor_part")).alias("actor_part"),
    )


def strip_whitespace_column(clean: DataFrame, column: str = "stars", mode: str = "all") -> DataFrame:
    """One row per scrape id with the column's whitespace removed in the given mode."""
    return clean.select("scrape_id", strip_whitespace(F.col(column), mode).alias("value"))


def dedupe_tokens(clean: DataFrame, column: str = "genre") -> DataFrame:
    """Comma list to items, repeats removed keeping each item's last occurrence."""
    return clean.select("scrape_id", dedupe_keep_last(split_items(F.col(column))).alias("items"))


def credited_names(scrapes: DataFrame) -> DataFrame:
    """Distinct names found by label in any credits text, as actor or director."""
    names = F.array_union(cast_names(F.col("stars")), director_names(F.col("stars")))
    return scrapes.select(F.explode(names).alias("name")).distinct()


def split_camel_case_names(scrapes: DataFrame) -> DataFrame:
    """Each distinct credited name with run-together words split at case changes."""
    return credited_names(scrapes).select("name", split_camel_case(F.col("name")).alias("repaired"))


def concat_distinct_credits(scrapes: DataFrame, max_len: int | None = None) -> DataFrame:
    """Per key, its distinct raw credits texts sorted by code point and joined with ','.

    Distinct texts are found first, grouped on (key, text), so a popular title
    spreads over many tasks; the per-key join then sees each text once.
    """
    rows = clean_key(scrapes.select(*KEY, "stars"))
    keys = rows.select(*KEY, F.lit(None).cast("string").alias("stars"))
    texts = rows.filter(F.col("stars").isNotNull())
    distinct = keys.unionByName(texts).distinct()
    out = distinct.groupBy(*KEY).agg(F.array_sort(F.collect_list("stars")).alias("_texts"))
    joined = F.when(F.size("_texts") > 0, F.array_join("_texts", ","))
    if max_len is not None:
        joined = F.substring(joined, 1, max_len)
    return out.select(*KEY, joined.alias("stars_concat"))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(StringType())
def fold_key(titles: pd.Series) -> pd.Series:
    """Case-folded, accent-free form of each title (canonical decomposition, marks removed)."""
    return titles.map(_fold)


def fold_title_keys(clean: DataFrame) -> DataFrame:
    """Each distinct title with one spelling shared by all its case and accent variants.

    The folded form is computed once per distinct title, and the chosen
    spelling is the smallest title of its group by code point.
    """
    titles = clean.select("title").filter(F.col("title").isNotNull()).distinct()
    grouped = titles.withColumn("_fold", fold_key(F.col("title")))
    w = Window.partitionBy("_fold")
    return grouped.select("title", F.min("title").over(w).alias("folded_title"))


def fold_titles(df: DataFrame) -> DataFrame:
    """``df`` with each title in the spelling that ``fold_title_keys`` chooses for it; NULL stays NULL."""
    folds = fold_title_keys(df).withColumnRenamed("title", "_spelled")
    joined = df.join(folds, F.col("title") == F.col("_spelled"), "left")
    return joined.withColumn("title", F.col("folded_title")).select(*df.columns)


def dedupe_raw_rows(scrapes: DataFrame) -> DataFrame:
    """Exact duplicate rows removed, comparing all columns with NULL equal to NULL."""
    return scrapes.distinct()


__all__ = [
    "RAW_TEXT_COLUMNS",
    "blank_mislabeled_roles",
    "concat_distinct_credits",
    "credited_names",
    "dedupe_raw_rows",
    "dedupe_tokens",
    "fold_key",
    "fold_title_keys",
    "fold_titles",
    "split_camel_case_names",
    "split_credits",
    "strip_role_labels",
    "strip_whitespace_column",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the row operators, with the job defaults.


_SPLIT_PARTS = """
parts AS (
  SELECT scrape_id, split_part(stars, '|', 1) AS director_part,
         regexp_extract(stars, '[^|]*$') AS actor_part
  FROM clean)"""

SPLIT_CREDITS_SQL = "WITH" + CLEAN_ROWS_SQL + "," + _SPLIT_PARTS + "\nSELECT * FROM parts"

_BLANKED = """,
blanked AS (
  SELECT scrape_id,
    CASE WHEN regexp_matches(director_part, '(?i)stars?:') THEN '' ELSE director_part END AS director_part,
    CASE WHEN regexp_matches(actor_part, '(?i)directors?:') THEN '' ELSE actor_part END AS actor_part
  FROM parts)"""

BLANK_MISLABELED_ROLES_SQL = "WITH" + CLEAN_ROWS_SQL + "," + _SPLIT_PARTS + _BLANKED + "\nSELECT * FROM blanked"

STRIP_ROLE_LABELS_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + ","
    + _SPLIT_PARTS
    + _BLANKED
    + """
SELECT scrape_id, regexp_replace(director_part, 'Directors?:', '', 'g') AS director_part,
       regexp_replace(actor_part, 'Stars?:', '', 'g') AS actor_part
FROM blanked"""
)

STRIP_WHITESPACE_SQL = (
    "WITH" + CLEAN_ROWS_SQL + "\nSELECT scrape_id, regexp_replace(stars, 'WS', '', 'g') AS value FROM clean"
).replace("'WS'", "'" + SQL_WS + "'")

CONCAT_DISTINCT_CREDITS_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + """
SELECT title, year_text, string_agg(DISTINCT stars, ',' ORDER BY stars) AS stars_concat
FROM clean GROUP BY title, year_text"""
)

DEDUPE_RAW_ROWS_SQL = "SELECT DISTINCT * FROM title_scrapes"

FILTER_BY_PATTERN_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + "\nSELECT scrape_id, title, year_text FROM clean WHERE year_text ILIKE '%(____-____)%'"
)
