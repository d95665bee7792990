"""The six catalog reports, plus title search and year-text pattern filters.

Reports read the per-title tables and join them on the full key with plain
equality, so a key with a NULL part never matches another table.  The year
text is not output, so one title can appear on several rows; ties are broken
on the key so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import render_list
from marquee.plans.catalog import (
    AIRING_SQL,
    CLEAN_ROWS_SQL,
    MEASURES_SQL,
)
from marquee.schema import KEY, ON_GOING, SERIES_CONCLUDED

def _key_order() -> list[Column]:
    return [F.col("title").asc_nulls_first(), F.col("year_text").asc_nulls_first()]


def _key_join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on the two key columns with plain equality: a NULL part never matches."""
    r = right.withColumnsRenamed({"title": "_rt", "year_text": "_ry"})
    cond = (left["title"] == r["_rt"]) & (left["year_text"] == r["_ry"])
    return left.join(r, cond, how).drop("_rt", "_ry")


def longest_concluded(airing: DataFrame) -> DataFrame:
    """Concluded series by the number of years they ran, longest first, no limit."""
    return (
        airing.filter(F.col("airing_status") == SERIES_CONCLUDED)
        .withColumn("years_ran", F.col("year_ended") - F.col("year_released"))
        .orderBy(F.col("years_ran").desc_nulls_last(), *_key_order())
        .select("title", "years_ran")
    )


def top_grossing_after(airing: DataFrame, gross: DataFrame, year: int = 2012, k: int = 10) -> DataFrame:
    """The k highest-earning titles released strictly after ``year``; zero earnings still count."""
    candidates = airing.filter(F.col("year_released") > year)
    return (
        _key_join(candidates, gross)
        .orderBy(F.col("total_numeric_gross").desc_nulls_last(), *_key_order())
        .limit(k)
        .select("title", "year_released", "total_gross")
    )


def _has_item(arr: str, wanted: str):
    return F.exists(F.col(arr), lambda g: F.lower(g) == F.lower(F.lit(wanted)))


def top_rated_in_genres(
    airing: DataFrame,
    ratings: DataFrame,
    genres: DataFrame,
    wanted: Sequence[str] = ("Romance", "Comedy"),
    status: str = ON_GOING,
) -> DataFrame:
    """Rated titles with the given status that carry every wanted genre, best rated first.

    Genres compare ignoring case and may come from different raw rows of a title.
    """
    joined = _key_join(_key_join(airing.filter(F.col("airing_status") == status), ratings), genres)
    cond = F.col("avg_rating").isNotNull()
    for w in wanted:
        cond = cond & _has_item("genres", w)
    return (
        joined.filter(cond)
        .orderBy(F.col("avg_rating").desc_nulls_last(), *_key_order())
        .select("title", "airing_status", "avg_rating", render_list(F.col("genres")).alias("genres"))
    )


def cast_heavy_titles(actors: DataFrame, directors: DataFrame, gap: int = 4) -> DataFrame:
    """Titles with at least one director and at least ``gap`` more actors than directors."""
    joined = _key_join(actors, directors).withColumns(
        {
            "number_of_actors": F.coalesce(F.size("actors"), F.lit(0)),
            "number_of_directors": F.coalesce(F.size("directors"), F.lit(0)),
        }
    )
    return (
        joined.filter(
            (F.col("number_of_directors") >= 1)
            & (F.col("number_of_actors") >= F.col("number_of_directors") + gap)
        )
        .orderBy(
            F.col("number_of_actors").desc(), F.col("number_of_directors").desc(), *_key_order()
        )
        .select("title", "number_of_actors", "number_of_directors")
    )


def notable_people(actors: DataFrame, directors: DataFrame) -> DataFrame:
    """Each title with each of its rendered cast and director lists, repeats removed."""
    a = actors.select("title", render_list(F.col("actors")).alias("notable_people"))
    d = directors.select("title", render_list(F.col("directors")).alias("notable_people"))
    return (
        a.union(d)
        .distinct()
        .orderBy(F.col("title").asc_nulls_first(), F.col("notable_people").asc_nulls_first())
    )


def votes_by_directors(
    votes: DataFrame,
    directors: DataFrame,
    names: Sequence[str] = ("Zack Snyder", "Quentin Tarantino"),
) -> DataFrame:
    """Titles by any of the named directors (case ignored), fewest votes first."""
    lowered = [F.lit(n.lower()) for n in names]
    cond = F.exists(F.col("directors"), lambda d: F.lower(d).isin(*lowered))
    return (
        _key_join(votes, directors, "inner")
        .filter(cond)
        .orderBy(F.col("total_votes").asc_nulls_first(), *_key_order())
        .select("title", "total_votes", render_list(F.col("directors")).alias("directors"))
    )


def search_titles(airing: DataFrame, term: str) -> DataFrame:
    """Keys whose title contains ``term``, ignoring case; shows works that share a name."""
    if not term:
        raise ValueError("search term must be non-empty")
    return airing.filter(F.lower(F.col("title")).contains(term.lower()))


def filter_by_pattern(clean: DataFrame, pattern: str, regex: bool = False) -> DataFrame:
    """Cleaned rows whose year text matches a LIKE pattern (case ignored) or a regex (anywhere)."""
    cond = F.col("year_text").rlike(pattern) if regex else F.col("year_text").ilike(pattern)
    return clean.filter(cond).select("scrape_id", "title", "year_text")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) with the default parameters used by the jobs.

_PREFIX = "WITH" + CLEAN_ROWS_SQL + "," + AIRING_SQL + "," + MEASURES_SQL + "\n"
_M_JOIN = "JOIN measures m ON m.title = a.title AND m.year_text = a.year_text"

LONGEST_CONCLUDED_SQL = (
    _PREFIX
    + """SELECT title, year_ended - year_released AS years_ran FROM airing
WHERE airing_status = 'Series Concluded'"""
)

TOP_GROSSING_AFTER_SQL = (
    _PREFIX
    + """SELECT a.title, a.year_released, m.total_gross FROM airing a
LEFT JOIN measures m ON m.title = a.title AND m.year_text = a.year_text
WHERE a.year_released > 2012
ORDER BY m.total_numeric_gross DESC NULLS LAST, a.title ASC NULLS FIRST, a.year_text ASC NULLS FIRST
LIMIT 10"""
)

TOP_RATED_IN_GENRES_SQL = (
    _PREFIX
    + f"""SELECT a.title, a.airing_status, m.avg_rating, array_to_string(m.genres, ' , ') AS genres
FROM airing a {_M_JOIN}
WHERE a.airing_status = 'On Going' AND m.avg_rating IS NOT NULL
  AND list_contains(list_transform(m.genres, lambda g: lower(g)), 'romance')
  AND list_contains(list_transform(m.genres, lambda g: lower(g)), 'comedy')"""
)

CAST_HEAVY_TITLES_SQL = (
    _PREFIX
    + """SELECT a.title, len(a.actors) AS number_of_actors, COALESCE(len(d.directors), 0) AS number_of_directors
FROM measures a LEFT JOIN measures d ON d.title = a.title AND d.year_text = a.year_text
WHERE COALESCE(len(d.directors), 0) >= 1 AND len(a.actors) >= COALESCE(len(d.directors), 0) + 4"""
)

NOTABLE_PEOPLE_SQL = (
    _PREFIX
    + """SELECT title, array_to_string(actors, ' , ') AS notable_people FROM measures
UNION
SELECT title, array_to_string(directors, ' , ') FROM measures"""
)

VOTES_BY_DIRECTORS_SQL_TEMPLATE = (
    _PREFIX
    + """SELECT m.title, m.total_votes, array_to_string(m.directors, ' , ') AS directors
FROM measures m
WHERE m.title IS NOT NULL AND m.year_text IS NOT NULL
  AND len(list_intersect(list_transform(m.directors, lambda d: lower(d)), {names})) > 0"""
)


def votes_by_directors_sql(names: Sequence[str]) -> str:
    """Reference SQL for ``votes_by_directors`` with the given director names."""
    lit = "[" + ", ".join("'" + n.lower().replace("'", "''") + "'" for n in names) + "]"
    return VOTES_BY_DIRECTORS_SQL_TEMPLATE.replace("{names}", lit)


def search_titles_sql(term: str) -> str:
    """Reference SQL for ``search_titles``."""
    t = term.lower().replace("'", "''")
    return (
        "WITH" + CLEAN_ROWS_SQL + "," + AIRING_SQL
        + f"\nSELECT * FROM airing WHERE contains(lower(title), '{t}')"
    )
