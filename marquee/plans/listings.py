"""What a title's scrapes say over time: its newest values, its months, and whether they bear out curated values.

Rows that share a scrape id are redelivered copies and count once.  All results
follow the time of the scrape, so late rows change nothing that newer ones said.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import (
    cast_names,
    director_names,
    gross_amount,
    rating_value,
    split_items,
    strip_unicode_whitespace,
    vote_count,
)
from marquee.functions.parse import utc_day
from marquee.plans.catalog import CLEAN_ROWS_SQL, SQL_SPLIT_LIST, SQL_WS, clean_key
from marquee.plans.edits import EDIT_FIELDS, TITLE_EDIT_HISTORY_SQL, title_edit_history
from marquee.schema import KEY, RATING_TYPE, RAW_TEXT_COLUMNS

LISTED = RAW_TEXT_COLUMNS[2:]
# Texts that stand for a missing value, after white space is stripped.
PLACEHOLDERS = {"rating": "N/A", "one_line": "Add a Plot"}


def present_value(name: str) -> Column:
    """The column's text without white space at its ends, or NULL if it says nothing."""
    text = strip_unicode_whitespace(F.col(name))
    return F.when((text != "") & (text != F.lit(PLACEHOLDERS.get(name, ""))), text)


def newest(value: Column) -> Column:
    """The newest value that isn't NULL, with its time and scrape id; an aggregate whose results merge by ``max``."""
    return F.max(F.when(value.isNotNull(), F.struct("scraped_at", "scrape_id", value.alias("value"))))


def same_measures(field: Column, a: Column, b: Column) -> Column:
    """Whether two raw values of a curated field say the same once they are parsed, NULL equal to NULL."""
    rating = [rating_value(x).try_cast(RATING_TYPE) for x in (a, b)]
    names = [F.struct(*[F.array_sort(F.array_distinct(part(x))) for part in (cast_names, director_names)]) for x in (a, b)]
    parsed = {
        "genre": [F.array_sort(F.array_distinct(split_items(x))) for x in (a, b)],
        "rating": rating,
        "stars": names,
        "votes": [vote_count(x) for x in (a, b)],
        "gross": [gross_amount(x) for x in (a, b)],
    }
    return reduce(lambda rest, name: F.when(field == name, parsed[name][0].eqNullSafe(parsed[name][1])).otherwise(rest), parsed, F.lit(None).cast("boolean"))


def review_title_edits(edits: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Each current curated value with the newest value scraped after the edit, and whether both say the same.

    If a key's newest present value is no later than the edit, none is, so one
    candidate per key and column is enough.
    """
    current = title_edit_history(edits).filter(F.col("is_current") & F.col("field").isin(*EDIT_FIELDS))
    found = clean_key(scrapes).groupBy(*KEY).agg(*[newest(present_value(name)).alias(name) for name in EDIT_FIELDS])
    found = found.withColumnsRenamed({"title": "_t", "year_text": "_y"})
    joined = current.join(found, F.col("title").eqNullSafe(F.col("_t")) & F.col("year_text").eqNullSafe(F.col("_y")), "left")
    own = F.coalesce(*[F.when(F.col("field") == name, F.col(name)) for name in EDIT_FIELDS])
    later = joined.withColumn("_own", own).withColumn("_own", F.when(F.col("_own.scraped_at") > F.col("valid_from"), F.col("_own")))
    return later.select(
        "edit_id",
        *KEY,
        "field",
        "value",
        F.col("_own.value").alias("scraped_value"),
        F.col("_own.scraped_at").alias("scraped_at"),
        F.when(F.col("_own").isNotNull(), same_measures(F.col("field"), F.col("value"), F.col("_own.value"))).alias("agrees"),
    )


def current_title_listings(scrapes: DataFrame) -> DataFrame:
    """One row per key: the newest present value of each column, the last scrape's time, and the number of scrapes.

    Texts are compared before they are shuffled, so a hot title sends one
    candidate per task and column.  Scrapes are counted apart, by their ids alone.
    """
    rows = clean_key(scrapes)
    values = rows.groupBy(*KEY).agg(
        *[newest(present_value(name))["value"].alias(name) for name in LISTED], F.max("scraped_at").alias("last_scraped_at")
    )
    counts = rows.select(*KEY, "scrape_id").distinct().groupBy(*KEY).agg(F.count("*").alias("scrapes"))
    both = values.unionByName(counts, allowMissingColumns=True)
    return both.groupBy(*KEY).agg(*[F.max(name).alias(name) for name in [*LISTED, "last_scraped_at", "scrapes"]])


def title_monthly_trend(scrapes: DataFrame) -> DataFrame:
    """One row per key and UTC month with a rating or vote count: the month's values and their change.

    Changes compare with the last month that had such a value, however long
    ago.  Rows are summed up by month before a title's months come together.
    """
    rating = rating_value(F.col("rating"))
    digits = F.regexp_extract(F.translate("votes", ",", ""), "^[0-9]+", 0)
    rows = clean_key(scrapes).select(
        *KEY,
        F.trunc(utc_day(F.col("scraped_at")), "month").alias("month"),
        "scraped_at",
        "scrape_id",
        F.when(rating <= 10, rating).alias("r"),
        F.when(F.length(digits).between(1, 18), digits.try_cast("long")).alias("v"),
    )
    once = rows.filter("r is not null or v is not null").groupBy(*KEY, "month", "scrape_id").agg(
        *[F.max(name).alias(name) for name in ("scraped_at", "r", "v")]
    )
    months = once.groupBy(*KEY, "month").agg(
        F.round(F.sum("r") / F.count("r"), 1).cast(RATING_TYPE).alias("avg_rating"), newest(F.col("v"))["value"].alias("votes")
    )
    before = Window.partitionBy(*KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    def change(name: str) -> Column:
        return F.col(name) - F.last(name, ignorenulls=True).over(before)

    return months.select(
        *KEY,
        "month",
        "avg_rating",
        change("avg_rating").cast(RATING_TYPE).alias("rating_change"),
        "votes",
        change("votes").alias("votes_change"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_TIMED_ROWS_SQL = CLEAN_ROWS_SQL.replace("SELECT scrape_id,", "SELECT scrape_id, scraped_at,", 1)


def _newest_sql(name: str) -> str:
    text = f"regexp_replace({name}, '^WS+|WS+$', '', 'g')".replace("WS", SQL_WS)
    return f"arg_max({text}, (scraped_at, scrape_id)) FILTER (WHERE {text} NOT IN ('', '{PLACEHOLDERS.get(name, '')}')) AS {name}"


CURRENT_TITLE_LISTINGS_SQL = (
    "WITH"
    + _TIMED_ROWS_SQL
    + "\nSELECT title, year_text, "
    + ", ".join(map(_newest_sql, LISTED))
    + ", max(scraped_at) AS last_scraped_at, count(*) AS scrapes\nFROM clean GROUP BY title, year_text"
)

TITLE_MONTHLY_TREND_SQL = (
    "WITH"
    + _TIMED_ROWS_SQL
    + """,
parsed AS (
  SELECT title, year_text, CAST(date_trunc('month', scraped_at) AS DATE) AS month, scraped_at, scrape_id,
    CASE WHEN regexp_full_match(rating, '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(rating AS DECIMAL(18,6)) <= 10
         THEN TRY_CAST(rating AS DECIMAL(18,6)) END AS r,
    CASE WHEN length(regexp_extract(replace(votes, ',', ''), '^[0-9]+')) BETWEEN 1 AND 18
         THEN CAST(regexp_extract(replace(votes, ',', ''), '^[0-9]+') AS BIGINT) END AS v
  FROM clean
),
months AS (
  SELECT title, year_text, month,
    CAST(((20 * CAST(sum(r * 1000000) AS HUGEINT) + 1000000 * count(r)) // NULLIF(2000000 * count(r), 0)) / 10.0
         AS DECIMAL(4,1)) AS avg_rating,
    arg_max(v, (scraped_at, scrape_id)) FILTER (WHERE v IS NOT NULL) AS votes
  FROM parsed WHERE r IS NOT NULL OR v IS NOT NULL GROUP BY ALL
)
SELECT title, year_text, month, avg_rating,
  avg_rating - last_value(avg_rating IGNORE NULLS) OVER earlier AS rating_change, votes,
  votes - last_value(votes IGNORE NULLS) OVER earlier AS votes_change
FROM months
WINDOW earlier AS (PARTITION BY title, year_text ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
)


def _parsed_sql(x: str) -> dict[str, str]:
    """What each curated field's raw value ``x`` says, as text that is equal for equal measures."""

    def items(text: str) -> str:
        return f"CAST(COALESCE(list_sort(list_distinct({SQL_SPLIT_LIST.replace('{x}', text)})), []) AS VARCHAR)"

    return {
        "genre": items(x),
        "rating": f"CAST(CASE WHEN regexp_full_match({x}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({x} AS DECIMAL(4,1)) END AS VARCHAR)",
        "stars": " || '|' || ".join(items(f"regexp_extract({x}, '(?i){role}s?:([^|]*)', 1)") for role in ("Star", "Director")),
        "votes": f"CASE WHEN {x} IS NOT NULL THEN CAST(COALESCE(TRY_CAST(NULLIF(regexp_extract(replace({x}, ',', ''), '^[0-9]+'), '') AS BIGINT), 0) AS VARCHAR) END",
        "gross": f"CAST(COALESCE(TRY_CAST(NULLIF(regexp_extract(replace(replace({x}, '$', ''), ',', ''), '^[0-9]+(\\.[0-9]+)?'), '') AS DECIMAL(18,2)), 0) AS VARCHAR)",
    }


def _says_sql(x: str) -> str:
    return "CASE field " + " ".join(f"WHEN '{name}' THEN {text}" for name, text in _parsed_sql(x).items()) + " END"


def _present_sql(name: str) -> str:
    text = f"regexp_replace({name}, '^WS+|WS+$', '', 'g')".replace("WS", SQL_WS)
    return f"SELECT title, year_text, '{name}' AS field, scraped_at, scrape_id, {text} AS v FROM clean WHERE {text} NOT IN ('', '{PLACEHOLDERS.get(name, '')}')"


REVIEW_TITLE_EDITS_SQL = (
    "WITH"
    + _TIMED_ROWS_SQL
    + ",\nhistory AS ("
    + TITLE_EDIT_HISTORY_SQL
    + "),\npresent AS ("
    + " UNION ALL ".join(map(_present_sql, EDIT_FIELDS))
    + """),
paired AS (
  SELECT h.edit_id, h.title, h.year_text, h.field, h.value,
    arg_max(p.v, (p.scraped_at, p.scrape_id)) AS scraped_value, max(p.scraped_at) AS scraped_at
  FROM history h LEFT JOIN present p
    ON p.title IS NOT DISTINCT FROM h.title AND p.year_text IS NOT DISTINCT FROM h.year_text
   AND p.field = h.field AND p.scraped_at > h.valid_from
  WHERE h.is_current AND h.field IN ('genre', 'rating', 'stars', 'votes', 'gross') GROUP BY ALL
)
SELECT *, CASE WHEN scraped_value IS NOT NULL THEN """
    + _says_sql("value")
    + " IS NOT DISTINCT FROM "
    + _says_sql("scraped_value")
    + " END AS agrees FROM paired"
)
