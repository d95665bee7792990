"""The per-title catalog: cleaned rows, mergeable per-key state and the seven tables.

Every per-title measure is built from one *key state*: a row per catalog key
holding partial aggregates that can be merged (maximum, minimum, sum and count
of ratings, vote and earnings totals, and sorted sets of names and genres).
The state is computed with two hash shuffles and no join:

1. Each raw row becomes one *scalar* row (its scrape id and parsed numbers)
   plus one *item* row per credited name or genre.  The first aggregation
   groups by ``(key, kind, item, scrape_id)``: scalar rows collapse per scrape
   id, which removes redelivered copies, and item rows collapse per distinct
   item.  Grouping on the item or the scrape id spreads a hot title over many
   reducers, and map-side partial aggregation removes repeats before the shuffle.
2. The second aggregation groups by the key.  Partial aggregation again runs
   before the shuffle, so a hot title sends one partial row per task plus its
   distinct items, never all of its raw rows.

States merge by union and re-aggregation, which is how incremental refreshes
and the streaming build fold new rows into stored tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    airing_status,
    cast_names,
    director_names,
    format_money,
    gross_amount,
    normalize_dashes,
    rating_value,
    split_items,
    trim_spaces,
    vote_count,
    year_ended,
    year_released,
)
from marquee.schema import KEY, PROFILE_COLUMNS, RATING_TYPE, TOTAL_MONEY_TYPE

LIST_PARTS = ("actors", "directors", "genres")
SCALAR_PARTS = ("ratings", "votes", "gross")
ALL_PARTS = SCALAR_PARTS + LIST_PARTS

_CLEAN_COLUMNS = [
    "scrape_id",
    "batch_id",
    "title",
    "year_text",
    "genre",
    "rating",
    "one_line",
    "stars",
    "votes",
    "runtime",
    "gross",
]


def clean_key(df: DataFrame) -> DataFrame:
    """Normalize the two key columns in place: trim title spaces, turn en dashes into hyphens."""
    return df.withColumns(
        {"title": trim_spaces(F.col("title")), "year_text": normalize_dashes(F.col("year_text"))}
    )


def clean_titles(scrapes: DataFrame) -> DataFrame:
    """One row per scrape id with the key normalized and every other raw value unchanged.

    Rows that share a scrape id are redelivered copies, so any one of them
    serves.  Rows that repeat content under new scrape ids all stay.
    """
    return clean_key(scrapes.dropDuplicates(["scrape_id"])).select(*_CLEAN_COLUMNS)


def _lit_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def key_state(scrapes: DataFrame, parts: Iterable[str] = ALL_PARTS) -> DataFrame:
    """Mergeable per-key partial aggregates over raw scraped rows.

    ``parts`` selects which measures to build, so a job that needs only vote
    totals does not parse credits.  Columns always present: the key.  With
    ``ratings``: r_max, r_min, r_sum, r_n; ``votes``: votes_sum; ``gross``:
    gross_sum; and one sorted array per list part.
    """
    parts = tuple(parts)
    unknown = set(parts) - set(ALL_PARTS)
    if unknown:
        raise ValueError(f"unknown parts {sorted(unknown)}")
    scalars = [p for p in SCALAR_PARTS if p in parts]
    lists = [p for p in LIST_PARTS if p in parts]

    rows = clean_key(scrapes)
    # One scan emits, per raw row, one scalar entry plus one entry per credited
    # name or genre, so the raw table is read once for every measure.
    scalar = F.struct(
        _lit_null("string").alias("kind"),
        _lit_null("string").alias("item"),
        # Without scalar measures a key only needs to be present, so the scrape
        # id is dropped and map-side aggregation collapses its rows early.
        (F.col("scrape_id") if scalars else _lit_null("long")).alias("sid"),
        (rating_value(F.col("rating")) if "ratings" in parts else _lit_null("decimal(18,6)")).alias("r"),
        (vote_count(F.col("votes")) if "votes" in parts else _lit_null("long")).alias("v"),
        (gross_amount(F.col("gross")) if "gross" in parts else _lit_null("decimal(18,2)")).alias("g"),
    )
    entries = [F.array(scalar)]
    if "actors" in lists:
        entries.append(_tag("a", cast_names(F.col("stars"))))
    if "directors" in lists:
        entries.append(_tag("d", director_names(F.col("stars"))))
    if "genres" in lists:
        entries.append(_tag("g", split_items(F.col("genre"))))
    stage = rows.select(*KEY, F.inline(F.concat(*entries) if len(entries) > 1 else entries[0]))

    first = stage.groupBy(*KEY, "kind", "item", "sid").agg(
        F.max("r").alias("r"), F.max("v").alias("v"), F.max("g").alias("g")
    )

    aggs = []
    if "ratings" in parts:
        aggs += [
            F.max("r").alias("r_max"),
            F.min("r").alias("r_min"),
            F.sum("r").alias("r_sum"),
            F.count("r").alias("r_n"),
        ]
    if "votes" in parts:
        aggs.append(F.sum("v").alias("votes_sum"))
    if "gross" in parts:
        aggs.append(F.sum("g").alias("gross_sum"))
    kinds = {"actors": "a", "directors": "d", "genres": "g"}
    for part in lists:
        aggs.append(
            F.array_sort(F.collect_list(F.when(F.col("kind") == kinds[part], F.col("item")))).alias(part)
        )
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    state = first.groupBy(*KEY).agg(*aggs)
    return state.drop("_rows") if "_rows" in state.columns else state


def _tag(kind: str, names: Column) -> Column:
    return F.transform(
        names,
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            x.alias("item"),
            _lit_null("long").alias("sid"),
            _lit_null("decimal(18,6)").alias("r"),
            _lit_null("long").alias("v"),
            _lit_null("decimal(18,2)").alias("g"),
        ),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Fold several key states into one, as if built from all of their rows together.

    Sums and counts add, extremes combine, and name sets unite.  The states
    must have been built from disjoint sets of scrape ids.
    """
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    cols = set(union.columns)
    aggs = []
    if "r_max" in cols:
        aggs += [
            F.max("r_max").alias("r_max"),
            F.min("r_min").alias("r_min"),
            F.sum("r_sum").cast("decimal(28,6)").alias("r_sum"),
            F.sum("r_n").alias("r_n"),
        ]
    if "votes_sum" in cols:
        aggs.append(F.sum("votes_sum").alias("votes_sum"))
    if "gross_sum" in cols:
        aggs.append(F.sum("gross_sum").cast(TOTAL_MONEY_TYPE).alias("gross_sum"))
    for part in LIST_PARTS:
        if part in cols:
            aggs.append(F.array_sort(F.array_distinct(F.flatten(F.collect_list(part)))).alias(part))
    return union.groupBy(*KEY).agg(*aggs)


def _avg_rating(total: Column, n: Column) -> Column:
    return F.when(n > 0, F.round(total / n, 1)).try_cast(RATING_TYPE)


def with_airing(df: DataFrame) -> DataFrame:
    """Add airing_status, year_released and year_ended derived from the key's year text."""
    status = airing_status(F.col("year_text"))
    return df.withColumn("airing_status", status).withColumns(
        {
            "year_released": year_released(F.col("year_text"), F.col("airing_status")),
            "year_ended": year_ended(F.col("year_text")),
        }
    )


def finalize(state: DataFrame) -> DataFrame:
    """Turn a key state into the per-title profile columns it supports."""
    cols = set(state.columns)
    out = with_airing(state)
    exprs = {}
    if "r_max" in cols:
        exprs["max_rating"] = F.col("r_max").try_cast(RATING_TYPE)
        exprs["min_rating"] = F.col("r_min").try_cast(RATING_TYPE)
        exprs["avg_rating"] = _avg_rating(F.col("r_sum"), F.col("r_n"))
    if "votes_sum" in cols:
        exprs["total_votes"] = F.col("votes_sum")
    if "gross_sum" in cols:
        total = F.coalesce(F.col("gross_sum"), F.lit(0)).cast(TOTAL_MONEY_TYPE)
        exprs["total_numeric_gross"] = total
        exprs["total_gross"] = format_money(total)
    out = out.withColumns(exprs) if exprs else out
    return out.select(*[c for c in PROFILE_COLUMNS if c in out.columns or c in exprs])


def profile(scrapes: DataFrame) -> DataFrame:
    """One row per catalog key with every per-title measure (the catalog build's result)."""
    return finalize(key_state(scrapes, ALL_PARTS))


# ---------------------------------------------------------------------------
# The seven per-title tables, each a projection of the profile columns.

AIRING_COLUMNS = KEY + ["airing_status", "year_released", "year_ended"]
RATINGS_COLUMNS = KEY + ["max_rating", "min_rating", "avg_rating"]
ACTORS_COLUMNS = KEY + ["actors"]
DIRECTORS_COLUMNS = KEY + ["directors"]
VOTES_COLUMNS = KEY + ["total_votes"]
GROSS_COLUMNS = KEY + ["total_numeric_gross", "total_gross"]
GENRES_COLUMNS = KEY + ["genres"]

TABLE_COLUMNS = {
    "airing_years": AIRING_COLUMNS,
    "title_ratings": RATINGS_COLUMNS,
    "title_actors": ACTORS_COLUMNS,
    "title_directors": DIRECTORS_COLUMNS,
    "title_votes": VOTES_COLUMNS,
    "title_gross": GROSS_COLUMNS,
    "title_genres": GENRES_COLUMNS,
}

TABLE_PARTS = {
    "airing_years": (),
    "title_ratings": ("ratings",),
    "title_actors": ("actors",),
    "title_directors": ("directors",),
    "title_votes": ("votes",),
    "title_gross": ("gross",),
    "title_genres": ("genres",),
}


def airing_years(scrapes: DataFrame) -> DataFrame:
    """One row per distinct key with its airing status and first and last year."""
    keys = clean_key(scrapes.select(*KEY)).distinct()
    return with_airing(keys).select(*AIRING_COLUMNS)


def per_title_table(scrapes: DataFrame, name: str) -> DataFrame:
    """Build one of the seven per-title tables directly from raw scraped rows."""
    if name == "airing_years":
        return airing_years(scrapes)
    return finalize(key_state(scrapes, TABLE_PARTS[name])).select(*TABLE_COLUMNS[name])


def split_profile(prof: DataFrame) -> dict[str, DataFrame]:
    """The seven per-title tables as projections of one profile."""
    return {name: prof.select(*cols) for name, cols in TABLE_COLUMNS.items()}


RATINGS_DISPLAY_COLUMNS = KEY + ["max_rating", "min_rating", "avg_rating"]


def ratings_display(ratings: DataFrame) -> DataFrame:
    """Rating statistics as text with one decimal, 'N/A' where a statistic is missing."""
    return ratings.select(
        *KEY,
        *[
            F.coalesce(F.col(c).cast("string"), F.lit("N/A")).alias(c)
            for c in ("max_rating", "min_rating", "avg_rating")
        ],
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each per-title table holds.  The
# tests run it over the same Parquet tables, registered as views under their
# names, and compare with the Spark results.

# Unicode whitespace as an RE2 character class (RE2's \s is ASCII only).
SQL_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLEAN_ROWS_SQL = """
clean AS (
  SELECT scrape_id, batch_id, trim(title, ' ') AS title,
         replace(year_text, '–', '-') AS year_text,
         genre, rating, one_line, stars, votes, runtime, gross
  FROM (SELECT DISTINCT * FROM title_scrapes)
)"""

CLEAN_TITLES_SQL = "WITH" + CLEAN_ROWS_SQL + "\nSELECT * FROM clean"

AIRING_SQL = """
airing AS (
  SELECT title, year_text, airing_status,
         CASE WHEN airing_status = 'Single Series/Movie' THEN ye ELSE yr END AS year_released,
         ye AS year_ended
  FROM (
    SELECT title, year_text,
      CASE WHEN year_text LIKE '%____-____%' THEN 'Series Concluded'
           WHEN year_text LIKE '%____- %' THEN 'On Going'
           WHEN contains(year_text, '--') THEN 'Single Series/Movie'
           WHEN regexp_matches(year_text, '[0-9]') THEN 'Single Series/Movie'
           ELSE 'Unknown' END AS airing_status,
      TRY_CAST(NULLIF(regexp_extract(split_part(year_text, '-', 1), '[0-9]+'), '') AS INTEGER) AS yr,
      TRY_CAST(NULLIF(regexp_extract(regexp_extract(year_text, '[^-]*$'), '[0-9]+'), '') AS INTEGER) AS ye
    FROM (SELECT DISTINCT title, year_text FROM clean)
  )
)"""

AIRING_YEARS_SQL = "WITH" + CLEAN_ROWS_SQL + "," + AIRING_SQL + "\nSELECT * FROM airing"

SQL_SPLIT_LIST = (
    "list_filter(string_split_regex(regexp_replace({x}, '^WS+|WS+$', '', 'g'), 'WS*,WS*'), lambda s: s <> '')"
).replace("WS", SQL_WS)

MEASURES_SQL = (
    """
parsed AS (
  SELECT title, year_text,
    CASE WHEN regexp_full_match(rating, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(rating AS DECIMAL(4,1)) END AS r,
    CASE WHEN votes IS NULL THEN NULL
         ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(replace(votes, ',', ''), '^[0-9]+'), '') AS BIGINT), 0)
    END AS v,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(replace(replace(gross, '$', ''), ',', ''),
                                            '^[0-9]+(\\.[0-9]+)?'), '') AS DECIMAL(18,2)), 0) AS g,
    """
    + SQL_SPLIT_LIST.replace("{x}", "regexp_extract(stars, '(?i)Stars?:([^|]*)', 1)")
    + """ AS a,
    """
    + SQL_SPLIT_LIST.replace("{x}", "regexp_extract(stars, '(?i)Directors?:([^|]*)', 1)")
    + """ AS d,
    """
    + SQL_SPLIT_LIST.replace("{x}", "genre")
    + """ AS gl
  FROM clean
),
measures AS (
  SELECT title, year_text,
    max(r) AS max_rating, min(r) AS min_rating,
    CAST(((2 * CAST(sum(r * 10) AS BIGINT) + count(r)) // NULLIF(2 * count(r), 0)) / 10.0
         AS DECIMAL(4,1)) AS avg_rating,
    COALESCE(list_sort(list_distinct(flatten(list(a)))), []) AS actors,
    COALESCE(list_sort(list_distinct(flatten(list(d)))), []) AS directors,
    CAST(sum(v) AS BIGINT) AS total_votes,
    CAST(sum(g) AS DECIMAL(28,2)) AS total_numeric_gross,
    '$' || CAST(CAST(sum(g) AS DECIMAL(28,2)) AS VARCHAR) AS total_gross,
    COALESCE(list_sort(list_distinct(flatten(list(gl)))), []) AS genres
  FROM parsed GROUP BY ALL
)"""
)

_TABLE_SQL_PREFIX = "WITH" + CLEAN_ROWS_SQL + "," + MEASURES_SQL + "\n"

TITLE_RATINGS_SQL = _TABLE_SQL_PREFIX + "SELECT title, year_text, max_rating, min_rating, avg_rating FROM measures"
TITLE_ACTORS_SQL = _TABLE_SQL_PREFIX + "SELECT title, year_text, actors FROM measures"
TITLE_DIRECTORS_SQL = _TABLE_SQL_PREFIX + "SELECT title, year_text, directors FROM measures"
TITLE_VOTES_SQL = _TABLE_SQL_PREFIX + "SELECT title, year_text, total_votes FROM measures"
TITLE_GROSS_SQL = _TABLE_SQL_PREFIX + "SELECT title, year_text, total_numeric_gross, total_gross FROM measures"
TITLE_GENRES_SQL = _TABLE_SQL_PREFIX + "SELECT title, year_text, genres FROM measures"

# All seven tables side by side, one row per key: the catalog build's result.
PROFILE_CTE_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + ","
    + AIRING_SQL
    + ","
    + MEASURES_SQL
    + """,
prof AS (
  SELECT a.title, a.year_text, a.airing_status, a.year_released, a.year_ended,
         m.max_rating, m.min_rating, m.avg_rating, m.actors, m.directors,
         m.total_votes, m.total_numeric_gross, m.total_gross, m.genres
  FROM airing a JOIN measures m
    ON a.title IS NOT DISTINCT FROM m.title AND a.year_text IS NOT DISTINCT FROM m.year_text
)
"""
)

PROFILE_SQL = PROFILE_CTE_SQL + "SELECT * FROM prof"

# The same with titles that differ only in letter case or accents under one spelling.
FOLDED_PROFILE_SQL = PROFILE_SQL.replace(
    CLEAN_ROWS_SQL,
    CLEAN_ROWS_SQL.replace("clean AS", "spelled AS")
    + """,
clean AS (
  SELECT * REPLACE (min(title) OVER (PARTITION BY strip_accents(lower(title))) AS title) FROM spelled
)""",
)

RATINGS_DISPLAY_SQL = (
    _TABLE_SQL_PREFIX
    + """SELECT title, year_text,
       COALESCE(CAST(max_rating AS VARCHAR), 'N/A') AS max_rating,
       COALESCE(CAST(min_rating AS VARCHAR), 'N/A') AS min_rating,
       COALESCE(CAST(avg_rating AS VARCHAR), 'N/A') AS avg_rating
FROM measures"""
)
