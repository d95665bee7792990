"""Analyses over the per-title profile and the raw scraped rows.

Genre, person and year breakdowns explode the profile's arrays and aggregate
with map-side partial aggregation.  Pair counts are generated per title with
array functions instead of self-joins.  Top-n per group runs in two salted
steps so a large group never sorts in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import is_decimal_text, rating_value, vote_count
from marquee.functions.parse import utc_day
from marquee.operators.grouping import array_pairs, class_overlaps, cross_pairs, shared_groups, split_large, top_n_per_group
from marquee.plans.catalog import CLEAN_ROWS_SQL, PROFILE_CTE_SQL, SQL_WS, clean_key
from marquee.schema import KEY
from marquee.session import materialize

def _key_asc() -> list[Column]:
    return [F.col("title").asc_nulls_first(), F.col("year_text").asc_nulls_first()]


def _key_struct() -> Column:
    return F.struct(F.col("title"), F.col("year_text"))


def genre_rating_stats(prof: DataFrame) -> DataFrame:
    """Per genre: titles carrying it, rated titles, their mean rating and total votes."""
    g = prof.select(F.explode("genres").alias("genre"), "avg_rating", "total_votes")
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("avg_rating").alias("rated_titles"),
        F.avg(F.col("avg_rating").cast("double")).alias("mean_rating"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("long").alias("total_votes"),
    )


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """How many keys list each unordered pair of distinct genres together."""
    pairs = genres.select(F.inline(array_pairs(F.col("genres"))))
    return pairs.groupBy(F.col("a").alias("genre_a"), F.col("b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def _filmography(prof: DataFrame, role: str, out_col: str) -> DataFrame:
    rows = prof.select(
        F.explode(role).alias(out_col),
        "year_released",
        F.coalesce("year_ended", "year_released").alias("_last"),
        "total_votes",
        "avg_rating",
    )
    return rows.groupBy(out_col).agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("year_released").alias("first_year"),
        F.max("_last").alias("last_year"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.avg(F.col("avg_rating").cast("double")).alias("mean_rating"),
    )


def director_filmography(prof: DataFrame) -> DataFrame:
    """Per director: titles, first and last active year, total votes and mean rating."""
    return _filmography(prof, "directors", "director")


def actor_filmography(prof: DataFrame) -> DataFrame:
    """Per actor: titles, first and last active year, total votes and mean rating."""
    return _filmography(prof, "actors", "actor")


def actor_director_pairs(credits: DataFrame, min_titles: int = 2) -> DataFrame:
    """(director, actor) pairs of different names sharing at least ``min_titles`` keys."""
    pairs = credits.select(F.inline(cross_pairs(F.col("directors"), F.col("actors"))))
    return (
        pairs.groupBy(F.col("a").alias("director"), F.col("b").alias("actor"))
        .agg(F.count(F.lit(1)).alias("shared_titles"))
        .filter(F.col("shared_titles") >= min_titles)
    )


def co_star_pairs(actors: DataFrame, min_titles: int = 2) -> DataFrame:
    """Unordered actor pairs credited together on at least ``min_titles`` keys.

    Most pairs of a very large cast share no other key, so its pairs aren't
    built: pairs found elsewhere count the large casts that list both, and
    pairs that only large casts list are built if enough of them do.
    """
    usual, large = split_large(materialize(actors.select("actors")), "actors")
    pairs = usual.select(F.inline(array_pairs(F.col("actors"))))
    found = pairs.groupBy(F.col("a").alias("actor_a"), F.col("b").alias("actor_b")).agg(F.count(F.lit(1)).alias("shared_titles"))
    if large.isEmpty():
        return found.filter(F.col("shared_titles") >= min_titles)
    members, found = shared_groups(large, "actors"), materialize(found)
    a = members.select(F.col("item").alias("actor_a"), F.col("groups").alias("_a"))
    b = members.select(F.col("item").alias("actor_b"), F.col("groups").alias("_b"))
    both = F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), F.size(F.array_intersect("_a", "_b"))).otherwise(0)
    counted = found.join(a, "actor_a", "left").join(b, "actor_b", "left").select(
        "actor_a", "actor_b", (F.col("shared_titles") + both).alias("shared_titles")
    )
    often = class_overlaps(members).filter(F.col("shared") >= min_titles)
    others = (
        a.join(often, F.col("_a") == F.col("groups"))
        .join(b, (F.col("_b") == F.col("other")) & (F.col("actor_a") < F.col("actor_b")))
        .select("actor_a", "actor_b", F.col("shared").alias("shared_titles"))
        .join(found, ["actor_a", "actor_b"], "left_anti")
    )
    return counted.filter(F.col("shared_titles") >= min_titles).unionByName(others)


def releases_by_year(airing: DataFrame) -> DataFrame:
    """Number of keys released per year and airing status."""
    return (
        airing.filter(F.col("year_released").isNotNull())
        .groupBy("year_released", "airing_status")
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def top_titles_per_genre(prof: DataFrame, n: int = 5) -> DataFrame:
    """For each genre, the ``n`` best-rated keys, ties by votes and then the key."""
    rows = prof.filter(F.col("avg_rating").isNotNull()).select(
        F.explode("genres").alias("genre"), *KEY, "avg_rating", "total_votes"
    )
    order = [F.col("avg_rating").desc(), F.col("total_votes").desc_nulls_last(), *_key_asc()]
    top = top_n_per_group(rows, ["genre"], order, n, salt_cols=KEY)
    return top.select("genre", "rank", *KEY, "avg_rating", "total_votes")


def top_voted_per_year(airing_votes: DataFrame, n: int = 3) -> DataFrame:
    """For each release year, the ``n`` keys with the most votes."""
    rows = airing_votes.filter(
        F.col("year_released").isNotNull() & F.col("total_votes").isNotNull()
    ).select("year_released", *KEY, "total_votes")
    order = [F.col("total_votes").desc(), *_key_asc()]
    top = top_n_per_group(rows, ["year_released"], order, n, salt_cols=KEY)
    return top.select("year_released", "rank", *KEY, "total_votes")


def vote_weighted_rating(scrapes: DataFrame) -> DataFrame:
    """Per key, the mean rating weighted by each scraped row's own vote count.

    Copies sharing a scrape id are collapsed first, grouped on (key, scrape id)
    so a popular title spreads over many tasks.
    """
    rows = clean_key(scrapes).select(
        *KEY,
        "scrape_id",
        rating_value(F.col("rating")).alias("r"),
        vote_count(F.col("votes")).alias("v"),
    )
    per_scrape = rows.groupBy(*KEY, "scrape_id").agg(F.max("r").alias("r"), F.max("v").alias("v"))
    contributes = F.col("r").isNotNull() & (F.col("v") > 0)
    out = per_scrape.groupBy(*KEY).agg(
        F.sum(F.when(contributes, F.col("r") * F.col("v"))).alias("_rv"),
        F.sum(F.when(contributes, F.col("v"))).alias("_v"),
    )
    return out.select(
        *KEY,
        (F.col("_rv").cast("double") / F.col("_v").cast("double")).alias("weighted_rating"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("long").alias("weighted_votes"),
    )


def approx_distinct_people_per_genre(prof: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people (actors or directors) credited on titles of each genre."""
    people = F.array_union(F.col("actors"), F.col("directors"))
    rows = prof.select(F.explode("genres").alias("genre"), people.alias("_p")).select(
        "genre", F.explode_outer("_p").alias("name")
    )
    return rows.groupBy("genre").agg(F.approx_count_distinct("name", rsd).cast("long").alias("people"))


def approx_rating_quantiles_by_genre(prof: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of average ratings per genre."""
    rows = prof.filter(F.col("avg_rating").isNotNull()).select(
        F.explode("genres").alias("genre"), F.col("avg_rating").cast("double").alias("r")
    )
    q = rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rated_titles"),
        F.percentile_approx("r", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("genre", "rated_titles", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def person_title_counts(credits: DataFrame) -> DataFrame:
    """Per person, the number of keys whose actors or directors list the name."""
    names = F.array_union(F.col("actors"), F.col("directors"))
    return credits.select(F.explode(names).alias("name")).groupBy("name").agg(
        F.count(F.lit(1)).alias("titles")
    )


def approx_top_people(credits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` people credited on the most keys, ranked by count and then name.

    Counting is exact: a per-name aggregation with map-side partial counts is
    as cheap as a sketch here, and exact counts meet any error bound.
    """
    counts = person_title_counts(credits)
    top = counts.orderBy(F.col("titles").desc(), F.col("name").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).alias("rank"), "name", "titles"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("titles").desc(), F.col("name").asc())


def sample_titles_by_status(airing: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each key kept independently with probability ``fraction``, the same in every status.

    The decision hashes the key with the seed, so it does not depend on how the
    input is partitioned: the same seed and input give the same sample.
    """
    h = F.xxhash64(F.col("title"), F.col("year_text"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return airing.filter(u < fraction).select(*KEY, "airing_status")


def approx_distinct_keys_per_day(scrapes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of scraping, estimated distinct keys and the exact distinct scrape ids."""
    rows = clean_key(scrapes).select(
        utc_day(F.col("scraped_at")).alias("day"), "scrape_id", _key_struct().alias("_k")
    )
    # Counted apart: in one aggregation every scrape id would carry a sketch of its own.
    keys = rows.groupBy("day").agg(F.approx_count_distinct("_k", rsd).cast("long").alias("keys"))
    ids = rows.select(F.col("day").alias("_day"), "scrape_id").distinct().groupBy("_day").agg(F.count("scrape_id").alias("rows"))
    return keys.join(ids, F.col("day").eqNullSafe(F.col("_day"))).select("day", "keys", "rows")


def gross_by_status(airing: DataFrame, gross: DataFrame) -> DataFrame:
    """Per airing status: keys, keys with earnings, and the exact total earnings."""
    from marquee.plans.reports import _key_join

    j = _key_join(airing, gross)
    return j.groupBy("airing_status").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("total_numeric_gross") > 0, 1)).alias("grossing_titles"),
        F.coalesce(F.sum("total_numeric_gross"), F.lit(0)).cast(T.DecimalType(38, 2)).alias(
            "total_numeric_gross"
        ),
    )


def title_name_collisions(clean: DataFrame) -> DataFrame:
    """Titles naming more than one work, with the year texts that tell them apart."""
    pairs = clean.select(*KEY).filter(
        F.col("title").isNotNull() & F.col("year_text").isNotNull()
    ).distinct()
    out = pairs.groupBy("title").agg(F.array_sort(F.collect_list("year_text")).alias("year_texts"))
    return out.withColumn("works", F.size("year_texts")).filter(F.col("works") >= 2)


_SUFFIXED = r"^[0-9]+(\.[0-9]+)?\p{L}+\z"
_PLAIN = r"^[0-9]+(\.[0-9]+)?\z"


def gross_form(gross: Column) -> Column:
    """How an earnings value is written: missing, plain, suffixed or unreadable."""
    stripped = F.translate(gross, "$,", "")
    return (
        F.when(gross.isNull() | gross.rlike(r"(?U)^\s*$"), F.lit("missing"))
        .when(stripped.rlike(_SUFFIXED), F.lit("suffixed"))
        .when(stripped.rlike(_PLAIN), F.lit("plain"))
        .otherwise(F.lit("unreadable"))
    )


def gross_unit_audit(clean: DataFrame) -> DataFrame:
    """Rows and distinct keys per written form of the earnings value."""
    rows = clean.select(gross_form(F.col("gross")).alias("form"), _key_struct().alias("_k"))
    return rows.groupBy("form").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_k").alias("keys")
    )


def rating_histogram(clean: DataFrame) -> DataFrame:
    """Scrape ids per whole-point rating bucket; unreadable ratings form bucket NULL."""
    bucket = F.when(
        is_decimal_text(F.col("rating")), F.floor(rating_value(F.col("rating"))).cast("int")
    )
    return clean.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def titles_by_person(credits: DataFrame, name: str) -> DataFrame:
    """Every (key, role) whose actors or directors list ``name``, ignoring case."""
    target = F.lower(F.lit(name))
    roles = F.array(
        F.struct(F.lit("actor").alias("role"), F.col("actors").alias("names")),
        F.struct(F.lit("director").alias("role"), F.col("directors").alias("names")),
    )
    rows = credits.select(*KEY, F.inline(roles))
    return rows.filter(F.exists(F.col("names"), lambda x: F.lower(x) == target)).select(*KEY, "role")


def duplicate_content_rows(clean_raw: DataFrame) -> DataFrame:
    """Groups of different scrape ids whose nine raw text columns are all equal."""
    from marquee.schema import RAW_TEXT_COLUMNS

    groups = clean_raw.groupBy(*RAW_TEXT_COLUMNS).agg(
        F.min("scrape_id").alias("first_scrape_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select("first_scrape_id", "title", "year_text", "copies")


def one_per_scrape(scrapes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw rows with redelivered copies removed (copies share a scrape id and all values)."""
    cols = list(columns) if columns else scrapes.columns
    return scrapes.select(*cols).dropDuplicates(["scrape_id"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) with the default parameters used by the jobs.

GENRE_RATING_STATS_SQL = (
    PROFILE_CTE_SQL
    + """SELECT genre, count(*) AS titles, count(avg_rating) AS rated_titles,
       avg(CAST(avg_rating AS DOUBLE)) AS mean_rating,
       CAST(COALESCE(sum(total_votes), 0) AS BIGINT) AS total_votes
FROM (SELECT unnest(genres) AS genre, avg_rating, total_votes FROM prof) GROUP BY genre"""
)

GENRE_COOCCURRENCE_SQL = (
    PROFILE_CTE_SQL
    + """, g AS (SELECT title, year_text, unnest(genres) AS genre FROM prof)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.title IS NOT DISTINCT FROM b.title
  AND a.year_text IS NOT DISTINCT FROM b.year_text AND a.genre < b.genre
GROUP BY ALL"""
)

_FILMOGRAPHY_SQL = (
    PROFILE_CTE_SQL
    + """SELECT person AS {out}, count(*) AS titles, min(year_released) AS first_year,
       max(COALESCE(year_ended, year_released)) AS last_year,
       CAST(COALESCE(sum(total_votes), 0) AS BIGINT) AS total_votes,
       avg(CAST(avg_rating AS DOUBLE)) AS mean_rating
FROM (SELECT unnest({arr}) AS person, year_released, year_ended, total_votes, avg_rating FROM prof)
GROUP BY person"""
)
DIRECTOR_FILMOGRAPHY_SQL = _FILMOGRAPHY_SQL.replace("{out}", "director").replace("{arr}", "directors")
ACTOR_FILMOGRAPHY_SQL = _FILMOGRAPHY_SQL.replace("{out}", "actor").replace("{arr}", "actors")

ACTOR_DIRECTOR_PAIRS_SQL = (
    PROFILE_CTE_SQL
    + """, d AS (SELECT title, year_text, unnest(directors) AS director FROM prof),
a AS (SELECT title, year_text, unnest(actors) AS actor FROM prof)
SELECT director, actor, count(*) AS shared_titles
FROM d JOIN a ON d.title IS NOT DISTINCT FROM a.title AND d.year_text IS NOT DISTINCT FROM a.year_text
WHERE director <> actor GROUP BY ALL HAVING count(*) >= 2"""
)

CO_STAR_PAIRS_SQL = (
    PROFILE_CTE_SQL
    + """, a AS (SELECT title, year_text, unnest(actors) AS actor FROM prof)
SELECT x.actor AS actor_a, y.actor AS actor_b, count(*) AS shared_titles
FROM a x JOIN a y ON x.title IS NOT DISTINCT FROM y.title
  AND x.year_text IS NOT DISTINCT FROM y.year_text AND x.actor < y.actor
GROUP BY ALL HAVING count(*) >= 2"""
)

RELEASES_BY_YEAR_SQL = (
    PROFILE_CTE_SQL
    + """SELECT year_released, airing_status, count(*) AS titles FROM prof
WHERE year_released IS NOT NULL GROUP BY ALL"""
)

TOP_TITLES_PER_GENRE_SQL = (
    PROFILE_CTE_SQL
    + """SELECT genre, rank, title, year_text, avg_rating, total_votes FROM (
  SELECT genre, title, year_text, avg_rating, total_votes,
    CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, total_votes DESC NULLS LAST,
                            title ASC NULLS FIRST, year_text ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT unnest(genres) AS genre, * FROM prof WHERE avg_rating IS NOT NULL))
WHERE rank <= 5"""
)

TOP_VOTED_PER_YEAR_SQL = (
    PROFILE_CTE_SQL
    + """SELECT year_released, rank, title, year_text, total_votes FROM (
  SELECT year_released, title, year_text, total_votes,
    CAST(row_number() OVER (PARTITION BY year_released ORDER BY total_votes DESC,
                            title ASC NULLS FIRST, year_text ASC NULLS FIRST) AS INTEGER) AS rank
  FROM prof WHERE year_released IS NOT NULL AND total_votes IS NOT NULL)
WHERE rank <= 3"""
)

VOTE_WEIGHTED_RATING_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + """,
p AS (
  SELECT title, year_text,
    CASE WHEN regexp_full_match(rating, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(rating AS DECIMAL(4,1)) END AS r,
    CASE WHEN votes IS NULL THEN NULL
         ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(replace(votes, ',', ''), '^[0-9]+'), '') AS BIGINT), 0)
    END AS v
  FROM clean)
SELECT title, year_text,
  CAST(sum(CASE WHEN r IS NOT NULL AND v > 0 THEN r * v END) AS DOUBLE)
    / CAST(sum(CASE WHEN r IS NOT NULL AND v > 0 THEN v END) AS DOUBLE) AS weighted_rating,
  CAST(COALESCE(sum(CASE WHEN r IS NOT NULL AND v > 0 THEN v END), 0) AS BIGINT) AS weighted_votes
FROM p GROUP BY ALL"""
)

GROSS_BY_STATUS_SQL = (
    PROFILE_CTE_SQL
    + """SELECT airing_status, count(*) AS titles,
       count(*) FILTER (WHERE total_numeric_gross > 0 AND title IS NOT NULL AND year_text IS NOT NULL)
         AS grossing_titles,
       CAST(COALESCE(sum(total_numeric_gross) FILTER (WHERE title IS NOT NULL AND year_text IS NOT NULL), 0)
            AS DECIMAL(38,2)) AS total_numeric_gross
FROM prof GROUP BY airing_status"""
)

TITLE_NAME_COLLISIONS_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + """
SELECT title, list_sort(list(year_text)) AS year_texts, CAST(count(*) AS INTEGER) AS works
FROM (SELECT DISTINCT title, year_text FROM clean WHERE title IS NOT NULL AND year_text IS NOT NULL)
GROUP BY title HAVING count(*) >= 2"""
)

GROSS_UNIT_AUDIT_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + """,
f AS (
  SELECT title, year_text,
    CASE WHEN gross IS NULL OR regexp_full_match(gross, 'WS*') THEN 'missing'
         WHEN regexp_full_match(replace(replace(gross, '$', ''), ',', ''), '[0-9]+(\\.[0-9]+)?\\pL+') THEN 'suffixed'
         WHEN regexp_full_match(replace(replace(gross, '$', ''), ',', ''), '[0-9]+(\\.[0-9]+)?') THEN 'plain'
         ELSE 'unreadable' END AS form
  FROM clean)
SELECT form, count(*) AS rows, count(DISTINCT (title, year_text)) AS keys FROM f GROUP BY form""".replace(
        "WS", SQL_WS
    )
)

RATING_HISTOGRAM_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + """
SELECT CASE WHEN regexp_full_match(rating, '[0-9]+(\\.[0-9]+)?')
            THEN CAST(floor(TRY_CAST(rating AS DECIMAL(4,1))) AS INTEGER) END AS bucket,
       count(*) AS rows
FROM clean GROUP BY 1"""
)


def titles_by_person_sql(name: str) -> str:
    """Reference SQL for ``titles_by_person``."""
    n = name.lower().replace("'", "''")
    return (
        PROFILE_CTE_SQL
        + f"""SELECT title, year_text, 'actor' AS role FROM prof
WHERE list_contains(list_transform(actors, lambda x: lower(x)), '{n}')
UNION ALL
SELECT title, year_text, 'director' AS role FROM prof
WHERE list_contains(list_transform(directors, lambda x: lower(x)), '{n}')"""
    )


DUPLICATE_CONTENT_ROWS_SQL = """
SELECT min(scrape_id) AS first_scrape_id, title, year_text, count(*) AS copies
FROM (SELECT DISTINCT * FROM title_scrapes)
GROUP BY title, year_text, genre, rating, one_line, stars, votes, runtime, gross
HAVING count(*) >= 2"""
