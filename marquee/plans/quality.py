"""Data-quality checks on the scraped rows and the crawl batches that delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.catalog import CLEAN_ROWS_SQL, SQL_WS, clean_key
from marquee.schema import KEY, RAW_TEXT_COLUMNS

_BLANK = r"(?U)^\s*$"


def _present(c):
    return c.isNotNull() & (c != "")


def scrape_flags(scrapes_once: DataFrame) -> DataFrame:
    """One row per (scrape id, reason) for rows that cannot be read cleanly.

    Reasons: a missing title; a rating that is not a decimal between 0 and 10;
    votes or earnings text that does not start with a digit once separators
    are removed.  ``value`` holds the offending raw text.
    """
    title, rating, votes, gross = (F.col(c) for c in ("title", "rating", "votes", "gross"))
    rating_ok = rating.rlike(r"^[0-9]+(\.[0-9]+)?\z") & (rating.try_cast("double") <= 10)
    checks = [
        ("missing_title", title.isNull() | title.rlike(_BLANK), title),
        ("bad_rating", _present(rating) & ~F.coalesce(rating_ok, F.lit(False)), rating),
        ("bad_votes", _present(votes) & ~F.translate(votes, ",", "").rlike("^[0-9]"), votes),
        ("bad_gross", _present(gross) & ~F.translate(gross, "$,", "").rlike("^[0-9]"), gross),
    ]
    flags = F.array(
        *[F.when(cond, F.struct(F.lit(reason).alias("reason"), val.alias("value"))) for reason, cond, val in checks]
    )
    return scrapes_once.select("scrape_id", F.inline(F.array_compact(flags)))


def scrape_quality_profile(scrapes_once: DataFrame) -> DataFrame:
    """Per raw text column: rows, NULLs, blanks and exact distinct non-NULL values.

    The columns are unpivoted to (column, value) and counted per distinct value
    first, so each column's distinct count is spread over many tasks.
    """
    stacked = scrapes_once.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_TEXT_COLUMNS])
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value").rlike(_BLANK), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def validate_crawl_batches(batches: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Declared versus received row counts per crawl batch."""
    received = (
        scrapes.select("batch_id", "scrape_id")
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("received_rows"))
    )
    j = batches.join(received, "batch_id", "left")
    got = F.coalesce(F.col("received_rows"), F.lit(0)).cast("long")
    return j.select(
        "batch_id",
        "status",
        "declared_rows",
        got.alias("received_rows"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == got).alias("matches"),
    )


def batch_ingest_summary(scrapes: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Per received batch: rows, redeliveries, late rows, distinct keys and time bounds.

    Copies are collapsed per (batch, scrape id) first, with their multiplicity,
    so the per-batch step only counts distinct scrape ids.
    """
    late = F.col("received_at") > F.col("scraped_at") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    rows = clean_key(scrapes).select(
        "batch_id", "scrape_id", "scraped_at", "received_at", late.alias("_late"),
        F.struct(*KEY).alias("_k"),
    )
    per_scrape = rows.groupBy("batch_id", "scrape_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("_late").alias("_late"),
        F.first("_k").alias("_k"),
        F.min("scraped_at").alias("_s"),
        F.max("received_at").alias("_r"),
    )
    return per_scrape.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        F.count_distinct("_k").alias("distinct_keys"),
        F.min("_s").alias("first_scraped_at"),
        F.max("_r").alias("last_received_at"),
    )


def late_scrape_rows(scrapes_once: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Rows received more than the threshold after they were scraped, with the delay in seconds."""
    lateness_us = F.unix_micros("received_at") - F.unix_micros("scraped_at")
    return scrapes_once.filter(lateness_us > threshold_hours * 3600 * 1_000_000).select(
        "scrape_id",
        "batch_id",
        "scraped_at",
        "received_at",
        F.floor(lateness_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

VALIDATE_SCRAPES_SQL = """
WITH s AS (SELECT DISTINCT * FROM title_scrapes)
SELECT scrape_id, 'missing_title' AS reason, title AS value FROM s
  WHERE title IS NULL OR regexp_full_match(title, 'WS*')
UNION ALL
SELECT scrape_id, 'bad_rating', rating FROM s
  WHERE rating IS NOT NULL AND rating <> ''
    AND NOT COALESCE(regexp_full_match(rating, '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(rating AS DOUBLE) <= 10, false)
UNION ALL
SELECT scrape_id, 'bad_votes', votes FROM s
  WHERE votes IS NOT NULL AND votes <> '' AND NOT regexp_matches(replace(votes, ',', ''), '^[0-9]')
UNION ALL
SELECT scrape_id, 'bad_gross', gross FROM s
  WHERE gross IS NOT NULL AND gross <> ''
    AND NOT regexp_matches(replace(replace(gross, '$', ''), ',', ''), '^[0-9]')""".replace("WS", SQL_WS)

SCRAPE_QUALITY_PROFILE_SQL = (
    "WITH s AS (SELECT DISTINCT * FROM title_scrapes)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE regexp_full_match({c}, 'WS*')) AS blanks, count(DISTINCT {c}) AS distinct_values
FROM s"""
        for c in RAW_TEXT_COLUMNS
    ).replace("WS", SQL_WS)
)

VALIDATE_CRAWL_BATCHES_SQL = """
SELECT b.batch_id, b.status, b.declared_rows, COALESCE(r.n, 0) AS received_rows,
       CASE WHEN b.declared_rows IS NULL THEN NULL ELSE b.declared_rows = COALESCE(r.n, 0) END AS matches
FROM crawl_batches b
LEFT JOIN (SELECT batch_id, count(DISTINCT scrape_id) AS n FROM title_scrapes GROUP BY batch_id) r
  ON r.batch_id = b.batch_id"""

BATCH_INGEST_SUMMARY_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + """
SELECT t.batch_id, count(DISTINCT t.scrape_id) AS rows,
  count(*) - count(DISTINCT t.scrape_id) AS redelivered,
  count(DISTINCT t.scrape_id) FILTER (WHERE t.received_at > t.scraped_at + INTERVAL 6 HOURS) AS late_rows,
  (SELECT count(DISTINCT (c.title, c.year_text)) FROM clean c WHERE c.batch_id = t.batch_id) AS distinct_keys,
  min(t.scraped_at) AS first_scraped_at, max(t.received_at) AS last_received_at
FROM title_scrapes t GROUP BY t.batch_id"""
)

LATE_SCRAPE_ROWS_SQL = """
SELECT DISTINCT scrape_id, batch_id, scraped_at, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(scraped_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM title_scrapes
WHERE epoch_us(received_at) - epoch_us(scraped_at) > 21600000000"""
