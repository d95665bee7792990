"""Streaming jobs over scraped rows as they arrive.

The feed is a folder of Parquet files read with the declared schema.
Redelivered rows share a scrape id and every value, so streaming
de-duplication on the scrape id passes each row on once; its state lives in
the query's checkpoint, so a stop and restart neither loses nor repeats rows.

Results that change over time are written as updates: each micro-batch puts the
rows that it changes into a folder of its own, and a reader takes the latest row
of each key.  A micro-batch replayed after a failure writes its folder again, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import is_decimal_text, vote_count
from marquee.functions.parse import utc_day
from marquee.operators.grouping import top_n_per_group
from marquee.plans.build import fold_rows, stored_profile
from marquee.plans.catalog import KEY, clean_key
from marquee.schema import SCRAPES_SCHEMA
from marquee.session import materialize
from marquee.sources.store import TableStore

DEFAULT_LATENESS = "24 hours"
_LATE_US = 24 * 3600 * 1_000_000


def scrape_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Scraped rows of the Parquet files arriving in ``folder``, as a stream."""
    reader = spark.readStream.schema(SCRAPES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str, available_now: bool):
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _write_updates(counts: DataFrame, sink: str, checkpoint: str, available_now: bool):
    """Write the rows that each micro-batch changes to its own folder of the table at ``sink``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def latest_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key in a table of updates."""
    values = [name for name in updates.columns if name not in (*keys, "epoch")]
    newest = updates.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{name}") for name in values])


def _late(us_limit: int = _LATE_US):
    return (F.unix_micros("received_at") - F.unix_micros("scraped_at")) > us_limit


# --- exactly-once pass-through ---------------------------------------------------


def dedupe_scrapes(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append each distinct scrape id once to a Parquet table at ``sink``."""
    return _run(
        stream.dropDuplicates(["scrape_id"]).writeStream.format("parquet").outputMode("append").option("path", sink),
        checkpoint,
        available_now,
    )


# --- running vote totals ----------------------------------------------------------


def running_votes(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep per-key vote totals as a table of updates at ``sink``, with the changed keys of each micro-batch."""
    rows = clean_key(stream.dropDuplicates(["scrape_id"])).select(*KEY, vote_count(F.col("votes")).alias("v"))
    totals = rows.groupBy(*KEY).agg(F.sum("v").alias("total_votes"))
    return _write_updates(totals, sink, checkpoint, available_now)


# --- the whole catalog --------------------------------------------------------------


def catalog_ingest(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Maintain the catalog's key state and seven tables from the stream.

    Each micro-batch's new rows become a key state that is merged into the
    stored one; late rows simply update their keys.  The whole catalog is
    written anew each time, so let micro-batches be large.  Batch runs and
    other streams may feed the same store: a crawl batch counts for the first
    that brings it.
    """

    def fold(batch: DataFrame, epoch_id: int) -> None:
        # Replayed rows must be read too, as the stream keeps its own record of scrape ids while they pass.
        rows = materialize(batch)
        if store.current()["streams"].get(checkpoint, -1) < epoch_id:
            store.replace(fold_rows(store, rows, checkpoint), {checkpoint: epoch_id})

    return _run(stream.dropDuplicates(["scrape_id"]).writeStream.foreachBatch(fold), checkpoint, available_now)


def stored_catalog_profile(store: TableStore) -> DataFrame:
    return stored_profile(store)


# --- hourly volume with a late side output -----------------------------------------


def scrape_volume(
    stream: DataFrame,
    sink: str,
    late_sink: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Hourly on-time scrape counts by scrape time; rows over a day late go to ``late_sink``.

    Two queries share the source: one appends late rows (de-duplicated) to the
    side table, the other counts on-time rows per hour.  The event-time
    watermark of one allowed lateness finalizes windows and bounds the state;
    on-time rows are never behind it when the feed arrives in order.  Changed
    windows are written as updates at ``sink``.
    """
    late_q = _run(
        stream.filter(_late())
        .dropDuplicates(["scrape_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", late_sink),
        checkpoint + "/late",
        available_now,
    )
    on_time = (
        stream.filter(~_late())
        .withWatermark("scraped_at", DEFAULT_LATENESS)
        .dropDuplicatesWithinWatermark(["scrape_id"])
    )
    counts = on_time.groupBy(F.window("scraped_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.count(F.when(is_decimal_text(F.col("rating")), 1)).alias("rated"),
    )
    counts = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "scrapes", "rated"
    )

    return _write_updates(counts, sink, checkpoint + "/volume", available_now), late_q


# --- daily hot titles -------------------------------------------------------------------


def hot_titles_daily(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Per-day scrape counts per key from on-time rows, as a table of updates at ``sink``."""
    on_time = (
        stream.filter(~_late())
        .withWatermark("scraped_at", DEFAULT_LATENESS)
        .dropDuplicatesWithinWatermark(["scrape_id"])
    )
    counts = (
        clean_key(on_time)
        .groupBy(F.window("scraped_at", "1 day"), *KEY)
        .agg(F.count(F.lit(1)).alias("scrapes"))
        .select(utc_day(F.col("window.start")).alias("day"), *KEY, "scrapes")
    )
    return _write_updates(counts, sink, checkpoint, available_now)


def top_daily(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most scraped keys per day, ties by title then year text with NULL first."""
    order = [F.col("scrapes").desc(), F.col("title").asc_nulls_first(), F.col("year_text").asc_nulls_first()]
    top = top_n_per_group(counts, ["day"], order, n, salt_cols=KEY)
    return top.select("day", "rank", *KEY, "scrapes")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the final results after the whole feed.

SCRAPE_VOLUME_SQL = """
WITH s AS (SELECT DISTINCT * FROM title_scrapes
           WHERE epoch_us(received_at) - epoch_us(scraped_at) <= 86400000000)
SELECT time_bucket(INTERVAL 1 HOUR, scraped_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, scraped_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS scrapes,
       count(*) FILTER (WHERE regexp_full_match(rating, '[0-9]+(\\.[0-9]+)?')) AS rated
FROM s GROUP BY 1, 2"""

HOT_TITLES_DAILY_SQL = """
WITH s AS (SELECT DISTINCT scrape_id, scraped_at, trim(title, ' ') AS title,
                  replace(year_text, '–', '-') AS year_text
           FROM title_scrapes
           WHERE epoch_us(received_at) - epoch_us(scraped_at) <= 86400000000),
c AS (SELECT CAST(scraped_at AS DATE) AS day, title, year_text, count(*) AS scrapes FROM s GROUP BY ALL)
SELECT day, rank, title, year_text, scrapes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY scrapes DESC, title ASC NULLS FIRST,
                                    year_text ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
WHERE rank <= 10"""
