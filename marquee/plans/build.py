"""The whole catalog job: build, store, publish, export, refresh and restart.

The build computes the mergeable key state once, stores it, and derives the
seven per-title tables from the stored copy, so lineage is cut at shared
storage and a lost executor only recomputes from files.  All tables of a run
replace the old ones at once (see ``marquee.sources.store``), so a stopped run
leaves nothing visible.  Each run goes on from the tables that it wrote itself,
whatever other runs put in use meanwhile.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import fold_titles
from marquee.operators.grouping import number_rows
from marquee.plans import reports as R
from marquee.plans.catalog import (
    ALL_PARTS,
    KEY,
    TABLE_COLUMNS,
    finalize,
    key_state,
    merge_states,
)
from marquee.plans.edits import APPLY_TITLE_EDITS_SQL, apply_title_edits
from marquee.schema import TITLE_EDITS_SCHEMA
from marquee.session import materialize
from marquee.sources.crawl_csv import csv_files, parse_files, quarantined, sound_rows
from marquee.sources.csv_export import write_csv
from marquee.sources.store import TableStore

STATE_TABLE = "key_state"
PROFILE_TABLE = "title_profile"
BATCHES_TABLE = "applied_batches"
EDITS_TABLE = "applied_edits"
BATCH_RUNS = "batch runs"
CATALOG_TABLES = list(TABLE_COLUMNS)
REPORTS_TABLE = "published_reports"
# Each report with the per-title tables it reads.
REPORTS = {
    "longest_concluded": (R.longest_concluded, ["airing_years"]),
    "top_grossing_after": (R.top_grossing_after, ["airing_years", "title_gross"]),
    "top_rated_in_genres": (R.top_rated_in_genres, ["airing_years", "title_ratings", "title_genres"]),
    "cast_heavy_titles": (R.cast_heavy_titles, ["title_actors", "title_directors"]),
    "notable_people": (R.notable_people, ["title_actors", "title_directors"]),
    "votes_by_directors": (R.votes_by_directors, ["title_votes", "title_directors"]),
}


def reports(tables: dict[str, DataFrame], options: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """The six reports over the seven per-title tables; ``options`` holds parameters by report."""
    options = options or {}
    return {name: report(*[tables[t] for t in needed], **options.get(name, {})) for name, (report, needed) in REPORTS.items()}


def publish_catalog(spark: SparkSession, store: TableStore, written: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """Let SQL of this session select from the stored tables and reports by name; return the reports.

    The reports are those that the last build published, over the tables as
    they are stored now, or as a run has ``written`` them.  Call it in a new
    session, or to see later changes.
    """
    tables = stored_tables(store, written)
    known = store.current()["tables"] | (written or {})
    definitions = store.read(REPORTS_TABLE, written).collect() if REPORTS_TABLE in known else []
    published = reports(tables, {r.name: json.loads(r.options) for r in definitions})
    for name, df in {**tables, **published}.items():
        df.createOrReplaceTempView(name)
    return published


def report_rows(published: dict[str, DataFrame]) -> DataFrame:
    """The rows of all reports in one table: report, position in the report's order, title, other columns as text."""
    parts = [
        number_rows(df, "position").select(
            F.lit(name).alias("report"),
            "position",
            "title",
            F.array(*[F.col(c).cast("string") for c in df.columns if c != "title"]).alias("details"),
        )
        for name, df in published.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def write_tables(store: TableStore, state: DataFrame, edits: DataFrame | None) -> dict[str, dict]:
    """Write the profile of a stored key state, with curation edits applied, and its seven per-title projections."""
    prof = finalize(state)
    written = {PROFILE_TABLE: store.write(PROFILE_TABLE, prof if edits is None else apply_title_edits(prof, edits))}
    stored = store.read(PROFILE_TABLE, written)
    return written | {name: store.write(name, stored.select(*columns), spread=False) for name, columns in TABLE_COLUMNS.items()}


def write_catalog(store: TableStore, state: DataFrame, edits: DataFrame | None = None) -> dict[str, dict]:
    """Write a key state, then the profile and seven tables derived from the stored copy of it."""
    written = {STATE_TABLE: store.write(STATE_TABLE, state)}
    return written | write_tables(store, store.read(STATE_TABLE, written), edits)


def batches_of(rows: DataFrame, feed: str) -> DataFrame:
    return rows.select("batch_id", F.lit(feed).alias("feed")).distinct()


def fold_rows(store: TableStore, rows: DataFrame, feed: str) -> dict[str, dict]:
    """Merge scraped rows into the stored catalog; return the entries of the written tables.

    A crawl batch belongs to the ``feed`` that first brings rows of it, a stream
    or the batch runs, and rows of it from other feeds are left out.  A feed
    must bring each of its scrape ids in one call only.
    """
    tables = store.current()["tables"]
    edits = store.read(EDITS_TABLE) if EDITS_TABLE in tables else None
    if STATE_TABLE not in tables:
        return write_catalog(store, key_state(rows, ALL_PARTS), edits) | {BATCHES_TABLE: store.write(BATCHES_TABLE, batches_of(rows, feed))}
    owned = store.read(BATCHES_TABLE)
    rows = rows.join(owned.filter(F.col("feed") != feed), "batch_id", "left_anti")
    state = merge_states(store.read(STATE_TABLE), key_state(rows, ALL_PARTS))
    batches = owned.union(batches_of(rows, feed)).distinct()
    return write_catalog(store, state, edits) | {BATCHES_TABLE: store.write(BATCHES_TABLE, batches)}


def stored_tables(store: TableStore, written: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """The seven stored per-title tables, as they are in use or as a run has ``written`` them."""
    return {name: store.read(name, written) for name in CATALOG_TABLES}


def stored_profile(store: TableStore, written: dict[str, dict] | None = None) -> DataFrame:
    """The per-title profile of the stored catalog."""
    return store.read(PROFILE_TABLE, written)


def build_catalog(
    spark: SparkSession,
    scrapes: DataFrame,
    store: TableStore,
    options: dict[str, dict] | None = None,
    fold_keys: bool = False,
) -> DataFrame:
    """Build, store and publish the catalog as ``store_catalog`` does; return the profile."""
    return stored_profile(store, store_catalog(spark, scrapes, store, options, fold_keys))


def store_catalog(
    spark: SparkSession,
    scrapes: DataFrame,
    store: TableStore,
    options: dict[str, dict] | None = None,
    fold_keys: bool = False,
) -> dict[str, dict]:
    """Build and store the seven per-title tables and publish the six reports; return the entries of the written tables.

    ``options`` holds the reports' parameters by name.  They are stored too, so
    that later sessions find the same reports.  With ``fold_keys``, titles that
    differ only in letter case or accents are one work under one spelling; a
    catalog built so can't be refreshed in part, as a new spelling may rename a
    work.  The source DataFrame is only read.  Running the build again, be it
    after a stopped run or a complete one, gives the same tables; they replace
    the old ones and the curation edits applied to them.
    """
    state = key_state(scrapes, ALL_PARTS)
    if fold_keys:
        # Folding one row per key, not per scrape, leaves no title with many rows.
        state = merge_states(fold_titles(materialize(state)))
    written = write_catalog(store, state)
    published = [(name, json.dumps((options or {}).get(name, {}))) for name in REPORTS]
    no_edits = spark.createDataFrame([], TITLE_EDITS_SCHEMA)
    others = {
        BATCHES_TABLE: batches_of(scrapes, BATCH_RUNS),
        EDITS_TABLE: no_edits,
        REPORTS_TABLE: spark.createDataFrame(published, "name string, options string"),
    }
    written |= {name: store.write(name, df) for name, df in others.items()}
    store.replace(written)
    publish_catalog(spark, store, written)
    return written


def build_catalog_from_csv(
    spark: SparkSession,
    path: str,
    store: TableStore,
    quarantine: str,
    options: dict[str, dict] | None = None,
) -> DataFrame:
    """Build and store the catalog from nine-column CSV files; return the profile.

    Every record with nine sound fields counts as one scraped row, even if its
    content repeats.  All others are written to the folder ``quarantine``,
    replacing an earlier run's, with their file, number and raw text.  Name a
    file after its delivery, so that a repeated delivery replaces it.
    """
    # Each record gets its id when it is stored, so later steps see the same one however often they run.
    parsed = materialize(parse_files(csv_files(spark, path)).withColumn("scrape_id", F.monotonically_increasing_id()))
    quarantined(parsed).write.mode("overwrite").parquet(quarantine)
    rows = sound_rows(parsed, "scrape_id").withColumn("batch_id", F.lit(None).cast("long"))
    return build_catalog(spark, rows, store, options)


def refresh_catalog(spark: SparkSession, scrapes: DataFrame, store: TableStore, batch_ids: Iterable[int]) -> DataFrame:
    """Fold the rows of further crawl batches into the stored catalog.

    Only those rows are parsed and aggregated; the state of all other keys is
    merged as it is stored.  Batches that are part of the catalog already are
    skipped, so reapplying a batch changes nothing.
    """
    wanted = {int(b) for b in batch_ids}
    if BATCHES_TABLE in store.current()["tables"]:
        known = store.read(BATCHES_TABLE).filter(F.col("batch_id").isin(list(wanted)))
        wanted -= {row.batch_id for row in known.collect()}
        if not wanted:
            return stored_profile(store)
    written = fold_rows(store, scrapes.filter(F.col("batch_id").isin(list(wanted))), BATCH_RUNS)
    store.replace(written)
    publish_catalog(spark, store, written)
    return stored_profile(store, written)


def apply_edits_to_store(
    spark: SparkSession, store: TableStore, edits: DataFrame, built: dict[str, dict] | None = None
) -> DataFrame:
    """Apply curation edits to the stored catalog, or to the tables that a run has ``built``.

    The edits are stored with it and applied again by later refreshes.
    Overridden keys get their new measures in all seven tables and deleted keys
    leave all of them.  Edits stored before count once, so reapplying them
    leaves the same tables.
    """
    tables = store.current()["tables"] | (built or {})
    if EDITS_TABLE in tables:
        edits = store.read(EDITS_TABLE, tables).unionByName(edits)
    edited = {EDITS_TABLE: store.write(EDITS_TABLE, edits.dropDuplicates(["edit_id"]))}
    written = tables | edited | write_tables(store, store.read(STATE_TABLE, tables), store.read(EDITS_TABLE, edited))
    store.replace(written)
    publish_catalog(spark, store, written)
    return stored_profile(store, written)


def export_results(frames: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each result to its own folder under ``out_dir``, replacing an earlier export; return the folders.

    Parquet keeps every value exactly.  CSV files suit other programs: they
    hold text only, with 'N/A' for a missing rating and '' for other NULLs.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}; expected 'parquet' or 'csv'")
    folders = {name: f"{out_dir.rstrip('/')}/{name}" for name in frames}
    for name, df in frames.items():
        if fmt == "csv":
            unrated = dict.fromkeys(["max_rating", "min_rating", "avg_rating"], "N/A") if name == "title_ratings" else {}
            write_csv(df, folders[name], unrated)
        else:
            df.write.mode("overwrite").parquet(folders[name])
    return folders


def export_catalog(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, options: dict[str, dict] | None = None) -> DataFrame:
    """Write the seven tables and six reports as Parquet folders; report the rows counted in the written files."""
    folders = export_results({**tables, **reports(tables, options)}, out_dir)
    counts = [(name, spark.read.parquet(folder).count()) for name, folder in folders.items()]
    return spark.createDataFrame(counts, "name string, rows bigint")


def snapshot_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Copy a table to a working location that later steps may replace; return the copy."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the six reports over the edited catalog.

_BY_KEY = "title ASC NULLS FIRST, year_text ASC NULLS FIRST"
STORED_REPORTS_SQL_TEMPLATE = f"""WITH edited AS ({APPLY_TITLE_EDITS_SQL}),
listed AS (
  SELECT *, title IS NOT NULL AND year_text IS NOT NULL AS keyed,
    array_to_string(actors, ' , ') AS cast_text, array_to_string(directors, ' , ') AS directors_text,
    array_to_string(genres, ' , ') AS genres_text
  FROM edited
)
SELECT 'longest_concluded' AS report,
  row_number() OVER (ORDER BY year_ended - year_released DESC NULLS LAST, {_BY_KEY}) AS position,
  title, [CAST(year_ended - year_released AS VARCHAR)] AS details
FROM listed WHERE airing_status = 'Series Concluded'
UNION ALL
SELECT * FROM (
  SELECT 'top_grossing_after', row_number() OVER (
      ORDER BY CASE WHEN keyed THEN total_numeric_gross END DESC NULLS LAST, {_BY_KEY}) AS position,
    title, [CAST(year_released AS VARCHAR), CASE WHEN keyed THEN total_gross END]
  FROM listed WHERE year_released > 2012
) WHERE position <= 10
UNION ALL
SELECT 'top_rated_in_genres', row_number() OVER (ORDER BY avg_rating DESC, {_BY_KEY}),
  title, [airing_status, CAST(avg_rating AS VARCHAR), genres_text]
FROM listed WHERE keyed AND airing_status = 'On Going' AND avg_rating IS NOT NULL
  AND len(list_filter(genres, lambda g: lower(g) = 'romance')) > 0 AND len(list_filter(genres, lambda g: lower(g) = 'comedy')) > 0
UNION ALL
SELECT 'cast_heavy_titles', row_number() OVER (ORDER BY len(actors) DESC, len(directors) DESC, {_BY_KEY}),
  title, [CAST(len(actors) AS VARCHAR), CAST(len(directors) AS VARCHAR)]
FROM listed WHERE keyed AND len(directors) >= 1 AND len(actors) >= len(directors) + 4
UNION ALL
SELECT 'notable_people', row_number() OVER (ORDER BY title ASC NULLS FIRST, people ASC), title, [people]
FROM (SELECT title, cast_text AS people FROM listed UNION SELECT title, directors_text FROM listed)
UNION ALL
SELECT 'votes_by_directors', row_number() OVER (ORDER BY total_votes ASC NULLS FIRST, {_BY_KEY}),
  title, [CAST(total_votes AS VARCHAR), directors_text]
FROM listed WHERE keyed AND len(list_filter(directors, lambda d: lower(d) IN (NAMES))) > 0"""


def stored_reports_sql(director_names: Iterable[str]) -> str:
    """Reference SQL for all report rows, with the given director names."""
    names = ", ".join("'" + name.lower().replace("'", "''") + "'" for name in director_names)
    return STORED_REPORTS_SQL_TEMPLATE.replace("NAMES", names)
