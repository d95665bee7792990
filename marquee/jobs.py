"""Runnable jobs: each reads the raw tables from a folder and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` is a folder holding the
raw Parquet tables (``title_scrapes.parquet`` and friends).  Jobs that store
results write them under the session's shared store folder (see
``marquee.session``).  Only small summaries are collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning as O
from marquee.plans import analytics as A
from marquee.plans import build as B
from marquee.plans import catalog as C
from marquee.plans import edits as Ed
from marquee.plans import listings as L
from marquee.plans import models as M
from marquee.plans import people as P
from marquee.plans import quality as Q
from marquee.plans import reports as R
from marquee.plans import similarity as Sim
from marquee.plans import spelling as Sp
from marquee.session import checkpoint_root, materialize, new_run_id, store_dir
from marquee.streaming import scrapes as S
from marquee.sources import read_crawl_batches, read_crawl_files, read_scrapes, read_title_edits, read_title_entries
from marquee.sources.tables import table_path
from marquee.sources.crawl_csv import ingest_crawl_files as parse_crawl_files
from marquee.sources.csv_export import read_csv_records
from marquee.sources.store import TableStore

# Names used by the person-centred reports over the bundled catalog.
DEFAULT_DIRECTORS = ("Marisol Quenby", "Tavin Oakhurst")
REPORT_OPTIONS = {"votes_by_directors": {"names": DEFAULT_DIRECTORS}}
DEFAULT_PERSON = "Ines de Valcourt"
DEFAULT_START = "Marisol Quenby"
DEFAULT_SEARCH_TERM = "harbor"
# Arrival-time window compared by the change report.
DEFAULT_CHANGE_WINDOW = ("2026-03-01 00:00:00", "2026-04-01 00:00:00")


def _profile(spark: SparkSession, root: str, parts=C.ALL_PARTS) -> DataFrame:
    return C.finalize(C.key_state(read_scrapes(spark, root), parts))


def _shared_profile(spark: SparkSession, root: str, parts=C.ALL_PARTS) -> DataFrame:
    """The profile computed once and written, for jobs that join several of its tables.

    Each projection prunes different measures and receives different pushed
    filters, so without this the raw table would be scanned once per table.
    """
    return materialize(_profile(spark, root, parts))


def _table(prof: DataFrame, name: str) -> DataFrame:
    return prof.select(*C.TABLE_COLUMNS[name])


# --- cleaning and the seven per-title tables -------------------------------


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_titles(read_scrapes(spark, root))


def airing_years(spark: SparkSession, root: str) -> DataFrame:
    return C.airing_years(read_scrapes(spark, root))


def title_ratings(spark: SparkSession, root: str) -> DataFrame:
    return C.per_title_table(read_scrapes(spark, root), "title_ratings")


def title_actors(spark: SparkSession, root: str) -> DataFrame:
    return C.per_title_table(read_scrapes(spark, root), "title_actors")


def title_directors(spark: SparkSession, root: str) -> DataFrame:
    return C.per_title_table(read_scrapes(spark, root), "title_directors")


def title_votes(spark: SparkSession, root: str) -> DataFrame:
    return C.per_title_table(read_scrapes(spark, root), "title_votes")


def title_gross(spark: SparkSession, root: str) -> DataFrame:
    return C.per_title_table(read_scrapes(spark, root), "title_gross")


def title_genres(spark: SparkSession, root: str) -> DataFrame:
    return C.per_title_table(read_scrapes(spark, root), "title_genres")


def ratings_display(spark: SparkSession, root: str) -> DataFrame:
    return C.ratings_display(title_ratings(spark, root))


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """The per-title profile without storing anything."""
    return C.profile(read_scrapes(spark, root))


# --- reports ----------------------------------------------------------------


def longest_concluded(spark: SparkSession, root: str) -> DataFrame:
    return R.longest_concluded(airing_years(spark, root))


def top_grossing_after(spark: SparkSession, root: str) -> DataFrame:
    prof = _shared_profile(spark, root, ("gross",))
    return R.top_grossing_after(_table(prof, "airing_years"), _table(prof, "title_gross"))


def top_rated_in_genres(spark: SparkSession, root: str) -> DataFrame:
    prof = _shared_profile(spark, root, ("ratings", "genres"))
    return R.top_rated_in_genres(
        _table(prof, "airing_years"), _table(prof, "title_ratings"), _table(prof, "title_genres")
    )


def cast_heavy_titles(spark: SparkSession, root: str) -> DataFrame:
    prof = _shared_profile(spark, root, ("actors", "directors"))
    return R.cast_heavy_titles(_table(prof, "title_actors"), _table(prof, "title_directors"))


def notable_people(spark: SparkSession, root: str) -> DataFrame:
    prof = _shared_profile(spark, root, ("actors", "directors"))
    return R.notable_people(_table(prof, "title_actors"), _table(prof, "title_directors"))


def votes_by_directors(spark: SparkSession, root: str) -> DataFrame:
    prof = _shared_profile(spark, root, ("votes", "directors"))
    return R.votes_by_directors(
        _table(prof, "title_votes"), _table(prof, "title_directors"), DEFAULT_DIRECTORS
    )


def search_titles(spark: SparkSession, root: str) -> DataFrame:
    return R.search_titles(airing_years(spark, root), DEFAULT_SEARCH_TERM)


def filter_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose year text reads like a concluded span, e.g. '(2010-2015)'."""
    return R.filter_by_pattern(clean_titles(spark, root), "%(____-____)%")


# --- row-level cleaning operators -------------------------------------------


def split_credits(spark: SparkSession, root: str) -> DataFrame:
    return O.split_credits(clean_titles(spark, root))


def blank_mislabeled_roles(spark: SparkSession, root: str) -> DataFrame:
    return O.blank_mislabeled_roles(split_credits(spark, root))


def strip_role_labels(spark: SparkSession, root: str) -> DataFrame:
    return O.strip_role_labels(blank_mislabeled_roles(spark, root))


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """The credits text with every Unicode whitespace character deleted."""
    return O.strip_whitespace_column(clean_titles(spark, root), "stars", "all")


def dedupe_tokens(spark: SparkSession, root: str) -> DataFrame:
    return O.dedupe_tokens(clean_titles(spark, root), "genre")


def split_camel_case(spark: SparkSession, root: str) -> DataFrame:
    return O.split_camel_case_names(read_scrapes(spark, root))


def concat_distinct_credits(spark: SparkSession, root: str) -> DataFrame:
    return O.concat_distinct_credits(read_scrapes(spark, root))


def fold_title_keys(spark: SparkSession, root: str) -> DataFrame:
    return O.fold_title_keys(C.clean_key(read_scrapes(spark, root).select(*C.KEY)))


def dedupe_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    return O.dedupe_raw_rows(read_scrapes(spark, root))


# --- analyses ----------------------------------------------------------------


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_rating_stats(_profile(spark, root, ("ratings", "votes", "genres")))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_cooccurrence(title_genres(spark, root))


def director_filmography(spark: SparkSession, root: str) -> DataFrame:
    return A.director_filmography(_profile(spark, root, ("ratings", "votes", "directors")))


def actor_filmography(spark: SparkSession, root: str) -> DataFrame:
    return A.actor_filmography(_profile(spark, root, ("ratings", "votes", "actors")))


def _credits(spark: SparkSession, root: str) -> DataFrame:
    return C.key_state(read_scrapes(spark, root), ("actors", "directors"))


def actor_director_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.actor_director_pairs(_credits(spark, root))


def co_star_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.co_star_pairs(title_actors(spark, root))


def releases_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.releases_by_year(airing_years(spark, root))


def top_titles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return A.top_titles_per_genre(_profile(spark, root, ("ratings", "votes", "genres")))


def top_voted_per_year(spark: SparkSession, root: str) -> DataFrame:
    return A.top_voted_per_year(_profile(spark, root, ("votes",)))


def vote_weighted_rating(spark: SparkSession, root: str) -> DataFrame:
    return A.vote_weighted_rating(read_scrapes(spark, root))


def approx_distinct_people_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_people_per_genre(_profile(spark, root, ("actors", "directors", "genres")))


def approx_rating_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_rating_quantiles_by_genre(_profile(spark, root, ("ratings", "genres")))


def approx_top_people(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_top_people(_credits(spark, root))


def sample_titles_by_status(spark: SparkSession, root: str) -> DataFrame:
    return A.sample_titles_by_status(airing_years(spark, root))


def approx_distinct_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_keys_per_day(read_scrapes(spark, root))


def gross_by_status(spark: SparkSession, root: str) -> DataFrame:
    prof = _shared_profile(spark, root, ("gross",))
    return A.gross_by_status(_table(prof, "airing_years"), _table(prof, "title_gross"))


def title_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return A.title_name_collisions(C.clean_key(read_scrapes(spark, root).select(*C.KEY)))


def gross_unit_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.gross_unit_audit(clean_titles(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.rating_histogram(clean_titles(spark, root))


def titles_by_person(spark: SparkSession, root: str) -> DataFrame:
    return A.titles_by_person(_credits(spark, root), DEFAULT_PERSON)


def duplicate_content_rows(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_content_rows(A.one_per_scrape(read_scrapes(spark, root)))


# --- titles over time ---------------------------------------------------------


def current_title_listings(spark: SparkSession, root: str) -> DataFrame:
    return L.current_title_listings(read_scrapes(spark, root))


def title_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return L.title_monthly_trend(read_scrapes(spark, root))


def review_title_edits(spark: SparkSession, root: str) -> DataFrame:
    return L.review_title_edits(read_title_edits(spark, root), read_scrapes(spark, root))


# --- data quality ------------------------------------------------------------


def scrape_flags(spark: SparkSession, root: str) -> DataFrame:
    return Q.scrape_flags(A.one_per_scrape(read_scrapes(spark, root)))


def validate_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """Flag unreadable scrape rows and store them as the quarantine table; returns the flags.

    Flagging only adds a table: the catalog jobs still read every scraped row.
    """
    out = store_dir(spark, "quarantine", "title_scrapes")
    scrape_flags(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scrape_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.scrape_quality_profile(A.one_per_scrape(read_scrapes(spark, root)))


def validate_crawl_batches(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_crawl_batches(read_crawl_batches(spark, root), read_scrapes(spark, root))


def batch_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.batch_ingest_summary(read_scrapes(spark, root))


def late_scrape_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_scrape_rows(A.one_per_scrape(read_scrapes(spark, root)))


# --- curation edits and change tracking -------------------------------------


def apply_title_edits(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalog, then apply the edit feed to the stored tables; returns the edited profile."""
    return _edited_catalog(spark, root, catalog_store(spark))


def _edited_catalog(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    built = B.store_catalog(spark, read_scrapes(spark, root), store, REPORT_OPTIONS)
    return B.apply_edits_to_store(spark, store, read_title_edits(spark, root), built)


def title_edit_history(spark: SparkSession, root: str) -> DataFrame:
    return Ed.title_edit_history(read_title_edits(spark, root))


def catalog_changes_since(spark: SparkSession, root: str) -> DataFrame:
    t1, t2 = DEFAULT_CHANGE_WINDOW
    return Ed.catalog_changes_since(read_scrapes(spark, root), t1, t2)


# --- the whole job and its sinks ---------------------------------------------


def catalog_store(spark: SparkSession) -> TableStore:
    """The shared store that holds the published catalog tables."""
    return TableStore(spark, store_dir(spark, "catalog"))


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and publish the catalog; returns one profile row per key."""
    return B.build_catalog(spark, read_scrapes(spark, root), catalog_store(spark), REPORT_OPTIONS)


def _built_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Build the catalog and return the seven tables as this build wrote them."""
    store = catalog_store(spark)
    return B.stored_tables(store, B.store_catalog(spark, read_scrapes(spark, root), store, REPORT_OPTIONS))


def export_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalog, then export its thirteen results as Parquet folders."""
    tables = _built_tables(spark, root)
    return B.export_catalog(spark, tables, store_dir(spark, "export"), REPORT_OPTIONS)


def export_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalog, export its thirteen results as CSV files, and return the records read back from them, in order."""
    tables = _built_tables(spark, root)
    folders = B.export_results({**tables, **B.reports(tables, REPORT_OPTIONS)}, store_dir(spark, "export_csv"), "csv")
    parts = [read_csv_records(spark, folder).withColumn("name", F.lit(name)) for name, folder in folders.items()]
    return reduce(DataFrame.unionAll, parts).orderBy("name", "file_id", "record_no").select("name", "fields")


def build_folded_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build and store a catalog in which titles that differ only in letter case or accents are one work."""
    store = TableStore(spark, store_dir(spark, "folded_catalog"))
    return B.build_catalog(spark, read_scrapes(spark, root), store, REPORT_OPTIONS, fold_keys=True)


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """Build a catalog and edit it, then read all six reports by name in a new session that shares only the storage.

    It has a folder of its own, so that no other build replaces it before the new session reads.
    """
    folder = store_dir(spark, "reported_catalog", new_run_id())
    _edited_catalog(spark, root, TableStore(spark, folder))
    later = spark.newSession()
    B.publish_catalog(later, TableStore(later, folder))
    return B.report_rows({name: later.table(name) for name in B.REPORTS})


def snapshot_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """A working copy of the scraped table that later steps may replace."""
    return B.snapshot_table(spark, read_scrapes(spark, root), store_dir(spark, "working", "title_scrapes"))


# --- ingest ----------------------------------------------------------------------


def ingest_crawl_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse delivered CSV files; store parsed rows and quarantined records; return the rows."""
    rows, quarantine = parse_crawl_files(read_crawl_files(spark, root))
    out = store_dir(spark, "ingest")
    rows.write.mode("overwrite").parquet(f"{out}/crawl_rows")
    quarantine.write.mode("overwrite").parquet(f"{out}/crawl_quarantine")
    return spark.read.parquet(f"{out}/crawl_rows")


# --- streaming ------------------------------------------------------------------
#
# Each call starts a fresh query over the scrape table with its own checkpoint
# and sink, runs until the available rows are processed, and returns the sink.


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_id()
    return store_dir(spark, "streams", name, run), f"{checkpoint_root(spark).rstrip('/')}/marquee/{name}/{run}"


def _scrape_feed(spark: SparkSession, root: str) -> DataFrame:
    """The scrape table as a stream, be it one file or a folder of part files."""
    path = table_path(root, "title_scrapes")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(target).isDirectory():
        return S.scrape_stream(spark, path)
    return S.scrape_stream(spark, root, file_glob=target.getName())


def stream_dedupe_scrapes(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "dedupe")
    S.dedupe_scrapes(_scrape_feed(spark, root), out, ckpt)
    return spark.read.parquet(out)


def stream_running_votes(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "running_votes")
    S.running_votes(_scrape_feed(spark, root), out, ckpt)
    return S.latest_rows(spark.read.parquet(out), C.KEY)


def stream_catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "catalog")
    store = TableStore(spark, out)
    S.catalog_ingest(_scrape_feed(spark, root), store, ckpt)
    return S.stored_catalog_profile(store)


def stream_scrape_volume(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "volume")
    S.scrape_volume(_scrape_feed(spark, root), f"{out}/hours", f"{out}/late_rows", ckpt)
    hours = S.latest_rows(spark.read.parquet(f"{out}/hours"), ["window_start"])
    return hours.select("window_start", "window_end", "scrapes", "rated")


def stream_hot_titles_daily(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "hot_titles")
    S.hot_titles_daily(_scrape_feed(spark, root), out, ckpt)
    return S.top_daily(S.latest_rows(spark.read.parquet(out), ["day", *C.KEY]))


# --- the co-credit graph ---------------------------------------------------------


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return P.collaboration_components(materialize(_credits(spark, root)))


def people_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return P.people_pagerank(materialize(_credits(spark, root)))


def degrees_from_person(spark: SparkSession, root: str) -> DataFrame:
    return P.degrees_from_person(materialize(_credits(spark, root)), DEFAULT_START)


def unify_person_names(spark: SparkSession, root: str) -> DataFrame:
    return P.unify_person_names(_credits(spark, root))


# --- models ----------------------------------------------------------------------


def predict_rating(spark: SparkSession, root: str) -> DataFrame:
    return M.predict_rating(catalog_profile(spark, root))


def predict_genres_from_synopsis(spark: SparkSession, root: str) -> DataFrame:
    return M.predict_genres_from_synopsis(read_scrapes(spark, root), title_genres(spark, root))


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return Sim.near_duplicate_titles(title_actors(spark, root))


def title_clusters(spark: SparkSession, root: str) -> DataFrame:
    return Sim.title_clusters(_profile(spark, root, ("ratings", "votes", "gross", "genres")))


def synopsis_topics(spark: SparkSession, root: str) -> DataFrame:
    return Sim.synopsis_topics(read_scrapes(spark, root))


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    scrapes = read_scrapes(spark, root)
    return Sim.similar_titles(C.finalize(C.key_state(scrapes, ("actors", "directors", "genres"))), scrapes)


def title_spelling_clusters(spark: SparkSession, root: str) -> DataFrame:
    return Sp.title_spelling_clusters(C.clean_key(read_scrapes(spark, root).select(*C.KEY)))


def match_title_entries(spark: SparkSession, root: str) -> DataFrame:
    """The catalog works that members mean by the titles they typed."""
    return Sp.match_title_entries(read_title_entries(spark, root), title_votes(spark, root))
