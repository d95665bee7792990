"""Stored catalog: reruns, stopped runs, incremental refresh and export round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import build as B
from marquee.plans import catalog as C
from marquee.schema import TITLE_EDITS_SCHEMA
from marquee.sources import read_scrapes
from marquee.sources.store import BUCKETS_CONF, TableStore
from tests.conftest import data_dir
from tests.oracle import diff, rows_of


def _store(spark, prefix):
    return TableStore(spark, tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp"))


@pytest.fixture(scope="module")
def scrapes(spark):
    return read_scrapes(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def expected(spark, scrapes):
    return rows_of(C.profile(scrapes))


def test_build_twice_gives_the_same_tables(spark, scrapes, expected):
    store = _store(spark, "build")
    first = rows_of(B.build_catalog(spark, scrapes, store))
    tables_1 = {n: rows_of(df) for n, df in B.stored_tables(store).items()}
    second = rows_of(B.build_catalog(spark, scrapes, store))
    tables_2 = {n: rows_of(df) for n, df in B.stored_tables(store).items()}
    assert not diff(first, expected) and not diff(second, expected)
    assert all(not diff(tables_1[n], tables_2[n]) for n in tables_1)
    # Both versions of a table stay, and no more.
    assert sorted(os.listdir(f"{store.root}/title_votes")) == ["a", "b"]
    # The six reports are published as views.
    assert spark.table("longest_concluded").count() == spark.table("airing_years").filter(
        F.col("airing_status") == "Series Concluded"
    ).count()


def test_runs_at_the_same_time_keep_their_own_tables(spark, scrapes, expected):
    root = _store(spark, "shared").root
    first, other = TableStore(spark, root), TableStore(spark, root)
    written = B.store_catalog(spark, scrapes, first)
    profile = B.stored_profile(first, written)
    # Another run replaces the catalog twice before the first run's results are read.
    for _ in range(2):
        B.build_catalog(spark, scrapes.filter(F.col("batch_id") <= 2), other)
    assert not diff(rows_of(profile), expected)
    assert not diff(rows_of(B.stored_tables(first, written)["title_votes"]), rows_of(C.per_title_table(scrapes, "title_votes")))
    # The first run goes on from its own tables.
    edits = spark.createDataFrame([], TITLE_EDITS_SCHEMA)
    assert not diff(rows_of(B.apply_edits_to_store(spark, first, edits, written)), expected)
    assert not diff(rows_of(first.read("title_profile")), expected)


def test_a_rerun_replaces_what_a_stopped_run_left(spark, scrapes, expected):
    store = _store(spark, "restart")
    B.build_catalog(spark, scrapes.filter(F.col("batch_id") <= 2), store)
    store.write("airing_years", scrapes.select("title", "year_text").limit(3))
    # Readers still see the complete older table, not the stopped run's rows.
    assert store.read("airing_years").count() > 3
    assert not diff(rows_of(B.build_catalog(spark, scrapes, store)), expected)
    assert not diff(rows_of(spark.read.parquet(store.current()["tables"]["airing_years"]["folder"])), rows_of(C.airing_years(scrapes)))
    assert not diff(rows_of(store.read("title_votes")), rows_of(C.per_title_table(scrapes, "title_votes")))


def test_incremental_refresh_is_idempotent(spark, scrapes, expected):
    store = _store(spark, "refresh")
    ids = sorted(r.batch_id for r in scrapes.select("batch_id").distinct().collect())
    B.refresh_catalog(spark, scrapes, store, ids[:2])
    part = rows_of(B.refresh_catalog(spark, scrapes, store, ids[:2]))
    assert not diff(part, rows_of(C.profile(scrapes.filter(F.col("batch_id").isin(ids[:2])))))
    B.refresh_catalog(spark, scrapes, store, ids[2:])
    final = rows_of(B.refresh_catalog(spark, scrapes, store, ids))
    assert not diff(final, expected)


def test_export_round_trip_keeps_every_value(spark, scrapes):
    store = _store(spark, "export")
    B.build_catalog(spark, scrapes, store)
    tables = B.stored_tables(store)
    out = tempfile.mkdtemp(prefix="run-export-", dir="/tmp")
    report = {r.name: r.rows for r in B.export_catalog(spark, tables, out).collect()}
    frames = {**tables, **B.reports(tables)}
    assert set(report) == set(frames) and len(report) == 13
    for name, df in frames.items():
        back = spark.read.parquet(f"{out}/{name}")
        assert report[name] == df.count()
        assert not diff(rows_of(back), rows_of(df))
    # A second export replaces the first.
    again = {r.name: r.rows for r in B.export_catalog(spark, tables, out).collect()}
    assert again == report


def test_edits_upsert_into_stored_tables(spark, scrapes):
    from marquee.plans.edits import apply_title_edits
    from marquee.sources import read_title_edits

    edits = read_title_edits(spark, data_dir("odd"))
    store = _store(spark, "edits")
    B.build_catalog(spark, scrapes, store)
    want = rows_of(apply_title_edits(C.profile(scrapes), edits))
    once = rows_of(B.apply_edits_to_store(spark, store, edits))
    twice = rows_of(B.apply_edits_to_store(spark, store, edits))
    assert not diff(once, want) and not diff(twice, want)
    votes = rows_of(store.read("title_votes"))
    assert not diff(votes, [(r[0], r[1], r[10]) for r in want])


def test_reports_join_stored_tables_without_a_shuffle(spark, scrapes):
    store = _store(spark, "buckets")
    B.build_catalog(spark, scrapes, store)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        found = B.reports(B.stored_tables(store))
        for name in ("top_grossing_after", "top_rated_in_genres", "cast_heavy_titles", "votes_by_directors"):
            plan = found[name]._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan
            assert "hashpartitioning" not in plan, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_refresh_keeps_the_bucket_count_of_the_store(spark, scrapes, expected):
    store = _store(spark, "resized")
    ids = sorted(r.batch_id for r in scrapes.select("batch_id").distinct().collect())
    before = spark.conf.get(BUCKETS_CONF, None)
    try:
        spark.conf.set(BUCKETS_CONF, "8")
        B.refresh_catalog(spark, scrapes, store, ids[:1])
        spark.conf.set(BUCKETS_CONF, "13")
        assert not diff(rows_of(B.refresh_catalog(spark, scrapes, store, ids[1:])), expected)
    finally:
        spark.conf.unset(BUCKETS_CONF) if before is None else spark.conf.set(BUCKETS_CONF, before)


def test_refresh_keeps_edits(spark, scrapes):
    from marquee.plans.edits import apply_title_edits
    from marquee.sources import read_title_edits

    edits = read_title_edits(spark, data_dir("odd"))
    store = _store(spark, "edited")
    ids = sorted(r.batch_id for r in scrapes.select("batch_id").distinct().collect())
    B.refresh_catalog(spark, scrapes, store, ids[:2])
    B.apply_edits_to_store(spark, store, edits)
    got = rows_of(B.refresh_catalog(spark, scrapes, store, ids[2:]))
    assert not diff(got, rows_of(apply_title_edits(C.profile(scrapes), edits)))
