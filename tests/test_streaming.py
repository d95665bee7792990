"""Streaming jobs over a feed split into arrival-ordered files, with a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from marquee.plans import build as B
from marquee.plans import catalog as C
from marquee.sources import read_scrapes
from marquee.sources.store import TableStore
from marquee.streaming import scrapes as S
from tests.conftest import data_dir
from tests.oracle import diff, rows_of


@pytest.fixture(scope="module")
def feed():
    """The odd scrape table split into six files in arrival order, with redelivered rows."""
    root = data_dir("odd")
    table = pq.read_table(os.path.join(root, "title_scrapes.parquet")).sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    n = table.num_rows
    cuts = [0] + [n * i // 6 for i in range(1, 6)] + [n]
    for i in range(6):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(folder, f"part-{i:03d}.parquet"))
    # Redeliver the first file's rows once more, later in the feed.
    pq.write_table(table.slice(0, cuts[1]), os.path.join(folder, "part-900.parquet"))
    return root, folder


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_catalog_ingest_survives_restart(spark, feed):
    root, folder = feed
    work = _fresh("catalog")
    store, ckpt = TableStore(spark, work + "/store"), work + "/ckpt"
    # First run takes three files and stops; the restart picks up the rest.
    S.catalog_ingest(S.scrape_stream(spark, folder, max_files_per_trigger=1), store, ckpt).stop()
    first = S.stored_catalog_profile(store).count()
    S.catalog_ingest(S.scrape_stream(spark, folder, max_files_per_trigger=3), store, ckpt)
    got = rows_of(S.stored_catalog_profile(store))
    want = rows_of(C.profile(read_scrapes(spark, root)))
    assert first > 0
    assert not diff(got, want)


def test_dedupe_emits_each_scrape_once_across_restart(spark, feed):
    root, folder = feed
    work = _fresh("dedupe")
    sink, ckpt = work + "/out", work + "/ckpt"
    S.dedupe_scrapes(S.scrape_stream(spark, folder, max_files_per_trigger=2), sink, ckpt)
    S.dedupe_scrapes(S.scrape_stream(spark, folder, max_files_per_trigger=2), sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == out.select("scrape_id").distinct().count()
    assert not diff(rows_of(out), rows_of(read_scrapes(spark, root).distinct()))


def test_running_votes_equal_batch_totals(spark, feed):
    root, folder = feed
    work = _fresh("votes")
    S.running_votes(S.scrape_stream(spark, folder, max_files_per_trigger=2), work + "/out", work + "/ckpt")
    want = rows_of(C.per_title_table(read_scrapes(spark, root), "title_votes"))
    assert not diff(rows_of(S.latest_rows(spark.read.parquet(work + "/out"), C.KEY)), want)


def test_replayed_micro_batch_changes_nothing(spark, feed):
    root, folder = feed
    work = _fresh("replay")
    store, stream = TableStore(spark, work + "/store"), S.scrape_stream(spark, folder)
    S.catalog_ingest(stream, store, work + "/ckpt")
    # A failure between the last write and the query's own record of it.
    (last,) = [n for n in os.listdir(work + "/ckpt/commits") if n.isdigit()]
    for name in (last, f".{last}.crc"):
        os.remove(f"{work}/ckpt/commits/{name}")
    S.catalog_ingest(stream, store, work + "/ckpt")
    assert not diff(rows_of(B.stored_profile(store)), rows_of(C.profile(read_scrapes(spark, root))))


def test_latest_row_of_each_key_counts(spark):
    updates = [("a", 5, 0), ("b", 1, 0), ("a", 4, 1), (None, 2, 1), ("a", 9, 10)]
    got = S.latest_rows(spark.createDataFrame(updates, "k string, n long, epoch int"), ["k"])
    assert sorted(map(tuple, got.collect()), key=str) == [("a", 9), ("b", 1), (None, 2)]


def test_stream_into_a_catalog_that_a_batch_build_filled(spark, feed):
    root, folder = feed
    scrapes = read_scrapes(spark, root)
    work = _fresh("shared")
    store = TableStore(spark, work + "/store")
    B.build_catalog(spark, scrapes.filter("batch_id <= 2"), store)
    S.catalog_ingest(S.scrape_stream(spark, folder), store, work + "/ckpt")
    want = rows_of(C.profile(scrapes))
    assert not diff(rows_of(B.stored_profile(store)), want)
    # Neither a further batch run nor a new stream counts any row twice.
    ids = [r.batch_id for r in scrapes.select("batch_id").distinct().collect()]
    assert not diff(rows_of(B.refresh_catalog(spark, scrapes, store, ids)), want)
    S.catalog_ingest(S.scrape_stream(spark, folder), store, work + "/ckpt-2")
    assert not diff(rows_of(B.stored_profile(store)), want)
