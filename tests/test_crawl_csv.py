"""Crawl CSV parsing against Python's csv module, on made-up files and the bundled ones."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans.build import build_catalog_from_csv, stored_tables
from marquee.plans.catalog import TABLE_COLUMNS, profile
from marquee.schema import CRAWL_FILES_SCHEMA, RAW_TEXT_COLUMNS
from marquee.sources import read_crawl_files, read_titles_csv
from marquee.sources.crawl_csv import ingest_crawl_files
from marquee.sources.store import TableStore
from tests.conftest import data_dir

HEADER = "MOVIES,YEAR,GENRE,RATING,ONE-LINE,STARS,VOTES,RunTime,Gross"


def _expected(bodies: dict[int, str]):
    good, bad = {}, {}
    for fid, body in bodies.items():
        if body.startswith("﻿"):
            body = body[1:]
        recs = list(csv.reader(io.StringIO(body, newline="")))
        for i, rec in enumerate(recs[1:], start=1):
            (good if len(rec) == 9 else bad)[(fid, i)] = tuple(rec) if len(rec) == 9 else len(rec)
    return good, bad


def _run(df):
    good, bad = ingest_crawl_files(df)
    return (
        {(r.file_id, r.record_no): tuple(r)[2:] for r in good.collect()},
        {(r.file_id, r.record_no): r.field_count for r in bad.collect()},
    )


def test_made_up_files(spark):
    # Made-up file contents for the test: quoting, CRLF, BOM, short and long records.
    t = dt.datetime(2026, 1, 5)
    bodies = {
        1: HEADER + '\n"Harbor, Lights",(2010-2015),"\nDrama  ",8.0,"say ""hi""\nagain",,"1,200",90,\n',
        2: "﻿" + HEADER + "\r\nA,B,C,D,E,F,G,H,I\r\nshort,row\r\nx,,,,,,,,\r\n",
        3: HEADER,
        4: HEADER + "\nA,B,C,D,E,F,G,H,I,J\n" + '"",x,,,,,,,""',
    }
    rows = [(fid, f"/in/{fid}.csv", t, "utf-8", b) for fid, b in bodies.items()]
    rows.append(rows[0])
    got_good, got_bad = _run(spark.createDataFrame(rows, CRAWL_FILES_SCHEMA))
    want_good, want_bad = _expected(bodies)
    assert got_good == want_good
    assert got_bad == want_bad
    assert got_good[(1, 1)][4] == 'say "hi"\nagain'
    assert got_good[(4, 2)][0] == ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundled_files_match_python_csv(spark, folder):
    root = data_dir(folder)
    got_good, got_bad = _run(read_crawl_files(spark, root))
    bodies = {}
    for r in pq.read_table(f"{root}/crawl_files.parquet").to_pylist():
        bodies.setdefault(r["file_id"], r["body"])
    want_good, want_bad = _expected(bodies)
    assert got_good == want_good
    assert got_bad == want_bad


def test_records_that_break_the_rules_are_quarantined_whole(spark):
    # Made-up broken records for the test, each between sound ones.
    sound = "A,B,C,D,E,F,G,H,I"
    broken = {
        "too short": "a,b",
        "blank": "",
        "text behind a quote": '"a"b,,,,,,,,',
        "too long": ",,,,,,,,,",
    }
    odd = [",,,,,,,,", "a\rb,,,,,,,,", '"x\r\ny",,,,,,,,""""']
    bodies = [f"{HEADER}\n{sound}\n{text}\n{sound}\n" for text in [*broken.values(), *odd]]
    bodies += [f'{HEADER}\r\n{sound}\r\n"never,closed\r\n{sound}\r\n', f"{HEADER}\r\n{sound}\n{sound}", "", HEADER]
    t = dt.datetime(2026, 1, 5)
    files = spark.createDataFrame([(i, "", t, "utf-8", body) for i, body in enumerate(bodies)], CRAWL_FILES_SCHEMA)
    rows, quarantine = ingest_crawl_files(files)
    found = {(r.file_id, r.record_no): tuple(r)[2:] for r in rows.collect()}
    kept = {(r.file_id, r.record_no): r.raw for r in quarantine.collect()}
    assert kept == {(i, 2): text for i, text in enumerate(broken.values())} | {(7, 2): f'"never,closed\r\n{sound}\r\n'}
    assert [found[i, 2][0] for i in (4, 5, 6)] == ["", "a\rb", "x\r\ny"]
    assert found[6, 2][8] == '"'
    assert not found.keys() & kept.keys()
    assert len(found) + len(kept) == 7 * 3 + 2 + 2


def test_csv_files_keep_values(spark, tmp_path):
    # Made-up file for the test: quoted commas, doubled quotes, a line break, empty fields.
    (tmp_path / "part-0.csv").write_text(
        HEADER + '\n" Harbor, Lights ",(2010–2015),"\nDrama  ",8.0,"say ""hi""",,"1,200",90,\n'
        'Paper Hearts,,Comedy,,"",Star: Ann Lee,,,$1.00\nshort,row\n',
        encoding="utf-8",
    )
    rows, quarantine = read_titles_csv(spark, str(tmp_path))
    assert sorted(map(tuple, rows.select(*RAW_TEXT_COLUMNS).collect())) == [
        (" Harbor, Lights ", "(2010–2015)", "\nDrama  ", "8.0", 'say "hi"', "", "1,200", "90", ""),
        ("Paper Hearts", "", "Comedy", "", "", "Star: Ann Lee", "", "", "$1.00"),
    ]
    assert [(r.file_id.rsplit("/", 1)[1], r.record_no, r.raw) for r in quarantine.collect()] == [("part-0.csv", 3, "short,row")]


def test_catalog_from_csv_counts_every_sound_record(spark, tmp_path):
    root = data_dir("odd")
    bodies = {r["file_id"]: r["body"] for r in pq.read_table(f"{root}/crawl_files.parquet").to_pylist()}
    folder = tmp_path / "in"
    folder.mkdir()
    for file_id, body in bodies.items():
        (folder / f"{file_id}.csv").write_bytes(body.encode())
    # A second file with the same records: its content repeats, so it counts again.
    (folder / "again.csv").write_bytes(next(iter(bodies.values())).encode())
    good, bad = _expected(dict(enumerate([*bodies.values(), next(iter(bodies.values()))])))

    store = TableStore(spark, str(tmp_path / "store"))
    got = build_catalog_from_csv(spark, str(folder), store, str(tmp_path / "bad"))
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(good.values())], ["scrape_id", *RAW_TEXT_COLUMNS])
    want = profile(rows)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert spark.read.parquet(str(tmp_path / "bad")).count() == len(bad) > 0
    tables = stored_tables(store)
    assert {name: df.columns for name, df in tables.items()} == TABLE_COLUMNS
    total = tables["title_votes"].agg(F.sum("total_votes")).first()[0]
    assert total == want.agg(F.sum("total_votes")).first()[0]
