"""Exports that other programs read, and reports that later sessions read."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from marquee.plans import build as B
from marquee.plans import catalog as C
from marquee.schema import SCRAPES_SCHEMA, TITLE_EDITS_SCHEMA
from marquee.sources import csv_export, read_scrapes
from marquee.sources.csv_export import read_csv_records
from marquee.sources.store import TableStore
from tests.conftest import data_dir


def _text(name: str, column: str, value) -> str:
    if isinstance(value, list):
        return " , ".join(value)
    if value is None:
        return "N/A" if name == "title_ratings" and column.endswith("_rating") else ""
    return str(value)


def _written(folder: str) -> list[list[str]]:
    """The records of a folder's files in order, as Python's csv module reads them."""
    rows = []
    for path in sorted(glob.glob(f"{folder}/*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def test_csv_exports_keep_every_value_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "MOST_RECORDS", 100)
    tables = C.split_profile(C.profile(read_scrapes(spark, data_dir("odd"))).cache())
    frames = {**tables, **B.reports(tables)}
    folders = B.export_results(frames, str(tmp_path), "csv")
    assert len(folders) == 13
    for name, folder in folders.items():
        want = [[_text(name, column, value) for column, value in row.asDict().items()] for row in frames[name].collect()]
        got, read = _written(folder), read_csv_records(spark, folder).orderBy("file_id", "record_no")
        assert [row.fields for row in read.collect()] == got
        assert (got == want) if name in B.REPORTS else (sorted(got) == sorted(want))
    assert len(glob.glob(f"{folders['notable_people']}/*.csv")) > 2
    # A second export replaces the first.
    B.export_results({"notable_people": frames["longest_concluded"]}, str(tmp_path), "csv")
    assert len(_written(folders["notable_people"])) == frames["longest_concluded"].count()


def test_later_sessions_read_reports_of_the_edited_catalog(spark, tmp_path):
    # Made-up scrapes and one made-up edit that moves a title to the top.
    t = dt.datetime(2026, 2, 1)
    credits = "Director: Ann Lee | Stars: " + ", ".join(f"Actor {i}" for i in range(6))
    rows = [
        (1, 1, t, t, "Harbor", "(2001-2009)", "Drama", "7", "", credits, "10", "", "$5"),
        (2, 1, t, t, "Paper", "(2015)", "Drama", "7", "", credits, "20", "", "$6"),
        (3, 1, t, t, "Stone", "(2016)", "Drama", "7", "", credits, "30", "", "$7"),
    ]
    store = TableStore(spark, str(tmp_path))
    B.build_catalog(spark, spark.createDataFrame(rows, SCRAPES_SCHEMA), store, {"votes_by_directors": {"names": ["ann lee"]}, "top_grossing_after": {"k": 1}})

    def read(name: str) -> list[str]:
        later = spark.newSession()
        B.publish_catalog(later, TableStore(later, str(tmp_path)))
        return [row.title for row in later.sql(f"SELECT * FROM {name}").collect()]

    assert read("top_grossing_after") == ["Stone"]
    assert read("votes_by_directors") == ["Harbor", "Paper", "Stone"]
    edits = [(1, "Paper", "(2015)", "set", "gross", "$9", "e", t, t), (2, "Harbor", "(2001-2009)", "delete", None, None, "e", t, t)]
    B.apply_edits_to_store(spark, store, spark.createDataFrame(edits, TITLE_EDITS_SCHEMA))
    assert read("top_grossing_after") == ["Paper"]
    assert read("votes_by_directors") == ["Paper", "Stone"]
    assert read("longest_concluded") == []
    assert [row.title for row in spark.table("top_grossing_after").collect()] == ["Paper"]


def test_merged_ratings_keep_their_decimals(spark, tmp_path):
    # Made-up ratings whose mean rounds down only if both decimals of each count.
    t = dt.datetime(2026, 2, 1)
    rows = [(i, i, t, t, "Harbor", "(2001)", "", rating, "", "", "", "", "") for i, rating in enumerate(["7.26", "7.23"])]
    scrapes, store = spark.createDataFrame(rows, SCRAPES_SCHEMA), TableStore(spark, str(tmp_path))
    for batch in (0, 1):
        got = B.refresh_catalog(spark, scrapes, store, [batch]).first()
    assert str(got.avg_rating) == str(C.profile(scrapes).first().avg_rating) == "7.2"
