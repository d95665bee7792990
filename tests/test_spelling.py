"""Spellings of titles: hand-labelled pairs, typed entries, and all pairs compared by brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from marquee import jobs
from marquee.plans import spelling as Sp
from tests.conftest import data_dir

# Made-up titles, each row one work however it is spelled.
WORKS = [
    ["Harbor Lights", "HARBOR  LIGHTS", "Harbour Lights", "Harbor-Lights.", "Harbor Ligths", "Hárbor Lights"],
    ["Heat Part 1", "heat, part 1"],
    ["Heat Part 2", "Haet Part 2"],
    ["Glass Signal II", "Glas Signal II"],
    ["Glass Signal III", "glass signal iii"],
    ["Glass Signal IV"],
    ["Up", "UP!"],
    ["Us"],
    ["???"],
    ["!!!"],
    ["I, Robot"],
    ["Robot"],
]


def test_spellings_of_one_work_meet_and_others_stay_apart(spark):
    rows = [(title, "(2001)") for work in WORKS for title in work] + [("Harbor Lights", "(1950)"), ("Harbor Lights", "-2001"), (None, "(2001)")]
    found = Sp.title_spelling_clusters(spark.createDataFrame(rows * 2, "title string, year_text string")).collect()
    clusters: dict = {}
    for row in found:
        clusters.setdefault((row.cluster_title, row.cluster_year_text), set()).add((row.title, row.year_text))
        assert row.spellings == sum(other.cluster_title == row.cluster_title and other.cluster_year_text == row.cluster_year_text for other in found)
    want = [{(title, "(2001)") for title in work} for work in WORKS] + [{("Harbor Lights", "(1950)")}]
    want[0].add(("Harbor Lights", "-2001"))
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, want))


def test_typed_titles_find_their_work(spark):
    works = [("Harbor Lights", "(2001)", 5), ("Harbor Lights", "(1950)", 50), ("Glass Signal II", "(1999)", 1), ("Glass Signal III", "(2003)", 9), ("Up", None, None), (None, "(2001)", 7)]
    typed = {
        "harbor lihgts": [("Harbor Lights", "(2001)", 1), ("Harbor Lights", "(1950)", 1)],
        "Hrbor Lightts": [("Harbor Lights", "(2001)", 2), ("Harbor Lights", "(1950)", 2)],
        "Hrbor Lihttss": [],
        "GlassSignalII": [("Glass Signal II", "(1999)", 0)],
        "glass sginal iii.": [("Glass Signal III", "(2003)", 1)],
        "UP": [("Up", None, 0)],
        "Us": [],
        "Unknown Work": [],
        "...": [],
    }
    entries = spark.createDataFrame([(i, text, "(2001)") for i, text in enumerate(typed)], "entry_id long, title string, year_text string")
    found = Sp.match_title_entries(entries, spark.createDataFrame(works, "title string, year_text string, total_votes long")).orderBy("entry_id", "rank")
    got = {text: [] for text in typed}
    for row in found.collect():
        own = got[list(typed)[row.entry_id]]
        own.append((row.title, row.year_text, row.errors))
        assert row.rank == len(own)
    assert got == typed


def test_close_forms_match_all_pairs(spark):
    rng = random.Random(3)
    forms = {"".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(250)}
    df = spark.createDataFrame([(form, "") for form in forms], "form string, numbers string")
    got = {(row.form, row.known_form): row.errors for row in Sp.close_forms(df, df, 2).collect()}
    want = {}
    for a, b in itertools.product(forms - {""}, repeat=2):
        errors = Sp.count_errors(a, b)
        if errors <= min(2, len(a) // 4):
            want[a, b] = errors
    assert got == want


def test_rests_of_forms_are_never_broadcast(spark, capsys):
    df = spark.createDataFrame([("harborlights", ""), ("harborlihgts", "")], "form string, numbers string")
    Sp.close_forms(df, df, 2).explain()
    plan = capsys.readouterr().out
    joins = [line for line in plan.splitlines() if "Join [rest#" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_works_of_one_form_rank_by_year_and_votes(spark):
    # Made-up works: more of one title than an entry gets, those of the typed year with the fewest votes.
    works = [("Harbor Lights", f"({1950 + i})", 100 - i) for i in range(20)] + [("HARBOR LIGHTS", "(1969)", 1)]
    typed = spark.createDataFrame([(1, "harbor lights", "(1969)"), (2, "harbor lihgts", None)], "entry_id long, title string, year_text string")
    found = Sp.match_title_entries(typed, spark.createDataFrame(works, "title string, year_text string, total_votes long"), k=3)
    got = [(row.entry_id, row.title, row.year_text) for row in found.orderBy("entry_id", "rank").collect()]
    lights = "Harbor Lights"
    assert got[:3] == [(1, lights, "(1969)"), (1, "HARBOR LIGHTS", "(1969)"), (1, lights, "(1950)")]
    assert got[3:] == [(2, lights, "(1950)"), (2, lights, "(1951)"), (2, lights, "(1952)")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_most_entries_find_a_work(spark, folder):
    root = data_dir(folder)
    found = jobs.match_title_entries(spark, root)
    first = found.filter("rank = 1").count()
    entries = spark.read.parquet(f"{root}/title_entries.parquet").count()
    assert first == found.select("entry_id").distinct().count() > 0.6 * entries
