"""Golden results of the per-title tables and reports on the hand-made rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marquee.plans import catalog as C
from marquee.plans import reports as R
from tests.fixture_rows import hand_scrapes


@pytest.fixture(scope="module")
def prof(spark):
    return {(r["title"], r["year_text"]): r.asDict() for r in C.profile(hand_scrapes(spark)).collect()}


@pytest.fixture(scope="module")
def tables(spark):
    p = C.profile(hand_scrapes(spark)).cache()
    return C.split_profile(p)


def test_one_row_per_key(prof):
    assert len(prof) == 8


def test_airing_years(prof):
    expect = {
        ("Harbor Lights", "(2010-2015)"): ("Series Concluded", 2010, 2015),
        ("Lost Reel", "(II)"): ("Unknown", None, None),
        ("No Year", None): ("Unknown", None, None),
        ("Open Mic", "(2020 TV Special)"): ("Single Series/Movie", 2020, 2020),
        ("Paper Hearts", "(2019- )"): ("On Going", 2019, None),
        ("Short Run", "(2019 TV Mini-Series)"): ("Series Concluded", 2019, None),
        ("Twin Name", "(I) (2012)"): ("Single Series/Movie", 2012, 2012),
        ("Twin Name", "-2014"): ("Single Series/Movie", 2014, 2014),
    }
    got = {k: (v["airing_status"], v["year_released"], v["year_ended"]) for k, v in prof.items()}
    assert got == expect


def test_ratings(prof):
    hl = prof[("Harbor Lights", "(2010-2015)")]
    assert (hl["max_rating"], hl["min_rating"], hl["avg_rating"]) == (Decimal("8.5"), Decimal("8.0"), Decimal("8.3"))
    ph = prof[("Paper Hearts", "(2019- )")]
    assert (ph["max_rating"], ph["min_rating"], ph["avg_rating"]) == (Decimal("10.0"), Decimal("9.0"), Decimal("9.5"))
    assert prof[("Lost Reel", "(II)")]["avg_rating"] is None


def test_credits_survive_intact(prof):
    ph = prof[("Paper Hearts", "(2019- )")]
    assert ph["actors"] == ["Ana de Luz", "Ann Lee", "Bo Kim", "Cy Day", "Ian McKay"]
    assert ph["directors"] == ["Ida Moss"]
    assert prof[("Short Run", "(2019 TV Mini-Series)")]["actors"] == ["Ann Lee"]
    assert prof[("Short Run", "(2019 TV Mini-Series)")]["directors"] == ["Jo Park"]
    assert prof[("Twin Name", "-2014")]["directors"] == ["Jo Park", "Max Orr"]
    assert prof[("Open Mic", "(2020 TV Special)")]["actors"] == ["Rob Dow Jr."]
    assert prof[("No Year", None)]["directors"] == ["Ida Moss"]
    assert prof[("Lost Reel", "(II)")]["actors"] == []


def test_votes_and_gross(prof):
    # The first row arrives twice under one scrape id and counts once.
    assert prof[("Harbor Lights", "(2010-2015)")]["total_votes"] == 1500
    assert prof[("No Year", None)]["total_votes"] is None
    assert prof[("Lost Reel", "(II)")]["total_votes"] == 0
    assert prof[("Twin Name", "-2014")]["total_numeric_gross"] == Decimal("1075.47")
    assert prof[("Twin Name", "(I) (2012)")]["total_gross"] == "$12.50"
    assert prof[("Harbor Lights", "(2010-2015)")]["total_gross"] == "$0.00"


def test_genres(prof):
    assert prof[("Harbor Lights", "(2010-2015)")]["genres"] == ["Action", "Comedy", "Drama"]
    assert prof[("Lost Reel", "(II)")]["genres"] == []


def test_longest_concluded_order(tables):
    rows = [tuple(r) for r in R.longest_concluded(tables["airing_years"]).collect()]
    assert rows == [("Harbor Lights", 5), ("Short Run", None)]


def test_top_grossing_after(tables):
    rows = [tuple(r) for r in R.top_grossing_after(tables["airing_years"], tables["title_gross"]).collect()]
    assert rows == [
        ("Twin Name", 2014, "$1075.47"),
        ("Open Mic", 2020, "$0.00"),
        ("Paper Hearts", 2019, "$0.00"),
        ("Short Run", 2019, "$0.00"),
    ]


def test_top_rated_in_genres(tables):
    rows = R.top_rated_in_genres(tables["airing_years"], tables["title_ratings"], tables["title_genres"]).collect()
    assert [tuple(r) for r in rows] == [("Paper Hearts", "On Going", Decimal("9.5"), "Comedy , Romance")]


def test_cast_heavy_on_the_boundary(tables):
    rows = R.cast_heavy_titles(tables["title_actors"], tables["title_directors"]).collect()
    assert [tuple(r) for r in rows] == [("Paper Hearts", 5, 1)]


def test_notable_people_collapses_equal_lists(tables):
    rows = R.notable_people(tables["title_actors"], tables["title_directors"]).collect()
    assert len(rows) == 15
    assert [tuple(r) for r in rows] == sorted(
        [tuple(r) for r in rows], key=lambda t: (t[0] is not None, t[0] or "", t[1])
    )


def test_votes_by_directors(tables):
    rows = R.votes_by_directors(tables["title_votes"], tables["title_directors"], ("ida moss", "MAX ORR")).collect()
    assert [tuple(r) for r in rows] == [
        ("Harbor Lights", 1500, "Ida Moss"),
        ("Paper Hearts", 2000, "Ida Moss"),
        ("Twin Name", 21062, "Jo Park , Max Orr"),
    ]
