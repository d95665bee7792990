"""Laws of the cleaning and aggregation steps on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.plans import catalog as C
from marquee.schema import SCRAPES_SCHEMA

TITLES = st.sampled_from([" Harbor Lights", "Harbor Lights ", "Paper  Hearts", "Café", "CAFE", None])
YEARS = st.sampled_from(["(2010–2015)", "(2010-2015)", "(2019– )", "-2014", "(II)", "", None])
RATINGS = st.sampled_from(["8.0", "10.0", "", "N/A", None, "7"])
VOTES = st.sampled_from(["1,200", "15", "", None, "abc"])
STARS = st.sampled_from(["Director: Ida Moss | Stars: Ann Lee, Bo Kim", "Stars: Cy Day", "", None, "Directors: A, B"])
ROW = st.tuples(TITLES, YEARS, RATINGS, VOTES, STARS)


def _frame(spark, rows):
    t0 = dt.datetime(2026, 1, 5)
    data = [
        (i, 1, t0, t0, title, year, "Drama, Comedy", rating, None, stars, votes, None, "$1,000")
        for i, (title, year, rating, votes, stars) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCRAPES_SCHEMA)


settings.register_profile("spark", max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(st.lists(ROW, min_size=1, max_size=25))
def test_cleaning_is_idempotent(spark, rows):
    once = C.clean_titles(_frame(spark, rows))
    twice = C.clean_key(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@given(st.lists(ROW, min_size=1, max_size=25))
def test_ratings_are_ordered_and_keys_shared(spark, rows):
    df = _frame(spark, rows)
    prof = C.profile(df).collect()
    for r in prof:
        if r.avg_rating is not None:
            assert r.min_rating <= r.avg_rating <= r.max_rating
    keys = {(r.title, r.year_text) for r in prof}
    assert keys == {(r.title, r.year_text) for r in C.airing_years(df).collect()}
    assert len(keys) == len(prof)


@given(st.lists(ROW, min_size=1, max_size=25), st.integers(min_value=1, max_value=6))
def test_partitioning_changes_nothing(spark, rows, parts):
    df = _frame(spark, rows)
    a = sorted(map(repr, C.profile(df).collect()))
    b = sorted(map(repr, C.profile(df.repartition(parts)).collect()))
    assert a == b


@given(st.lists(ROW, min_size=1, max_size=25))
def test_vote_totals_are_conserved(spark, rows):
    df = _frame(spark, rows)
    total = C.per_title_table(df, "title_votes").agg(F.sum("total_votes")).collect()[0][0]
    digits = [int(v.replace(",", "")) if v and v.replace(",", "").isdigit() else 0 for _, _, _, v, _ in rows if v is not None]
    assert (total or 0) == sum(digits)
