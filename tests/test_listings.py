"""Newest values and monthly changes on made-up scrapes: late rows, gaps between months, ties and missing values."""

from __future__ import annotations

import datetime as dt
import random

from marquee.plans.listings import current_title_listings, title_monthly_trend
from marquee.schema import SCRAPES_SCHEMA


def _scrapes(spark, rows: list[tuple], order: int = 0):
    """Made-up scrapes from (id, month, day, rating, votes, one_line), all of one title, in a shuffled order."""
    full = [
        (i, 1, dt.datetime(2026, month, day), dt.datetime(2026, 6, 30), " Harbor ", "(2019–)", None, rating, line, None, votes, " ", None)
        for i, month, day, rating, votes, line in rows
    ]
    random.Random(order).shuffle(full)
    return spark.createDataFrame(full, SCRAPES_SCHEMA).repartition(3)


ROWS = [
    (1, 1, 5, "7.0", "100", "\u00a0An old line\n"),
    (2, 1, 5, "7.1", "1,050", "The same day, a later id"),
    (3, 4, 2, "N/A", "many", "Add a Plot"),
    (4, 5, 1, "11", None, ""),
    (5, 5, 9, "8.5", "900", None),
    (5, 5, 9, "8.5", "900", None),
    (6, 3, 1, None, "2000", None),
]


def test_newest_present_value_wins_in_any_order(spark):
    for order in range(3):
        row = current_title_listings(_scrapes(spark, ROWS, order)).collect()
        assert [(r.title, r.year_text, r.rating, r.votes, r.one_line, r.runtime, r.genre, r.scrapes) for r in row] == [
            ("Harbor", "(2019-)", "8.5", "900", "The same day, a later id", None, None, 6)
        ]
        assert row[0].last_scraped_at == dt.datetime(2026, 5, 9)


def test_changes_reach_back_over_months_without_a_value(spark):
    got = title_monthly_trend(_scrapes(spark, ROWS)).orderBy("month").collect()
    assert [(r.month.month, r.avg_rating and float(r.avg_rating), r.rating_change and float(r.rating_change), r.votes, r.votes_change) for r in got] == [
        (1, 7.1, None, 1050, None),
        (3, None, None, 2000, 950),
        (5, 8.5, 1.4, 900, -1100),
    ]
