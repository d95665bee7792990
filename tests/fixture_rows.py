"""A small hand-made scrape table covering the awkward shapes of the raw text.

Every title, name and value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import SCRAPES_SCHEMA

EN = "–"

# title, year_text, genre, rating, stars, votes, gross (made up for the tests)
ROWS = [
    (" Harbor Lights", f"(2010{EN}2015)", "\nAction, Drama  ", "8.0",
     "Director:\nIda Moss\n| \n  Stars:\nAnn Lee, \nBo Kim", "1,200", None),
    ("Harbor Lights ", "(2010-2015)", "Comedy, Drama", "8.5", "Director: Ida Moss | Stars: Cy Day, Bo Kim", "300", ""),
    ("Paper Hearts", f"(2019{EN} )", "Comedy, Romance", "10.0",
     "Director: Ida Moss | Stars: Ann Lee, Bo Kim, Cy Day", "2,000", ""),
    ("Paper Hearts", f"(2019{EN} )", "Romance", "9.0", "Director: Ida Moss | Stars: Ian McKay, Ana de Luz", "", ""),
    ("Paper Hearts", f"(2019{EN} )", "Comedy", "", "", "", ""),
    ("Twin Name", "-2014", "Sci-Fi", "6.1", "Directors: Jo Park, Max Orr | Star: Ann Lee", "21,062", "$1,075.47"),
    ("Twin Name", "(I) (2012)", "Crime", "5.0", "Director: Jo Park", "15", "$12.50M"),
    ("Open Mic", "(2020 TV Special)", "Comedy", "", "Star: Rob Dow Jr.", "", None),
    ("Lost Reel", "(II)", "", "", "", "", ""),
    ("No Year", None, None, None, "Director: Ida Moss", None, None),
    ("Short Run", "(2019 TV Mini-Series)", "Drama", "7.0", "Stars: Ann Lee | Director: Jo Park", "40", ""),
]


def hand_scrapes(spark: SparkSession, redeliver: bool = True) -> DataFrame:
    """The rows above as scraped rows; with ``redeliver`` the first row arrives twice."""
    t0 = dt.datetime(2026, 1, 5, 12, 0, 0)
    out = []
    for i, (title, year, genre, rating, stars, votes, gross) in enumerate(ROWS, start=1):
        out.append((i, 1, t0, t0 + dt.timedelta(minutes=i), title, year, genre, rating, None, stars, votes, None, gross))
    if redeliver:
        out.append(out[0])
    return spark.createDataFrame(out, SCRAPES_SCHEMA)
