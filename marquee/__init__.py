"""marquee: Spark jobs that clean a scraped film and TV catalog and report on it.

The raw input is a table of scraped listing rows (title, year text, genres,
rating, credits, votes, runtime, earnings).  The library turns those free-text
fields into typed columns, rolls them up into seven per-title tables keyed by
``(title, year_text)``, and answers reports over them.  Every step is a
DataFrame transformation built from Spark's own functions, so Catalyst plans it
and the work scales with the cluster.
"""

from marquee.schema import KEY

__all__ = ["KEY"]
