"""Near-duplicate casts against all pairs, and sanity of clusters and topics."""

from __future__ import annotations

import itertools
import random

import pytest

from marquee import jobs


def _key(k):
    return (k[0] is not None, k[0] or "", k[1] is not None, k[1] or "")


def test_similar_titles_shape(spark, sf001):
    rows = jobs.similar_titles(spark, sf001).collect()
    assert rows
    by_key = {}
    for r in rows:
        assert (r.title, r.year_text) != (r.similar_title, r.similar_year_text)
        assert 0.5 <= r.similarity <= 1.0
        by_key.setdefault((r.title, r.year_text), []).append(r)
    for items in by_key.values():
        ranks = sorted(r["rank"] for r in items)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
        sims = [r.similarity for r in sorted(items, key=lambda r: r["rank"])]
        assert sims == sorted(sims, reverse=True)
