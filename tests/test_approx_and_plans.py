"""Approximate queries against exact answers, and the shape of key physical plans."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import analytics as A
from marquee.plans import catalog as C
from marquee.plans import reports as R
from marquee.sources import read_scrapes


@pytest.fixture(scope="module")
def prof(spark, sf001):
    return jobs.catalog_profile(spark, sf001).cache()


def _rel(a, b):
    return abs(a - b) / max(b, 1)


def test_distinct_people_per_genre(spark, prof):
    exact = collections.defaultdict(set)
    for r in prof.collect():
        for g in r.genres:
            exact[g] |= set(r.actors) | set(r.directors)
    got = {r.genre: r.people for r in A.approx_distinct_people_per_genre(prof).collect()}
    assert set(got) == set(exact)
    errs = [_rel(got[g], len(exact[g])) for g in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_rating_quantiles(spark, prof):
    vals = collections.defaultdict(list)
    for r in prof.collect():
        if r.avg_rating is not None:
            for g in r.genres:
                vals[g].append(float(r.avg_rating))
    for r in A.approx_rating_quantiles_by_genre(prof).collect():
        xs = sorted(vals[r.genre])
        assert r.rated_titles == len(xs)
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_people(spark, prof):
    counts = collections.Counter()
    for r in prof.collect():
        for name in set(r.actors) | set(r.directors):
            counts[name] += 1
    rows = A.approx_top_people(prof, k=20).collect()
    assert [r["rank"] for r in rows] == list(range(1, 21))
    kth = sorted(counts.values(), reverse=True)[19]
    names = {r.name for r in rows}
    assert all(name in names for name, c in counts.items() if c > 1.02 * kth)
    assert all(_rel(r.titles, counts[r.name]) <= 0.01 for r in rows)


def test_scrape_ids_carry_no_sketches(spark, sf001):
    """Distinct keys are estimated in an aggregation by day alone, which holds one sketch per day."""
    plan = A.approx_distinct_keys_per_day(read_scrapes(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("count(distinct" in line or "scrape_id" in line for line in sketches)
    assert "Expand" not in plan


def test_sample_is_proportional_and_repeatable(spark, sf001):
    airing = jobs.airing_years(spark, sf001).cache()
    f = 0.2
    a = A.sample_titles_by_status(airing, f, seed=3)
    b = A.sample_titles_by_status(airing.repartition(5), f, seed=3)
    ra = sorted(map(tuple, a.collect()), key=repr)
    assert ra == sorted(map(tuple, b.collect()), key=repr)
    assert len({(t, y) for t, y, _ in ra}) == len(ra)
    sizes = collections.Counter(s for _, _, s in ra)
    for r in airing.groupBy("airing_status").count().collect():
        n = r["count"]
        assert abs(sizes[r.airing_status] - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1


def test_distinct_keys_per_day(spark, sf001):
    scrapes = read_scrapes(spark, sf001)
    rows = C.clean_key(scrapes).select(F.to_date("scraped_at").alias("day"), "title", "year_text", "scrape_id")
    exact = collections.defaultdict(set)
    ids = collections.defaultdict(set)
    for r in rows.collect():
        exact[r.day].add((r.title, r.year_text))
        ids[r.day].add(r.scrape_id)
    got = A.approx_distinct_keys_per_day(scrapes).collect()
    assert {r.day for r in got} == set(exact)
    errs = [_rel(r.keys, len(exact[r.day])) for r in got]
    assert all(r.rows == len(ids[r.day]) for r in got)
    assert max(errs) <= 0.10 and sum(e <= 0.03 for e in errs) >= 0.95 * len(errs)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_has_two_hash_shuffles_and_no_python(spark, sf001):
    plan = _plan(C.profile(read_scrapes(spark, sf001)))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    final = C.profile(read_scrapes(spark, sf001))
    final.collect()
    text = final._jdf.queryExecution().executedPlan().toString()
    final_plan = text.split("== Initial Plan ==")[0]
    # Two shuffles on the key; a small scan may add one spread on scrape_id.
    assert final_plan.count("Exchange hashpartitioning(title") == 2
    assert final_plan.count("Exchange hashpartitioning") <= 3


def test_top_grossing_uses_top_k(spark, sf001):
    prof = jobs.catalog_profile(spark, sf001)
    r2 = R.top_grossing_after(prof.select(*C.AIRING_COLUMNS), prof.select(*C.GROSS_COLUMNS))
    plan = r2._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, sf001):
    df = read_scrapes(spark, sf001).filter(F.col("batch_id") == 1).select("scrape_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,1)]" in plan
    assert "ReadSchema: struct<scrape_id:bigint,batch_id:bigint>" in plan
