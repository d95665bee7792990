"""Co-credit graph results against straightforward in-memory versions."""

from __future__ import annotations

import collections
import itertools

import pytest

from marquee.plans import catalog as C
from marquee.plans.analytics import co_star_pairs
from marquee.sources import read_scrapes
from tests.conftest import data_dir
from tests.fixture_rows import hand_scrapes


def _graph(credits):
    adj, nodes = collections.defaultdict(set), set()
    for r in credits.collect():
        ppl = sorted(set(r["actors"]) | set(r["directors"]))
        nodes |= set(ppl)
        for a, b in itertools.combinations(ppl, 2):
            adj[a].add(b)
            adj[b].add(a)
    return nodes, adj


def _components(nodes, adj):
    comp = {}
    for v in sorted(nodes):
        if v in comp:
            continue
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        for u in seen:
            comp[u] = min(seen)
    sizes = collections.Counter(comp.values())
    return {v: (comp[v], sizes[comp[v]]) for v in nodes}


def _bfs(nodes, adj, start):
    if start not in nodes:
        return {}
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    nxt.append(w)
        frontier = nxt
    return dist


def _pagerank(nodes, adj, d=0.85, rounds=400):
    n = len(nodes)
    pr = {v: 1 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(pr[v] for v in nodes if not adj[v])
        pr = {v: (1 - d) / n + d * dangling / n + d * sum(pr[u] / len(adj[u]) for u in adj[v]) for v in nodes}
    return pr


def _wide_casts(spark):
    """Made-up casts: three very large ones that overlap, and small ones within and across them."""
    names = [f"P{i:03d}" for i in range(120)]
    casts = [names[:60], names[40:100], names[55:110], names[:2], names[50:53], names[1:3], names[99:101], names[108:112], names[118:119], ["Marisol Quenby", "P003"]]
    rows = [(f"t{i}", None, cast, [cast[0]]) for i, cast in enumerate(casts)]
    return spark.createDataFrame(rows, "title string, year_text string, actors array<string>, directors array<string>")


@pytest.fixture(scope="module", params=["hand", "odd", "wide"])
def credits(request, spark):
    if request.param == "wide":
        return _wide_casts(spark).cache()
    scrapes = hand_scrapes(spark) if request.param == "hand" else read_scrapes(spark, data_dir("odd"))
    return C.key_state(scrapes, ("actors", "directors")).cache()


def test_co_stars(credits):
    shared = collections.Counter(pair for r in credits.collect() for pair in itertools.combinations(sorted(r.actors), 2))
    for least in (1, 2, 3):
        got = {(r.actor_a, r.actor_b): r.shared_titles for r in co_star_pairs(credits, least).collect()}
        assert got == {pair: n for pair, n in shared.items() if n >= least}
