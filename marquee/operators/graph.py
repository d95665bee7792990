"""Iterative graph algorithms on DataFrames of undirected edges.

Edges are ``(src, dst)`` rows holding both directions of every link; nodes
are ``(node)`` rows.  Each round is a join plus a grouped aggregation, so
work spreads by node across the cluster; a high-degree node's messages are
combined map-side before the shuffle.  The edge list is materialized once
behind a reliable checkpoint in the folder the cluster names in
``spark.checkpoint.dir``; each round's result is cached and the lineage is
cut with a checkpoint every few rounds, so a lost executor recomputes at most
those rounds.  Only a few numbers per round reach the driver: the
convergence test.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import Scratch, materialize

CHECKPOINT_EVERY = 5


def _next(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        return materialize(df)
    return df.cache()


def _smallest(links: DataFrame) -> DataFrame:
    """Per upper end of a link its smallest lower end, and how many it has."""
    return links.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("least"), F.count("lo").alias("n"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Links point from their larger end to their smaller one.  Each round first
    moves every lower end to that node's own smallest neighbour, then ties all
    neighbours of a node to the smallest of them, until each node has one link
    and it leads to a node without any.  Paths shorten by half or more in a
    round, so long chains take few rounds; there is no limit on their number.
    Edges may be given in one direction or both.  Returns ``(node, component)``.
    """
    scratch = Scratch(nodes.sparkSession)
    links = scratch.table(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    while True:
        # Stored before the join, so that the join can split the many links of one node.
        least = scratch.table(_smallest(links))
        jumped = scratch.table(
            links.join(least, F.col("lo") == F.col("at"), "left").select("hi", "lo", F.col("least").alias("next"))
        )
        if least.filter("n > 1").isEmpty() and jumped.filter("next is not null").isEmpty():
            break
        large = scratch.table(jumped.select("hi", F.coalesce("next", "lo").alias("lo")).distinct())
        tied = large.join(scratch.table(_smallest(large)), F.col("hi") == F.col("at")).select(
            F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo")
        )
        links = scratch.table(tied.filter(F.col("hi") != F.col("lo")).distinct())
    labels = materialize(
        nodes.join(links, F.col("node") == F.col("hi"), "left").select(
            "node", F.coalesce("lo", "node").alias("component")
        )
    )
    scratch.remove()
    return labels


def pagerank(members: DataFrame, again: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6, max_rounds: int = 300) -> DataFrame:
    """Stationary PageRank of an undirected graph in which nodes of one group are linked; nodes without links spread their rank evenly.

    ``rank(v) = (1 - d) / N + d * sum(rank(u) / deg(u) for u ~ v) + d / N * dangling``.
    ``members`` holds ``(group, node)``, so that links are never built: a group
    hands each node the sum of what its nodes pass on.  A pair counts once, so
    ``again`` holds, in both directions, the pairs ``(src, dst)`` in several
    groups and how many ``times`` too often they are summed.

    Each round moves beyond the plain new rank by what the rounds before
    showed (Chebyshev's iteration), which takes a third of the rounds.  It
    ends when no rank is off by more than ``rel_tol`` relatively.  Returns
    ``(node, rank)``.
    """
    scratch = Scratch(members.sparkSession)
    sizes = members.groupBy("group").agg((F.count("*") - 1).alias("others"))
    repeats = again.groupBy(F.col("dst").alias("node")).agg(F.sum("times").alias("repeats"))
    links = members.join(sizes, "group").groupBy("node").agg(F.count("*").alias("groups"), F.sum("others").alias("links"))
    ranks = links.join(repeats, "node", "left").select("node", "groups", (F.col("links") - F.coalesce("repeats", F.lit(0))).alias("deg"))
    ranks = scratch.table(ranks)
    n, alone = ranks.agg(F.count("*"), F.count_if(F.col("deg") == 0)).first()
    if not n:
        return ranks.select("node", F.lit(0.0).alias("rank"))
    # Nodes without links keep this rank, and all others get at least as much.
    base = (1 - damping) / (n - damping * alone)
    ranks = ranks.withColumn("rank", F.when(F.col("deg") == 0, base).otherwise((1 - base * alone) / max(n - alone, 1))).withColumn("before", F.lit(0.0))
    weight = 1.0
    for i in range(1, max_rounds + 1):
        passed = ranks.filter("deg > 0").select("node", (F.col("rank") / F.col("deg")).alias("share"))
        sums = members.join(passed, "node").groupBy("group").agg(F.sum("share").alias("share"))
        summed = members.join(sums, "group").select("node", "share")
        twice = again.join(passed, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), (-F.col("share") * F.col("times")).alias("share"))
        inflow = summed.unionByName(twice).groupBy("node").agg(F.sum("share").alias("inflow"))
        # A node is in the sums of all its groups itself.
        own = F.col("groups") * F.col("rank") / F.col("deg")
        plain = F.when(F.col("deg") > 0, base + damping * (F.col("inflow") - own)).otherwise(F.col("rank"))
        new = ranks.join(inflow, "node", "left").withColumn("plain", plain)
        new = scratch.table(
            new.select(
                "node",
                "groups",
                "deg",
                (F.col("before") + weight * (F.col("plain") - F.col("before"))).alias("rank"),
                F.col("rank").alias("before"),
                (F.abs(F.col("plain") - F.col("rank")) / F.col("plain")).alias("off"),
            )
        )
        off = new.agg(F.max("off")).first()[0]
        ranks = new.drop("off")
        if off < rel_tol:
            break
        weight = 1 / (1 - damping**2 / 2) if i == 1 else 1 / (1 - damping**2 * weight / 4)
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return ranks.select("node", "rank")


def group_distances(members: DataFrame, start: str) -> DataFrame:
    """Fewest links from ``start`` to every reachable node, where nodes of one group are linked.

    ``members`` holds ``(group, node)``.  Each round goes from the nodes found
    last to their groups and on to all nodes of these, and enters each group
    once, so links are never built.  Returns ``(node, distance)`` with ``start``
    at distance 0; a start without a group gives no rows.
    """
    visited = members.filter(F.col("node") == start).select("node").distinct().withColumn("distance", F.lit(0)).cache()
    frontier, entered = visited.select("node"), None
    for d in count(1):
        groups = members.join(frontier, "node").select("group").distinct()
        if entered is not None:
            groups = groups.join(entered, "group", "left_anti")
        groups = _next(groups, d)
        found = members.join(groups, "group").select("node").distinct().join(visited, "node", "left_anti")
        frontier = _next(found, d)
        if frontier.isEmpty():
            break
        visited = _next(visited.unionByName(frontier.select("node", F.lit(d).alias("distance"))), d)
        entered = groups if entered is None else _next(entered.union(groups), d)
    return visited
