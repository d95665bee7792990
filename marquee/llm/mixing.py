"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.ranking import number_rows
from marquee.session import Scratch

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> list[float]:
    """Each source's target, from the sources' sizes in order; weights repeat over the sources.

    Sources share ``share`` of all sizes by weight.  A target stops at ``most``
    times its source's size, and the excess is shared anew among the others.
    """
    weight = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    targets, left = [0.0] * len(sizes), share * sum(size for _, size in sizes)
    open_ = list(range(len(sizes)))
    while open_:
        each = left / sum(weight[i] for i in open_)
        full = [i for i in open_ if each * weight[i] >= most * sizes[i][1]]
        for i in full or open_:
            targets[i] = most * sizes[i][1] if full else each * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def plan_mixture(docs: DataFrame, seed: int = 0, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """How many copies of each document the mixture takes.

    Documents of a source stand in a row by size and id.  Each expects as many
    copies as its source's target asks for on average; their running sum,
    shifted by one random offset per source, gives a document a copy for each
    whole number that it passes.  Ordering by size keeps the words taken close
    to the target.  Rows are ranked by range partition, so no source has to fit
    in one task.  The list of sources is collected: a row for each source.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies``, a row per input row; null texts have size 0.
    """
    scratch = Scratch(docs.sparkSession)
    sizes = scratch.table(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    ordered = sorted(((row.source, row.size) for row in totals), key=lambda x: (x[0] is None, x[0] or ""))
    targets = source_targets(ordered, weights, share, most)
    rows = [(name, size, target) for (name, size), target in zip(ordered, targets)]
    sources = docs.sparkSession.createDataFrame(rows, "name string, source_size long, target double")
    ranked = number_rows(sizes, ["source", "size", "doc_id"], scratch, group="source")
    rank = F.col("rank")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), F.lit(1 << 30)) / float(1 << 30)
    return (
        ranked.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mix(docs: DataFrame, seed: int = 0, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """The mixture itself: each document as often as the plan takes it, with the columns of ``docs``.

    Rows that share a ``doc_id`` are all repeated as often as the most taken of them.
    """
    plan = plan_mixture(docs, seed, weights, share, most)
    plan = plan.groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("row")).join(plan, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return rows.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
