"""Remove every byte that lies in a long string which stands elsewhere too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices, spread, text_bytes
from marquee.llm.fragments import fragments
from marquee.session import Scratch

STEP = 16
MOST_TOGETHER, INDEX_BYTES = 4000, 2 << 20
RUNS = "array<struct<first:int,last:int>>"


def _suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``depth`` bytes or more, each suffix's place, and its first ``STEP`` bytes' rank.

    Doubles the sorted width, and sorts only suffixes that aren't told apart yet.
    """
    n = len(data)
    words = np.ndarray((n,), ">u8", data.tobytes() + b"\xff" * 8, strides=(1,)).astype(np.uint64)
    order = np.argsort(words)
    new = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(n + depth * 2, np.int64)
    rank[n:] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    open_, symbols, width = np.flatnonzero(~(new & np.append(new[1:], True))), None, 8
    while width < depth:
        if width == STEP:
            symbols = rank[:n].copy()
        own = order[open_]
        keys = (rank[own] << 32) | (rank[own + width] + 1)
        by = np.argsort(keys)
        order[open_], keys = own[by], keys[by]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        rank[order[open_]] = open_[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        open_ = open_[~(new & np.append(new[1:], True)[: len(keys)])]
        width *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return order, place, symbols


def repeated_starts(parts: list[bytes], counts: np.ndarray, weights: np.ndarray, length: int) -> list[np.ndarray]:
    """For each part, which of its first ``counts`` strings of ``length`` bytes stand in the parts twice or more.

    Works on the Burrows-Wheeler transform of all parts, with ``STEP`` bytes as
    one symbol.  Common prefixes of neighbours in suffix order come out by
    increasing length: where two neighbours part after k symbols, the suffixes
    that put one equal symbol before both part after k + 1.  Breadth first, each
    round extends all places found in the last one, and the rounds stop at
    ``length``; neighbours that haven't parted by then share the string.
    A part counts ``weights`` times.
    """
    data = np.frombuffer(b"\xff".join(parts) + b"\xff" * (STEP + 1), np.uint8)
    order, place, symbols = _suffix_order(data, length)
    n, begins = len(data), np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])
    upper, lower = order[:-1], order[1:]
    inside = np.maximum(upper, lower) + STEP < n
    joined = np.append(False, (symbols[upper] == symbols[lower]) & inside)
    parted, waiting = ~joined, np.flatnonzero(joined)
    after = place[order[waiting - 1] + STEP], place[order[waiting] + STEP]
    for _ in range(length // STEP - 1):
        found = np.cumsum(parted, dtype=np.int32)
        now = found[after[1]] > found[after[0]]
        parted = np.zeros(n, bool)
        parted[waiting[now]] = True
        joined[waiting[now]] = False
        waiting, after = waiting[~now], (after[0][~now], after[1][~now])
    groups = np.cumsum(~joined)
    weight = np.zeros(n, np.int64)
    starts = spread(begins, counts)
    weight[starts] = np.repeat(weights, counts)
    totals = np.bincount(groups, weight[order])
    return np.split(totals[groups[place[starts]]] >= 2, np.cumsum(counts)[:-1])


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in edges.reshape(-1, 2)]


def repeated_spans(docs: DataFrame, length: int, scratch: Scratch, most: int = MOST_TOGETHER) -> DataFrame:
    """Where strings of ``length`` bytes begin that also begin elsewhere: ``doc_id``, ``mark``, ``runs`` of starts.

    ``docs`` has ``doc_id``, ``mark`` (a hash of the text) and ``text``.  Texts
    are cut into fragments whose anchors bring equal strings together.  Anchors
    that occur once are done, and so are those whose fragments are all the
    same; the others' distinct fragments are indexed, many anchors at a time.
    An anchor with more than ``most`` distinct fragments is too large for one
    task: its strings are counted by their digests over all tasks instead.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            found: list[list[np.ndarray]] = [[], [], [], [], []]
            for row in np.flatnonzero(np.diff(bounds) >= length):
                for columns in fragments(data[bounds[row] : bounds[row + 1]], length):
                    for kept, column in zip(found, (np.full(len(columns[0]), row), *columns)):
                        kept.append(column)
            if found[0]:
                rows, start, n, anchor, digest = map(np.concatenate, found)
                ids = [batch.column(name).take(pa.array(rows)) for name in ("doc_id", "mark")]
                numbers = [pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(digest)]
                yield pa.RecordBatch.from_arrays([*ids, *numbers], ["doc_id", "mark", "start", "n", "anchor", "digest"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            rows = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                data = text.encode()
                for own in wanted:
                    begin = own.pop("start")
                    rows.append(own | {"data": data[begin : begin + own["n"] + length - 1]})
            yield pa.RecordBatch.from_pylist(rows, pieces)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def done() -> pa.RecordBatch:
            counts, weights = (np.array([row[name] for row in rows]) for name in ("n", "weight"))
            flags = repeated_starts([row["data"] for row in rows], counts, weights, length)
            found = [{"anchor": row["anchor"], "digest": row["digest"], "runs": _runs(own)} for row, own in zip(rows, flags) if own.any()]
            return pa.RecordBatch.from_pylist(found, results)

        for batch in batches:
            for row in batch.to_pylist():
                if size >= INDEX_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield done()
                    rows, size = [], 0
                rows.append(row)
                size += len(row["data"])
        if rows:
            yield done()

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                view = memoryview(row["data"])
                strings = [xxhash.xxh3_128_digest(view[i : i + length]) for i in range(row["n"])]
                columns = [[row["anchor"]] * row["n"], [row["digest"]] * row["n"], range(row["n"]), [row["weight"]] * row["n"], strings]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(columns, strings_schema)], schema=strings_schema)

    run = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    keys = [("anchor", pa.int64()), ("digest", pa.int64())]
    pieces = pa.schema([*keys, ("weight", pa.int64()), ("n", pa.int32()), ("data", pa.binary())])
    results = pa.schema([*keys, ("runs", pa.list_(run))])
    strings_schema = pa.schema([*keys, ("at", pa.int32()), ("weight", pa.int64()), ("string", pa.binary())])

    cuts = scratch.table(docs.mapInArrow(cut, "doc_id long, mark long, start int, n int, anchor long, digest long"))
    anchors = cuts.groupBy("anchor").agg(F.count("n").alias("total"), F.min("digest").alias("a"), F.max("digest").alias("b"))
    anchors = scratch.table(anchors.filter("total > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ")))
    cuts = scratch.table(cuts.join(anchors, "anchor"))
    scratch.release()
    place = F.min(F.struct("doc_id", "mark", "start")).alias("at")
    distinct = cuts.filter("differ").groupBy("anchor", "digest").agg(F.count("n").alias("weight"), F.max("n").alias("n"), place)
    wanted = distinct.groupBy(F.col("at.doc_id").alias("id"), F.col("at.mark").alias("its")).agg(
        F.collect_list(F.struct("anchor", "digest", "weight", "n", "at.start")).alias("wanted")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("its"))
    data = docs.join(wanted, same).select("text", "wanted")
    data = scratch.table(data.mapInArrow(extract, "anchor long, digest long, weight long, n int, data binary"))
    scratch.release()
    crowded = scratch.table(data.groupBy("anchor").count().filter(F.col("count") > most).select("anchor"))
    small = data.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    found = small.mapInArrow(index, f"anchor long, digest long, runs {RUNS}")
    strings = data.join(crowded, "anchor", "left_semi").mapInArrow(single, "anchor long, digest long, at int, weight long, string binary")
    twice = strings.groupBy("string").agg(F.sum("weight").alias("total")).filter("total > 1")
    again = strings.join(twice, "string").groupBy("anchor", "digest")
    again = again.agg(F.collect_set(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("runs"))
    found = scratch.table(found.unionByName(again))
    whole = cuts.filter("not differ").select("doc_id", "mark", "start", F.array(F.struct(F.lit(0).alias("first"), (F.col("n") - 1).alias("last"))).alias("runs"))
    partly = cuts.filter("differ").join(found, ["anchor", "digest"]).select("doc_id", "mark", "start", "runs")
    moved = F.transform("runs", lambda run: F.struct((run["first"] + F.col("start")).alias("first"), (run["last"] + F.col("start")).alias("last")))
    every = whole.unionByName(partly).select("doc_id", "mark", moved.alias("runs"))
    spans = scratch.table(every.groupBy("doc_id", "mark").agg(F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs")))
    scratch.release()
    return spans


def remove_repeated(docs: DataFrame, length: int = 400, most: int = MOST_TOGETHER) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a string of ``length`` bytes that also begins elsewhere.

    "Elsewhere" is any other place in any text, the same one included; what
    stands is judged on the texts as they come.  ``length`` is a multiple of 16,
    256 or more.  Null texts count as empty, and rows that repeat one another
    as different texts.  Returns ``doc_id``, ``removed`` (runs of bytes, first
    and last) and ``kept`` (the bytes left, which may cut a character).
    """
    if length % STEP or length < 256:
        raise ValueError("length must be a multiple of 16, and 256 or more")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, removed = [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data, out, at, spans = (text or "").encode(), [], 0, []
                for run in runs or ():
                    first, last = run["first"], run["last"] + length - 1
                    if spans and first <= spans[-1]["last"] + 1:
                        spans[-1]["last"] = max(spans[-1]["last"], last)
                    else:
                        spans.append({"first": first, "last": last})
                for span in spans:
                    out.append(data[at : span["first"]])
                    at = span["last"] + 1
                kept.append(b"".join([*out, data[at:]]))
                removed.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])

    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    marked = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    spans = repeated_spans(marked, length, Scratch(docs.sparkSession), most)
    spans = spans.select(F.col("doc_id").alias("id"), F.col("mark").alias("its"), "runs")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("its"))
    return marked.join(spans, same, "left").select("doc_id", "text", "runs").mapInArrow(remove, f"doc_id long, removed {RUNS}, kept binary")
