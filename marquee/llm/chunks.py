"""Cut texts into chunks by their content and remove passages that an earlier place holds."""

from __future__ import annotations

import os
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.arrow import mix, slices, text_bytes
from marquee.session import Scratch

WINDOW, RADIUS, LONGEST, PASSAGE, LANES = 16, 20, 256, 200, 64
EDGE = LONGEST + WINDOW + 2 * RADIUS  # no shared passage goes on further than this beyond its last shared chunk
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
NONE = np.uint32(0xFFFFFFFF)


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ends of all chunks of all texts.

    A gear hash rolls over the bytes: each step shifts it by two bits and adds
    the new byte's number, so it depends on the last 16 bytes alone.  A chunk
    ends where the hash is lower than at the 20 places on either side; after an
    insertion the next such place is the same as before.  Chunks average 41
    bytes, and of shared passages of 250 bytes all but some 20 in a million
    hold a whole one.  Long stretches without an end, as in texts that repeat
    a few characters, are cut evenly.  No cut falls within a character.
    """
    rolled, width = GEAR[data], 1
    while width < WINDOW:
        rolled[width:] += rolled[:-width].copy() << np.uint32(2 * width)
        width *= 2
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(data))
    rolled[place - bounds[text] < WINDOW - 1] = NONE  # there, the text before this one would count
    place += (text + 1) * RADIUS
    apart = np.full(len(data) + len(bounds) * RADIUS, NONE)
    apart[place] = rolled
    lowest, width = apart, 1
    while width < RADIUS:
        step = min(width, RADIUS - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    cuts = np.flatnonzero((rolled < lowest[place - RADIUS]) & (rolled <= lowest[place + 1])) + 1
    cuts = np.union1d(cuts, bounds[1:])
    gaps = np.diff(cuts, prepend=0)
    more = (gaps - 1) // LONGEST
    long = np.flatnonzero(more > 0)
    steps = np.concatenate([np.arange(1, more[i] + 1) * LONGEST + cuts[i] - gaps[i] for i in long] or [cuts[:0]])
    cuts = np.union1d(cuts, steps)
    for _ in range(3):
        inside = cuts < len(data)
        inside[inside] = data[cuts[inside]] & 0xC0 == 0x80
        cuts = cuts + inside
    return np.unique(cuts[cuts > 0])


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ranges that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def extended(data: bytes, run: dict) -> tuple[int, int]:
    """A run of repeated chunks with the bytes beside it that equal those beside its other place, in whole characters."""
    start, end = run["start"], run["end"]
    if run["back"]:
        start -= len(os.path.commonprefix([data[max(0, start - EDGE) : start][::-1], run["beside"]]))
        while data[start] & 0xC0 == 0x80:
            start += 1
    else:
        end += len(os.path.commonprefix([data[end : end + EDGE], run["beside"]]))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
    return start, end


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 21):
        data, bounds = text_bytes(batch.column("text"))
        if not len(data):
            continue
        ends = cut_points(data, bounds)
        starts, view = np.append(0, ends[:-1]), memoryview(data.tobytes())
        digests = b"".join(xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
        row = np.searchsorted(bounds, starts, side="right") - 1
        ids = [batch.column(name).take(pa.array(row)) for name in ("id", "mark")]
        halves = np.frombuffer(digests, "<i8").reshape(-1, 2)
        numbers = [(starts - bounds[row]).astype(np.int32), (ends - bounds[row]).astype(np.int32), halves[:, 0], halves[:, 1]]
        yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, numbers)], ["id", "mark", "start", "end", "high", "low"])


def _read_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("at_id", pa.int64()), ("at_mark", pa.int64()), ("at", pa.int32()), ("back", pa.bool_()), ("lane", pa.int32()), ("beside", pa.binary())])
    for batch in slices(batches, "text"):
        batch, rows = batch.filter(batch.column("asked").is_valid()), []
        for own, mark, text, asked in zip(*(batch.column(name).to_pylist() for name in ("id", "mark", "text", "asked"))):
            data = text.encode()
            for side in asked:
                at = side["at"]
                beside = data[max(0, at - EDGE) : at][::-1] if side["back"] else data[at : at + EDGE]
                rows.append({"at_id": own, "at_mark": mark, "beside": beside} | side)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _ends_of_runs(chunks: DataFrame, twice: DataFrame) -> DataFrame:
    """Both ends of each run of repeated chunks, with the other place where an equal chunk begins or ends.

    A run's chunks follow each other, and all of them are first places or none
    is.  The other place of a first one is the last, that of others the first.
    Runs that share a place ask for it in up to ``LANES`` lanes, so that no
    task serves all holders of a very common passage.
    """
    kept = F.col("first") == F.struct("id", "mark", "start")
    other = F.when(kept, F.col("last")).otherwise(F.col("first"))
    own = F.struct("start", "end", kept.alias("kept"), other.alias("other"))
    listed = chunks.join(twice, ["high", "low"]).groupBy("id", "mark").agg(F.collect_set(own).alias("chunks"))
    order = Window.partitionBy("id", "mark").orderBy("start")
    goes_on = (F.lag("end").over(order) == F.col("start")) & (F.lag("kept").over(order) == F.col("kept"))
    begun = listed.select("id", "mark", F.inline("chunks")).withColumn("begun", F.when(goes_on, 0).otherwise(1))
    after = F.struct("other.id", "other.mark", (F.col("other.start") + F.col("end") - F.col("start")).alias("start"))
    runs = begun.withColumn("run", F.sum("begun").over(order)).groupBy("id", "mark", "run").agg(
        F.min_by("other", "start").alias("before"),
        F.max_by(after, "start").alias("after"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.first("kept").alias("kept"),
    )
    sides = F.inline(F.array(*(F.struct(F.col(name).alias("place"), F.lit(name == "before").alias("back")) for name in ("before", "after"))))
    ends = runs.select("id", "mark", "start", "end", "kept", sides)
    place = [F.col("place.id").alias("at_id"), F.col("place.mark").alias("at_mark"), F.col("place.start").alias("at")]
    lane = F.pmod(F.xxhash64("id", "mark"), F.lit(LANES)).cast("int").alias("lane")
    return ends.select("id", "mark", "start", "end", "kept", "back", lane, *place)


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Keep the first place of each repeated passage, and remove it whole from all others.

    Chunks with equal digests find the passages.  Each run of such chunks is
    then extended byte by byte, as far as the text beside it equals that beside
    the chunk's first place.  Passages count from ``passage`` bytes on, so
    common phrases stay.  The first place is the one with the smallest
    ``doc_id``, then the earliest in the text; a null id counts as 0.  Null
    texts stay null; rows that repeat another row wholly count as that row.
    Returns ``doc_id``, ``text``, ``n_bytes``, ``n_removed``, ``n_repeated``
    (bytes in such passages, the kept first ones included) and ``n_spans``
    (removed runs).
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text, runs in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "runs"))):
                data = (text or "").encode()
                found = [(extended(data, run), run["kept"]) for run in runs or ()]
                repeated = joined([places for places, _ in found])
                copies = joined([places for places, kept in found if not kept])
                around = [repeated[bisect(repeated, (start, len(data))) - 1] for start, _ in copies]
                copies = [own for own, (start, end) in zip(copies, around) if end - start >= passage]
                left = b"".join(data[a:b] for a, b in zip([0, *(end for _, end in copies)], [*(start for start, _ in copies), len(data)]))
                counts = {"n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": len(copies)}
                counts["n_repeated"] = sum(end - start for start, end in repeated if end - start >= passage)
                rows.append({"doc_id": doc_id, "text": None if text is None else left.decode()} | counts)
            yield pa.RecordBatch.from_pylist(rows, schema)

    numbers = ("n_bytes", "n_removed", "n_repeated", "n_spans")
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *((name, pa.int64()) for name in numbers)])
    scratch, doc_id = Scratch(docs.sparkSession), F.col("doc_id").cast("long")
    marked = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(doc_id.isNull(), "text").alias("mark"), "text")
    chunks = marked.mapInArrow(_chunk, "id long, mark long, start int, end int, high long, low long")
    here = F.struct("id", "mark", "start")
    twice = chunks.groupBy("high", "low").agg(F.min(here).alias("first"), F.max(here).alias("last")).filter("first != last")
    ends = scratch.table(_ends_of_runs(chunks, scratch.table(twice)))
    scratch.release()
    asked = ends.groupBy(F.col("at_id").alias("id"), F.col("at_mark").alias("mark")).agg(F.collect_set(F.struct("at", "back", "lane")).alias("asked"))
    beside = marked.join(asked, ["id", "mark"], "left").mapInArrow(_read_beside, "at_id long, at_mark long, at int, back boolean, lane int, beside binary")
    place = ["at_id", "at_mark", "at", "back", "lane"]
    beside = beside.groupBy(*place).agg(F.first("beside").alias("beside"))
    runs = ends.join(beside, place).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end", "kept", "back", "beside")).alias("runs"))
    rows = marked.join(runs, ["id", "mark"], "left").select("doc_id", "text", "runs")
    return rows.mapInArrow(remove, "doc_id long, text string, " + ", ".join(f"{name} long" for name in numbers))
