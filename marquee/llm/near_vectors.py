"""Link and group vectors with a high cosine by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.ranking import number_rows
from marquee.llm.vectors import PACKED, matrices, packed, unpacked, usable
from marquee.operators.graph import connected_components
from marquee.session import Scratch

LEADING, INTERVAL, LEAF = 12, 4096, 512
SUMS = "width int, n long, total array<double>, products array<double>"


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The leading axes of all unit vectors of the most common length, from sums that each task makes of its rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for _, matrix in matrices(batches, INTERVAL):
            own = sums.setdefault(matrix.shape[1], [0, 0.0, 0.0])
            own[0], own[1], own[2] = own[0] + len(matrix), own[1] + matrix.sum(0), own[2] + matrix.T @ matrix
        rows = [{"width": w, "n": n, "total": t.tolist(), "products": p.ravel().tolist()} for w, (n, t, p) in sums.items()]
        yield pa.RecordBatch.from_pylist(rows, schema)

    doubles = pa.list_(pa.float64())
    schema = pa.schema([("width", pa.int32()), ("n", pa.int64()), ("total", doubles), ("products", doubles)])
    parts = vectors.mapInArrow(add_up, SUMS)
    width = parts.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "width").first()
    if width is None:
        return np.zeros((0, 0))
    own = parts.filter(F.col("width") == width.width)
    added = {}
    for name in ("total", "products"):
        rows = own.select(F.posexplode(name)).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
        added[name] = np.array([row["sum"] for row in rows])
    mean = added["total"] / width.n
    spread = added["products"].reshape(width.width, -1) / width.n - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :LEADING]


def _project(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the leading axes; vectors of another length keep their first ones."""
    return units @ axes if units.shape[1] == len(axes) else units[:, :LEADING]


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Lower the labels of linked rows to their smallest until none changes."""
    while True:
        new_left = np.minimum(left, np.where(linked, right, np.iinfo(np.int64).max).min(1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], np.iinfo(np.int64).max).min(0))
        if (new_left == left).all() and (new_right == right).all():
            return
        left[:], right[:] = new_left, new_right


def join_intervals(a: tuple, b: tuple, axes: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between two intervals of the order: yield (ids, how many links each has, an id that each is tied to).

    The intervals are halved again and again; halves whose bounding boxes lie
    further apart than linked vectors can are skipped.
    """
    (ids_a, units_a), (ids_b, units_b) = a, b
    grid_a, grid_b = _project(units_a, axes), _project(units_b, axes)
    reach = 2 - 2 * least + 1e-9

    def visit(a0: int, a1: int, b0: int, b1: int) -> Iterator:
        low_a, high_a, low_b, high_b = (f(0) for x in (grid_a[a0:a1], grid_b[b0:b1]) for f in (x.min, x.max))
        gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
        if gap @ gap > reach:
            return
        if max(a1 - a0, b1 - b0) > LEAF:
            cut_a, cut_b = ([(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if hi - lo > LEAF else [(lo, hi)] for lo, hi in ((a0, a1), (b0, b1)))
            for x in cut_a:
                for y in cut_b:
                    if not same or x[0] <= y[0]:
                        yield from visit(*x, *y)
            return
        linked = units_a[a0:a1] @ units_b[b0:b1].T >= least
        if same and a0 == b0:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        rows, columns = linked.any(1), linked.any(0)
        linked = linked[np.ix_(rows, columns)]
        left, right = ids_a[a0:a1][rows], ids_b[b0:b1][columns]
        root_left, root_right = left.copy(), right.copy()
        _roots(linked, root_left, root_right)
        yield left, linked.sum(1), root_left
        if not (same and a0 == b0):
            yield right, linked.sum(0), root_right

    yield from visit(0, len(ids_a), 0, len(ids_b))


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more; group what links connect.

    Vectors are put in the order of their grid cells on the leading principal
    axes, with cells as wide as linked vectors lie apart at most, and cut into
    intervals.  Only intervals whose first cells touch are compared.  A pair of
    intervals gives counts and ties for its vectors, never single links, so a
    large group of near copies makes no more rows than other vectors.

    Null, empty, zero and non-finite vectors link with nothing, nor do vectors
    of different lengths.  Rows that share a ``vec_id`` count as one, with the
    smallest of their vectors.  Returns ``vec_id``, ``n_links``, ``component_id``
    (the group's smallest id) and ``kept`` (whether it is that one).
    """
    scratch = Scratch(vectors.sparkSession)
    every = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    # Scaled by the largest number first, so that squares neither vanish nor overflow.
    largest = F.array_max(F.transform("embedding", F.abs))
    scaled = usable(every).withColumn("largest", largest).filter("largest > 0")
    scaled = scaled.withColumn("embedding", F.transform("embedding", lambda x: x / F.col("largest")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    units = scaled.withColumn("norm", norm).select("vec_id", F.transform("embedding", lambda x: x / F.col("norm")).alias("embedding"))
    units = scratch.table(units)
    axes, cell = principal_axes(units), (2 - 2 * least) ** 0.5 or 1e-9

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches, INTERVAL):
            cells = np.floor(_project(matrix, axes) / cell).astype(np.int32)
            columns = [pa.array(ids), pa.array([matrix.shape[1]] * len(ids), pa.int32()), pa.array(cells[:, 0]), pa.array(cells.tolist(), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "width", "first", "cells"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intervals: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            own = batch.column("interval").to_numpy()
            for interval in np.unique(own):
                intervals.setdefault(int(interval), []).append(batch.take(pa.array(np.flatnonzero(own == interval))))
        for interval, parts in intervals.items():
            for ids, matrix in matrices(iter(parts), INTERVAL):
                order = np.lexsort(np.floor(_project(matrix, axes) / cell).T[::-1])
                yield pa.RecordBatch.from_pylist([packed(ids[order], matrix[order]) | {"interval": interval}], gathered)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                if row["a_width"] == row["b_width"]:
                    same = row["a_interval"] == row["b_interval"]
                    for ids, counts, roots in join_intervals(unpacked(row, "a_"), unpacked(row, "b_"), axes, least, same):
                        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids, counts, roots)], ["vec_id", "n", "tied"])

    gathered = pa.schema([("ids", pa.binary()), ("matrix", pa.binary()), ("width", pa.int32()), ("interval", pa.int64())])
    cells = units.mapInArrow(locate, "vec_id long, width int, first int, cells array<int>")
    placed = number_rows(cells, ["width", "cells", "vec_id"], scratch, group="width")
    placed = scratch.table(placed.withColumn("interval", F.col("width") * F.lit(1 << 32) + F.floor((F.col("rank") - 1) / INTERVAL)))
    rows = units.join(placed.select("vec_id", "interval"), "vec_id").repartition("interval")
    intervals = scratch.table(rows.mapInArrow(gather, f"{PACKED}, interval long"))
    spans = placed.groupBy("interval", "width").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    a = spans.select(F.col("interval").alias("a"), "width", F.explode(F.sequence("low", "high")).alias("at"))
    b = spans.select(F.col("interval").alias("b"), "width", F.explode(F.sequence(F.col("low") - 1, F.col("high") + 1)).alias("at"))
    pairs = a.join(b, ["width", "at"]).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    turned = (F.col("a") + F.col("b")) % 2 == 1  # so that no interval stands on the same side of all its pairs
    pairs = pairs.select(F.when(turned, F.col("b")).otherwise(F.col("a")).alias("a_interval"), F.when(turned, F.col("a")).otherwise(F.col("b")).alias("b_interval"))
    for side in ("a", "b"):
        pairs = pairs.join(intervals.select(*[F.col(name).alias(f"{side}_{name}") for name in intervals.columns]), f"{side}_interval")
    links = scratch.table(pairs.mapInArrow(link, "vec_id long, n long, tied long"))
    counts = links.groupBy(F.col("vec_id").alias("id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(counts.select(F.col("id").alias("node")), links.select(F.col("vec_id").alias("src"), F.col("tied").alias("dst")))
    grouped = counts.join(groups, F.col("id") == F.col("node")).select("id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id").join(grouped, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
