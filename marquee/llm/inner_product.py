"""Exact search for the highest inner products with a ball tree in each shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vectors import PACKED, matrices, packed, unpacked, usable
from marquee.session import Scratch

SHARD, BLOCK, LEAF, LANES, MOST_OPEN = 8192, 512, 256, 64, 32
SCALE = 1024


@lru_cache(maxsize=None)
def _nodes(rows: int) -> int:
    """The number of nodes of a tree over so many rows; each node halves its rows."""
    return 1 if rows <= LEAF else 1 + _nodes(rows // 2) + _nodes(rows - rows // 2)


def build_tree(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the rows, and each node's centre and radius, a node before its halves."""
    order, centres, radii = np.arange(len(matrix)), [], []

    def split(low: int, high: int) -> None:
        own = matrix[order[low:high]]
        centre = own.mean(0)
        away = ((own - centre) ** 2).sum(1)
        centres.append(centre)
        radii.append(away.max() ** 0.5)
        if high - low > LEAF:
            pole = own[away.argmax()]
            line = own[((own - pole) ** 2).sum(1).argmax()] - pole
            middle = (high - low) // 2
            order[low:high] = order[low:high][np.argpartition(own @ line, middle)]
            split(low, low + middle)
            split(low + middle, high)

    split(0, len(matrix))
    return order, np.array(centres), np.array(radii)


class Best:
    """The highest scores so far of a block of queries; the last of them is what later shards have to reach."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries**2).sum(1))
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, matrix: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> None:
        """Branch into the half with the higher bound first; leave out queries that a node's bound can't help."""
        bounds = self.queries @ centres.T + self.norms[:, None] * radii
        bounds += 1e-9 * (np.abs(bounds) + self.norms[:, None] * np.sqrt((centres**2).sum(1))) + 1e-6  # for rounding
        largest = max(np.abs(self.queries).max(initial=0), np.abs(matrix).max(initial=0))
        number = np.float64 if largest**2 * matrix.shape[1] < 2**53 else np.int64

        def visit(node: int, low: int, high: int, rows: np.ndarray) -> None:
            rows = rows[bounds[rows, node] >= self.scores[rows, -1]]
            if not len(rows):
                return
            if high - low <= LEAF:
                self._add(rows, ids[low:high], self.queries[rows].astype(number) @ matrix[low:high].T.astype(number))
                return
            middle = (high - low) // 2
            halves = [(node + 1, low, low + middle), (node + 1 + _nodes(middle), low + middle, high)]
            for half in sorted(halves, key=lambda half: -bounds[rows, half[0]].mean()):
                visit(*half, rows)

        visit(0, 0, len(ids), np.arange(len(self.ids)))

    def _add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = scores.astype(np.int64)
        scores[ids == self.ids[rows, None]] = np.iinfo(np.int64).min
        better = (scores >= self.scores[rows, -1:]).any(1)
        rows, scores = rows[better], scores[better]
        scores = np.hstack([self.scores[rows], scores])
        found = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((found, ~scores), axis=1)[:, : self.k]  # ~x falls as x rises, without overflow
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)

    def rows(self) -> pa.RecordBatch:
        full = self.scores > np.iinfo(np.int64).min
        columns = [np.repeat(self.ids, full.sum(1)), self.found[full], self.scores[full]]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = SCALE) -> DataFrame:
    """Each query's ``k`` highest inner products with the other rows of ``vectors``, exactly.

    Components count as ``floor(scale * x)``.  Equal scores go by the smaller
    ``vec_id``; a row never finds its own id.  Vectors that are null or hold
    null or non-finite numbers take no part, and those of different lengths
    don't meet.  Blocks of queries visit shards of vectors; each task carries a
    block's k-th score from shard to shard, which prunes the trees of the later ones.
    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """

    def whole(df: DataFrame) -> DataFrame:
        return usable(df).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches, SHARD):
            order, centres, radii = build_tree(matrix)
            row = packed(ids[order], matrix[order]) | {"centres": centres.tobytes(), "radii": radii.tobytes()}
            yield pa.RecordBatch.from_pylist([row | {"lane": int(ids.min()) % LANES}], shard_schema)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches, BLOCK):
            yield pa.RecordBatch.from_pylist([packed(ids, matrix)], block_schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                if row["width"] != row["q_width"]:
                    continue
                key = (row["q_width"], row["q_ids"])
                if key not in best:
                    if len(best) == MOST_OPEN:
                        yield best.pop(next(iter(best))).rows()
                    best[key] = Best(*unpacked(row, "q_"), k)
                centres = np.frombuffer(row["centres"]).reshape(-1, row["width"])
                best[key].search(*unpacked(row), centres, np.frombuffer(row["radii"]))
        yield from (own.rows() for own in best.values())

    fields = [("ids", pa.binary()), ("matrix", pa.binary()), ("width", pa.int32())]
    block_schema = pa.schema(fields)
    shard_schema = pa.schema([*fields, ("centres", pa.binary()), ("radii", pa.binary()), ("lane", pa.int32())])
    scratch = Scratch(vectors.sparkSession)
    shards = scratch.table(whole(vectors).mapInArrow(shard, f"{PACKED}, centres binary, radii binary, lane int"))
    blocks = scratch.table(whole(queries).mapInArrow(block, PACKED))
    blocks = blocks.select(*[F.col(name).alias(f"q_{name}") for name in blocks.columns])
    blocks = blocks.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    found = shards.join(blocks, "lane").drop("lane").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
