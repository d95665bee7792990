"""Whiten vectors: turn them so that their numbers are uncorrelated and all vary by one.

Numbers become whole numbers on a grid first, so that all sums are exact
whatever their size, order and partitions.  Products of two columns are summed
without multiplying rows: each column is cut into its binary digits, the same
digit of 64 rows is packed into one number, and the ones that two digits of
two columns share count with the weight of both digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.vectors import matrices, usable

GRID = 64
OFFSET = 1_000_000
MOST_ROWS = 1 << 15
# Larger numbers take no part, as their sums could pass 38 digits.
LARGEST = 1 << 40


class Whitening(NamedTuple):
    """What ``fit_whitening`` found; column k of ``turn`` belongs to component k + 1."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray
    error: float


def on_grid(vectors: DataFrame, grid: int = GRID) -> DataFrame:
    """``vec_id, embedding`` of the usable vectors whose numbers fit the grid.

    Vectors of another width than most, the smaller one in a tie, take no part either.
    """
    fitting = usable(vectors).filter(F.forall("embedding", lambda x: F.abs(x) * grid < LARGEST))
    widths = fitting.groupBy(F.size("embedding").alias("width")).count()
    usual = widths.orderBy(F.desc("count"), "width").first()
    return fitting.filter(F.size("embedding") == usual.width) if usual else fitting


def gridded(matrix: np.ndarray, grid: int = GRID, offset: int = OFFSET) -> np.ndarray:
    return np.floor(grid * matrix).astype(np.int64) + offset


def shared_ones(columns: np.ndarray) -> np.ndarray:
    """For columns of numbers from 0 on, exact sums of products of all pairs, as Python integers.

    ``ones[i, j, s]`` counts the rows and pairs of digits, one of column i and one of column j, that are both 1 and
    weigh ``2 ** s`` together.
    """
    rows, width = columns.shape
    digits = int(columns.max(initial=0)).bit_length()
    planes = np.zeros((digits, width, -(-rows // 64) * 8), np.uint8)
    for digit in range(digits):
        packed = np.packbits((columns >> digit & 1).astype(np.uint8).T, axis=1)
        planes[digit, :, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    ones = np.zeros((width, width, max(2 * digits - 1, 1)), np.int64)
    for i in range(width):
        for digit in range(digits):
            both = np.bitwise_count(planes[:, i:] & planes[digit, i]).sum(2, dtype=np.int64)
            ones[i, i:, digit : digit + digits] += both.T
    weights = np.array([1 << s for s in range(ones.shape[2])], object)
    return ones.astype(object) @ weights


def fit_whitening(vectors: DataFrame, most: int = 32, grid: int = GRID, offset: int = OFFSET) -> Whitening | None:
    """The ``most`` directions along which ``vectors`` (of ``on_grid``) vary most; None without vectors.

    Every row counts, repeated ones too.  Only sums come to the driver, a number for each pair of columns.
    Directions without any variance can't be whitened and are left out.
    """
    first = vectors.select(F.size("embedding")).first()
    if first is None:
        return None
    width = first[0]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each chunk, per pair of columns: rows, the sums of both, and the sum of their products, all exact."""
        for _, matrix in matrices(batches, MOST_ROWS):
            x = gridded(matrix, grid, offset)
            low = x.min(0)
            own = shared_ones(x - low)
            totals, base = (x - low).sum(0).astype(object), low.astype(object)
            upper = np.triu_indices(width)
            # (y + low)(z + low') summed, from the sums of the shifted columns.
            products = own[upper] + (np.outer(totals, base) + np.outer(base, totals) + len(x) * np.outer(base, base))[upper]
            sums = totals + len(x) * base
            rows = pa.array([len(x)] * len(upper[0]))
            exact = pa.decimal128(38, 0)
            columns = [pa.array(upper[0]), pa.array(upper[1]), rows, pa.array(map(Decimal, sums[upper[0]]), exact), pa.array(map(Decimal, products), exact)]
            yield pa.RecordBatch.from_arrays(columns, ["i", "j", "n", "total", "product"])

    parts = vectors.mapInArrow(work, "i long, j long, n long, total decimal(38,0), product decimal(38,0)")
    found = parts.groupBy("i", "j").agg(*[F.sum(name).alias(name) for name in ("n", "total", "product")]).collect()
    n = found[0].n
    sums = np.zeros(width, object)
    for row in found:
        sums[row.i] = int(row.total)
    spread = np.zeros((width, width))
    for row in found:
        spread[row.i, row.j] = spread[row.j, row.i] = (n * int(row.product) - sums[row.i] * sums[row.j]) / (n * n)
    sizes, turn = np.linalg.eigh(spread)
    sizes, turn = sizes[::-1][:most], turn[:, ::-1][:, :most]
    real = sizes > np.trace(spread) * width * np.finfo(float).eps
    sizes, turn = sizes[real], turn[:, real] / np.sqrt(sizes[real])
    error = np.abs(turn.T @ spread @ turn - np.eye(len(sizes))).max(initial=0)
    return Whitening(n, sums, turn, sizes / np.trace(spread), float(error))


def from_mean(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact: in 64 bits if that holds it, else as Python integers."""
    near = np.array([total // n for total in sums], np.int64)
    rest = np.array([total % n for total in sums], np.int64)
    apart = x - near
    if n * (int(np.abs(apart).max(initial=0)) + 1) >= 1 << 62:
        apart = apart.astype(object)
    return apart * n - rest


def whiten(vectors: DataFrame, found: Whitening, grid: int = GRID, offset: int = OFFSET) -> DataFrame:
    """Each vector of ``on_grid`` as ``vec_id``, ``whitened`` (a number per component) and ``deviation``.

    ``deviation`` is the exact sum of ``(n * x - sum) ** 2`` over the columns, how far the vector lies from the mean.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(found)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, turn, *_ = shared.value
        for ids, matrix in matrices(batches, MOST_ROWS):
            apart = from_mean(gridded(matrix, grid, offset), n, sums)
            projected = apart.astype(np.float64) / n @ turn
            ends = pa.array(np.arange(len(ids) + 1) * turn.shape[1], pa.int32())
            far = pa.array(map(Decimal, (apart.astype(object) ** 2).sum(1)), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(ends, pa.array(projected.ravel())), far], ["vec_id", "whitened", "deviation"])

    return vectors.mapInArrow(work, "vec_id long, whitened array<double>, deviation decimal(38,0)")
