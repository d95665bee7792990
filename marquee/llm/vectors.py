"""Vectors of a table as matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "ids binary, matrix binary, width int"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` in double precision, without vectors that are null, empty or hold null or non-finite numbers."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.filter(F.col("vec_id").isNotNull() & F.coalesce(sound & (F.size("embedding") > 0), F.lit(False)))


def matrices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Gather a task's rows as (ids, matrix) of at most ``most`` rows, apart by the vectors' width."""
    kept: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        ids, column = batch.column("vec_id").to_numpy(), batch.column("embedding")
        widths = np.diff(column.offsets.to_numpy())
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            parts = kept.setdefault(int(width), [])
            parts.append((ids[own], column.take(pa.array(own)).flatten().to_numpy().reshape(-1, width)))
            if sum(len(part) for part, _ in parts) >= most:
                ids_, rows = map(np.concatenate, zip(*parts))
                cut = len(ids_) - len(ids_) % most
                yield from ((ids_[i : i + most], rows[i : i + most]) for i in range(0, cut, most))
                kept[int(width)] = [(ids_[cut:], rows[cut:])]
    for parts in kept.values():
        ids, rows = map(np.concatenate, zip(*parts))
        if len(ids):
            yield ids, rows


def packed(ids: np.ndarray, matrix: np.ndarray) -> dict:
    return {"ids": ids.astype("<i8").tobytes(), "matrix": matrix.astype("<f8").tobytes(), "width": matrix.shape[1]}


def unpacked(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], "<i8")
    return ids, np.frombuffer(row[f"{prefix}matrix"], "<f8").reshape(len(ids), row[f"{prefix}width"])
