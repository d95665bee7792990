"""Drop rows that can't meet a join before it moves them: a bitmap of fixed size over all keys of the other side."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import mix

BITS, BLOCKS = 1 << 26, 64
BLOCK = BITS // BLOCKS


def places(keys: np.ndarray) -> np.ndarray:
    """The bit of each 64-bit key."""
    return (mix(keys.view(np.uint64)) >> np.uint64(38)).astype(np.int64)


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """Eight megabytes, whatever the input, in which every key of the one column of ``keys`` has its bit set.

    More keys share bits, so that more other keys pass; none of them is ever lost.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = places(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array((at // BLOCK).astype(np.int32)), pa.array((at % BLOCK).astype(np.int32))], ["block", "at"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(BLOCK, bool))
        for batch in batches:
            blocks, at = batch.column("block").to_numpy(), batch.column("at").to_numpy()
            for block in np.unique(blocks).tolist():
                found[block][at[blocks == block]] = True
        rows = [{"block": block, "bits": np.packbits(own).tobytes()} for block, own in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int32()), ("bits", pa.binary())]))

    located = keys.dropna().mapInArrow(locate, "block int, at int").distinct()
    parts = {row.block: row.bits for row in located.repartition("block").mapInArrow(mark, "block int, bits binary").collect()}
    return np.frombuffer(b"".join(parts.get(block, bytes(BLOCK // 8)) for block in range(BLOCKS)), np.uint8)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set, as it is for all keys that the bitmap was made of."""
    at = places(keys)
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
