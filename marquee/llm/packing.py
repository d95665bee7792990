"""Pack documents into sequences of bounded length by best fit over a fixed number of open sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices
from marquee.llm.tokens import encoder

MAX_TOKENS = 4096
OPEN_BINS = 1024
PACKED = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class BestFit:
    """Places pieces in open sequences; a bit set holds which amounts of free space are on offer.

    A piece goes where the least space stays free, or to a new sequence if it
    fits nowhere.  When more than ``most`` are open, the fullest closes.
    """

    def __init__(self, size: int = MAX_TOKENS, most: int = OPEN_BINS):
        self.size, self.most, self.free, self.open, self.next = size, most, 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and the piece's offset there."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.next
            self.next += 1
        left = space - length
        if left:
            self.bins[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        sequence = self.bins[space].pop()
        self.open -= 1
        if not self.bins[space]:
            self.free &= ~(1 << space)
        return sequence


def pack(docs: DataFrame, tokenizer: str, size: int = MAX_TOKENS, open_bins: int = OPEN_BINS, end_id: int = 1) -> DataFrame:
    """Encode ``text``, close each document with ``end_id`` and pack all of them into sequences of ``size`` tokens.

    Only documents longer than a sequence are cut.  Every task packs the rows
    that it reads, so no text is shuffled, and a repeated task gives the same
    rows.  Null texts count as empty; repeated rows are packed each time.
    Returns a row per piece: ``doc_id``, ``piece``, ``start`` in the document,
    ``length``, ``sequence_id``, ``offset`` there, and the piece's ``ids`` as
    little-endian unsigned 32-bit values.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first = BestFit(size, open_bins), TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"), end_id)
            lengths = np.diff(bounds)
            pieces = -(-lengths // size)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(size, lengths[doc] - start)
            places = np.empty((len(doc), 2), np.int64)
            for k in np.argsort(-length, kind="stable"):
                places[k] = fit.place(int(length[k]))
            at = np.concatenate([[0], np.cumsum(length)]) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(at), pa.py_buffer(ids.astype("<u4"))])
            columns = [batch.column("doc_id").take(pa.array(doc)), piece.astype(np.int32), start, length]
            columns += [first + places[:, 0], places[:, 1], data.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    names = [column.split()[0] for column in PACKED.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, PACKED)
