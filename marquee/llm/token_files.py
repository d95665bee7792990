"""Token ids in files of independently compressed frames, one frame a document.

A file is a row of Zstandard frames, then a skippable frame with the document
ids, then the seek table of Zstandard's seekable format: for each frame its
compressed size, its full size and a checksum of its content.  Any Zstandard
tool can unpack a whole file; ``read_documents`` unpacks only the frames of the
documents that it is asked for.  Ids are little-endian, 16 bits wide.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.arrow import slices
from marquee.llm.tokens import encoder
from marquee.session import materialize

SKIPPABLE, SKIPPABLE_IDS, SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes documents as frames, and on closing the ids and the seek table."""

    def __init__(self, sink, level: int = 3):
        self.sink, self.entries, self.ids = sink, [], []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, doc_id: int | None, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.sink.write(frame)
        self.entries.append((len(frame), len(data), _checksum(data)))
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        ids = np.asarray(self.ids, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.ids), CHECKSUMS, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.sink.close()


def read_documents(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Yield ``(doc_id, ids before it in this file, ids)`` for all documents of an open file, or the wanted ones."""
    end = source.seek(0, 2)
    source.seek(end - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE or flags != CHECKSUMS:
        raise ValueError("not a file of token frames with a seek table")
    at = end - 9 - count * ENTRY.itemsize
    source.seek(at)
    entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
    source.seek(at - 8 - 8 * count)
    doc_ids = np.frombuffer(source.read(8 * count), "<i8").tolist()
    starts = np.cumsum(entries["packed"], dtype=np.int64) - entries["packed"]
    before = (np.cumsum(entries["size"], dtype=np.int64) - entries["size"]) // 2
    unpacker, place = zstandard.ZstdDecompressor(), None
    for k, doc_id in enumerate(doc_ids):
        if wanted is not None and doc_id not in wanted:
            continue
        if place != starts[k]:
            source.seek(int(starts[k]))
        data = unpacker.decompress(source.read(int(entries["packed"][k])), max_output_size=int(entries["size"][k]))
        place = starts[k] + int(entries["packed"][k])
        if _checksum(data) != entries["checksum"][k]:
            raise ValueError(f"document {doc_id}: its frame doesn't match its checksum")
        yield None if doc_id == NO_ID else doc_id, int(before[k]), np.frombuffer(data, "<u2")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode ``text`` and write files under ``folder`` in ascending ``doc_id`` order, nulls first.

    ``folder`` is a URI that pyarrow can write to from every executor.  Null
    texts count as empty, so they hold ``end_id`` alone; repeated rows are all
    written.  Returns the list of files: ``part`` in reading order, ``file``,
    ``n_docs``, ``n_tokens``.  Each attempt of a task writes a file of its own
    and only finished ones are listed, so readers go by this list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part, tokens = None, TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            if writer is None:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path, recursive=True)
                name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
                writer = FrameWriter(store.open_output_stream(f"{path}/{name}", compression=None))
            ids, bounds = encoder(tokenizer).encode(batch.column("text"), end_id)
            tokens += len(ids)
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                writer.add(doc_id, ids[bounds[k] : bounds[k + 1]].tobytes())
        if writer is not None:
            writer.close()
            row = {"part": part, "file": f"{folder}/{name}", "n_docs": len(writer.ids), "n_tokens": tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"))


def read_token_files(files: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """The documents of the listed files, or only the wanted ones: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it over all files; ``ids``
    are little-endian unsigned 32-bit values.
    """
    chosen = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, file in zip(batch.column("part").to_pylist(), batch.column("file").to_pylist()):
                store, path = fs.FileSystem.from_uri(file)
                rows = []
                with store.open_input_file(path) as source:
                    for doc_id, before, ids in read_documents(source, chosen):
                        rows.append({"part": part, "doc_id": doc_id, "before": before, "ids": ids.astype("<u4").tobytes()})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("before", pa.int64()), ("ids", pa.binary())])
    # One row a file: few enough for one running sum.
    total = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = files.select("part", F.coalesce(total, F.lit(0)).alias("base"))
    documents = files.select("part", "file").mapInArrow(read, "part long, doc_id long, before long, ids binary")
    return documents.join(bases, "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "ids")
