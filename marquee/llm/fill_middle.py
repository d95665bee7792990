"""Turn texts into fill-in-the-middle examples: a model sees what stands around a gap and learns to fill it.

A text is cut between units, each a word with the white space before it; white
space at the very end is a unit of its own.  Cuts are found eight bytes at a
time: the UTF-8 text is read as 64-bit numbers, arithmetic on a number marks
all of its bytes that end a unit, and counts of marks lead to the byte sought.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

ONES = np.uint64(0x0101010101010101)
TOPS = np.uint64(0x8080808080808080)


def _over(numbers: np.ndarray, limit: int) -> np.ndarray:
    """Set the top bit of each byte whose other seven bits make more than ``limit``."""
    return ((numbers & ~TOPS) + ONES * np.uint64(127 - limit)) & TOPS


def unit_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Eight bytes a number, the top bit of each byte that ends a unit, and where each text's numbers begin.

    Spaces fill up each text's last number, one at least, so its last word ends there as any other.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes // 8 + 1)])
    numbers = np.frombuffer(b"".join(text.ljust(len(text) // 8 * 8 + 8) for text in texts), "<u8")
    # White space is 9 to 13 and 32; bytes with a top bit belong to other characters.
    white = ((_over(numbers, 8) & ~_over(numbers, 13)) | (_over(numbers, 31) & ~_over(numbers, 32))) & ~numbers
    before_white = white >> np.uint64(8)
    before_white[:-1] |= white[1:] << np.uint64(56)
    ends = before_white & ~white
    last = sizes[sizes > 0] - 1
    ends[starts[:-1][sizes > 0] + last // 8] |= np.uint64(0x80) << (last % 8 * 8).astype(np.uint64)
    return ends, starts


def cut_places(ends: np.ndarray, ended: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """How many bytes lie up to the end of each unit in ``ranks``, counted over all texts from 1.

    ``ended`` counts the units that end before each number.
    """
    number = np.searchsorted(ended, ranks) - 1
    # The product holds, in each byte, how many units end in the number up to there.
    inside = ((ends[number] >> np.uint64(7)) * ONES).astype("<u8").view(np.uint8).reshape(-1, 8)
    return number * 8 + (inside >= (ranks - ended[number])[:, None]).argmax(1) + 1


def _draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four numbers that depend on the seed and the document alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """One training text per row of ``docs``: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``rate`` percent of the texts are cut at two random places into prefix,
    middle and suffix, each possibly empty.  The form ``psm`` marks and joins
    them as prefix, suffix, middle; ``spm``, which ``spm_rate`` percent of them
    take, puts the suffix first.  All others stay ``plain``, without lengths:
    so do empty and null texts, which give an empty output, and texts that hold
    one of the marks.  Equal rows give equal results.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, texts = batch.column("doc_id").to_pylist(), [text or b"" for text in batch.column("text").to_pylist()]
            ends, starts = unit_ends(texts)
            ended = np.concatenate([[0], np.cumsum(np.bitwise_count(ends), dtype=np.int64)])
            n = np.diff(ended[starts])
            first, second, third, fourth = np.array([_draws(seed, doc_id) for doc_id in ids], np.int64).reshape(-1, 4).T
            units = np.sort([first % (n + 1), second % (n + 1)], axis=0)
            places = cut_places(ends, ended, np.maximum(units + ended[starts[:-1]], 1).ravel()).reshape(2, -1)
            cuts = np.where(units > 0, places - starts[:-1] * 8, 0)
            forms, chars, outputs = [], [], []
            for text, low, high, plain, spm in zip(texts, *cuts.tolist(), third % 100 >= rate, fourth % 100 < spm_rate):
                if plain or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    parts = "plain", (None, None), text
                else:
                    prefix, middle, suffix = text[:low], text[low:high], text[high:]
                    around = (SUFFIX, suffix, PREFIX, prefix) if spm else (PREFIX, prefix, SUFFIX, suffix)
                    parts = "spm" if spm else "psm", (len(prefix.decode()), len(middle.decode())), b"".join([*around, MIDDLE, middle])
                for column, part in zip((forms, chars, outputs), parts):
                    column.append(part)
            prefixes, middles = zip(*chars)
            columns = [batch.column("doc_id"), pa.array(n), pa.array(forms), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())]
            columns.append(pa.array(outputs, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(work, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output."""
    prefix, suffix, middle = (mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE))
    from_psm = F.regexp_replace(output, f"(?s)^{prefix}(.*?){suffix}(.*?){middle}(.*)$", "$1$3$2")
    from_spm = F.regexp_replace(output, f"(?s)^{suffix}(.*?){prefix}(.*?){middle}(.*)$", "$2$3$1")
    return F.when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(output)
