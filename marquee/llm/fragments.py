"""Cut texts into overlapping fragments such that equal strings of a given length meet under equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

from marquee.llm.arrow import mix

GRAM = 128
PLACE = np.uint64((1 << 24) - 1)
SEGMENT = 8 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, by doubling the width."""
    hashes, width = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,)), 8
    while width < GRAM:
        hashes = mix(hashes[:-width] * FACTOR + hashes[width:])
        width *= 2
    return hashes


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` neighbours from each position on."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def fragments(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the starts of all strings of ``length`` bytes in one text by the string's anchor.

    A string's anchor is its gram with the smallest hash, the leftmost if
    several have it, so equal strings have equal anchors wherever they stand.
    Neighbouring strings with the same anchor form a fragment.  Yields arrays:
    first start, number of starts, anchor, digest of all bytes of the fragment.
    """
    for base in range(0, max(1, len(data) - length + 1), SEGMENT):
        part = data[base : base + SEGMENT + length - 1]
        if len(part) < length:
            return
        grams = _grams(part)
        marked = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        least = _least(marked, length - GRAM + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        counts = np.diff(np.append(starts, len(least)))
        view = memoryview(part.tobytes())
        ends = (starts + counts + length - 1).tolist()
        digests = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends)), np.uint64, len(starts))
        yield starts + base, counts, grams[(least[starts] & PLACE).astype(np.int64)].view(np.int64), digests.view(np.int64)
