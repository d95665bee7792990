"""Keep texts that are mostly content: word rules first, then labels for all lines of a text at once.

A linear-chain conditional random field marks each line as content or
boilerplate.  It weighs signs of the line itself (see ``SIGNS``) and which of
the two kinds the line before is.  Viterbi decoding finds the likeliest marks
of a whole text, and the share of words in content lines decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices, split_words, text_bytes

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20
LEAST_CONTENT = 0.5
MOST_TRAINING = 5_000
# Training sees longer texts as several sequences of so many lines.
SEQUENCE = 200

SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER, LOWER, DIGIT = (np.isin(np.arange(256), list(range(*map(ord, ends)))) for ends in ("A[", "a{", "0:"))
CONTINUED = np.arange(256) >> 6 == 2
STOP = np.isin(np.arange(256), list(b".!?:;\"')"))

SIGNS = [
    ("always", lambda s: s.words > 0),
    ("1 to 3 words", lambda s: s.words < 4),
    ("4 to 9 words", lambda s: (s.words >= 4) & (s.words < 10)),
    ("any symbol", lambda s: s.symbols > 0),
    ("symbols over 2 %", lambda s: s.symbols > 0.02 * s.chars),
    ("symbols over 8 %", lambda s: s.symbols > 0.08 * s.chars),
    ("symbols over 20 %", lambda s: s.symbols > 0.2 * s.chars),
    ("exclamation marks over 4 %", lambda s: s.shouts > 0.04 * s.chars),
    ("capitals over 20 %", lambda s: s.upper > 0.2 * s.letters),
    ("capitals over 60 %", lambda s: s.upper > 0.6 * s.letters),
    ("digits over 10 %", lambda s: s.digits > 0.1 * s.chars),
    ("digits over 40 %", lambda s: s.digits > 0.4 * s.chars),
    ("ends like a sentence", lambda s: s.stopped),
    ("over 12 characters a word", lambda s: s.chars > 12 * s.words),
    ("under 3 characters a word", lambda s: s.chars < 3 * s.words),
    ("a word twice in a row", lambda s: s.stutters > 0),
    ("words twice in a row over 20 %", lambda s: s.stutters > 0.2 * s.words),
    ("equal to an earlier line", lambda s: s.repeated),
    ("words of repeated windows over 20 %", lambda s: s.echoes > 0.2 * s.words),
    ("words of repeated windows over 60 %", lambda s: s.echoes > 0.6 * s.words),
]


class Lines(NamedTuple):
    """Counts for each line that has a word; ``text`` is the number of its text in the batch."""

    text: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    shouts: np.ndarray
    upper: np.ndarray
    letters: np.ndarray
    digits: np.ndarray
    stutters: np.ndarray
    echoes: np.ndarray
    stopped: np.ndarray
    repeated: np.ndarray


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A number for each pair of small numbers, the same for equal pairs."""
    return pd.factorize(high * (int(low.max(initial=0)) + 1) + low)[0]


def _repeated_words(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of ``WINDOW`` words that its text holds twice or more."""
    n = len(codes) - WINDOW + 1
    if n < 1:
        return np.zeros(len(codes), bool)
    windows = codes[:n]
    for k in range(1, WINDOW):
        windows = _ranks(windows, codes[k : k + n])
    inside = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    own = _ranks(text[inside], windows[inside])
    first = inside[np.bincount(own)[own] > 1] if len(own) else inside
    edges = np.bincount(first, minlength=len(codes) + 1) - np.bincount(first + WINDOW, minlength=len(codes) + 1)
    return np.cumsum(edges)[:-1] > 0


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], Lines]:
    """The counts of the word rules for each text, and those of its lines."""
    texts = pc.fill_null(texts, "")
    data, bounds = text_bytes(texts)
    words, word_bounds = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(word_bounds))
    again = _repeated_words(codes, text)

    split = pc.split_pattern(texts, "\n")
    lines, line_text = split.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    lengths = pc.binary_length(lines).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1 - line_text
    full = ~SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = SPACE[data[:-1]]
    edge[bounds] = True
    place = np.flatnonzero(full & edge[:-1])
    edge[:-1], edge[bounds] = SPACE[data], True
    last = np.flatnonzero(full & edge[1:])
    line = np.searchsorted(starts, place, "right") - 1

    def of_bytes(kind: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), np.append(at, len(data))))

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(line[flags], minlength=len(lines))

    n = np.bincount(line, minlength=len(lines))
    own = np.flatnonzero(n)
    repeated = np.zeros(len(lines), bool)
    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated[own] = pd.Series(_ranks(line_text[own], line_codes[own])).duplicated()
    twice = np.zeros(len(codes), bool)
    twice[1:] = (codes[1:] == codes[:-1]) & (line[1:] == line[:-1])
    stopped = np.zeros(len(lines), bool)
    stopped[own] = STOP[data[last[np.cumsum(n)[own] - 1]]]
    upper = of_bytes(UPPER, starts)
    found = Lines(
        line_text,
        n,
        of_bytes(~(SPACE | CONTINUED), starts),
        of_bytes(SYMBOL, starts),
        of_bytes(np.arange(256) == ord("!"), starts),
        upper,
        upper + of_bytes(LOWER, starts),
        of_bytes(DIGIT, starts),
        of_words(twice),
        of_words(again),
        stopped,
        repeated,
    )

    def of_texts(column: np.ndarray) -> np.ndarray:
        return np.bincount(line_text, column, len(texts)).astype(np.int64)

    totals = {"n_words": n, "word_chars": found.chars, "n_symbols": found.symbols, "n_dup_lines": repeated, "n_repeat_words": found.echoes}
    return {name: of_texts(column) for name, column in totals.items()}, Lines(*(column[own] for column in found))


def signs(lines: Lines) -> np.ndarray:
    """The signs of each line as the bits of one number."""
    return sum((test(lines).astype(np.uint32) << np.uint32(bit) for bit, (_, test) in enumerate(SIGNS)), np.zeros(len(lines.text), np.uint32))


class LineField:
    """The conditional random field: a weight for each sign, and one for each pair of neighbouring marks.

    Marks are 0 for boilerplate and 1 for content.  An untrained field takes all lines for content.
    """

    def __init__(self):
        self.weights, self.steps = np.zeros(len(SIGNS)), np.zeros((2, 2))
        self.weights[0] = 1

    def _leanings(self, masks: np.ndarray) -> np.ndarray:
        """How much the signs of each line speak for content."""
        return sum((masks >> np.uint32(bit) & np.uint32(1)) * weight for bit, weight in enumerate(self.weights))

    @staticmethod
    def _places(sequence: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sequences in order of length, and for each step the lines of those long enough, in that order."""
        lengths = np.bincount(sequence) if len(sequence) else np.zeros(0, np.int64)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        return order, [starts[order[:n]] + step for step, n in enumerate(longer)]

    def decode(self, masks: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """The likeliest marks of all lines; ``sequence`` tells which lines stand in one text, in order."""
        lean, (order, places) = self._leanings(masks), self._places(sequence)
        best, origin = np.zeros((len(order), 2)), np.zeros((len(masks), 2), np.int8)
        for step, at in enumerate(places):
            if step:
                paths = best[: len(at), :, None] + self.steps
                origin[at], best[: len(at)] = paths.argmax(1), paths.max(1)
            best[: len(at), 1] += lean[at]
        mark, marks = best.argmax(1), np.zeros(len(masks), np.int8)
        for at in reversed(places):
            marks[at] = mark[: len(at)]
            mark[: len(at)] = origin[at, mark[: len(at)]]
        return marks

    def _expected(self, masks: np.ndarray, places: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """By forward and backward sums: each line's probability of being content, and the expected pairs of marks."""
        own = np.stack([np.zeros(len(masks)), self._leanings(masks)], 1)
        ahead, behind, pairs = np.zeros((len(masks), 2)), np.zeros((len(masks), 2)), np.zeros((2, 2))
        for step, at in enumerate(places):
            before = np.logaddexp.reduce(ahead[at - 1][:, :, None] + self.steps, 1) if step else 0.0
            ahead[at] = before + own[at]
        for at in reversed(places[1:]):
            behind[at - 1] = np.logaddexp.reduce(self.steps + (own[at] + behind[at])[:, None, :], 2)
        total = np.logaddexp.reduce(ahead + behind, 1)
        for at in places[1:]:
            joint = ahead[at - 1][:, :, None] + self.steps + (own[at] + behind[at])[:, None, :]
            pairs += np.exp(joint - total[at][:, None, None]).sum(0)
        return np.exp(ahead[:, 1] + behind[:, 1] - total), pairs

    def fit(self, masks: np.ndarray, sequence: np.ndarray, marks: np.ndarray, rounds: int = 200, rate: float = 0.1) -> None:
        """Raise the likelihood of ``marks`` by gradient steps whose length adapts to each weight (Adam)."""
        order, places = self._places(sequence)
        bits = (masks[:, None] >> np.arange(len(SIGNS), dtype=np.uint32) & np.uint32(1)).astype(np.float64)
        seen = np.zeros((2, 2))
        for at in places[1:]:
            np.add.at(seen, (marks[at - 1], marks[at]), 1)
        size = len(SIGNS)
        drift, spread = np.zeros(size + 4), np.zeros(size + 4)
        for count in range(1, rounds + 1):
            content, pairs = self._expected(masks, places, len(order))
            pull = np.append((marks - content) @ bits, seen - pairs) - np.append(self.weights, self.steps)
            drift, spread = 0.9 * drift + 0.1 * pull, 0.99 * spread + 0.01 * pull**2
            move = rate * (drift / (1 - 0.9**count)) / (np.sqrt(spread / (1 - 0.99**count)) + 1e-9)
            self.weights, self.steps = self.weights + move[:size], self.steps + move[size:].reshape(2, 2)


def train_field(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING) -> LineField:
    """Fit a field on at most ``most`` documents with a ``quality`` label, chosen by a hash of their ids.

    Lines have no labels of their own: each takes its document's, and the field
    learns which signs tell good documents from bad.  Only the signs of lines
    come to the driver, four bytes each.  Rows without an id or a label are
    left out; unless both kinds of documents are there, the field stays untrained.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("id"), (F.col("quality") > 0).cast("int").alias("good")).dropna()
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(most)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, lines = measure(batch.column("text"))
            cuts = np.searchsorted(lines.text, np.arange(1, batch.num_rows))
            masks = pa.array([part.astype("<u4").tobytes() for part in np.split(signs(lines), cuts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), masks], ["id", "good", "masks"])

    # As many rows as ``most`` at the most, so they can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "good", "text")
    rows = sorted(rows.mapInArrow(encode, "id long, good int, masks binary").collect())
    field = LineField()
    pieces = [(piece, row.good) for row in rows if row.masks for piece in _pieces(np.frombuffer(row.masks, "<u4"))]
    if len({good for _, good in pieces}) == 2:
        sizes = [len(piece) for piece, _ in pieces]
        field.fit(np.concatenate([piece for piece, _ in pieces]), np.repeat(np.arange(len(pieces)), sizes), np.repeat([good for _, good in pieces], sizes))
    return field


def _pieces(masks: np.ndarray) -> list[np.ndarray]:
    return [masks[at : at + SEQUENCE] for at in range(0, len(masks), SEQUENCE)]


def judge_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """One row per row of ``docs`` with its counts and whether the text should be kept.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in windows of five that the text holds more than once),
    ``base_failed`` (under ten words, or over 20 % of them repeated), ``content_share`` (share of words in
    lines marked as content) and ``kept`` (the rules hold, and that share is at least one half).

    A null text counts as empty; an empty one has no words and isn't kept.  Repeated ids are judged row by row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            totals, lines = measure(batch.column("text"))
            content = shared.value.decode(signs(lines), _numbered(lines.text)) > 0
            n = totals["n_words"]
            share = np.bincount(lines.text, lines.words * content, batch.num_rows) / np.maximum(n, 1)
            failed = (n < LEAST_WORDS) | (100 * totals["n_repeat_words"] > MOST_REPEATED * n)
            columns = [batch.column("doc_id"), *(pa.array(totals[name]) for name in counts)]
            columns += [pa.array(failed), pa.array(share), pa.array(~failed & (share >= LEAST_CONTENT))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *counts, "base_failed", "content_share", "kept"])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in counts) + ", base_failed boolean, content_share double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, schema)


def _numbered(text: np.ndarray) -> np.ndarray:
    """The numbers of texts without gaps."""
    return np.cumsum(np.append(False, text[1:] != text[:-1])) if len(text) else text
