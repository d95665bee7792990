"""Find toxic texts with a small convolutional network over hashed words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.arrow import hash_words, slices, split_words
from marquee.session import materialize

DIMS, FILTERS, WIDTHS = 16, 16, (1, 2, 3)
PAD = max(WIDTHS) - 1
MOST_TRAINING = 5_000
LEAST_TEXTS = 3
# Bins of a score's log odds, to each whole number, in which thresholds are looked for.
BINS = 64
# Words scored at a time, so that long texts need little memory.
PIECE = 1 << 16


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words as hashes, closed by ``PAD`` zeros, and where each text begins.

    Words are runs of letters and digits in lower case; a text without any counts as one zero.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    words, bounds = split_words(plain)
    pads = PAD + (np.diff(bounds) == 0)
    return np.insert(hash_words(words), np.repeat(bounds[1:], pads), 0), bounds[:-1] + np.cumsum(pads) - pads


def join_texts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in a row and where each begins."""
    return np.concatenate(texts) if texts else np.zeros(0, np.uint64), np.cumsum([0, *map(len, texts)])[:-1]


class TextNet:
    """Vectors of hashed words, filters of several widths, the largest answer of each filter, and a logistic unit on top.

    Only words that stand in ``LEAST_TEXTS`` different texts of ``docs`` have a
    vector of their own; all others share the zero vector.  A vector's first
    number starts from how much likelier its word makes the label, as otherwise
    the telling words rarely win a filter and learning takes long to begin.
    """

    def __init__(self, docs: list[np.ndarray], labels: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        different = {text.tobytes(): (np.unique(text), label) for text, label in zip(docs, labels)}.values()
        words, place, counts = np.unique(join_texts([text for text, _ in different])[0], return_inverse=True, return_counts=True)
        toxic = np.bincount(place, np.repeat([label for _, label in different], [len(text) for text, _ in different]), len(words))
        own = (counts >= LEAST_TEXTS) & (words > 0)
        self.known = np.append(np.uint64(0), words[own])
        usual = np.clip(np.mean(labels), 0.01, 0.99) if len(labels) else 0.5
        share = (toxic[own] + 5 * usual) / (counts[own] + 5)
        self.p = {"words": rng.normal(0, 0.03, (len(self.known), DIMS)), "top": rng.normal(0, 0.3, len(WIDTHS) * FILTERS), "bias": np.full(1, -2.0)}
        self.p |= {f"w{w}": rng.normal(0, (DIMS * w) ** -0.5, (w, DIMS, FILTERS)) for w in WIDTHS}
        self.p = {name: value.astype(np.float32) for name, value in self.p.items()}
        self.p["words"][1:, 0] = np.log(share / (1 - share)) - np.log(usual / (1 - usual))
        self.p["words"][0] = 0

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The words' rows in the table of vectors."""
        rows = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[rows] == hashes, rows, 0)

    def fit(self, docs: list[np.ndarray], labels: np.ndarray, apart: np.ndarray, batch: int = 64, rate: float = 0.1, seed: int = 0) -> None:
        """Learn by Adagrad until three passes in a row leave the texts set ``apart`` no better explained; keep the best.

        Only the window that answers most passes a filter's error back.
        """
        rng, sums = np.random.default_rng(seed), {name: np.full(v.shape, 1e-6, np.float32) for name, v in self.p.items()}
        docs, order, apart = [self.look_up(text) for text in docs], np.flatnonzero(~apart), np.flatnonzero(apart)
        best, least, worse = self.p, np.inf, 0
        while worse < 3:
            rng.shuffle(order)
            for at in range(0, len(order), batch):
                self._step([docs[i] for i in order[at : at + batch]], labels[order[at : at + batch]], sums, rate)
            scores = np.clip(self._score(*join_texts([docs[i] for i in apart]), self.tables()), 1e-6, 1 - 1e-6)
            loss = -np.log(np.where(labels[apart] > 0, scores, 1 - scores)).mean() if len(apart) else 0.0
            worse += 1
            if loss < 0.98 * least:
                best, least, worse = {name: value.copy() for name, value in self.p.items()}, loss, 0
        self.p = best

    def _step(self, docs: list[np.ndarray], labels: np.ndarray, sums: dict, rate: float) -> None:
        p, best, peaks = self.p, [], []
        for w in WIDTHS:
            for ids in docs:
                n = len(ids) - PAD
                vectors = p["words"][ids]
                answers = sum(vectors[k : k + n] @ p[f"w{w}"][k] for k in range(w))
                place = answers.argmax(0)
                best.append(ids[place[:, None] + np.arange(w)])
                peaks.append(answers[place, np.arange(FILTERS)])
        hidden = np.maximum(np.array(peaks).reshape(len(WIDTHS), len(docs), FILTERS), 0).transpose(1, 0, 2).reshape(len(docs), -1)
        error = (1 / (1 + np.exp(-(hidden @ p["top"] + p["bias"][0]))) - labels).astype(np.float32) / len(docs)
        back = (error[:, None] * p["top"] * (hidden > 0)).reshape(len(docs), len(WIDTHS), FILTERS)
        grads = {"top": hidden.T @ error + 1e-4 * p["top"], "bias": error.sum(keepdims=True)}
        touched, moves = [], []
        for i, w in enumerate(WIDTHS):
            ids = np.array(best[i * len(docs) : (i + 1) * len(docs)])  # documents, filters, places
            grads[f"w{w}"] = np.einsum("bf,bfkd->kdf", back[:, i], p["words"][ids]) + 1e-4 * p[f"w{w}"]
            touched.append(ids.ravel())
            moves.append(np.einsum("bf,kdf->bfkd", back[:, i], p[f"w{w}"]).reshape(-1, DIMS))
        rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        words = np.zeros((len(rows), DIMS), np.float32)
        np.add.at(words, inverse, np.concatenate(moves))
        words[rows == 0] = 0
        sums["words"][rows] += words**2
        p["words"][rows] -= rate * words / np.sqrt(sums["words"][rows])
        for name, grad in grads.items():
            sums[name] += grad**2
            p[name] -= rate * grad / np.sqrt(sums[name])

    def tables(self) -> dict:
        """What each word adds to each filter's answer at each place, so that scoring only looks up and adds."""
        return {(w, k): self.p["words"] @ self.p[f"w{w}"][k] for w in WIDTHS for k in range(w)}

    def score(self, hashes: np.ndarray, starts: np.ndarray, tables: dict) -> np.ndarray:
        """The probability of each text of ``word_hashes``, from all of its windows."""
        return self._score(self.look_up(hashes), starts, tables)

    def _score(self, ids: np.ndarray, starts: np.ndarray, tables: dict) -> np.ndarray:
        ends = np.append(starts[1:], len(ids))
        padding = np.zeros(len(ids), bool)
        padding[(ends[:, None] - 1 - np.arange(PAD)).ravel()] = True
        hidden = np.zeros((len(starts), len(WIDTHS), FILTERS), np.float32)
        for low in range(0, len(ids), PIECE):
            high = min(low + PIECE, len(ids))
            first, last = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            cuts = np.maximum(starts[first:last] - low, 0)
            for i, w in enumerate(WIDTHS):
                answers = tables[w, 0][ids[low:high]]
                for k in range(1, w):
                    later = tables[w, k][ids[low + k : high + k]]
                    answers[: len(later)] += later
                answers[padding[low:high]] = 0
                hidden[first:last, i] = np.maximum(hidden[first:last, i], np.maximum.reduceat(answers, cuts, axis=0))
        total = hidden.reshape(len(starts), -1) @ self.p["top"] + self.p["bias"][0]
        return 1 / (1 + np.exp(-total.astype(np.float64)))


def best_threshold(counts: dict[int, np.ndarray]) -> float:
    """The cut between bins with the highest F1, halfway between two that hold texts.

    ``counts`` has the number of other and of toxic texts of each bin.
    """
    bins = sorted(counts, reverse=True)
    others, toxic = np.cumsum([counts[place] for place in bins], axis=0).T
    k = int(np.argmax(2 * toxic / (others + toxic + toxic[-1])))
    below = bins[k + 1] + 1 if k + 1 < len(bins) else bins[k]
    return float(1 / (1 + np.exp(-(bins[k] + below) / 2 / BINS)))


def find_thresholds(scores: DataFrame, labels: DataFrame) -> dict[str | None, float]:
    """A threshold for each language with at least 10 toxic texts, and under None the one for all others.

    ``scores`` has ``doc_id, lang, toxicity`` and ``labels`` has ``id, label``;
    only numbers of documents by language, label and bin come to the driver.
    """
    sure = F.greatest(F.least("toxicity", F.lit(1 - 1e-12)), F.lit(1e-12))
    place = F.floor(F.log(sure / (1 - sure)) * BINS).alias("place")
    scored = scores.join(labels, F.col("doc_id") == F.col("id"))
    counts: dict = {None: defaultdict(lambda: np.zeros(2, np.int64))}
    for lang, label, at, n in scored.groupBy("lang", (F.col("label") > 0).cast("int"), place).count().collect():
        for group in {None, lang}:
            counts.setdefault(group, defaultdict(lambda: np.zeros(2, np.int64)))[at][label] += n
    return {None: 0.5} | {lang: best_threshold(own) for lang, own in counts.items() if sum(n[1] for n in own.values()) >= 10}


def fit_network(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING) -> tuple[TextNet, DataFrame | None]:
    """Fit a network on at most ``most`` labelled documents, chosen by a hash of their ids.

    It learns from four fifths of them.  Returns the labels of all other
    documents as ``id, label``, as scores of texts it learned from would be too
    good to set thresholds by; None if no label is toxic.  Rows without a label
    or an id are left out.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(most)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, starts = word_hashes(batch.column("text"))
            words = pa.array([part.tobytes() for part in np.split(hashes, starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), batch.column("toxic"), words], ["id", "lang", "toxic", "words"])

    # As many rows as ``most`` at the most, so they can go to every task.
    texts = docs.select("doc_id", "text", "lang")
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "lang", "toxic", "text")
    rows = sorted(rows.mapInArrow(encode, "id long, lang string, toxic int, words binary").collect(), key=lambda row: row.id)
    texts = [np.frombuffer(row.words, np.uint64) for row in rows]
    toxic = np.array([row.toxic for row in rows], np.float32)
    apart = np.random.default_rng(0).permutation(len(rows)) < len(rows) // 5
    net = TextNet([text for text, later in zip(texts, apart) if not later], toxic[~apart])
    if not toxic.any():
        return net, None
    net.fit(texts, toxic, apart)
    learned = docs.sparkSession.createDataFrame([(row.id,) for row, later in zip(rows, apart) if not later], "learned long")
    others = labelled.join(F.broadcast(learned), F.col("id") == F.col("learned"), "left_anti")
    return net, others.select("id", F.col("toxic").alias("label"))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING) -> tuple[TextNet, dict[str | None, float]]:
    """A network and the thresholds that suit it, for ``score_toxicity``; without any toxic label nothing is toxic.

    All texts are scored where they lie, and their scores alone join the labels.
    """
    net, others = fit_network(docs, labels, most)
    return net, {None: 1.1} if others is None else find_thresholds(score_texts(docs, net), others)


def score_texts(docs: DataFrame, net: TextNet) -> DataFrame:
    """``doc_id, lang, toxicity`` of all documents."""
    return score_toxicity(docs.select("doc_id", "text", "lang"), (net, {None: 0.5}), keep_text=False).drop("toxic")


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, toxicity, toxic`` of all documents by a network trained on ``labels``; each text is scored once."""
    net, others = fit_network(docs, labels)
    scores = materialize(score_texts(docs, net))
    thresholds = {None: 1.1} if others is None else find_thresholds(scores, others)
    limit = F.lit(thresholds.pop(None))
    for lang, own in thresholds.items():
        limit = F.when(F.col("lang") == lang, own).otherwise(limit)
    return scores.withColumn("toxic", F.col("toxicity") >= limit)


def score_toxicity(docs: DataFrame, model: tuple[TextNet, dict[str | None, float]], keep_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the text alone) and ``toxic`` (whether it passes its language's threshold).

    Null and empty texts are scored as a text without words.  Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [name for name in docs.columns if name not in ("toxicity", "toxic")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, thresholds = shared.value
        tables = net.tables()
        for batch in slices(batches, "text", 1 << 21):
            scores = net.score(*word_hashes(batch.column("text")), tables)
            limits = [thresholds.get(lang, thresholds[None]) for lang in batch.column("lang").to_pylist()]
            rest = batch if keep_text else batch.drop_columns(["text"])
            yield rest.append_column("toxicity", pa.array(scores)).append_column("toxic", pa.array(scores >= limits))

    kept = docs.select(*[F.col(f"`{name}`") for name in columns])
    fields = [field for field in kept.schema.fields if keep_text or field.name != "text"]
    schema = T.StructType([*fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    return kept.mapInArrow(work, schema)
