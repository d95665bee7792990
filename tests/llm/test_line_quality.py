"""Quality rules against a plain count, line marks against all possible ones, and verdicts on held-out labels."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs
from marquee.llm.quality import SIGNS, LineField, judge_quality, train_field
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, n_words int, `a b` string"


def counted(text: str | None) -> tuple:
    """Words, characters in them, symbols, repeated lines, repeated words, and whether a rule fails."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    failed = n < 10 or 100 * len(repeated) > 20 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few different words, so that windows and lines repeat, with odd ones among them."""
    rng = random.Random(6)
    texts: list[str | None] = []
    for _ in range(300):
        few = rng.choice(["a b", "aa é 日本 |x| b# c", "one two three four five six seven eight nine ten"]).split()
        texts.append("".join(rng.choice(few) + rng.choice([" ", " ", "\n", "\t", "\r\n", " \n\n"]) for _ in range(rng.randrange(40))))
    texts += [None, "", "\n", " \n ", "x", "x\nx", "x\n x\nx", "same words here again now " * 4000, "\n".join(map(str, range(20_000)))]
    return [(i, text, "clash", i, None) for i, text in enumerate(texts)] + [(5, texts[5], None, None, None)]


def test_counts_match_the_plain_version(spark, rows):
    judged = judge_quality(spark.createDataFrame(rows, SCHEMA).repartition(3), LineField())
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    want = [(row[0], *counted(row[1])) for row in rows]
    assert sorted(map(tuple, judged.select(*names).collect())) == sorted(want)
    assert judged.filter("kept and base_failed").count() == 0
    assert judge_quality(spark.createDataFrame(rows[:0], SCHEMA), LineField()).count() == 0


def test_decoding_finds_the_likeliest_marks():
    rng = np.random.default_rng(0)
    field = LineField()
    field.weights, field.steps = rng.normal(size=len(SIGNS)), rng.normal(size=(2, 2)) * 2
    sizes = [1, 7, 3, 1, 5]
    masks = rng.integers(0, 1 << len(SIGNS), sum(sizes)).astype(np.uint32)
    marks = np.split(field.decode(masks, np.repeat(np.arange(5), sizes)), np.cumsum(sizes)[:-1])
    for own, found in zip(np.split(masks, np.cumsum(sizes)[:-1]), marks):
        lean = [sum(w for bit, w in enumerate(field.weights) if mask >> bit & 1) for mask in own.tolist()]

        def worth(path):
            return sum(x for x, mark in zip(lean, path) if mark) + sum(field.steps[pair] for pair in itertools.pairwise(path))

        assert tuple(found.tolist()) == max(itertools.product((0, 1), repeat=len(own)), key=worth)


def test_verdicts_agree_with_labels_that_were_not_learned(spark):
    root = data_dir("sf0.01")
    docs, labels = jobs.read_documents(spark, root), jobs.read_labels(spark, root)
    apart = F.col("doc_id") % 3 == 0
    judged = judge_quality(docs, train_field(docs, labels.filter(~apart)))
    rows = judged.join(labels.filter(apart), "doc_id").filter("not base_failed").select("kept", "quality").collect()
    assert {row.quality for row in rows} == {0, 1}
    assert np.mean([row.kept == (row.quality == 1) for row in rows]) > 0.97


def test_without_both_kinds_of_labels_all_lines_are_content(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for labels in (docs.select("doc_id", F.lit(1).alias("quality")), docs.limit(0).select("doc_id", F.lit(0).alias("quality"))):
        judged = judge_quality(docs, train_field(docs, labels))
        assert judged.filter("kept = base_failed").count() == 0
