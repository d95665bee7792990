"""Fill-in-the-middle texts against a plain version with a regular expression, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs
from marquee.llm.fill_middle import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, form string, output int, `a b` string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    drawn = digest(f"42:{'' if doc_id is None else doc_id}")
    first, second, third, fourth = (int(drawn[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted([first % (len(units) + 1), second % (len(units) + 1)])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    form = "spm" if fourth % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of letters, symbols and all kinds of white space, with odd ones among them."""
    rng = random.Random(5)
    texts: list[str | None] = ["".join(rng.choices(" \t\n\v\f\r\x08\x1f\x85\xa0aB<é日😀", k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "a", "a ", " a", "\n\n", "one <P> two", "$1 \\1 three", "<S", "P> <", "word " * 30_000, "é" * 70_000]
    return [(i, text, "clash", i, "clash") for i, text in enumerate(texts * 2)] + [(3, texts[3], None, None, None), (None, "no id here", None, None, None)]


def test_outputs_match_the_plain_version(spark, rows):
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id"))
    want = [expected(doc_id, text) for doc_id, text, *_ in rows]
    assert {row[2] for row in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, made.collect()), key=str) == sorted(want, key=str)


def test_texts_come_back_from_outputs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    made = fill_in_middle(docs, seed=7, rate=100).select("doc_id", restored(F.col("output"), F.col("form")).alias("text"))
    assert sorted(map(tuple, made.collect()), key=str) == sorted([(row[0], row[1] or "") for row in rows], key=str)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_query_gives_lengths_and_digests(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want = [(*expected(*row[:2])[:5], digest(expected(*row[:2])[5]), digest(row[1] or "")) for row in rows]
    got = jobs.fill_in_middle_texts(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
