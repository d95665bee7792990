"""The stages of the corpus pipeline on made-up documents with odd rows and clashing columns, and the columns of its queries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import jobs
from marquee.llm.tokens import tokenizer_path

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic string, label int, id string, copy int, `a b.c` string, n_replaced int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(8)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("aeiou klmnprst", k=6)).replace(" ", "") or "a" for _ in range(n))

    same = words(80)
    texts: list[str | None] = [words(rng.randint(20, 90)) + (" grumblefish" if i % 4 == 0 else "") for i in range(200)]
    texts += [same] * 9 + [None, "", " ", "Mr Paul Stone", f"{same} end"]
    rows = [(i, text, "en", None if i % 9 == 0 else f"s{i % 3}", len(text or ""), "x", 1, "y", 2, "z", 3) for i, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 == 0), 1) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = jobs.read_documents(spark, folder)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        docs = after.cache()
        assert docs.filter("toxic != 'x' or label != 1 or id != 'y' or copy != 2 or `a b.c` != 'z' or n_replaced != 3").count() == 0
        counts.append(docs.count())
    assert counts[1] < 175 and counts[2] == counts[1] - 9 and counts[3] == counts[2]
    assert docs.filter("text like '%grumblefish%' or text like '%Stone%'").count() == 0


def test_all_stages_run_on_empty_documents(spark, folder):
    docs = jobs.read_documents(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_token_queries_give_checksums_and_places(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {row.doc_id: tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1] for row in jobs.read_documents(spark, folder).dropDuplicates(["doc_id"]).collect()}

    def crc(own: list[int]) -> int:
        return zlib.crc32(np.array(own, "<u4").tobytes())

    for row in jobs.packed_sequences(spark, folder).collect():
        assert (row.length, row.ids_crc32) == (len(ids[row.doc_id]), crc(ids[row.doc_id]))
    files, start = sorted(jobs.token_files(spark, folder).collect(), key=lambda row: row.start), 0
    for row in files:
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids[row.doc_id]), crc(ids[row.doc_id]))
        start += row.n_tokens
    assert [row.doc_id for row in files] == sorted(row.doc_id for row in files)


def test_mixture_query_takes_whole_copies(spark, folder):
    rows = jobs.source_mixture(spark, folder).collect()
    assert all(0 <= row.taken <= 2 * row.size and (not row.size or row.taken % row.size == 0) for row in rows)
    assert abs(sum(row.taken for row in rows) / sum(row.size for row in rows) - 1.5) < 0.1
