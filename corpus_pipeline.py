"""Prepare a training corpus: drop toxic texts and near copies, replace personal data, mix sources, pack sequences.

Each stage takes the documents that the one before it kept, in the columns of
the table `documents`; the last returns packed sequences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import brought_back, set_aside
from marquee.llm.jobs import read_documents, read_labels, surrogate_key
from marquee.llm.mixing import mix
from marquee.llm.packing import pack
from marquee.llm.private_data import replace_private
from marquee.llm.shingle_join import near_documents
from marquee.llm.tokens import tokenizer_path
from marquee.llm.toxicity import score_toxicity, train
from marquee.session import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents above their language's toxicity threshold.

    Null and empty texts stay.  Repeated rows share one fate, and so do equal texts of a language.
    """
    own = ("doc_id", "text", "lang")
    scored = score_toxicity(set_aside(docs, *own), train(docs, read_labels(spark, sf_dir)))
    return scored.filter(~F.col("toxic")).select(*brought_back(docs.columns, *own))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only the document with the smallest id of each group of near copies.

    Null texts and texts without words stay.  Rows that share an id stay or go together.
    """
    copies = near_documents(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def hide_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With surrogates for personal data, and lengths that fit the new texts; null texts stay null."""
    hidden = replace_private(set_aside(docs, "doc_id", "text"), surrogate_key(spark))
    return hidden.select(*brought_back(docs.columns, "doc_id", "text")).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it; null and empty texts weigh nothing."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences; null and empty texts have the end mark only."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("private data", hide_private),
    ("source mixture", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs, scratch = read_documents(spark, sf_dir), Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir))
    return docs
