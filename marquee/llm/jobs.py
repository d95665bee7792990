"""Runnable jobs over a folder of tables; each returns a DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.chunks import remove_repeated_passages
from marquee.llm.fill_middle import fill_in_middle, restored
from marquee.llm.inner_product import top_products
from marquee.llm.mixing import plan_mixture
from marquee.llm.near_vectors import near_vectors
from marquee.llm.packing import pack
from marquee.llm.private_data import replace_private
from marquee.llm.quality import judge_quality, train_field
from marquee.llm.repeated_strings import remove_repeated
from marquee.llm.shingle_join import near_documents
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.tokens import tokenizer_path
from marquee.llm.toxicity import judge_toxicity
from marquee.llm.whitening import fit_whitening, on_grid, whiten
from marquee.session import checkpoint_root, new_run_id
from marquee.sources.tables import table_path

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def surrogate_key(spark: SparkSession) -> bytes:
    """The key of surrogates, from ``marquee.surrogate.key``; without one, a new key for each run, which nobody knows."""
    return spark.conf.get("marquee.surrogate.key", secrets.token_hex(32)).encode()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: a row per piece, its place and a checksum of its ids."""
    pieces = pack(read_documents(spark, root), tokenizer_path())
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files in the shared folder, read them back and return a row per document."""
    folder = f"{checkpoint_root(spark)}/token-files-{new_run_id()}"
    files = write_token_files(read_documents(spark, root), folder, tokenizer_path())
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def surrogate_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by surrogates: ``doc_id``, ``text``, ``n_replaced``."""
    return replace_private(read_documents(spark, root).select("doc_id", "text"), surrogate_key(spark))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for toxicity with a network that never saw the labels of the held-out fifth."""
    docs = read_documents(spark, root).select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scored = judge_toxicity(docs, read_labels(spark, root).filter(~held_out))
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"), "toxic")


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return top_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more, over all vectors."""
    return near_vectors(spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    plan = plan_mixture(read_documents(spark, root))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Remove all bytes in strings of 400 bytes that stand elsewhere too: counts and a digest for each document."""
    cleaned = remove_repeated(read_documents(spark, root))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages that an earlier document holds."""
    return remove_repeated_passages(read_documents(spark, root))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_documents(read_documents(spark, root), words=4, percent=85)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep: word rules, then the share of content in lines, as learned from the quality labels."""
    docs = read_documents(spark, root)
    judged = judge_quality(docs, train_field(docs, read_labels(spark, root)))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "content_share")


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents as fill-in-the-middle examples: lengths, and digests of each output and of the text restored from it."""
    made = fill_in_middle(read_documents(spark, root))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All vectors along their 32 main components, a row per vector and component.

    ``deviation`` is NULL where it passes 64 bits, which takes tens of millions of vectors.
    """
    vectors = on_grid(spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding"))
    found = fit_whitening(vectors)
    if found is None:
        return spark.createDataFrame([], WHITENED)
    rows = whiten(vectors, found).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, found.explained.tolist())), F.col("place")).alias("explained"),
        F.lit(found.error).alias("identity_error"),
    )
