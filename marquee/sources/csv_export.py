"""Write results as CSV files that other programs open, and read such files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import render_list
from marquee.sources.crawl_csv import csv_files, parse_files, plain_fields

MOST_RECORDS = 200_000


def as_text(df: DataFrame, missing: dict[str, str] | None = None) -> DataFrame:
    """Every column as text: arrays joined by ' , ', and NULL as '' or as ``missing`` says for the column."""
    missing = missing or {}
    return df.select(
        *[
            F.coalesce(render_list(F.col(f.name)) if isinstance(f.dataType, T.ArrayType) else F.col(f.name).cast("string"), F.lit(missing.get(f.name, ""))).alias(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, missing: dict[str, str] | None = None) -> None:
    """Write ``df`` to the folder ``path``, replacing what an earlier export left there.

    Each file begins with the column names and holds at most ``MOST_RECORDS``
    records.  Rows of an ordered ``df`` follow each other within a file and from
    one file to the next by name.  All values are quoted, so that spaces,
    quotes, commas and line breaks stay as they are.
    """
    as_text(df, missing).write.mode("overwrite").options(
        header=True,
        quoteAll=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MOST_RECORDS,
    ).csv(path)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of exported files as ``file_id``, ``record_no`` and ``fields``; sort by the first two for their order."""
    return parse_files(csv_files(spark, path)).select("file_id", "record_no", plain_fields().alias("fields"))
