"""Parse CSV files of scraped titles into nine-column raw rows, without losing a record.

Records and fields are found with possessive regular expressions inside the
JVM, so parsing never backtracks and is linear in the file size.  A field is
either quoted (``"..."`` with ``""`` standing for one quote, commas and line
breaks kept as they are) or unquoted (up to the next comma or line end), and a
record ends at ``\\n`` or ``\\r\\n`` outside quotes.  Whatever breaks these rules
still belongs to some record, so each one is either parsed or quarantined whole.

Spark's own CSV reader can't be used here: it drops blank records, and in files
with ``\\r\\n`` line ends it changes the line breaks inside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import RAW_TEXT_COLUMNS

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Text up to the next comma or line end; a lone carriage return ends no line.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# Text behind a closing quote breaks the rules, as does a quote that never closes and so takes the rest of the file.
_FIELD = rf'(?:{_QUOTED}{_PLAIN}|(?!"){_PLAIN}|"[\s\S]*+)'
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Each field is sought with the comma before it, the first one included, so that empty fields match too.
FIELD_PATTERN = f",({_FIELD})"
BYTE_ORDER_MARK = "﻿"

FIELD_COUNT = len(RAW_TEXT_COLUMNS)


def _is_broken(field: Column) -> Column:
    return field.startswith('"') & ~field.rlike(rf"\A{_QUOTED}\z")


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def parse_files(files: DataFrame) -> DataFrame:
    """All records after the header of files with ``file_id`` and ``body``.

    Returns file_id, record_no (from 1, good and bad records alike), the raw
    text, its fields, and whether the record is sound: nine fields, all of them
    written by the rules.  Copies of a file are parsed once.  A byte-order mark
    and an empty line at the end of a file belong to no record.
    """
    body = F.ltrim("body", F.lit(BYTE_ORDER_MARK))
    records = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)
    numbered = files.dropDuplicates(["file_id"]).select(
        "file_id",
        # The last match is the empty rest of the text.
        F.posexplode(F.slice(records, 1, F.size(records) - 1)).alias("record_no", "raw"),
    )
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("raw")), F.lit(FIELD_PATTERN), 1)
    parsed = numbered.filter(F.col("record_no") > 0).withColumn("fields", fields)
    sound = (F.size("fields") == FIELD_COUNT) & ~F.exists("fields", _is_broken)
    return parsed.select("file_id", "record_no", "raw", "fields", sound.alias("is_sound"))


def plain_fields() -> Column:
    """The column ``fields`` without the quotes that enclose them."""
    return F.transform("fields", _unquote)


def sound_rows(parsed: DataFrame, *ids: str) -> DataFrame:
    """The nine raw text columns of each sound record, by position, behind the columns ``ids``.

    An empty field, quoted or not, is ''.
    """
    columns = [_unquote(F.col("fields")[i]).alias(name) for i, name in enumerate(RAW_TEXT_COLUMNS)]
    return parsed.filter("is_sound").select(*ids, *columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Every other record with its raw text and number of fields."""
    return parsed.filter("not is_sound").select("file_id", "record_no", F.size("fields").alias("field_count"), "raw")


def ingest_crawl_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and quarantined records of the delivered files."""
    parsed = parse_files(files)
    return sound_rows(parsed, "file_id", "record_no"), quarantined(parsed)


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as ``file_id`` (their path) and ``body``, read as UTF-8.

    A record may span lines, so one task reads a file whole; deliver many files rather than a large one.
    """
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("body"))


def read_titles_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and quarantined records of CSV files with a header."""
    return ingest_crawl_files(csv_files(spark, path))
