"""Read the raw catalog tables with their declared schemas.

Reading with an explicit schema skips inference, fixes the column types the
rest of the library relies on, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.schema import (
    CRAWL_BATCHES_SCHEMA,
    CRAWL_FILES_SCHEMA,
    SCRAPES_SCHEMA,
    TITLE_EDITS_SCHEMA,
    TITLE_ENTRIES_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """Scraped listing rows: ids, times and the nine raw text columns."""
    return _read(spark, root, "title_scrapes", SCRAPES_SCHEMA)


def read_crawl_batches(spark: SparkSession, root: str) -> DataFrame:
    """One row per crawl batch with its declared row count and status."""
    return _read(spark, root, "crawl_batches", CRAWL_BATCHES_SCHEMA)


def read_crawl_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV files, one row per delivery with the whole file text."""
    return _read(spark, root, "crawl_files", CRAWL_FILES_SCHEMA)


def read_title_edits(spark: SparkSession, root: str) -> DataFrame:
    """Curation edits to catalog works."""
    return _read(spark, root, "title_edits", TITLE_EDITS_SCHEMA)


def read_title_entries(spark: SparkSession, root: str) -> DataFrame:
    """Titles that members typed into their wish lists."""
    return _read(spark, root, "title_entries", TITLE_ENTRIES_SCHEMA)
