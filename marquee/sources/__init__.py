"""Readers for the raw tables, the crawl CSV parser and the versioned table store."""

from marquee.sources.crawl_csv import read_titles_csv
from marquee.sources.tables import (
    read_crawl_batches,
    read_crawl_files,
    read_scrapes,
    read_title_edits,
    read_title_entries,
    table_path,
)

__all__ = [
    "read_crawl_batches",
    "read_crawl_files",
    "read_scrapes",
    "read_title_edits",
    "read_title_entries",
    "read_titles_csv",
    "table_path",
]
