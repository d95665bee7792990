"""Schemas, key columns and fixed labels shared by every job."""

from pyspark.sql import types as T

# The catalog key: the cleaned title and the cleaned year text.  Two works may
# share a title and differ only in their year text, so both parts are needed.
KEY = ["title", "year_text"]

# The nine raw text columns of a scraped listing, in delivery order.
RAW_TEXT_COLUMNS = [
    "title",
    "year_text",
    "genre",
    "rating",
    "one_line",
    "stars",
    "votes",
    "runtime",
    "gross",
]

SCRAPES_SCHEMA = T.StructType(
    [
        T.StructField("scrape_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

CRAWL_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("crawler", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

CRAWL_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TITLE_EDITS_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year_text", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("editor", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

TITLE_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("member", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year_text", T.StringType()),
    ]
)

# Airing status labels, in the order their rules are tried.
SERIES_CONCLUDED = "Series Concluded"
ON_GOING = "On Going"
SINGLE = "Single Series/Movie"
UNKNOWN = "Unknown"

RATING_TYPE = T.DecimalType(4, 1)
# A single rating as scraped; statistics are rounded to RATING_TYPE only at the end.
SCRAPED_RATING_TYPE = T.DecimalType(18, 6)
MONEY_TYPE = T.DecimalType(18, 2)
TOTAL_MONEY_TYPE = T.DecimalType(28, 2)

# Column order of the per-title profile that the catalog build returns.
PROFILE_COLUMNS = [
    "title",
    "year_text",
    "airing_status",
    "year_released",
    "year_ended",
    "max_rating",
    "min_rating",
    "avg_rating",
    "actors",
    "directors",
    "total_votes",
    "total_numeric_gross",
    "total_gross",
    "genres",
]
