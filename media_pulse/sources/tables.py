"""Fixed schemas and readers for the landed tables.

The archive tables are Parquet, one folder or file per table under a root path.  Reading
with a declared schema keeps jobs independent of schema inference and lets the same
definitions drive the streaming readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from media_pulse.session import is_directory
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "searches": _schema(
        ("search_id", LongType()), ("term", StringType()), ("run_date", DateType()),
        ("requested_at", TimestampNTZType()),
    ),
    "posts": _schema(
        ("post_id", LongType()), ("created_at", TimestampNTZType()), ("author", StringType()),
        ("lang", StringType()), ("text", StringType()), ("favorites", LongType()),
        ("retweets", LongType()), ("is_retweet", BooleanType()), ("has_link", BooleanType()),
        ("ingested_at", TimestampNTZType()),
    ),
    "staged_posts": _schema(
        ("search_id", LongType()), ("line_no", LongType()), ("term", StringType()),
        ("post_id", StringType()), ("favorites", StringType()), ("retweets", StringType()),
        ("day", StringType()), ("text", StringType()),
    ),
    "articles": _schema(
        ("article_id", LongType()), ("published_at", TimestampNTZType()), ("lang", StringType()),
        ("source_name", StringType()), ("author", StringType()), ("title", StringType()),
        ("content", StringType()), ("url", StringType()), ("provider_rank", LongType()),
    ),
    "staged_articles": _schema(
        ("search_id", LongType()), ("line_no", LongType()), ("term", StringType()),
        ("title", StringType()), ("day", StringType()), ("total_results", StringType()),
        ("source", StringType()), ("content", StringType()),
    ),
    "sentiment_corpus": _schema(
        ("label", IntegerType()), ("id", LongType()), ("posted", StringType()),
        ("query", StringType()), ("user_name", StringType()), ("text", StringType()),
    ),
    "related_queries": _schema(
        ("search_id", LongType()), ("provider_rank", LongType()), ("query", StringType()),
        ("weight", DoubleType()),
    ),
    "interest_points": _schema(
        ("search_id", LongType()), ("ts", TimestampNTZType()), ("weight", DoubleType()),
        ("is_partial", BooleanType()),
    ),
}


# Most input of a micro-batch whose number of files is not set.
BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream with its declared schema.

    A batch takes ``max_files_per_trigger`` files.  Without that number it takes files up to
    :data:`BATCH_BYTES`, so a table of many small files needs few batches.

    A table folder is watched as is; a table landed as a single file is watched through
    its parent folder with a file-name filter, since a stream source needs a folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
