"""Streaming validation of staged collector files as collectors land them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from media_pulse.sources import staged
from media_pulse.sources.tables import SCHEMAS, stream_table
from media_pulse.streaming.batchlog import FAN_IN, BatchLog
from media_pulse.streaming.posts import run_stream

LINE_SCHEMA = StructType([*SCHEMAS["staged_posts"], StructField("reason", StringType()),
                          StructField("batch", LongType())])


def _newest_lines(lines: DataFrame) -> DataFrame:
    """Of every line, the rows of the last batch that brought it."""
    last = lines.groupBy("search_id", "line_no").agg(F.max("batch").alias("_last"))
    same = [lines[c].eqNullSafe(last[c]) for c in ("search_id", "line_no")]
    return lines.join(last, [*same, lines["batch"] == last["_last"]], "left_semi")


def _line_log(spark: SparkSession, state: str, fan_in: int = FAN_IN) -> BatchLog:
    return BatchLog(spark, f"{state}/lines", LINE_SCHEMA, _newest_lines, fan_in)


def ingest_staged_posts(spark: SparkSession, root: str, state: str, max_files_per_trigger: int | None = 1,
                        fan_in: int = FAN_IN) -> DataFrame:
    """Check staged post lines as their files land; returns the valid ones, cast.

    A line is known by its search and number.  One that lands again replaces its earlier copy, and
    a search's lines may be spread over any number of files.  :func:`quarantined_posts` has the
    invalid lines."""
    log = _line_log(spark, state, fan_in)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", staged.post_line_reason(batch))
        log.append(checked.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    run_stream(stream_table(spark, root, "staged_posts", max_files_per_trigger), handle, state)
    return staged.cast_post_lines(_newest_lines(log.read()))


def quarantined_posts(spark: SparkSession, state: str) -> DataFrame:
    """The invalid lines that have landed, each with the first reason it fails."""
    return staged.rejected_post_lines(_newest_lines(_line_log(spark, state).read()))
