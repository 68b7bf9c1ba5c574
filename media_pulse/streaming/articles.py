"""Streaming count of matching articles per search and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.operators.selection import article_candidates, match_articles, search_lookup
from media_pulse.sources.tables import read_table, stream_table
from media_pulse.streaming.batchlog import FAN_IN, BatchLog
from media_pulse.streaming.posts import run_stream

MATCH_SCHEMA = "search_id bigint, article_id bigint, day date"


def article_volume(spark: SparkSession, root: str, state: str, max_files_per_trigger: int | None = 1,
                   fan_in: int = FAN_IN) -> DataFrame:
    """Log matching articles as the archive streams in; returns their number per search and day.

    Repeats of an article are exact copies, so it counts once however often it is delivered."""
    lookup = search_lookup(read_table(spark, root, "searches"))
    log = BatchLog(spark, f"{state}/matches", MATCH_SCHEMA, DataFrame.distinct, fan_in)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if lookup.bounds is not None:
            matched = match_articles(article_candidates(batch, lookup.bounds), lookup)
            log.append(lookup.share(matched.select("search_id", "article_id", "day")), batch_id)

    run_stream(stream_table(spark, root, "articles", max_files_per_trigger), handle, state)
    return log.read().distinct().groupBy("search_id", "day").agg(F.count(F.lit(1)).alias("n_articles"))
