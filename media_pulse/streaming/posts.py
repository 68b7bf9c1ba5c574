"""Streaming jobs over the post archive.

Posts are read as a file stream with the declared schema.  Every micro-batch is appended once to
a log (:mod:`media_pulse.streaming.batchlog`), and results are computed from the newest version of
each post on read.  Late rows replace older versions, re-deliveries count once, and nothing is
dropped for lateness.

The stream's checkpoint records which files were processed; together with a log that ignores
replayed batches, a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.operators.selection import (
    SearchLookup,
    Step,
    current_posts,
    latest_versions,
    match_posts,
    post_candidates,
    search_lookup,
)
from media_pulse.operators.words import explode_post_words, filter_post_words, total_counts, word_counts
from media_pulse.session import counted_broadcast, list_folders, table_written
from media_pulse.sources.tables import SCHEMAS, read_table, stream_table
from media_pulse.streaming.batchlog import FAN_IN, BatchLog

Predictor = Callable[[DataFrame], DataFrame]


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], state: str) -> None:
    """Hand every file that has landed to ``handler``, batch by batch, and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_posts(spark: SparkSession, root: str, state: str, max_files_per_trigger: int | None = 1,
                 fan_in: int = FAN_IN) -> DataFrame:
    """Land the post stream in a log; returns the current version of every post."""
    log = BatchLog(spark, f"{state}/posts", SCHEMAS["posts"], current_posts, fan_in)
    run_stream(stream_table(spark, root, "posts", max_files_per_trigger), log.append, state)
    return current_posts(log.read()).select(*SCHEMAS["posts"].fieldNames())


# One row per post version and lead that it matches, or one without a search: a version that matches
# nothing still replaces older ones.  ``served`` names the table of the searches each lead stood for.
MATCH_SCHEMA = ("post_id bigint, ingested_at timestamp_ntz, search_id bigint, day date, text string, "
                "prediction double, batch bigint, served string")
SERVED_SCHEMA = "search_id bigint, day date, served_id bigint, served string"


def _current_matches(versions: DataFrame) -> DataFrame:
    """The newest version's rows of every post.  A version that arrived in several batches keeps
    the rows, and with them the prediction, of the first."""
    newest = versions.join(latest_versions(versions), ["post_id", "ingested_at"], "left_semi")
    return _first_rows(newest, "served")


def _first_rows(rows: DataFrame, *keys: str) -> DataFrame:
    keys = ("post_id", "ingested_at", "search_id", *keys)
    return (rows.groupBy(*keys)
            .agg(F.min_by(F.struct("day", "text", "prediction", "batch"), "batch").alias("_first"))
            .select(*keys[:3], "_first.*", *keys[3:]))


def _store_served(lookup: SearchLookup, state: str) -> str:
    """Store which searches each lead stands for, unless the same table is stored; returns its name."""
    digest = lookup.served.agg(F.sum(F.xxhash64("search_id", "day", "served_id").cast("decimal(38,0)"))).first()[0]
    name = f"s{digest or 0}"
    path = f"{state}/served/served={name}"
    if not table_written(lookup.served.sparkSession, path):
        lookup.served.coalesce(1).write.mode("overwrite").parquet(path)
    return name


def _match_log(spark: SparkSession, state: str, fan_in: int = FAN_IN) -> BatchLog:
    return BatchLog(spark, f"{state}/matches", MATCH_SCHEMA, _current_matches, fan_in)


def track_post_matches(spark: SparkSession, root: str, state: str, predict: Predictor | None = None,
                       max_files_per_trigger: int | None = 1, fan_in: int = FAN_IN) -> None:
    """Match the post stream with the saved searches and log the matches under ``state``.

    With ``predict`` every match is scored as it arrives and its prediction stored with it, so a
    late post is scored by the model in use when it arrives, and earlier posts keep the prediction
    of theirs.  Searches are static: their lookup is built once and joined to every micro-batch."""
    lookup = search_lookup(read_table(spark, root, "searches"))
    served = _store_served(lookup, state)
    log = _match_log(spark, state, fan_in)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select("post_id", "ingested_at").distinct()
        if lookup.bounds is None:
            matched = versions.limit(0).selectExpr("*", "0L search_id", "date(null) day", "'' text")
        else:
            once = post_candidates(batch, lookup.bounds).dropDuplicates(["post_id", "ingested_at"])
            matched = match_posts(once, lookup)
        scored = predict(matched) if predict else matched.withColumn("prediction", F.lit(None).cast("double"))
        scored = scored.select("post_id", "ingested_at", "search_id", "day", "text", "prediction")
        log.append(versions.join(scored, ["post_id", "ingested_at"], "left")
                   .withColumn("batch", F.lit(batch_id).cast("bigint")).withColumn("served", F.lit(served)), batch_id)

    run_stream(stream_table(spark, root, "posts", max_files_per_trigger), handle, state)


def matched_posts(spark: SparkSession, state: str, prepare: Step | None = None) -> DataFrame:
    """Current posts of every search, with their stored predictions.

    ``prepare`` is applied to them, once for searches that share posts; it has to keep
    ``search_id`` and ``day`` and to work on each pair of them alone."""
    current = _current_matches(_match_log(spark, state).read()).where("search_id is not null")
    tables = spark.read.schema(SERVED_SCHEMA).parquet(f"{state}/served")
    prepare = prepare or (lambda rows: rows)
    if len(list_folders(spark, f"{state}/served")) > 1:
        # The searches have changed: a version that arrived before and after counts once for each.
        return prepare(_first_rows(_serve(current, tables, ["served", "search_id", "day"])))
    return _serve(prepare(current.drop("served")), tables.drop("served"), ["search_id", "day"])


def _serve(rows: DataFrame, tables: DataFrame, keys: list[str]) -> DataFrame:
    columns = [F.col("served_id").alias(c) if c == "search_id" else F.col(c) for c in rows.columns]
    return rows.join(counted_broadcast(tables), keys).select(*columns)


def sentiment_totals(spark: SparkSession, state: str) -> DataFrame:
    """Current daily sentiment per search, from the stored predictions."""
    positive = F.count_if(F.col("prediction") == 4.0)
    daily = matched_posts(spark, state, lambda rows: rows.groupBy("search_id", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), (positive * 100.0 / F.count(F.lit(1))).alias("pos_pct")))
    return daily.withColumn("neg_pct", F.lit(100.0) - F.col("pos_pct"))


def word_totals(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Current word counts per search."""
    searches = read_table(spark, root, "searches")
    return total_counts(matched_posts(spark, state, lambda rows: word_counts(
        filter_post_words(explode_post_words(rows, "day"), searches), "day")))


FETCH_SCHEMA = ("post_id bigint, ingested_at timestamp_ntz, created_at timestamp_ntz, "
                "favorites bigint, retweets bigint")


def _distinct_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.dropDuplicates(["post_id", "ingested_at"])


def upsert_post_engagement(spark: SparkSession, root: str, state: str, max_files_per_trigger: int | None = 1,
                           fan_in: int = FAN_IN) -> DataFrame:
    """Log the fetches of every post as they arrive; returns one row per post with its newest
    counts, first and last fetch and number of distinct fetches."""
    log = BatchLog(spark, f"{state}/fetches", FETCH_SCHEMA, _distinct_fetches, fan_in)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(_distinct_fetches(
            batch.select("post_id", "ingested_at", "created_at", "favorites", "retweets")), batch_id)

    run_stream(stream_table(spark, root, "posts", max_files_per_trigger), handle, state)
    return _distinct_fetches(log.read()).groupBy("post_id").agg(
        F.max_by(F.struct("created_at", "favorites", "retweets"), "ingested_at").alias("_last"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select("post_id", "_last.*", "first_ingested_at", "last_ingested_at", "n_versions")
