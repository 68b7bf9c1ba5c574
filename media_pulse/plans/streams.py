"""Runnable streaming steps.  Each keeps its state (stream checkpoint and log)
in its own folder under the run folder of the input, runs the stream until every file
that has landed is processed, and returns the resulting table.  A batch takes as many files as fit
its size, so landing many small files does not cost a batch for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from media_pulse.operators import sentiment
from media_pulse.plans import jobs, modeling
from media_pulse.streaming import articles as article_streams
from media_pulse.streaming import posts as post_streams
from media_pulse.streaming import staged as staged_streams


def state_folder(spark: SparkSession, root: str, name: str) -> str:
    return f"{jobs.run_root(spark, root)}/streams/{name}"


def stream_post_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every post, landed from the post stream."""
    return post_streams.ingest_posts(spark, root, state_folder(spark, root, "post_ingest"),
                                     max_files_per_trigger=None)


def upsert_post_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per post: newest counts, first and last fetch, number of fetches."""
    return post_streams.upsert_post_engagement(spark, root,
                                               state_folder(spark, root, "post_engagement"),
                                               max_files_per_trigger=None)


def stream_post_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts per search over the post stream."""
    state = state_folder(spark, root, "post_words")
    post_streams.track_post_matches(spark, root, state, max_files_per_trigger=None)
    return post_streams.word_totals(spark, root, state)


def stream_post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Running daily post sentiment per search.  Each post is scored on arrival, with the
    classifier saved at that time."""
    model = modeling.load_model(spark, root)
    state = state_folder(spark, root, "post_sentiment")
    post_streams.track_post_matches(spark, root, state,
                                    predict=lambda df: sentiment.score(model, df), max_files_per_trigger=None)
    return post_streams.sentiment_totals(spark, state)


def stream_article_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Matching articles per search and day, counted as the archive streams in."""
    return article_streams.article_volume(spark, root, state_folder(spark, root, "article_volume"),
                                          max_files_per_trigger=None)


def stream_staged_post_files(spark: SparkSession, root: str) -> DataFrame:
    """Staged post lines validated and cast once each as their files land."""
    return staged_streams.ingest_staged_posts(spark, root, state_folder(spark, root, "staged_posts"),
                                              max_files_per_trigger=None)
