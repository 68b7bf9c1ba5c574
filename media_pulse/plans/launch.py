"""Launching searches for typed terms, from collection to the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.operators import metrics, overview, sentiment
from media_pulse.operators import searches as searches_ops
from media_pulse.plans import jobs, modeling
from media_pulse.session import checkpointed, new_work_dir, remove_work_dir
from media_pulse.sources import sinks
from media_pulse.sources.staged import staged_day
from media_pulse.sources.tables import read_table


def launch_searches(spark: SparkSession, root: str, typed: DataFrame) -> DataFrame:
    """Collect, score and report the posts and articles of typed terms (``term``, ``run_date``).

    Registers each distinct term and run date under an id of its own, stages one post file and one
    article file per search in a folder of this run, scores every staged row, posts without
    counts included, and removes that folder.  The daily post and news reports are stored with
    the searches.  Returns one row per search and report day: numbers of posts and articles, and
    the share of positive ones."""
    searches = searches_ops.typed_searches(typed)
    model = modeling.load_model(spark, root)
    stage = new_work_dir(spark, "launches")
    day = staged_day(F.col("day"))
    try:
        posts = jobs.stage_posts(read_table(spark, root, "posts"), searches, f"{stage}/posts")
        posts = checkpointed(sentiment.score(model, posts.withColumn("day", day)).select(
            "search_id", "day", "favorites", "retweets", "prediction"))
        articles = jobs.stage_articles(read_table(spark, root, "articles"), searches, f"{stage}/articles")
        articles = checkpointed(sentiment.score(model, articles.withColumn("day", day), text_col="content").select(
            "search_id", "day", "prediction"))
    finally:
        remove_work_dir(spark, stage)
    sinks.append_reports({
        "searches": searches,
        "twitterDaily": metrics.post_daily_report(posts, share="count"),
        "newsDaily": metrics.news_sentiment_daily(articles),
    }, f"{jobs.run_root(spark, root)}/reports", searches=searches)
    days = searches_ops.search_days(searches).join(searches, "search_id")
    return overview.daily_sentiment(days, posts, articles, ["search_id", "day"]).select(
        "search_id", "term", "run_date", "day", "n_posts", "post_pos_pct", "n_articles", "news_pos_pct")


def launch_typed_searches(spark: SparkSession, root: str) -> DataFrame:
    """:func:`launch_searches` for every term and run date of the searches table."""
    return launch_searches(spark, root, read_table(spark, root, "searches"))
