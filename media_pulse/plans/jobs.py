"""Whole jobs: collection, scoring, trends and the full search report.

Each job reads the landed tables under ``root``, writes its outputs under a run folder
inside the work root (``spark.checkpoint.dir``), and returns its main table.  Outputs are
stored run by run: staged files, partitioned by search id, and rejected lines in a new folder for
each run, and report tables with a log of the current run of each search, so rerunning a job
replaces the rows of the searches it covers and nothing else.  Intermediate results reused by
several outputs are checkpointed to the shared folder, which also cuts their lineage, so a lost executor
never forces a rerun of the whole selection.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.functions.text import staged_term, unstaged_term
from media_pulse.operators import metrics, searches as searches_ops, selection, sentiment, trends, words
from media_pulse.plans import modeling, staging
from media_pulse.sources import sinks, staged
from media_pulse.sources.tables import read_table
from media_pulse.session import (
    checkpointed,
    counted_broadcast,
    qualified_path,
    work_root,
)


# Version of the layout of run folders (report tables, staged files, stream state); a
# change of layout starts from fresh folders instead of reading state it cannot use.
RUN_LAYOUT = "v4"


def run_root(spark: SparkSession, root: str) -> str:
    """Output folder of the jobs run over the tables under ``root``."""
    key = hashlib.sha1(qualified_path(spark, root.rstrip("/")).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/runs/{RUN_LAYOUT}/{key}"


def _write_quarantine(df: DataFrame, target: str) -> None:
    """Store rejected lines as a run of their own."""
    df.write.parquet(f"{target}/run={sinks.new_run_id()}")


# --- collection -------------------------------------------------------------------------

def _new_stage(spark: SparkSession, root: str, kind: str) -> str:
    """A new folder for one run's staged files: those of earlier runs stay as they are, and
    no search that has lost its rows is read again."""
    return f"{run_root(spark, root)}/staged/{kind}/{sinks.new_run_id()}"


def _terms(searches: DataFrame) -> DataFrame:
    return counted_broadcast(searches_ops.valid_searches(searches).select("search_id", "term"))


def stage_posts(posts: DataFrame, searches: DataFrame, target: str) -> DataFrame:
    """Select, cap and clean the archived posts of every valid search and stage them in
    ``target`` as one tab-separated file per search (term with '%20' for spaces, unpadded dates).

    Returns the staged rows as read back from the files, typed."""
    lookup = selection.search_lookup(searches)
    collected = lookup.gather(selection.shared_collected_posts(posts, lookup))
    rows = collected.join(_terms(searches), "search_id").select(
        "search_id", staged_term("term").alias("term"), "post_id", "favorites", "retweets",
        F.date_format("day", "yyyy-M-d").alias("day"), "text")
    sinks.write_staged(rows, target, sinks.STAGED_POST_FIELDS, gathered=True)
    return sinks.read_staged(posts.sparkSession, target, sinks.STAGED_POST_FIELDS).select(
        "search_id", "term", F.col("post_id").cast("bigint").alias("post_id"),
        F.col("favorites").cast("bigint").alias("favorites"),
        F.col("retweets").cast("bigint").alias("retweets"), "day", "text")


def _staged_article_rows(collected: DataFrame, searches: DataFrame) -> DataFrame:
    return collected.join(_terms(searches), "search_id").select(
        "search_id", "article_id", "term", "title", F.date_format("day", "yyyy-M-dd").alias("day"),
        F.col("day_total").alias("total_results"), "source", "content")


def _write_articles(gathered: DataFrame, searches: DataFrame, target: str) -> None:
    sinks.write_staged(_staged_article_rows(gathered, searches), target, sinks.STAGED_ARTICLE_FIELDS, gathered=True)


def stage_articles(articles: DataFrame, searches: DataFrame, target: str) -> DataFrame:
    """The same for articles (day as yyyy-M-dd, the day's match total).  The files hold no
    article id, so neither do the returned rows; equal lines stay apart."""
    lookup = selection.search_lookup(searches)
    _write_articles(lookup.gather(selection.shared_collected_articles(articles, lookup)), searches, target)
    return sinks.read_staged(articles.sparkSession, target, sinks.STAGED_ARTICLE_FIELDS).select(
        "search_id", "term", "title", "day", F.col("total_results").cast("bigint").alias("total_results"),
        "source", "content")


def collect_search_posts(spark: SparkSession, root: str) -> DataFrame:
    """Collect and stage the posts of every valid search (see :func:`stage_posts`)."""
    return stage_posts(read_table(spark, root, "posts"), read_table(spark, root, "searches"),
                       _new_stage(spark, root, "posts"))


def collect_search_articles(spark: SparkSession, root: str) -> DataFrame:
    """Select, cap and clean the archived articles of every valid search and stage them
    as one tab-separated file per search (day as yyyy-M-dd, the day's match total).

    The staged layout has no article id, so the collected articles are checkpointed, once for
    all searches that share them, and both the files and the returned rows are made from these."""
    searches = read_table(spark, root, "searches")
    lookup = selection.search_lookup(searches)
    collected = checkpointed(selection.shared_collected_articles(read_table(spark, root, "articles"), lookup))
    _write_articles(lookup.gather(collected), searches, _new_stage(spark, root, "articles"))
    return _staged_article_rows(lookup.share(collected), searches)


# --- scoring jobs over staged files ----------------------------------------------------

def post_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the landed lines of staged post files; store the daily post report (days with
    both classes) and the top post words; quarantine invalid lines."""
    lines = read_table(spark, root, "staged_posts")
    _write_quarantine(staged.quarantine_staged_posts(lines), f"{run_root(spark, root)}/quarantine/posts")
    return _report_posts(spark, root, checkpointed(staging.first_line_per_post(staged.parse_staged_posts(lines))), lines)


def collect_and_score_posts(spark: SparkSession, root: str) -> DataFrame:
    """Collect the posts of every valid search, then score the files that this stages, posts
    without counts included; store and return the same report as :func:`post_sentiment_job`."""
    rows = collect_search_posts(spark, root)
    posts = rows.withColumn("term", unstaged_term("term")).withColumn("day", staged.staged_day(F.col("day")))
    return _report_posts(spark, root, posts, searches_ops.valid_searches(read_table(spark, root, "searches")))


def _report_posts(spark: SparkSession, root: str, posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Store the daily report and the top words of ``posts``, which are read once for each."""
    out = run_root(spark, root)
    scored = sentiment.score(modeling.load_model(spark, root), posts)
    run = sinks.append_reports({
        "twitterDaily": metrics.post_daily_report(scored, share="count"),
        "twitterFrequentWords": words.top_words(
            words.word_counts(staging.staged_post_word_rows(posts))),
    }, f"{out}/reports", searches=searches)
    return sinks.read_report(spark, f"{out}/reports", "twitterDaily", run)


def news_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the landed lines of staged article files on their content; store daily news
    sentiment, top outlets, top title and content words and the daily match totals; quarantine
    invalid lines.  Lines that are equal within a search count once."""
    lines = read_table(spark, root, "staged_articles")
    _write_quarantine(staged.quarantine_staged_articles(lines), f"{run_root(spark, root)}/quarantine/articles")
    parsed = staged.parse_staged_articles(lines)
    distinct = checkpointed(staging.distinct_article_lines(parsed))
    return _report_articles(spark, root, distinct, metrics.daily_volume(parsed), lines)


def collect_and_score_articles(spark: SparkSession, root: str) -> DataFrame:
    """Collect the articles of every valid search, then score the files that this stages; store
    and return the same report as :func:`news_sentiment_job`.  Articles with equal lines count each."""
    searches = read_table(spark, root, "searches")
    rows = stage_articles(read_table(spark, root, "articles"), searches, _new_stage(spark, root, "articles"))
    articles = rows.withColumn("day", staged.staged_day(F.col("day")))
    return _report_articles(spark, root, articles, metrics.daily_volume(articles), searches_ops.valid_searches(searches))


def _report_articles(spark: SparkSession, root: str, articles: DataFrame, volume: DataFrame,
                     searches: DataFrame) -> DataFrame:
    """Store the news reports of ``articles``, which are scored once and read again for their words."""
    reports = f"{run_root(spark, root)}/reports"
    scored = checkpointed(sentiment.score(modeling.load_model(spark, root), articles, text_col="content").select(
        "search_id", "day", "source", "prediction"))
    per_source = metrics.source_sentiment(scored)
    tables = {
        "newsDaily": metrics.news_sentiment_daily(scored),
        "newsPosSources": metrics.top_positive_sources(per_source),
        "newsNegSources": metrics.top_negative_sources(per_source),
        "newsResultsPerDay": volume,
    }
    for field, table in (("title", "wordsTitles"), ("content", "wordsContents")):
        tables[table] = words.top_words(words.word_counts(staging.staged_article_word_rows(articles, field)))
    run = sinks.append_reports(tables, reports, searches=searches)
    return sinks.read_report(spark, reports, "newsDaily", run)


# --- trends -----------------------------------------------------------------------------

def related_queries(spark: SparkSession, root: str) -> DataFrame:
    """First ten related queries per search, in provider order, integer weights."""
    return trends.top_related_queries(read_table(spark, root, "related_queries"))


def interest(spark: SparkSession, root: str) -> DataFrame:
    """Daily interest per search from run_date - 7 through run_date, as integers."""
    return trends.interest_over_time(read_table(spark, root, "interest_points"),
                                     read_table(spark, root, "searches"))


def _append_new(spark: SparkSession, df: DataFrame, reports: str, table: str) -> None:
    if sinks.report_exists(spark, reports, table):
        stored = sinks.read_report(spark, reports, table).select("search_id").distinct()
        df = df.join(stored, "search_id", "left_anti")
    sinks.append_report(df, reports, table)


def trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Store each search's first ten related queries and its daily interest, skipping
    search ids already stored; returns the stored interest rows."""
    reports = f"{run_root(spark, root)}/reports"
    _append_new(spark, related_queries(spark, root), reports, "trendsRelatedQueries")
    _append_new(spark, interest(spark, root), reports, "trendsInterest")
    return sinks.read_report(spark, reports, "trendsInterest")
