"""The full search report: all eleven dashboard tables for many searches in one run.

The report is built straight from the archive tables: select, cap and clean the posts
and articles of every search, score them with the saved classifier, aggregate, and take
the trend tables.  Scored posts and articles feed several tables each, so they are
checkpointed once.  A completion table records the searches whose eleven tables are all
written, and in which run; a resumed run builds only the searches missing from it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.operators import metrics, overview, selection, sentiment, trends, words
from media_pulse.operators import searches as searches_ops
from media_pulse.plans import collection, jobs, modeling
from media_pulse.sources import sinks
from media_pulse.session import checkpointed, path_exists
from media_pulse.sources.tables import read_table

COMPLETED = "_completed"


def scored_archive_posts(spark: SparkSession, root: str, lookup: selection.SearchLookup) -> DataFrame:
    """Collected posts of the lookup's leads, classified; see :meth:`SearchLookup.share`."""
    posts = selection.shared_collected_posts(read_table(spark, root, "posts"), lookup)
    return sentiment.score(modeling.load_model(spark, root), posts)


def scored_archive_articles(spark: SparkSession, root: str, lookup: selection.SearchLookup) -> DataFrame:
    articles = selection.shared_collected_articles(read_table(spark, root, "articles"), lookup)
    return sentiment.score(modeling.load_model(spark, root), articles, text_col="content")


def post_tables(spark: SparkSession, root: str, searches: DataFrame) -> dict[str, DataFrame]:
    """twitterDaily (days with both classes) and twitterFrequentWords."""
    lookup = selection.search_lookup(searches)
    scored = checkpointed(scored_archive_posts(spark, root, lookup))
    kept = words.filter_post_words(words.explode_post_words(scored, "day"), searches)
    return {
        "twitterDaily": lookup.share(metrics.post_daily_report(scored, share="count")),
        "twitterFrequentWords": words.top_words(
            words.total_counts(lookup.share(words.word_counts(kept, "day")))),
    }


def news_tables(spark: SparkSession, root: str, searches: DataFrame) -> dict[str, DataFrame]:
    """newsDaily, the two outlet lists, the two word lists and newsResultsPerDay."""
    lookup = selection.search_lookup(searches)
    scored = checkpointed(scored_archive_articles(spark, root, lookup))
    return news_tables_from(scored, searches, lookup)


def news_tables_from(scored: DataFrame, searches: DataFrame,
                     lookup: selection.SearchLookup) -> dict[str, DataFrame]:
    per_source = metrics.total_source_sentiment(lookup.share(metrics.source_sentiment(scored, "day")))
    kept = words.filter_article_words(words.explode_article_words(scored, "day"), searches)

    def top(field: str) -> DataFrame:
        daily = words.word_counts(kept.filter(F.col("field") == field), "day")
        return words.top_words(words.total_counts(lookup.share(daily)))

    return {
        "newsDaily": lookup.share(metrics.news_sentiment_daily(scored)),
        "newsPosSources": metrics.top_positive_sources(per_source),
        "newsNegSources": metrics.top_negative_sources(per_source),
        "wordsTitles": top("title"),
        "wordsContents": top("content"),
        "newsResultsPerDay": lookup.share(metrics.daily_volume(scored, "day_total")),
    }


def trend_tables(spark: SparkSession, root: str, searches: DataFrame) -> dict[str, DataFrame]:
    """trendsRelatedQueries and trendsInterest of the given searches."""
    ids = searches.select("search_id")
    related = read_table(spark, root, "related_queries").join(ids, "search_id", "left_semi")
    points = read_table(spark, root, "interest_points").join(ids, "search_id", "left_semi")
    return {
        "trendsRelatedQueries": trends.top_related_queries(related),
        "trendsInterest": trends.interest_over_time(points, searches),
    }


def build_report(spark: SparkSession, root: str, searches: DataFrame) -> dict[str, DataFrame]:
    """All eleven report tables of the valid searches among ``searches``.

    The post and news halves are independent; their scored inputs are checkpointed
    concurrently so the cluster runs both selections at once."""
    valid = searches_ops.valid_searches(searches)
    # Load (or first train) the classifier once, before both halves ask for it.
    modeling.load_model(spark, root)
    tables = {"searches": valid.select("search_id", "term", "run_date")}
    with ThreadPoolExecutor(max_workers=2) as pool:
        posts = pool.submit(post_tables, spark, root, searches)
        news = pool.submit(news_tables, spark, root, searches)
        tables.update(posts.result())
        tables.update(news.result())
    tables.update(trend_tables(spark, root, valid))
    return tables


def write_report(tables: dict[str, DataFrame], reports: str, parallel: int = 4) -> str:
    """Store all report tables as one run for the searches in ``tables["searches"]``, record
    those as complete and return the run's id."""
    covered = checkpointed(tables["searches"].select("search_id"))
    run = sinks.append_reports({name: tables[name] for name in sinks.REPORT_TABLES}, reports,
                               parallel, covered)
    covered.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{reports}/{COMPLETED}")
    return run


def report_summary(spark: SparkSession, reports: str, runs: DataFrame) -> DataFrame:
    """Rows stored per report table and search: (report, search_id, n_rows), for the
    ``search_id`` and ``run`` pairs in ``runs``."""
    parts = []
    for name in sinks.REPORT_TABLES:
        stored = spark.read.schema("searchId bigint, run string").parquet(f"{reports}/{name}")
        parts.append(stored.select(F.lit(name).alias("report"), F.col("searchId").alias("search_id"), "run"))
    return (reduce(DataFrame.unionAll, parts).join(runs, ["search_id", "run"], "left_semi")
            .groupBy("report", "search_id").agg(F.count("*").alias("n_rows")))


def _completed(spark: SparkSession, reports: str) -> DataFrame:
    """The latest full run of every search that has one: (search_id, run)."""
    schema = "search_id bigint, run string"
    if not path_exists(spark, f"{reports}/{COMPLETED}"):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(f"{reports}/{COMPLETED}")
            .groupBy("search_id").agg(F.max("run").alias("run")))


def search_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Register every saved search and produce all eleven report tables in one run."""
    reports = f"{jobs.run_root(spark, root)}/reports"
    run = write_report(build_report(spark, root, read_table(spark, root, "searches")), reports)
    return report_summary(spark, reports, _completed(spark, reports).where(F.col("run") == run))


def resume_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Finish a stopped multi-search report run.

    Searches with a complete run are skipped; all eleven tables of every other valid search
    are built.  What a stopped run has left is not part of any complete run, so every search
    ends with exactly one full set."""
    reports = f"{jobs.run_root(spark, root)}/reports"
    searches = searches_ops.valid_searches(read_table(spark, root, "searches")).select("search_id").distinct()
    pending = searches.join(_completed(spark, reports), "search_id", "left_anti")
    if not pending.isEmpty():
        rows = checkpointed(read_table(spark, root, "searches").join(pending, "search_id", "left_semi"))
        write_report(build_report(spark, root, rows), reports)
    done = _completed(spark, reports).join(searches, "search_id", "left_semi")
    return report_summary(spark, reports, done)


def _valid_ids(searches: DataFrame) -> DataFrame:
    return searches_ops.valid_searches(searches).select("search_id")


def archive_post_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily post report for every search straight from the archive, stored with the
    top post words; returns this run's daily rows."""
    reports = f"{jobs.run_root(spark, root)}/reports"
    searches = read_table(spark, root, "searches")
    run = sinks.append_reports(post_tables(spark, root, searches), reports, searches=_valid_ids(searches))
    return sinks.read_report(spark, reports, "twitterDaily", run)


def archive_news_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily news sentiment for every search straight from the archive, stored with the
    outlet lists, word lists and daily match totals; returns the daily sentiment with
    the number of articles per day."""
    reports = f"{jobs.run_root(spark, root)}/reports"
    searches = read_table(spark, root, "searches")
    lookup = selection.search_lookup(searches)
    scored = checkpointed(scored_archive_articles(spark, root, lookup))
    sinks.append_reports(news_tables_from(scored, searches, lookup), reports, searches=_valid_ids(searches))
    return lookup.share(metrics.news_sentiment_daily(scored))


def append_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export the registered searches to the report sink (camel-case columns, tagged
    with ``searchId``) and return the exported rows."""
    reports = f"{jobs.run_root(spark, root)}/reports"
    valid = searches_ops.valid_searches(read_table(spark, root, "searches"))
    run = sinks.append_report(valid.select("search_id", "term", "run_date"), reports, "searches")
    return sinks.exported_rows(spark, reports, "searches", run)


def scored_daily_overview(spark: SparkSession, root: str) -> DataFrame:
    """Post sentiment, news sentiment, news volume and search interest side by side for
    every report day of every valid search, with both sentiments from the saved
    classifier; a source without data that day stays null."""
    searches = read_table(spark, root, "searches")
    modeling.load_model(spark, root)
    lookup = selection.search_lookup(searches)
    posts = scored_archive_posts(spark, root, lookup)
    articles = checkpointed(scored_archive_articles(spark, root, lookup))
    return overview.daily_overview(
        collection.report_days(spark, root),
        lookup.share(metrics.post_sentiment_daily(posts)),
        lookup.share(metrics.article_sentiment_daily(articles)),
        lookup.share(metrics.daily_volume(articles, "day_total")),
        trends.interest_over_time(read_table(spark, root, "interest_points"), searches),
    )


def report_for_terms(spark: SparkSession, root: str, terms: list[str], run_date) -> DataFrame:
    """Register a batch of typed terms for one run date (ids derived from term and date)
    and produce all eleven report tables for them in one run; returns the stored rows
    per report table and search."""
    searches = checkpointed(searches_ops.searches_from_terms(spark, terms, run_date))
    reports = f"{jobs.run_root(spark, root)}/reports"
    run = write_report(build_report(spark, root, searches), reports)
    return report_summary(spark, reports, _completed(spark, reports).where(F.col("run") == run))
