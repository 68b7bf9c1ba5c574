"""Runnable collection steps: each function takes a session and the folder holding the
landed tables and returns the step's result as a DataFrame.

They chain the operators the way the collection and report jobs do, so each step can be
run and inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.operators import searches as searches_ops
from media_pulse.operators import metrics, selection, sketches, words
from media_pulse.sources.tables import read_table


def registered_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every saved search with its term words and whether a job may serve it."""
    return searches_ops.register_searches(read_table(spark, root, "searches"))


def report_days(spark: SparkSession, root: str) -> DataFrame:
    """The seven report days before the run date of every valid search."""
    return searches_ops.search_days(read_table(spark, root, "searches"))


def selected_posts(spark: SparkSession, root: str, prepare: selection.Step | None = None) -> DataFrame:
    """Archived posts matching each valid search in its window, before the daily cap.  For
    ``prepare`` see :func:`media_pulse.operators.selection.select_posts`."""
    return selection.select_posts(read_table(spark, root, "posts"),
                                  read_table(spark, root, "searches"), prepare=prepare)


def capped_posts(spark: SparkSession, root: str, per_day: int = selection.POSTS_PER_DAY) -> DataFrame:
    """Selected posts after the daily quota per search (newest ids first)."""
    lookup = selection.search_lookup(read_table(spark, root, "searches"))
    return lookup.share(selection.shared_posts(read_table(spark, root, "posts"), lookup, per_day=per_day))


def cleaned_posts(spark: SparkSession, root: str, prepare: selection.Step | None = None) -> DataFrame:
    """Capped posts with line breaks turned into spaces: the collected posts.  For ``prepare``
    see :func:`media_pulse.operators.selection.select_posts`."""
    return selection.collected_posts(read_table(spark, root, "posts"), read_table(spark, root, "searches"),
                                     prepare=prepare)


def collected_posts(spark: SparkSession, root: str, prepare: selection.Step | None = None) -> DataFrame:
    """The posts each search's report is built from: selected, capped and cleaned."""
    return cleaned_posts(spark, root, prepare)


def selected_articles(spark: SparkSession, root: str, prepare: selection.Step | None = None) -> DataFrame:
    """English articles matching each valid search in its window, with day totals.  For
    ``prepare`` see :func:`media_pulse.operators.selection.select_posts`."""
    return selection.select_articles(read_table(spark, root, "articles"),
                                     read_table(spark, root, "searches"), prepare=prepare)


def capped_articles(spark: SparkSession, root: str,
                    per_day: int = selection.ARTICLES_PER_DAY) -> DataFrame:
    """Selected articles after the daily quota per search, in provider order."""
    lookup = selection.search_lookup(read_table(spark, root, "searches"))
    rows = selection.shared_articles(read_table(spark, root, "articles"), lookup)
    return lookup.share(selection.cap_articles_per_day(rows, per_day, lookup.n_rows))


def cleaned_articles(spark: SparkSession, root: str, prepare: selection.Step | None = None) -> DataFrame:
    """Capped articles without missing fields, line breaks flattened.  For ``prepare`` see
    :func:`media_pulse.operators.selection.select_posts`."""
    return selection.collected_articles(read_table(spark, root, "articles"), read_table(spark, root, "searches"),
                                        prepare=prepare)


def collected_articles(spark: SparkSession, root: str, prepare: selection.Step | None = None) -> DataFrame:
    """Collected articles in the staged layout's terms: ``total_results`` is the day's
    match total before caps and cleaning."""
    return cleaned_articles(spark, root, prepare).withColumnRenamed("day_total", "total_results")


def post_word_rows(spark: SparkSession, root: str) -> DataFrame:
    """Words of every collected post, mentions skipped."""
    return collected_posts(spark, root, lambda rows: words.explode_post_words(rows, "day")).drop("day")


def filtered_post_words(spark: SparkSession, root: str) -> DataFrame:
    """Post words without short words, stop words and the search's term words."""
    searches = read_table(spark, root, "searches")
    return collected_posts(spark, root, lambda rows: words.filter_post_words(
        words.explode_post_words(rows, "day"), searches)).drop("day")


def post_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each remaining post word per search."""
    searches = read_table(spark, root, "searches")
    return words.total_counts(collected_posts(spark, root, lambda rows: words.word_counts(
        words.filter_post_words(words.explode_post_words(rows, "day"), searches), "day")))


def post_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every remaining post word weighted against its search's most frequent word."""
    return words.word_weights(post_word_counts(spark, root))


def top_post_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent post words per search, weighted against the top word."""
    return words.top_words(post_word_counts(spark, root))


def article_word_rows(spark: SparkSession, root: str) -> DataFrame:
    """Words of the title and of the content of every collected article."""
    return collected_articles(spark, root, lambda rows: words.explode_article_words(rows, "day")).drop("day")


def filtered_article_words(spark: SparkSession, root: str) -> DataFrame:
    """Article words without short words, stop words and the search's term words."""
    searches = read_table(spark, root, "searches")
    return collected_articles(spark, root, lambda rows: words.filter_article_words(
        words.explode_article_words(rows, "day"), searches)).drop("day")


def _top_field_words(spark: SparkSession, root: str, field: str) -> DataFrame:
    searches = read_table(spark, root, "searches")
    return words.top_words(words.total_counts(collected_articles(spark, root, lambda rows: words.word_counts(
        words.filter_article_words(words.explode_article_words(rows, "day"), searches)
        .filter(F.col("field") == field), "day"))))


def top_title_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words of collected article titles per search."""
    return _top_field_words(spark, root, "title")


def top_content_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words of collected article contents per search."""
    return _top_field_words(spark, root, "content")


def article_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per search and day, the provider's match total of the collected articles (the
    count before caps and cleaning), not the number of rows kept."""
    return cleaned_articles(spark, root, lambda rows: metrics.daily_volume(rows, "day_total"))


def approx_daily_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct matching posts per search and day (before the daily cap)."""
    return selected_posts(spark, root, sketches.approx_daily_volume)


def approx_top_post_words(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top ten post words per search with bounded counting error."""
    searches = read_table(spark, root, "searches")
    return sketches.top_of_sketches(collected_posts(spark, root, lambda rows: sketches.word_sketches(
        words.filter_post_words(words.explode_post_words(rows, "day"), searches), "day")))
