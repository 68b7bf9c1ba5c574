"""Runnable steps over the staged collector files (one tab-separated file per search,
landed as the ``staged_posts`` and ``staged_articles`` line tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from media_pulse.functions.stopwords import (
    ARTICLE_STOPWORDS,
    MIN_ARTICLE_WORD,
    MIN_POST_WORD,
    POST_STOPWORDS,
)
from media_pulse.functions.text import term_words
from media_pulse.operators import metrics, words
from media_pulse.sources import staged
from media_pulse.sources.tables import read_table


def parse_staged_posts(spark: SparkSession, root: str) -> DataFrame:
    """Valid staged post lines, typed; invalid lines are left to the quarantine."""
    return staged.parse_staged_posts(read_table(spark, root, "staged_posts"))


def quarantine_staged_posts(spark: SparkSession, root: str) -> DataFrame:
    """Invalid staged post lines with the first reason each fails."""
    return staged.quarantine_staged_posts(read_table(spark, root, "staged_posts"))


def parse_staged_articles(spark: SparkSession, root: str) -> DataFrame:
    """Valid staged article lines, typed."""
    return staged.parse_staged_articles(read_table(spark, root, "staged_articles"))


def quarantine_staged_articles(spark: SparkSession, root: str) -> DataFrame:
    """Invalid staged article lines with the first reason each fails."""
    return staged.quarantine_staged_articles(read_table(spark, root, "staged_articles"))


def first_line_per_post(parsed: DataFrame) -> DataFrame:
    """One line per (search_id, post_id): the one with the smallest line number.

    ``row_number() = 1`` becomes a map-side ``WindowGroupLimit``, so a much-repeated line
    never piles up in one task, and only the columns used later are carried."""
    w = Window.partitionBy("search_id", "post_id").orderBy("line_no")
    return parsed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_article_lines(parsed: DataFrame) -> DataFrame:
    """Staged article lines with exact repeats within a search counted once (equal in
    every field but the line number)."""
    return parsed.drop("line_no").dropDuplicates()


def staged_article_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per search and day, the largest provider match total in the staged lines."""
    return metrics.daily_volume(parse_staged_articles(spark, root))


def staged_post_word_rows(posts: DataFrame) -> DataFrame:
    """Kept words of staged posts, with each line's own term removed."""
    exploded = posts.select(
        "search_id", "post_id", term_words("term").alias("term_words"),
        F.explode(words.post_word_array("text")).alias("word"),
    )
    return words.drop_stopwords_by_term(exploded, MIN_POST_WORD, POST_STOPWORDS)


def staged_article_word_rows(articles: DataFrame, field: str) -> DataFrame:
    """Kept words of one field of staged articles, with each line's term removed."""
    exploded = articles.select(
        "search_id", term_words("term").alias("term_words"),
        F.explode(words.words(field)).alias("word"),
    )
    return words.drop_stopwords_by_term(exploded, MIN_ARTICLE_WORD, ARTICLE_STOPWORDS)


def top_staged_post_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words of each search's staged post file."""
    posts = first_line_per_post(parse_staged_posts(spark, root))
    return words.top_words(words.word_counts(staged_post_word_rows(posts)))


def _top_staged_article_words(spark: SparkSession, root: str, field: str) -> DataFrame:
    articles = distinct_article_lines(parse_staged_articles(spark, root))
    return words.top_words(words.word_counts(staged_article_word_rows(articles, field)))


def top_staged_title_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent title words of each search's staged article file, as the
    news scoring job stores them."""
    return _top_staged_article_words(spark, root, "title")


def top_staged_content_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent content words of each search's staged article file."""
    return _top_staged_article_words(spark, root, "content")
