"""Word lists: splitting texts into words, stop-word filtering, counts, weights, top-k.

Counting is an ordinary grouped count on (search_id, word), whose partial aggregate
merges repeats on the map side, so a word used in a third of all posts still arrives at
its reducer as one row per map task.  Top-k uses ``row_number`` per search, which the
optimizer turns into a map-side ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.functions.stopwords import (
    ARTICLE_STOPWORDS,
    MIN_ARTICLE_WORD,
    MIN_POST_WORD,
    POST_STOPWORDS,
)
from media_pulse.functions.text import post_words as post_word_array
from media_pulse.functions.text import words
from media_pulse.operators.searches import valid_searches
from media_pulse.session import counted_broadcast, ensure_group_limit

TOP_WORDS = 10


def _numbered(word_rows: DataFrame) -> DataFrame:
    """Word rows of an outer explode, without texts that hold no word and counted from 1.

    Of a plain explode the planner derives filters that split every text twice more."""
    return word_rows.filter("word is not null").withColumn("pos", (F.col("pos") + 1).cast("int"))


def explode_post_words(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per (search_id, post_id) and kept word; ``pos`` is the 1-based position
    among the kept words.  Runs right after '@' (mentions) are skipped; hashtag words
    stay without the '#'.  The columns in ``keep`` are passed on."""
    return _numbered(posts.select(
        "search_id", *keep, "post_id",
        F.posexplode_outer(post_word_array("text")).alias("pos", "word"),
    ))


def explode_article_words(articles: DataFrame, *keep: str) -> DataFrame:
    """One row per (search_id, article_id, field) and word of the title and the
    content; ``pos`` is the 1-based position within the field.  The columns in ``keep``
    are passed on."""
    fields = F.array(
        F.struct(F.lit("title").alias("field"), words("title").alias("words")),
        F.struct(F.lit("content").alias("field"), words("content").alias("words")),
    )
    per_field = articles.select("search_id", *keep, "article_id", F.explode(fields).alias("f"))
    return _numbered(per_field.select(
        "search_id", *keep, "article_id", F.col("f.field").alias("field"),
        F.posexplode_outer("f.words").alias("pos", "word"),
    ))


def _with_term_words(rows: DataFrame, searches: DataFrame) -> DataFrame:
    valid = valid_searches(searches).select("search_id", "term_words")
    # One row per valid search: the bound is the searches table itself.
    return rows.join(counted_broadcast(valid), "search_id")


def drop_stopwords_by_term(word_rows: DataFrame, min_len: int,
                           stop: tuple[str, ...]) -> DataFrame:
    """Keep rows whose word is long enough, not a stop word and not one of the row's
    ``term_words``; the ``term_words`` column is dropped."""
    keep = (
        (F.length("word") >= min_len)
        & ~F.col("word").isin(list(stop))
        & ~F.array_contains("term_words", F.col("word"))
    )
    return word_rows.filter(keep).drop("term_words")


def drop_stopwords(word_rows: DataFrame, searches: DataFrame, min_len: int,
                   stop: tuple[str, ...]) -> DataFrame:
    """Keep rows whose word is long enough, not a stop word and not a word of the
    search's term (taken from the saved searches)."""
    return drop_stopwords_by_term(_with_term_words(word_rows, searches), min_len, stop)


def filter_post_words(word_rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Post profile: at least 4 characters, 137 stop words, term words removed."""
    return drop_stopwords(word_rows, searches, MIN_POST_WORD, POST_STOPWORDS)


def filter_article_words(word_rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Article profile: at least 3 characters, 138 stop words, term words removed."""
    return drop_stopwords(word_rows, searches, MIN_ARTICLE_WORD, ARTICLE_STOPWORDS)


def word_counts(word_rows: DataFrame, *keys: str) -> DataFrame:
    """Occurrences of each word per search, over the whole window or for each of ``keys``."""
    return word_rows.groupBy("search_id", *keys, "word").agg(F.count(F.lit(1)).alias("n"))


def total_counts(daily: DataFrame) -> DataFrame:
    """:func:`word_counts` over the whole window from those of its days."""
    return daily.groupBy("search_id", "word").agg(F.sum("n").alias("n"))


def word_weights(counts: DataFrame) -> DataFrame:
    """``weight = 100 * n / largest n of the search``, for every counted word.

    The per-search maximum is a grouped aggregate joined back, not a window, so a search
    with a huge vocabulary never has to sit in one task."""
    top = counts.groupBy("search_id").agg(F.max("n").alias("_top"))
    return (
        counts.join(top, "search_id")
        .select("search_id", "word", "n", (F.col("n") * 100.0 / F.col("_top")).alias("weight"))
    )


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words per search, ties by word, weighted against rank 1."""
    ensure_group_limit(counts.sparkSession, k)
    by_count = Window.partitionBy("search_id").orderBy(F.col("n").desc(), F.col("word"))
    ranked = (
        counts.withColumn("rank", F.row_number().over(by_count))
        .filter(F.col("rank") <= k)
    )
    # At most k rows per search remain, so this window is small.
    first = Window.partitionBy("search_id")
    return ranked.select(
        "search_id", F.col("rank").cast("int").alias("rank"), "word", "n",
        (F.col("n") * 100.0 / F.max("n").over(first)).alias("weight"),
    )
