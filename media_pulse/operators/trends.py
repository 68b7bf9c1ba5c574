"""Search-interest tables: the provider's related queries and daily interest points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.functions.text import term_words, words
from media_pulse.operators.searches import REPORT_DAYS
from media_pulse.operators.selection import article_words
from media_pulse.session import counted_broadcast, ensure_group_limit

TOP_RELATED = 10


def top_related_queries(related: DataFrame, k: int = TOP_RELATED) -> DataFrame:
    """The first ``k`` related queries of every search in provider order (not re-sorted
    by weight), with the weight truncated toward zero to an integer (null when it does
    not fit one).

    Repeated rows share (search_id, provider_rank) and tie under ``dense_rank``; the
    de-duplication after the cut reuses the window's partitioning."""
    ensure_group_limit(related.sparkSession, k)
    w = Window.partitionBy("search_id").orderBy("provider_rank")
    return (
        related.withColumn("rank", F.dense_rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .dropDuplicates(["search_id", "provider_rank"])
        .select("search_id", "rank", "query", F.col("weight").try_cast("int").alias("weight"))
    )


def interest_over_time(points: DataFrame, searches: DataFrame,
                       ndays: int = REPORT_DAYS) -> DataFrame:
    """Daily interest of each search from ``run_date - ndays`` through ``run_date``
    (one day more than the post window; the still-open last day is kept), as integers."""
    runs = searches.select("search_id", "run_date")
    day = F.to_date("ts")
    return (
        points.dropDuplicates(["search_id", "ts"])
        .join(runs, "search_id")
        .filter(day.between(F.date_sub("run_date", ndays), F.col("run_date")))
        .select("search_id", day.alias("day"), F.col("weight").try_cast("int").alias("weight"))
    )


def interest_correlation(interest: DataFrame, posts: DataFrame, articles: DataFrame) -> DataFrame:
    """How closely daily interest follows the number of posts and of articles, per search.

    ``interest``: ``search_id``, ``day`` and ``weight``; ``posts`` and ``articles``: a row each with
    ``search_id`` and ``day``.  Days are those with interest; one without posts or articles counts
    as 0.  A correlation is null if either series has one value throughout."""
    return correlation_with_counts(interest, daily_counts(posts), daily_counts(articles))


def daily_counts(rows: DataFrame) -> DataFrame:
    """The number ``n`` of rows of each search and day."""
    return rows.groupBy("search_id", "day").agg(F.count("*").alias("n"))


def correlation_with_counts(interest: DataFrame, posts: DataFrame, articles: DataFrame) -> DataFrame:
    """:func:`interest_correlation` from the :func:`daily_counts` of posts and of articles."""
    keys = ["search_id", "day"]
    series = (interest.join(posts.select(*keys, F.col("n").alias("posts")), keys, "left")
              .join(articles.select(*keys, F.col("n").alias("articles")), keys, "left")
              .fillna(0, ["posts", "articles"]))

    def correlation(column: str) -> Column:
        varies = (F.min("weight") < F.max("weight")) & (F.min(column) < F.max(column))
        # The built-in correlation fails on a constant series.
        spread = F.stddev_pop("weight") * F.stddev_pop(column)
        return F.when(varies, F.round(F.try_divide(F.covar_pop("weight", column), spread), 6))

    return series.groupBy("search_id").agg(F.count("*").alias("n_days"), correlation("posts").alias("post_corr"),
                                           correlation("articles").alias("news_corr"))


def related_topics(top: DataFrame, posts: DataFrame, articles: DataFrame) -> DataFrame:
    """How many of a search's posts and articles speak of each related query, and how kindly.

    ``top``: :func:`top_related_queries`; ``posts``: ``search_id``, ``post_id``, ``text`` and
    ``prediction``; ``articles``: ``search_id``, ``article_id``, ``title``, ``content`` and ``prediction``.
    A text speaks of a query if it holds all its words, in any order; a query without a word has no
    texts.  Shares of positive texts are null where there are none."""
    queried = F.array_distinct(term_words("query"))
    lookup = counted_broadcast(top.select("search_id", "rank", queried.alias("queried")).where("size(queried) > 0"))

    def speaking(texts: DataFrame, text_words: Column, count: str, share: str) -> DataFrame:
        # Each text is compared with its search's few queries where it is, so only counts are shuffled.
        whole = (texts.select("search_id", "prediction", text_words.alias("held")).join(lookup, "search_id")
                 .where(F.size(F.array_except("queried", "held")) == 0))
        return whole.groupBy("search_id", "rank").agg(
            F.count("*").alias(count), (100 * F.count_if(F.col("prediction") == 4) / F.count("*")).alias(share))

    in_posts = speaking(posts, F.array_distinct(words("text")), "n_posts", "post_pos_pct")
    in_articles = speaking(articles, article_words(), "n_articles", "news_pos_pct")
    return (top.join(in_posts, ["search_id", "rank"], "left").join(in_articles, ["search_id", "rank"], "left")
            .fillna(0, ["n_posts", "n_articles"])
            .select("search_id", "rank", "query", "weight", "n_posts", "post_pos_pct", "n_articles", "news_pos_pct"))
