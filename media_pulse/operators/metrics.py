"""Sentiment and engagement aggregates over scored posts and articles.

Every metric of one grain is computed in a single ``agg`` with conditional aggregates,
so a search-day is grouped once, and the partial aggregate runs before the shuffle.
Predictions use the classifier's codes: 4.0 positive, 0.0 negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.session import ensure_group_limit

POSITIVE = 4.0
NEGATIVE = 0.0
TOP_SOURCES = 5


def _is_pos() -> F.Column:
    return F.col("prediction") == F.lit(POSITIVE)


def _is_neg() -> F.Column:
    return F.col("prediction") == F.lit(NEGATIVE)


def _positive_share(total_col: str = "_n") -> F.Column:
    """``p = sum(prediction) / 4 / n``: the share of positive rows."""
    return F.col("_sum") / F.lit(4.0) / F.col(total_col)


def post_sentiment_daily(scored: DataFrame) -> DataFrame:
    """Per search and day: number of posts and the positive and negative shares in %."""
    daily = scored.groupBy("search_id", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("prediction").alias("_sum"))
    p = _positive_share()
    return daily.select(
        "search_id", "day", F.col("_n").alias("n_posts"),
        (p * 100.0).alias("pos_pct"), ((F.lit(1.0) - p) * 100.0).alias("neg_pct"),
    )


def _engagement_aggs() -> list[F.Column]:
    return [
        F.avg(F.when(_is_pos(), F.col("retweets"))).alias("rt_pos"),
        F.avg(F.when(_is_neg(), F.col("retweets"))).alias("rt_neg"),
        F.avg(F.when(_is_pos(), F.col("favorites"))).alias("fav_pos"),
        F.avg(F.when(_is_neg(), F.col("favorites"))).alias("fav_neg"),
    ]


def post_engagement_daily(scored: DataFrame) -> DataFrame:
    """Per search and day: mean retweets and favourites of positive and negative posts.

    Zeros count; null counts are left out of their mean; a mean over nothing is null."""
    return scored.groupBy("search_id", "day").agg(*_engagement_aggs())


REPORT_COLUMNS = ["search_id", "day", "rt_pos", "rt_neg", "fav_pos", "fav_neg",
                  "pos_pct", "neg_pct"]


def post_daily_report(scored: DataFrame, keep_partial_days: bool = False,
                      share: str = "mean") -> DataFrame:
    """The stored daily post report: engagement means and sentiment shares.

    By default a day is reported only when both classes occur on it.  With
    ``keep_partial_days`` every day with a post is kept and the missing class's means
    are null.  ``share='mean'`` gives ``pos_pct = 100 * p`` and ``neg_pct = 100 * (1 - p)``;
    ``share='count'`` gives ``pos_pct = 100 * positives / n`` and ``neg_pct = 100 - pos_pct``.
    """
    daily = scored.groupBy("search_id", "day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("prediction").alias("_sum"),
        F.count_if(_is_pos()).alias("_n_pos"),
        F.count_if(_is_neg()).alias("_n_neg"),
        *_engagement_aggs(),
    )
    if not keep_partial_days:
        daily = daily.filter((F.col("_n_pos") > 0) & (F.col("_n_neg") > 0))
    if share == "count":
        pos = F.col("_n_pos") * 100.0 / F.col("_n")
        neg = F.lit(100.0) - pos
    else:
        p = _positive_share()
        pos, neg = p * 100.0, (F.lit(1.0) - p) * 100.0
    return daily.select(
        "search_id", "day", "rt_pos", "rt_neg", "fav_pos", "fav_neg",
        pos.alias("pos_pct"), neg.alias("neg_pct"),
    )


def article_sentiment_daily(scored: DataFrame) -> DataFrame:
    """Per search and day: number of articles and the positive and negative shares in %.
    Single-class days are kept."""
    daily = scored.groupBy("search_id", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("prediction").alias("_sum"))
    pos = _positive_share() * 100.0
    return daily.select(
        "search_id", "day", F.col("_n").alias("n_articles"),
        pos.alias("pos_pct"), (F.lit(100.0) - pos).alias("neg_pct"),
    )


def news_sentiment_daily(scored: DataFrame) -> DataFrame:
    """Per search and day: ``pos_pct = 100 * positive articles / articles``."""
    daily = scored.groupBy("search_id", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(_is_pos()).alias("_n_pos"))
    pos = F.col("_n_pos") * 100.0 / F.col("_n")
    return daily.select(
        "search_id", "day", F.col("_n").alias("n_articles"),
        pos.alias("pos_pct"), (F.lit(100.0) - pos).alias("neg_pct"),
    )


def article_sentiment_total(scored: DataFrame) -> DataFrame:
    """Per search: share of positive and negative articles over the whole window (a
    share of all rows, not a mean of daily shares)."""
    return total_article_sentiment(article_counts(scored))


def article_counts(scored: DataFrame, *keys: str) -> DataFrame:
    """Per search, and for each of ``keys``: number of articles and of positive ones."""
    return scored.groupBy("search_id", *keys).agg(
        F.count(F.lit(1)).alias("n_articles"), F.count_if(_is_pos()).alias("n_pos"))


def total_article_sentiment(counts: DataFrame) -> DataFrame:
    """:func:`article_sentiment_total` from the :func:`article_counts` of the window's days."""
    total = counts.groupBy("search_id").agg(F.sum("n_articles").alias("n_articles"), F.sum("n_pos").alias("n_pos"))
    pos = F.col("n_pos") * 100.0 / F.col("n_articles")
    return total.select(
        "search_id", "n_articles", pos.alias("pos_pct"), (F.lit(100.0) - pos).alias("neg_pct"))


def source_sentiment(scored: DataFrame, *keys: str) -> DataFrame:
    """Per search and outlet, and for each of ``keys``: number of positive and of negative articles."""
    return scored.groupBy("search_id", *keys, "source").agg(
        F.count_if(_is_pos()).alias("n_pos"), F.count_if(_is_neg()).alias("n_neg"))


def total_source_sentiment(daily: DataFrame) -> DataFrame:
    """:func:`source_sentiment` over the whole window from that of its days."""
    return daily.groupBy("search_id", "source").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))


def _top_sources(per_source: DataFrame, by: str, k: int) -> DataFrame:
    ensure_group_limit(per_source.sparkSession, k)
    w = Window.partitionBy("search_id").orderBy(F.col(by).desc(), F.col("source"))
    return (
        per_source.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("search_id", "rank", "source", by)
    )


def top_positive_sources(per_source: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Outlets with the most positive articles (by number, not share)."""
    return _top_sources(per_source, "n_pos", k)


def top_negative_sources(per_source: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Outlets with the most negative articles (by number, not share)."""
    return _top_sources(per_source, "n_neg", k)


def daily_volume(rows: DataFrame, total_col: str = "total_results") -> DataFrame:
    """Per search and day, the provider's match total: the largest total seen that day
    (it can change between result pages), not the number of rows kept."""
    return rows.groupBy("search_id", "day").agg(F.max(total_col).cast("bigint").alias("results"))
