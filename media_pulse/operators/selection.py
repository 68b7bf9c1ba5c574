"""Selecting, capping and cleaning the posts and articles of every saved search.

These steps replace the collectors' web requests with joins over archive tables:

* a post is selected for a search when its current version falls in the search's report
  window, is English, is neither a retweet nor carries a link, and holds every term word;
* an article is selected when it is English, falls in the window and its title and
  content together hold every term word.

Searches that want the same words on the same day select the same texts.  These are found,
capped and prepared once, for the search with the smallest id (the lead), and only then
handed to the others, so shuffles grow with the texts, not with texts times searches.

Matching looks up one word of each term by (day, word) among the words of a text, and then
checks the term's other words against the same text, so no text is shuffled for it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from media_pulse.functions.text import flatten_line_breaks, words
from media_pulse.operators.searches import REPORT_DAYS, shared_days, valid_searches
from media_pulse.operators.ranking import first_n_wide_rows, top_n_per_group
from media_pulse.session import (
    bounded_broadcast,
    checkpointed,
    counted_broadcast,
    fits_broadcast,
)

POSTS_PER_DAY = 2000      # 20 requests of 100 posts per search and day
ARTICLES_PER_DAY = 1000   # 10 pages of 100 articles per search and day


Step = Callable[[DataFrame], DataFrame]


def _rarest(terms: str) -> Column:
    """The longest word of each term, which few texts hold as a rule."""
    sized = F.transform(terms, lambda w: F.struct(F.length(w).alias("n"), w.alias("word")))
    return F.array_max(sized)["word"]


class SearchLookup:
    """What matching needs from the valid searches.

    ``table`` has one row per lead and report day, keyed by one ``word`` of its term;
    ``served`` has the searches of every lead and day; ``bounds`` is the earliest and latest
    report day (``None`` without valid searches).  When they are small enough they are
    broadcast and the join itself filters the exploded words.  Beyond that, ``words`` (the
    distinct key words, far fewer rows) is broadcast and applied first, so only texts
    with a word of some term are shuffled into the join."""

    def __init__(self, searches: DataFrame, ndays: int = REPORT_DAYS):
        days = checkpointed(shared_days(valid_searches(searches), ndays))
        # Row count and report-day range in one pass over the small lookup.
        stats = days.agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("lo"),
                         F.max("day").alias("hi")).first()
        self.n_rows = stats["n"]
        self.bounds = (stats["lo"], stats["hi"]) if self.n_rows else None
        leads = days.filter("search_id = lead_id").select(
            "search_id", "day", "words", _rarest("words").alias("word"))
        self.table = bounded_broadcast(leads, self.n_rows)
        self.served = bounded_broadcast(
            days.select(F.col("lead_id").alias("search_id"), "day", F.col("search_id").alias("served_id")),
            self.n_rows)
        self.batches = bounded_broadcast(
            days.select(F.col("lead_id").alias("search_id"), "day", "batch", F.col("search_id").alias("served_id")),
            self.n_rows)
        self.words = None
        if not fits_broadcast(self.n_rows):
            self.words = counted_broadcast(leads.select("word").distinct())

    def match(self, texts: DataFrame, text_words: Column) -> DataFrame:
        """``texts`` (with a ``day``) and the ``search_id`` of each lead whose words they hold."""
        held = texts.withColumn("held", F.array_distinct(text_words))
        # Of a plain explode the planner derives filters that split every text twice more.  The row without
        # a word that a text without words gets here joins nothing.
        exploded = held.select("*", F.explode_outer("held").alias("word"))
        if self.words is not None:
            exploded = exploded.join(self.words, "word", "left_semi")
        return (exploded.join(self.table, ["day", "word"])
                .filter((F.size("words") == 1) | (F.size(F.array_except("words", "held")) == 0))
                .select("search_id", *texts.columns))

    def share(self, rows: DataFrame) -> DataFrame:
        """Hand rows of leads (``search_id``, ``day``) to every search that they stand for."""
        columns = [F.col("served_id").alias(c) if c == "search_id" else F.col(c) for c in rows.columns]
        return rows.join(self.served, ["search_id", "day"]).select(*columns)

    def gather(self, rows: DataFrame) -> DataFrame:
        """:meth:`share`, with all rows of a search in one partition.

        Rows are shuffled by batch of searches (see :func:`shared_days`) and repeated for each search
        only afterwards, so a text is shuffled twice at most, however many searches want it."""
        if not fits_broadcast(self.n_rows):
            return self.share(rows).repartition("search_id")
        columns = [F.col("served_id").alias(c) if c == "search_id" else F.col(c) for c in rows.columns]
        keys = ["search_id", "day", "batch"]
        wanted = F.broadcast(self.batches.select(*keys).distinct())
        return (rows.join(wanted, ["search_id", "day"]).repartition("batch")
                .join(self.batches, keys).select(*columns))


def search_lookup(searches: DataFrame, ndays: int = REPORT_DAYS) -> SearchLookup:
    """The (day, term word) lookup of the valid searches, size-checked for broadcast."""
    return SearchLookup(searches, ndays)


def _midnight(day: _dt.date) -> F.Column:
    # From an ISO date string: the literal never passes through a time zone.
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def _in_window(ts_col: str, bounds) -> F.Column:
    """``ts_col`` falls on a day in ``bounds`` (inclusive); a literal range that the
    Parquet reader can use to skip row groups."""
    lo, hi = bounds
    return (F.col(ts_col) >= _midnight(lo)) & (F.col(ts_col) < _midnight(hi + _dt.timedelta(days=1)))


def _empty_like(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).limit(0)


def latest_versions(posts: DataFrame) -> DataFrame:
    """(post_id, ingested_at) of the current version of every post.

    Reads two narrow columns of the archive; the partial aggregate runs before the
    shuffle, so re-deliveries of a post merge on the map side."""
    return posts.groupBy("post_id").agg(F.max("ingested_at").alias("ingested_at"))


def current_posts(posts: DataFrame) -> DataFrame:
    """The row with the greatest ``ingested_at`` of every post (exact copies collapse)."""
    return posts.join(latest_versions(posts), ["post_id", "ingested_at"], "left_semi") \
        .dropDuplicates(["post_id", "ingested_at"])


SELECTED_POST_COLUMNS = ["search_id", "post_id", "day", "favorites", "retweets", "text"]


def post_candidates(posts: DataFrame, bounds, lang: str = "en") -> DataFrame:
    """Posts that pass the version-level filters: language, no retweet, no link, and a
    creation time inside the union of report windows (a literal range that reaches the
    Parquet scan)."""
    return posts.filter(
        (F.col("lang") == F.lit(lang))
        & ~F.col("is_retweet")
        & ~F.col("has_link")
        & _in_window("created_at", bounds)
    )


def match_posts(candidates: DataFrame, lookup: SearchLookup) -> DataFrame:
    """(lead, post version) pairs where the version's words hold every term word and
    its day is one of the lead's report days; see :meth:`SearchLookup.share`."""
    return lookup.match(candidates.select(
        "post_id", "ingested_at", F.to_date("created_at").alias("day"), "favorites", "retweets", "text",
    ), words("text"))


def _no_posts(posts: DataFrame) -> DataFrame:
    return _empty_like(
        posts.select(F.lit(0).cast("bigint").alias("search_id"), "post_id",
                     F.to_date("created_at").alias("day"), "favorites", "retweets", "text"),
        SELECTED_POST_COLUMNS)


# What is known of a matched post without its text: short enough to be shuffled for every lead.
_MATCH_COLUMNS = ["search_id", "post_id", "ingested_at", "day", "favorites", "retweets"]


def _current_matches(posts: DataFrame, lookup: SearchLookup, lang: str) -> DataFrame:
    """The current posts of every lead, without their texts.

    Versions are matched where they are read, so only matches meet the latest version of their
    post.  No version is later than that, so ``>=`` means equal here and keeps the join on the id."""
    latest = latest_versions(posts).toDF("_id", "_latest")
    matched = match_posts(post_candidates(posts, lookup.bounds, lang), lookup).select(*_MATCH_COLUMNS)
    is_latest = (F.col("post_id") == F.col("_id")) & (F.col("ingested_at") >= F.col("_latest"))
    # A semi join would be moved below the matching, where the texts still are.
    return matched.join(latest, is_latest).select(*_MATCH_COLUMNS).dropDuplicates(["search_id", "post_id", "ingested_at"])


def _with_texts(matches: DataFrame, posts: DataFrame, lookup: SearchLookup, lang: str) -> DataFrame:
    """``matches`` with the text of each post, which is shuffled once, however many leads want it.

    There is one text for each version, so the planner leaves this join out where no text is used."""
    keys = ["post_id", "ingested_at"]
    texts = post_candidates(posts, lookup.bounds, lang).groupBy(*keys).agg(F.first("text").alias("text"))
    return matches.join(texts, keys, "left").select(*SELECTED_POST_COLUMNS)


def shared_posts(posts: DataFrame, lookup: SearchLookup, lang: str = "en",
                 per_day: int | None = None) -> DataFrame:
    """Posts of every lead, at most the ``per_day`` newest ids of a day if that is given.

    Posts are matched, compared with their latest version and capped without their texts."""
    if lookup.bounds is None:
        return _no_posts(posts)
    matches = _current_matches(posts, lookup, lang)
    if per_day is not None:
        matches = top_n_per_group(matches, ["search_id", "day"], [F.col("post_id").desc()], per_day, "post_id")
    return _with_texts(matches, posts, lookup, lang)


def select_posts(posts: DataFrame, searches: DataFrame, ndays: int = REPORT_DAYS,
                 lang: str = "en", prepare: Step | None = None) -> DataFrame:
    """Posts of every valid search, before the daily cap.

    ``prepare`` is applied once to the posts that several searches share, before each gets
    its rows.  It sees ``search_id`` and ``day`` as for one search and has to keep both."""
    lookup = search_lookup(searches, ndays)
    rows = shared_posts(posts, lookup, lang)
    return lookup.share(prepare(rows) if prepare else rows)


def cap_posts_per_day(selected: DataFrame, per_day: int = POSTS_PER_DAY,
                      groups: int | None = None) -> DataFrame:
    """Keep the ``per_day`` newest post ids of every search and day (post ids are unique
    within a search, so the order is total).  Only ids are shuffled for it; see
    :func:`media_pulse.operators.ranking.first_n_wide_rows`."""
    # The complement of an id falls as the id grows.
    return first_n_wide_rows(selected, ["search_id", "day"], F.bitwise_not("post_id"), per_day, groups)


def clean_post_text(posts: DataFrame) -> DataFrame:
    """Turn each CR and LF of the text into one space, so a post fits on one line."""
    return posts.withColumn("text", flatten_line_breaks("text"))


def shared_collected_posts(posts: DataFrame, lookup: SearchLookup,
                           per_day: int = POSTS_PER_DAY) -> DataFrame:
    """:func:`collected_posts` of the leads alone."""
    return clean_post_text(shared_posts(posts, lookup, per_day=per_day))


def collected_posts(posts: DataFrame, searches: DataFrame, per_day: int = POSTS_PER_DAY,
                    ndays: int = REPORT_DAYS, prepare: Step | None = None) -> DataFrame:
    """Select, cap and clean: the posts a search's report is built from.  For ``prepare``
    see :func:`select_posts`."""
    lookup = search_lookup(searches, ndays)
    rows = shared_collected_posts(posts, lookup, per_day)
    return lookup.share(prepare(rows) if prepare else rows)


SELECTED_ARTICLE_COLUMNS = [
    "search_id", "article_id", "day", "day_total", "provider_rank", "source", "title",
    "content",
]


def article_candidates(articles: DataFrame, bounds, lang: str = "en") -> DataFrame:
    """English articles published inside the union of report windows."""
    return articles.filter((F.col("lang") == F.lit(lang)) & _in_window("published_at", bounds))


def article_words() -> Column:
    """The distinct words of ``title`` and ``content`` together; none join across the two."""
    no_words = F.array().cast("array<string>")
    return F.array_distinct(
        F.concat(F.coalesce(words("title"), no_words), F.coalesce(words("content"), no_words)))


def match_articles(candidates: DataFrame, lookup: SearchLookup) -> DataFrame:
    """(lead, article) pairs whose title and content together hold every term word on
    one of the lead's report days.  Words never join across the two fields; exact
    repeats share an ``article_id`` and collapse."""
    return lookup.match(candidates.select(
        "article_id", F.to_date("published_at").alias("day"), "provider_rank",
        F.col("source_name").alias("source"), "title", "content",
    ).distinct(), article_words())


def shared_articles(articles: DataFrame, lookup: SearchLookup, lang: str = "en") -> DataFrame:
    """:func:`select_articles` for the leads alone."""
    if lookup.bounds is None:
        return _empty_like(
            articles.select(
                F.lit(0).cast("bigint").alias("search_id"), "article_id",
                F.to_date("published_at").alias("day"), F.lit(0).cast("bigint").alias("day_total"),
                "provider_rank", F.col("source_name").alias("source"), "title", "content"),
            SELECTED_ARTICLE_COLUMNS)
    matched = match_articles(article_candidates(articles, lookup.bounds, lang), lookup)
    # At most one row per lead and report day: bounded by the lookup's row count.
    totals = matched.groupBy("search_id", "day").agg(F.count(F.lit(1)).alias("day_total"))
    return matched.join(bounded_broadcast(totals, lookup.n_rows), ["search_id", "day"]) \
        .select(*SELECTED_ARTICLE_COLUMNS)


def select_articles(articles: DataFrame, searches: DataFrame, ndays: int = REPORT_DAYS,
                    lang: str = "en", prepare: Step | None = None) -> DataFrame:
    """English articles of every valid search whose title and content together hold every
    term word, stamped with the day's number of matches (``day_total``) before any cap.
    For ``prepare`` see :func:`select_posts`."""
    lookup = search_lookup(searches, ndays)
    rows = shared_articles(articles, lookup, lang)
    return lookup.share(prepare(rows) if prepare else rows)


def cap_articles_per_day(selected: DataFrame, per_day: int = ARTICLES_PER_DAY,
                         groups: int | None = None) -> DataFrame:
    """Keep the first ``per_day`` articles of every search and day in provider order
    (ties by smaller ``article_id``); ``day_total`` keeps the uncapped count."""
    # The hash tells rows apart that share an id.
    order = F.struct("provider_rank", "article_id", F.xxhash64("source", "title", "content").alias("row"))
    return first_n_wide_rows(selected, ["search_id", "day"], order, per_day, groups)


def clean_articles(articles: DataFrame) -> DataFrame:
    """Drop articles whose title, outlet or content is null or empty and flatten line
    breaks in title and content.  A string of spaces and the text 'Null' are kept."""
    present = [F.coalesce(F.length(c) > 0, F.lit(False)) for c in ("title", "source", "content")]
    return (
        articles.filter(present[0] & present[1] & present[2])
        .withColumn("title", flatten_line_breaks("title"))
        .withColumn("content", flatten_line_breaks("content"))
    )


def shared_collected_articles(articles: DataFrame, lookup: SearchLookup,
                              per_day: int = ARTICLES_PER_DAY) -> DataFrame:
    """:func:`collected_articles` of the leads alone."""
    return clean_articles(cap_articles_per_day(shared_articles(articles, lookup), per_day, lookup.n_rows))


def collected_articles(articles: DataFrame, searches: DataFrame, per_day: int = ARTICLES_PER_DAY,
                       ndays: int = REPORT_DAYS, prepare: Step | None = None) -> DataFrame:
    """Select, cap and clean: the articles a search's news report is built from.  For
    ``prepare`` see :func:`select_posts`."""
    lookup = search_lookup(searches, ndays)
    rows = shared_collected_articles(articles, lookup, per_day)
    return lookup.share(prepare(rows) if prepare else rows)
