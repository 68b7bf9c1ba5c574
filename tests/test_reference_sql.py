"""Every step with a plain-SQL definition gives the same rows as DuckDB running that SQL
over the same Parquet tables: the small scale and the odd tables (nulls, repeats)."""

from __future__ import annotations

import pytest

from compare import assert_same
from media_pulse.plans import collection, jobs, reference_sql as R, staging
from media_pulse.plans import modeling, streams

CASES = [
    ("registered", collection.registered_searches, R.REGISTERED_SEARCHES_SQL),
    ("report_days", collection.report_days, R.SEARCH_DAYS_SQL),
    ("selected_posts", collection.selected_posts, R.SELECTED_POSTS_SQL),
    ("capped_posts", collection.capped_posts, R.CAPPED_POSTS_SQL),
    ("cleaned_posts", collection.cleaned_posts, R.COLLECTED_POSTS_SQL),
    ("post_words", collection.post_word_rows, R.POST_WORDS_SQL),
    ("filtered_post_words", collection.filtered_post_words, R.FILTERED_POST_WORDS_SQL),
    ("post_word_counts", collection.post_word_counts, R.POST_WORD_COUNTS_SQL),
    ("post_word_weights", collection.post_word_weights, R.POST_WORD_WEIGHTS_SQL),
    ("top_post_words", collection.top_post_words, R.TOP_POST_WORDS_SQL),
    ("selected_articles", collection.selected_articles, R.SELECTED_ARTICLES_SQL),
    ("capped_articles", collection.capped_articles, R.CAPPED_ARTICLES_SQL),
    ("cleaned_articles", collection.cleaned_articles, R.CLEANED_ARTICLES_SQL),
    ("article_words", collection.article_word_rows, R.ARTICLE_WORDS_SQL),
    ("filtered_article_words", collection.filtered_article_words, R.FILTERED_ARTICLE_WORDS_SQL),
    ("top_title_words", collection.top_title_words, R.TOP_TITLE_WORDS_SQL),
    ("top_content_words", collection.top_content_words, R.TOP_CONTENT_WORDS_SQL),
    ("article_volume_daily", collection.article_volume_daily, R.ARTICLE_VOLUME_DAILY_SQL),
    ("collect_search_posts", jobs.collect_search_posts, R.COLLECT_SEARCH_POSTS_SQL),
    ("collect_search_articles", jobs.collect_search_articles, R.COLLECT_SEARCH_ARTICLES_SQL),
    ("parse_staged_posts", staging.parse_staged_posts, R.PARSE_STAGED_POSTS_SQL),
    ("quarantine_staged_posts", staging.quarantine_staged_posts, R.QUARANTINE_STAGED_POSTS_SQL),
    ("parse_staged_articles", staging.parse_staged_articles, R.PARSE_STAGED_ARTICLES_SQL),
    ("quarantine_staged_articles", staging.quarantine_staged_articles,
     R.QUARANTINE_STAGED_ARTICLES_SQL),
    ("staged_article_volume", staging.staged_article_volume, R.STAGED_ARTICLE_VOLUME_SQL),
    ("top_staged_post_words", staging.top_staged_post_words, R.TOP_STAGED_POST_WORDS_SQL),
    ("top_staged_title_words", staging.top_staged_title_words, R.TOP_STAGED_TITLE_WORDS_SQL),
    ("top_staged_content_words", staging.top_staged_content_words,
     R.TOP_STAGED_CONTENT_WORDS_SQL),
    ("parsed_corpus", modeling.parsed_corpus, R.PARSE_SENTIMENT_CORPUS_SQL),
    ("cleaned_corpus", modeling.cleaned_corpus, R.CLEAN_TRAINING_TEXT_SQL),
    ("related_queries", jobs.related_queries, R.TOP_RELATED_QUERIES_SQL),
    ("interest", jobs.interest, R.INTEREST_OVER_TIME_SQL),
    ("trends_job", jobs.trends_job, R.INTEREST_OVER_TIME_SQL),
    ("stream_post_ingest", streams.stream_post_ingest, R.CURRENT_POSTS_SQL),
    ("upsert_post_engagement", streams.upsert_post_engagement, R.POST_ENGAGEMENT_SQL),
    ("stream_post_word_counts", streams.stream_post_word_counts, R.STREAM_POST_WORD_COUNTS_SQL),
    ("stream_article_volume_daily", streams.stream_article_volume_daily,
     R.STREAM_ARTICLE_VOLUME_SQL),
    ("stream_staged_post_files", streams.stream_staged_post_files, R.PARSE_STAGED_POSTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_small_daily_caps_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    posts = collection.capped_posts(spark, root, per_day=5)
    assert_same(posts, root, R.CAPPED_POSTS_SQL.replace("rn <= 2000", "rn <= 5"))
    articles = collection.capped_articles(spark, root, per_day=5)
    assert_same(articles, root, R.CAPPED_ARTICLES_SQL.replace("rn <= 1000", "rn <= 5"))
