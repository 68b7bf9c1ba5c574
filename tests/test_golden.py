"""Small hand-checked cases.  All rows are invented for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from media_pulse.operators import metrics, selection, sentiment, words

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def searches(spark):
    return spark.createDataFrame(
        [(1, "Acme", dt.date(2024, 1, 3))], "search_id bigint, term string, run_date date")


@pytest.fixture(scope="module")
def scored_posts(spark):
    rows = [
        (1, 1, D1, 10, 1, 4.0, "@alice Acme phone rocks"),
        (1, 2, D1, 20, 3, 4.0, "great phone, great #camera"),
        (1, 3, D1, 4, 0, 0.0, "Acme's phone would crash in 2024"),
        (1, 4, D2, 7, 2, 4.0, "the camera app"),
    ]
    return spark.createDataFrame(
        rows, "search_id bigint, post_id bigint, day date, favorites bigint, retweets bigint, "
              "prediction double, text string")


@pytest.fixture(scope="module")
def scored_articles(spark):
    rows = [
        (1, 1, D1, 120, "Alpha", 4.0, "Acme wins big deal", "Big deal signed [+10 chars]"),
        (1, 2, D1, 120, "Beta", 0.0, "Acme wins big deal", "Deal under review [+250 chars]"),
        (1, 3, D1, 120, "Alpha", 4.0, "New deal for Acme", "Null"),
        (1, 4, D2, 80, "Gamma", 0.0, "Acme cuts jobs", "Jobs cut after review [+99 chars]"),
    ]
    return spark.createDataFrame(
        rows, "search_id bigint, article_id bigint, day date, total_results bigint, "
              "source string, prediction double, title string, content string")


def _rows(df, *cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in
                        (r[c] for c in cols)) for r in df.collect())


def test_post_sentiment_daily(scored_posts):
    got = _rows(metrics.post_sentiment_daily(scored_posts), "day", "n_posts", "pos_pct", "neg_pct")
    assert got == [(D1, 3, 66.666667, 33.333333), (D2, 1, 100.0, 0.0)]


def test_post_daily_report_keeps_days_with_both_classes(scored_posts):
    got = _rows(metrics.post_daily_report(scored_posts), "day", "rt_pos", "rt_neg", "fav_pos",
                "fav_neg", "pos_pct")
    assert got == [(D1, 2.0, 0.0, 15.0, 4.0, 66.666667)]
    partial = _rows(metrics.post_daily_report(scored_posts, keep_partial_days=True),
                    "day", "rt_neg", "fav_neg", "neg_pct")
    assert partial == [(D1, 0.0, 4.0, 33.333333), (D2, None, None, 0.0)]


def test_top_post_words(scored_posts, searches):
    kept = words.filter_post_words(words.explode_post_words(scored_posts), searches)
    got = _rows(words.top_words(words.word_counts(kept)), "rank", "word", "weight")
    assert got == [(1, "phone", 100.0), (2, "camera", 66.666667), (3, "great", 66.666667),
                   (4, "2024", 33.333333), (5, "crash", 33.333333), (6, "rocks", 33.333333)]


def test_article_metrics(scored_articles):
    daily = _rows(metrics.article_sentiment_daily(scored_articles), "day", "pos_pct")
    assert daily == [(D1, 66.666667), (D2, 0.0)]
    total = _rows(metrics.article_sentiment_total(scored_articles), "n_articles", "pos_pct")
    assert total == [(4, 50.0)]
    assert _rows(metrics.daily_volume(scored_articles), "day", "results") == [(D1, 120), (D2, 80)]
    per_source = metrics.source_sentiment(scored_articles)
    assert _rows(metrics.top_positive_sources(per_source), "rank", "source", "n_pos") == [
        (1, "Alpha", 2), (2, "Beta", 0), (3, "Gamma", 0)]
    assert _rows(metrics.top_negative_sources(per_source), "rank", "source", "n_neg") == [
        (1, "Beta", 1), (2, "Gamma", 1), (3, "Alpha", 0)]


def test_article_word_lists(scored_articles, searches):
    kept = words.filter_article_words(words.explode_article_words(scored_articles), searches)
    titles = words.top_words(words.word_counts(kept.filter("field = 'title'")))
    assert _rows(titles, "word", "weight") == [
        ("big", 66.666667), ("cuts", 33.333333), ("deal", 100.0), ("jobs", 33.333333),
        ("new", 33.333333), ("wins", 66.666667)]
    contents = words.top_words(words.word_counts(kept.filter("field = 'content'")))
    assert _rows(contents, "word", "weight") == [
        ("250", 50.0), ("big", 50.0), ("cut", 50.0), ("deal", 100.0), ("jobs", 50.0),
        ("null", 50.0), ("review", 100.0), ("signed", 50.0)]


def test_training_cleanup(spark):
    parsed = spark.createDataFrame(
        [(4, 1, "Loving the new phone!"), (0, 2, "@bob not good at all"), (4, 3, "it is so"),
         (4, 1, "Loving the new phone!")],
        "label int, id bigint, text string")
    got = _rows(sentiment.clean_training_text(parsed), "id", "clean_text")
    assert got == [(1, "loving new phone"), (2, "bob good")]


def test_evaluation(spark):
    pairs = [(4, 4.0), (4, 4.0), (4, 4.0), (4, 0.0), (0, 0.0), (0, 4.0)]
    df = spark.createDataFrame(pairs, "label int, prediction double")
    row = sentiment.evaluate_sentiment(df).first()
    assert (row["n"], round(row["accuracy"], 6), row["tpr"], row["tnr"]) == (6, 0.666667, 0.75, 0.5)
    only_pos = sentiment.evaluate_sentiment(df.filter("label = 4")).first()
    assert only_pos["tnr"] is None


def _raw_posts(spark, rows):
    return spark.createDataFrame(
        rows, "post_id bigint, created_at timestamp_ntz, author string, lang string, "
              "text string, favorites bigint, retweets bigint, is_retweet boolean, "
              "has_link boolean, ingested_at timestamp_ntz")


def test_selection_rules(spark, searches):
    t = dt.datetime(2024, 1, 1, 12)
    late = dt.datetime(2024, 1, 20)
    rows = [
        (1, t, "@a", "en", "ACME rocks", 1, 0, False, False, t),          # kept, case ignored
        (2, t, "@a", "en", "love @acme", 2, 0, False, False, t),          # mention matches
        (3, t, "@a", "EN", "Acme again", 3, 0, False, False, t),          # language must be 'en'
        (4, t, "@a", "en", "Acme retweet", 4, 0, True, False, t),         # retweets dropped
        (5, t, "@a", "en", "Acme link", 5, 0, False, True, t),            # links dropped
        (6, t, "@a", "en", "Acmes are not it", 6, 0, False, False, t),    # whole words only
        (7, dt.datetime(2024, 1, 3, 1), "@a", "en", "Acme", 7, 0, False, False, t),  # run date
        (8, t, "@a", "en", "Acme v1", 1, 0, False, False, t),
        (8, t, "@a", "en", "Acme v1", 1, 0, False, False, t),             # exact re-delivery
        (8, t, "@a", "en", "Acme v2", 9, 4, False, False, late),          # later version wins
        (9, t, "@a", "en", "Acme old", 1, 0, False, False, t),
        (9, t, "@a", "fr", "Acme nouveau", 1, 0, False, False, late),     # current is French
    ]
    got = selection.select_posts(_raw_posts(spark, rows), searches)
    assert _rows(got, "post_id", "favorites", "text") == [
        (1, 1, "ACME rocks"), (2, 2, "love @acme"), (8, 9, "Acme v2")]


def test_multiword_and_wordless_terms(spark):
    t = dt.datetime(2024, 1, 1, 12)
    searches = spark.createDataFrame(
        [(1, "  Blue   Harbor ", dt.date(2024, 1, 3)), (2, "!!!", dt.date(2024, 1, 3)),
         (3, "Café Luma", dt.date(2024, 1, 3))],
        "search_id bigint, term string, run_date date")
    rows = [
        (1, t, "@a", "en", "harbor trip on a blue day", 0, 0, False, False, t),
        (2, t, "@a", "en", "blue skies", 0, 0, False, False, t),
        (3, t, "@a", "en", "CAFÉ LUMA opens", 0, 0, False, False, t),
        (4, t, "@a", "en", "cafe luma", 0, 0, False, False, t),
    ]
    got = selection.select_posts(_raw_posts(spark, rows), searches)
    assert _rows(got, "search_id", "post_id") == [(1, 1), (3, 3)]


def test_daily_caps(spark):
    rows = [(1, i, D1, 0, 0, "x") for i in range(1, 9)] + [(1, 100, D2, 0, 0, "y")]
    df = spark.createDataFrame(
        rows, "search_id bigint, post_id bigint, day date, favorites bigint, retweets bigint, "
              "text string")
    capped = selection.cap_posts_per_day(df, per_day=5)
    assert _rows(capped, "post_id") == [(4,), (5,), (6,), (7,), (8,), (100,)]


def test_no_valid_search_gives_empty_tables(spark):
    t = dt.datetime(2024, 1, 1, 12)
    searches = spark.createDataFrame(
        [(1, "!!!", dt.date(2024, 1, 3)), (2, "   ", dt.date(2024, 1, 3))],
        "search_id bigint, term string, run_date date")
    posts = _raw_posts(spark, [(1, t, "@a", "en", "anything at all", 0, 0, False, False, t)])
    selected = selection.select_posts(posts, searches)
    assert selected.count() == 0
    kept = words.filter_post_words(words.explode_post_words(selected), searches)
    assert words.top_words(words.word_counts(kept)).count() == 0
    assert metrics.post_daily_report(selected.withColumn("prediction", selected.post_id * 0.0)
                                     ).count() == 0
    articles = spark.createDataFrame(
        [(1, t, "en", "Wire", None, "anything", "body", "u", 1)],
        "article_id bigint, published_at timestamp_ntz, lang string, source_name string, "
        "author string, title string, content string, url string, provider_rank bigint")
    assert selection.select_articles(articles, searches).count() == 0
