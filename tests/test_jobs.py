"""Whole jobs checked by their laws: staged-file scoring, content-only article scoring,
and a stopped report run that is resumed."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from media_pulse.operators import metrics, sentiment
from media_pulse.plans import collection, jobs, modeling, report, staging
from media_pulse.sources import sinks
from media_pulse.sources.tables import read_table

REPORT_INPUTS = ("searches", "posts", "articles", "related_queries", "interest_points",
                 "sentiment_corpus")


def test_post_sentiment_job_keeps_days_with_both_classes(spark, small):
    rows = jobs.post_sentiment_job(spark, small).collect()
    for r in rows:
        assert 0.0 < r["pos_pct"] < 100.0
        assert r["pos_pct"] + r["neg_pct"] == pytest.approx(100.0)
    model = modeling.load_model(spark, small)
    posts = staging.first_line_per_post(staging.parse_staged_posts(spark, small))
    scored = sentiment.score(model, posts)
    both = (scored.groupBy("search_id", "day")
            .agg(F.countDistinct("prediction").alias("classes"))
            .filter("classes = 2").select("search_id", "day"))
    assert {(r["search_id"], r["day"]) for r in rows} == {
        (r["search_id"], r["day"]) for r in both.collect()}


def test_news_sentiment_job_rows_follow_the_input(spark, odd):
    rows = jobs.news_sentiment_job(spark, odd).collect()
    volume = staging.staged_article_volume(spark, odd).collect()
    assert {(r["search_id"], r["day"]) for r in rows} == {
        (r["search_id"], r["day"]) for r in volume}
    for r in rows:
        assert r["pos_pct"] + r["neg_pct"] == pytest.approx(100.0)


def test_articles_are_scored_on_content_only(spark, small):
    model = modeling.load_model(spark, small)
    articles = collection.collected_articles(spark, small)
    base = {r["article_id"]: r["prediction"]
            for r in sentiment.score(model, articles, text_col="content").collect()}
    retitled = articles.withColumn("title", F.lit("terrible awful disaster"))
    again = {r["article_id"]: r["prediction"]
             for r in sentiment.score(model, retitled, text_col="content").collect()}
    assert base == again
    assert {r["article_id"] for r in modeling.score_articles(spark, small).collect()} == \
        {r["article_id"] for r in articles.collect()}


def _copy_tables(src: str, dst) -> str:
    os.makedirs(dst, exist_ok=True)
    for name in REPORT_INPUTS:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return str(dst)


def test_resumed_report_ends_with_one_full_set(spark, small, tmp_path):
    full = _copy_tables(small, tmp_path / "full")
    stopped = _copy_tables(small, tmp_path / "stopped")
    want = sorted(tuple(r) for r in report.search_report_job(spark, full).collect())
    # Simulate a run that stopped after writing part of the tables for one search.
    searches = read_table(spark, stopped, "searches")
    first_id = searches.agg(F.min("search_id")).first()[0]
    partial = report.build_report(spark, stopped, searches.filter(F.col("search_id") == first_id))
    reports = f"{jobs.run_root(spark, stopped)}/reports"
    for name in ("searches", "twitterDaily", "newsDaily"):
        sinks.append_report(partial[name], reports, name)
    got = sorted(tuple(r) for r in report.resume_search_report(spark, stopped).collect())
    assert got == want
    again = sorted(tuple(r) for r in report.resume_search_report(spark, stopped).collect())
    assert again == want


def test_jobs_return_only_their_own_rows(spark, small, tmp_path):
    fresh = _copy_tables(small, tmp_path / "fresh")
    shared = _copy_tables(small, tmp_path / "shared")
    for name in ("staged_posts", "staged_articles"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), shared)
    want = sorted(map(str, report.archive_post_report(spark, fresh).collect()))
    complete = sorted(map(str, report.search_report_job(spark, fresh).collect()))
    jobs.post_sentiment_job(spark, shared)
    jobs.news_sentiment_job(spark, shared)
    assert sorted(map(str, report.archive_post_report(spark, shared).collect())) == want
    assert sorted(map(str, report.search_report_job(spark, shared).collect())) == complete
    jobs.post_sentiment_job(spark, shared)
    assert sorted(map(str, report.resume_search_report(spark, shared).collect())) == complete


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows.collect())


def test_collected_files_score_like_the_archive(spark, small, tmp_path):
    root = _copy_tables(small, tmp_path / "collected")
    model = modeling.load_model(spark, root)
    posts = collection.collected_posts(spark, root)
    want = metrics.post_daily_report(sentiment.score(model, posts), share="count")
    got = jobs.collect_and_score_posts(spark, root)
    assert got.count() > 0
    assert _rounded(got) == _rounded(want.select(*got.columns))
    articles = collection.collected_articles(spark, root)
    want = metrics.news_sentiment_daily(sentiment.score(model, articles, text_col="content"))
    got = jobs.collect_and_score_articles(spark, root)
    assert got.count() > 0
    assert _rounded(got) == _rounded(want.select(*got.columns))


def test_report_for_a_batch_of_terms(spark, small, tmp_path):
    import datetime as dt

    root = _copy_tables(small, tmp_path / "terms")
    summary = report.report_for_terms(spark, root, ["Velquor", "  velquor ", "!!!"],
                                      dt.date(2026, 4, 23))
    by_table = {}
    for r in summary.collect():
        by_table.setdefault(r["report"], set()).add(r["search_id"])
    assert len(by_table["searches"]) == 2
    assert by_table["twitterDaily"] <= by_table["searches"]
    stored = sinks.read_report(spark, f"{jobs.run_root(spark, root)}/reports", "searches")
    assert sorted(r["term"] for r in stored.collect()) == ["  velquor ", "Velquor"]
