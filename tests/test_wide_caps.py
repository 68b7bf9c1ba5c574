"""Daily caps rank ids alone, so long texts are not shuffled for each search that wants them."""

from __future__ import annotations

from pyspark.sql import functions as F

from media_pulse.operators import selection, sketches


def test_caps_keep_the_right_rows_without_shuffling_texts(spark):
    posts = spark.range(60).select(
        (F.col("id") % 2).alias("search_id"), F.lit("2026-03-02").cast("date").alias("day"),
        F.col("id").alias("post_id"), F.lit("some text").alias("text"))
    capped = selection.cap_posts_per_day(posts, 5, groups=2)
    assert sorted(r.post_id for r in capped.collect()) == list(range(50, 60))
    plan = capped._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window" in line or "Sort" in line]
    assert windows and not any("text" in line for line in windows)
    exchanged = capped._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin" not in exchanged.toString()


def test_article_cap_counts_rows_that_share_an_id(spark):
    rows = [(1, 7, 0, "a", "t", "one"), (1, 7, 0, "a", "t", "two"), (1, 8, 1, "a", "t", "three")]
    articles = spark.createDataFrame(
        rows, "search_id long, article_id long, provider_rank long, source string, title string, content string"
    ).withColumn("day", F.lit("2026-03-02").cast("date"))
    assert selection.cap_articles_per_day(articles, 1).count() == 1
    assert selection.cap_articles_per_day(articles, 2).select("article_id").distinct().count() == 1


def test_sketches_of_days_add_up(spark):
    rows = spark.createDataFrame([(1, d, w) for d in (1, 2) for w in ["red"] * (3 * d) + ["blue"] * 4],
                                 "search_id long, day int, word string")
    top = sketches.top_of_sketches(sketches.word_sketches(rows, "day")).collect()
    assert [(r["rank"], r.word, r.n_est) for r in top] == [(1, "red", 9), (2, "blue", 8)]
