"""Laws that hold whatever the data: shares add up, weights peak at 100, results do not
depend on partitioning, and one search's results never depend on another search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from media_pulse.operators import metrics, selection, words
from media_pulse.plans import collection, staging
from media_pulse.sources.tables import read_table


def test_top_weight_is_100_and_weights_in_range(spark, medium):
    top = collection.top_post_words(spark, medium)
    firsts = top.filter("rank = 1").collect()
    assert firsts and all(r["weight"] == 100.0 for r in firsts)
    weights = collection.post_word_weights(spark, medium)
    assert weights.filter((F.col("weight") <= 0) | (F.col("weight") > 100)).count() == 0


def test_shares_add_up(spark, medium):
    posts = collection.collected_posts(spark, medium).withColumn(
        "prediction", F.when(F.col("post_id") % 3 == 0, 4.0).otherwise(0.0))
    for r in metrics.post_sentiment_daily(posts).collect():
        assert r["pos_pct"] + r["neg_pct"] == pytest.approx(100.0)
    for r in metrics.post_daily_report(posts).collect():
        assert 0.0 < r["pos_pct"] < 100.0


def test_results_ignore_shuffle_partitions(spark, medium):
    cols = ["search_id", "rank", "word", "n"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(collection.top_post_words(spark, medium), cols)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(collection.top_post_words(spark, medium), cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_each_search_alone_equals_all_together(spark, medium):
    posts = read_table(spark, medium, "posts")
    searches = read_table(spark, medium, "searches")
    cols = ["search_id", "post_id", "day", "text"]
    together = rows_of_spark(selection.select_posts(posts, searches), cols)
    alone = []
    for (sid,) in searches.select("search_id").collect():
        one = searches.filter(F.col("search_id") == sid)
        alone += rows_of_spark(selection.select_posts(posts, one), cols)
    assert sorted(alone, key=repr) == sorted(together, key=repr)


def test_quarantine_and_parse_partition_the_lines(spark, odd):
    lines = read_table(spark, odd, "staged_posts")
    good = staging.parse_staged_posts(spark, odd).select("search_id", "line_no")
    bad = staging.quarantine_staged_posts(spark, odd).select("search_id", "line_no")
    assert good.join(bad, ["search_id", "line_no"]).count() == 0
    assert good.count() + bad.count() == lines.count()


def test_clean_text_keeps_length_and_drops_breaks(spark, odd):
    before = collection.capped_posts(spark, odd).select("search_id", "post_id",
                                                        F.length("text").alias("n"))
    after = collection.cleaned_posts(spark, odd)
    assert after.filter(F.col("text").rlike("[\\r\\n]")).count() == 0
    joined = after.join(before, ["search_id", "post_id"])
    assert joined.filter(F.length("text") != F.col("n")).count() == 0


def test_volume_is_at_least_rows_kept(spark, medium):
    volume = collection.article_volume_daily(spark, medium)
    kept = collection.collected_articles(spark, medium).groupBy("search_id", "day").count()
    assert volume.join(kept, ["search_id", "day"]).filter(
        F.col("results") < F.col("count")).count() == 0


def test_approximate_top_words_within_bounds(spark, medium):
    exact = {(r["search_id"], r["word"]): r["n"]
             for r in collection.post_word_counts(spark, medium).collect()}
    approx = collection.approx_top_post_words(spark, medium).collect()
    by_search = {}
    for (sid, w), n in exact.items():
        by_search.setdefault(sid, []).append((n, w))
    for r in approx:
        counts = sorted(by_search[r["search_id"]], reverse=True)
        total = sum(n for n, _ in counts)
        e = 0.001 * total
        assert abs(r["n_est"] - exact[(r["search_id"], r["word"])]) <= e
    for sid, counts in by_search.items():
        counts.sort(reverse=True)
        total = sum(n for n, _ in counts)
        t = counts[min(9, len(counts) - 1)][0]
        returned = {r["word"] for r in approx if r["search_id"] == sid}
        for n, w in counts:
            if n >= t + 2 * 0.001 * total:
                assert w in returned


def test_approximate_daily_volume_within_bounds(spark, medium):
    exact = {(r["search_id"], r["day"]): r["n"] for r in
             selection.select_posts(read_table(spark, medium, "posts"),
                                    read_table(spark, medium, "searches"))
             .groupBy("search_id", "day").agg(F.count_distinct("post_id").alias("n")).collect()}
    got = {(r["search_id"], r["day"]): r["n_est"]
           for r in collection.approx_daily_post_volume(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n)


def test_word_counts_sum_to_kept_words(spark, medium):
    kept = collection.filtered_post_words(spark, medium).count()
    counted = collection.post_word_counts(spark, medium).agg(F.sum("n")).first()[0]
    assert kept == counted
    assert words.TOP_WORDS == 10


def test_shuffle_join_path_gives_the_same_rows(spark, odd, monkeypatch):
    import media_pulse.session as session

    cols_p = ["search_id", "post_id", "day", "text"]
    cols_a = ["search_id", "article_id", "day", "day_total"]
    posts, searches = read_table(spark, odd, "posts"), read_table(spark, odd, "searches")
    articles = read_table(spark, odd, "articles")
    want_p = rows_of_spark(selection.select_posts(posts, searches), cols_p)
    want_a = rows_of_spark(selection.select_articles(articles, searches), cols_a)
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 0)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        lookup = selection.search_lookup(searches)
        assert lookup.words is not None
        assert rows_of_spark(selection.select_posts(posts, searches), cols_p) == want_p
        assert rows_of_spark(selection.select_articles(articles, searches), cols_a) == want_a
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_top_n_per_group_with_a_hot_group(spark):
    from media_pulse.operators.ranking import top_n_per_group

    # Invented rows: group 1 holds almost everything, group 2 a handful.
    rows = [(1, i, (i * 7919) % 1000) for i in range(20000)] + [(2, i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, score bigint").repartition(7)
    got = top_n_per_group(df, ["g"], [F.col("score").desc(), F.col("id")], 50, "id", salts=8)
    want = []
    for g in (1, 2):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want += members[:50]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
