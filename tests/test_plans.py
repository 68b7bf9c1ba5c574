"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from media_pulse.operators import selection
from media_pulse.plans import collection
from media_pulse.sources.tables import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_candidate_scan_pushes_filters_and_prunes_columns(spark, small):
    lookup = selection.search_lookup(read_table(spark, small, "searches"))
    plan = _plan(selection.post_candidates(read_table(spark, small, "posts"), lookup.bounds)
                 .select("post_id", "text"))
    assert "EqualTo(lang,en)" in plan
    assert "GreaterThanOrEqual(created_at," in plan and "LessThan(created_at," in plan
    assert "author" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_term_match_broadcasts_the_lookup(spark, small):
    posts, searches = read_table(spark, small, "posts"), read_table(spark, small, "searches")
    lookup = selection.search_lookup(searches)
    plan = _plan(selection.match_posts(selection.post_candidates(posts, lookup.bounds), lookup))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_and_caps_cut_before_the_shuffle(spark, small):
    top = _plan(collection.top_post_words(spark, small))
    assert "WindowGroupLimit" in top and "Partial" in top
    caps = _plan(collection.capped_articles(spark, small))
    assert caps.count("WindowGroupLimit") >= 4
