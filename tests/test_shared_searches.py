"""Searches that want the same words on the same day share the texts found for them."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from media_pulse.operators import selection, sentiment
from media_pulse.streaming.posts import matched_posts, track_post_matches

DAY = dt.datetime(2024, 1, 1, 12)


@pytest.fixture(scope="module")
def searches(spark):
    return spark.createDataFrame(
        [(7, "Blue Harbor", dt.date(2024, 1, 3)), (3, "harbor BLUE blue", dt.date(2024, 1, 5)),
         (9, "blue harbor", dt.date(2024, 1, 9)), (4, "harbor", dt.date(2024, 1, 2))],
        "search_id bigint, term string, run_date date")


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(1, DAY, "@a", "en", "blue harbor", 0, 0, False, False, DAY),
            (2, DAY, "@a", "en", "old harbor", 0, 0, False, False, DAY),
            (3, DAY + dt.timedelta(days=2), "@a", "en", "harbor is blue", 0, 0, False, False, DAY)]
    return spark.createDataFrame(
        rows, "post_id bigint, created_at timestamp_ntz, author string, lang string, text string, favorites bigint, "
              "retweets bigint, is_retweet boolean, has_link boolean, ingested_at timestamp_ntz")


def _pairs(df):
    return sorted((r.search_id, r.post_id) for r in df.collect())


def test_texts_are_matched_once_for_searches_with_equal_words(posts, searches):
    lookup = selection.search_lookup(searches)
    matched = selection.match_posts(selection.post_candidates(posts, lookup.bounds), lookup)
    assert _pairs(matched) == [(3, 1), (3, 3), (4, 1), (4, 2)]
    assert _pairs(selection.select_posts(posts, searches)) == [(3, 1), (3, 3), (4, 1), (4, 2), (7, 1), (9, 3)]


def test_preparation_sees_shared_posts_once(posts, searches):
    capped = selection.select_posts(posts, searches, prepare=lambda rows: selection.cap_posts_per_day(rows, 1))
    assert _pairs(capped) == [(3, 1), (3, 3), (4, 2), (7, 1), (9, 3)]


def test_stream_serves_searches_added_between_runs(spark, posts, searches, tmp_path):
    root, state = str(tmp_path / "tables"), str(tmp_path / "state")
    posts.where("post_id < 3").write.parquet(f"{root}/posts.parquet")
    searches.where("search_id = 7").write.parquet(f"{root}/searches.parquet")
    track_post_matches(spark, root, state)
    assert _pairs(matched_posts(spark, state)) == [(7, 1)]
    searches.where("search_id in (3, 9)").write.mode("append").parquet(f"{root}/searches.parquet")
    posts.where("post_id = 3 or post_id = 1").write.mode("append").parquet(f"{root}/posts.parquet")
    track_post_matches(spark, root, state)
    assert _pairs(matched_posts(spark, state)) == [(3, 1), (3, 3), (7, 1), (9, 3)]


def test_shared_posts_weigh_as_if_each_search_had_its_own(posts, searches):
    def slots(rows, *keys):
        return sentiment.hashed_slots(sentiment.model_tokens(rows), keys=("search_id", *keys, "post_id"))

    def weights(df):
        return sorted((r.search_id, r.post_id, r.slot, round(r.weight, 12)) for r in df.collect())

    lookup = selection.search_lookup(searches)
    shared, own = selection.shared_collected_posts(posts, lookup), selection.collected_posts(posts, searches)
    assert weights(sentiment.tfidf_of_shared(slots(shared, "day"), shared, lookup)) == weights(
        sentiment.tfidf_per_search(slots(own), own))


def test_gathered_rows_of_a_search_lie_in_one_partition(spark, posts):
    searches = spark.createDataFrame(
        [(i, "blue harbor", dt.date(2024, 1, 3 + i % 6)) for i in range(1, 41)], "search_id bigint, term string, run_date date")
    lookup = selection.search_lookup(searches)
    rows = selection.shared_posts(posts, lookup)
    gathered = lookup.gather(rows)
    assert _pairs(gathered) == _pairs(lookup.share(rows))
    places = gathered.select("search_id", F.spark_partition_id().alias("place")).distinct()
    assert places.count() == places.select("search_id").distinct().count() == 40
    # A text is repeated for two batches of searches at most, not for each of the 40.
    assert lookup.batches.groupBy("search_id", "day").agg(F.count_distinct("batch").alias("n")).agg(F.max("n")).first()[0] <= 2


def test_posts_are_scored_with_the_weights_of_each_search(spark, posts, searches):
    lookup = selection.search_lookup(searches)
    shared, own = selection.shared_collected_posts(posts, lookup), selection.collected_posts(posts, searches)
    tokens = sentiment.hashed_slots(sentiment.model_tokens(own), keys=("search_id", "post_id"))
    weighted = sentiment.tfidf_per_search(tokens, own).collect()
    slots = sorted({r.slot for r in weighted})
    coefficient = {s: (-1.0) ** i * (i + 1) for i, s in enumerate(slots)}
    weights = spark.createDataFrame([(-1, 0.25), *coefficient.items()], "slot int, coefficient double")
    expected = {(r.search_id, r.post_id): 0.25 for r in own.collect()}
    for r in weighted:
        expected[r.search_id, r.post_id] += r.weight * coefficient[r.slot]
    found = sentiment.score_batch_idf(shared, weights, lookup).collect()
    assert sorted((r.search_id, r.post_id, r.prediction) for r in found) == sorted(
        (*key, 4.0 if score > 0 else 0.0) for key, score in expected.items())
