"""Posts are matched where they are read, and their texts travel only if somebody wants them."""

from __future__ import annotations

import datetime as dt

import pytest

from media_pulse.operators import selection, words
from media_pulse.plans import streams
from media_pulse.session import list_folders

DAY = dt.datetime(2024, 1, 1, 12)
LATER = DAY + dt.timedelta(days=4)


@pytest.fixture(scope="module")
def lookup(spark):
    return selection.search_lookup(spark.createDataFrame(
        [(1, "Acme", dt.date(2024, 1, 3)), (2, "blue sky", dt.date(2024, 1, 3))],
        "search_id bigint, term string, run_date date"))


@pytest.fixture(scope="module")
def posts(spark):
    def post(post_id, text, likes, arrived, lang="en"):
        return post_id, DAY, "@a", lang, text, likes, 0, False, False, arrived

    rows = [post(1, "Acme one", 1, DAY), post(1, "Acme one", 5, LATER), post(1, "Acme one", 5, LATER),
            post(2, "Acme two", 2, DAY), post(2, "Acme two", 9, LATER, lang="de"),
            post(3, "acme under a blue sky", 3, DAY), post(4, "ACME four", 4, DAY), post(5, "...", 0, DAY)]
    return spark.createDataFrame(
        rows, "post_id bigint, created_at timestamp_ntz, author string, lang string, text string, favorites bigint, "
              "retweets bigint, is_retweet boolean, has_link boolean, ingested_at timestamp_ntz")


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_newest_current_posts_of_a_day_have_their_texts(posts, lookup):
    def found(per_day):
        return sorted((r.search_id, r.post_id, r.favorites, r.text)
                      for r in selection.shared_posts(posts, lookup, per_day=per_day).collect())

    both = [(1, 3, 3, "acme under a blue sky"), (1, 4, 4, "ACME four"), (2, 3, 3, "acme under a blue sky")]
    assert found(2) == both
    assert found(None) == [(1, 1, 5, "Acme one"), *both]


def test_daily_numbers_need_no_texts_after_matching(posts, lookup):
    plan = _plan(selection.shared_posts(posts, lookup, per_day=2).groupBy("search_id", "day").count())
    assert plan.count("regexp_extract_all") == 1
    assert "first(text" not in plan


def test_a_text_is_split_once_into_its_words(spark):
    posts = spark.createDataFrame([(1, 7, "one @two three"), (1, 8, "..."), (1, 9, None)],
                                  "search_id bigint, post_id bigint, text string")
    rows = words.explode_post_words(posts)
    assert _plan(rows).count("regexp_extract_all") == 1
    assert sorted((r.post_id, r.pos, r.word) for r in rows.collect()) == [(7, 1, "one"), (7, 2, "three")]


def test_small_files_of_a_stream_share_a_batch(spark, posts, tmp_path):
    root = str(tmp_path / "tables")
    posts.repartition(5).write.parquet(f"{root}/posts.parquet")
    spark.createDataFrame([(1, "Acme", dt.date(2024, 1, 3))], "search_id bigint, term string, run_date date").write.parquet(
        f"{root}/searches.parquet")
    found = {(r.word, r.n) for r in streams.stream_post_word_counts(spark, root).collect()}
    assert found == {("blue", 1), ("four", 1)}
    assert list_folders(spark, f"{streams.state_folder(spark, root, 'post_words')}/matches") == ["0-0"]
