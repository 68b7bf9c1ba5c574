"""Streams give the batch results however the input is cut into files, survive restarts
without repeating rows, and ignore re-delivered files.  All rows are invented."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from media_pulse.operators import selection, words
from media_pulse.plans import staging, streams
from media_pulse.sources import staged
from media_pulse.sources.tables import SCHEMAS, read_table
from media_pulse.streaming import posts as post_streams
from media_pulse.streaming import staged as staged_streams
from media_pulse.streaming.batchlog import BatchLog

T0 = dt.datetime(2024, 1, 1, 9)


def _post(pid, text, fav, ingested, day=0, lang="en"):
    created = T0 + dt.timedelta(days=day)
    return (pid, created, "@w", lang, text, fav, fav // 2, False, False, ingested)


def _land(spark, root, name, parts, schema):
    """Write each list of rows as its own file of the table folder, in order."""
    for i, rows in enumerate(parts):
        (spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
         .parquet(f"{root}/{name}.parquet"))


@pytest.fixture()
def landed(spark, tmp_path):
    root = str(tmp_path / "tables")
    spark.createDataFrame(
        [(1, "Acme", dt.date(2024, 1, 5), T0), (2, "Blue Sky", dt.date(2024, 1, 6), T0)],
        SCHEMAS["searches"]).write.parquet(f"{root}/searches.parquet")
    late = T0 + dt.timedelta(days=9)
    parts = [
        [_post(1, "Acme phones rock daily", 3, T0), _post(2, "blue sky thinking daily", 1, T0),
         _post(3, "Acme and blue sky", 0, T0, day=1)],
        [_post(1, "Acme phones rock daily", 3, T0),                     # exact re-delivery
         _post(4, "acme launches phones", 8, T0 + dt.timedelta(hours=1), day=2)],
        [_post(1, "Acme phones rock daily", 9, late),                   # newer counts, late
         _post(3, "nothing about it now", 0, late, day=1),              # no longer matches
         _post(5, "Acme rocks", 1, late, day=3, lang="de")],            # not English
    ]
    _land(spark, root, "posts", parts, SCHEMAS["posts"])
    return root


def test_ingest_keeps_current_versions_across_restarts(spark, landed):
    batch = selection.current_posts(read_table(spark, landed, "posts"))
    cols = [f.name for f in SCHEMAS["posts"].fields]
    first = rows_of_spark(streams.stream_post_ingest(spark, landed), cols)
    assert first == rows_of_spark(batch, cols)
    again = rows_of_spark(streams.stream_post_ingest(spark, landed), cols)
    assert again == first


def test_engagement_merges_history(spark, landed):
    got = {r["post_id"]: r for r in streams.upsert_post_engagement(spark, landed).collect()}
    assert got[1]["favorites"] == 9 and got[1]["n_versions"] == 2
    assert got[1]["first_ingested_at"] == T0
    assert got[4]["n_versions"] == 1
    replay = {r["post_id"]: r for r in streams.upsert_post_engagement(spark, landed).collect()}
    assert replay == got


def test_word_counts_and_sentiment_follow_current_versions(spark, landed):
    posts = read_table(spark, landed, "posts")
    searches = read_table(spark, landed, "searches")
    selected = selection.select_posts(posts, searches)
    expected = words.word_counts(words.filter_post_words(words.explode_post_words(selected),
                                                         searches))
    got = streams.stream_post_word_counts(spark, landed)
    assert rows_of_spark(got, ["search_id", "word", "n"]) == \
        rows_of_spark(expected, ["search_id", "word", "n"])

    state = f"{landed}/_sentiment_state"
    # Made-up stand-in predictor: even post ids are positive.
    post_streams.track_post_matches(
        spark, landed, state,
        predict=lambda df: df.withColumn(
            "prediction", F.when(F.col("post_id") % 2 == 0, 4.0).otherwise(0.0)))
    daily = {(r["search_id"], r["day"]): (r["n_posts"], r["pos_pct"])
             for r in post_streams.sentiment_totals(spark, state).collect()}
    batch = {}
    for r in selected.collect():
        n, p = batch.get((r["search_id"], r["day"]), (0, 0))
        batch[(r["search_id"], r["day"])] = (n + 1, p + (r["post_id"] % 2 == 0))
    assert daily == {k: (n, 100.0 * p / n) for k, (n, p) in batch.items()}


def test_staged_files_are_parsed_once(spark, tmp_path):
    root = str(tmp_path / "tables")
    schema = SCHEMAS["staged_posts"]
    # Invented staged lines, one file per search; the second has a bad count.
    file_a = [(1, 1, "Acme", "11", "0", "1", "2024-1-2", '"say ""hi"""'),
              (1, 2, "Acme", "12", "x", "1", "2024-1-2", "bad favourites")]
    file_b = [(2, 1, "Blue%20Sky", "21", "3", "0", "2024-1-03", "plain")]
    _land(spark, root, "staged_posts", [file_a, file_b], schema)
    got = streams.stream_staged_post_files(spark, root)
    cols = staged.STAGED_POST_COLUMNS
    assert rows_of_spark(got, cols) == rows_of_spark(staging.parse_staged_posts(spark, root), cols)
    texts = {r["post_id"]: (r["term"], r["text"]) for r in got.collect()}
    assert texts == {11: ("Acme", 'say "hi"'), 21: ("Blue Sky", "plain")}
    # The first file lands again under another name: no second copy of its lines.
    folder = tmp_path / "tables" / "staged_posts.parquet"
    first = sorted(p for p in folder.iterdir() if p.suffix == ".parquet")[0]
    shutil.copy(first, folder / ("again-" + first.name))
    assert streams.stream_staged_post_files(spark, root).count() == 2


def test_article_volume_counts_each_article_once(spark, tmp_path):
    root = str(tmp_path / "tables")
    spark.createDataFrame([(1, "Acme", dt.date(2024, 1, 5), T0)],
                          SCHEMAS["searches"]).write.parquet(f"{root}/searches.parquet")

    def art(aid, title, day=0):
        return (aid, T0 + dt.timedelta(days=day), "en", "Wire", None, title, "body", "u", aid)

    parts = [[art(1, "Acme wins"), art(2, "Acme loses", 1)],
             [art(1, "Acme wins"), art(3, "Other news"), art(4, "ACME again", 1)]]
    _land(spark, root, "articles", parts, SCHEMAS["articles"])
    got = {(r["day"], r["n_articles"])
           for r in streams.stream_article_volume_daily(spark, root).collect()}
    assert got == {(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)}


def test_a_later_file_updates_earlier_results(spark, landed):
    state = f"{landed}/_words_state"
    post_streams.track_post_matches(spark, landed, state)
    late = T0 + dt.timedelta(days=12)
    # A fourth file lands later: post 4 gets a new text, post 6 is new.
    _land(spark, landed, "posts",
          [[_post(4, "acme cancels everything", 8, late, day=2),
            _post(6, "acme phones again", 2, late, day=2)]], SCHEMAS["posts"])
    post_streams.track_post_matches(spark, landed, state)
    posts = read_table(spark, landed, "posts")
    searches = read_table(spark, landed, "searches")
    selected = selection.select_posts(posts, searches)
    expected = words.word_counts(words.filter_post_words(words.explode_post_words(selected),
                                                         searches))
    assert rows_of_spark(post_streams.word_totals(spark, landed, state), ["search_id", "word", "n"]) == \
        rows_of_spark(expected, ["search_id", "word", "n"])


def test_model_scored_stream_equals_batch_scoring(spark, small):
    from media_pulse.operators import sentiment
    from media_pulse.plans import modeling

    got = {(r["search_id"], r["day"]): (r["n_posts"], round(r["pos_pct"], 9))
           for r in streams.stream_post_sentiment(spark, small).collect()}
    selected = selection.select_posts(read_table(spark, small, "posts"),
                                      read_table(spark, small, "searches"))
    scored = sentiment.score(modeling.load_model(spark, small), selected).collect()
    want = {}
    for r in scored:
        n, p = want.get((r["search_id"], r["day"]), (0, 0))
        want[(r["search_id"], r["day"])] = (n + 1, p + (r["prediction"] == 4.0))
    assert got == {k: (n, round(100.0 * p / n, 9)) for k, (n, p) in want.items()}


def test_merged_batches_give_the_same_totals(spark, landed):
    state = f"{landed}/_merged_state"
    post_streams.track_post_matches(spark, landed, state, fan_in=2)
    late = T0 + dt.timedelta(days=12)
    # Invented later file after a merge: post 2 changes text, post 7 is new.
    _land(spark, landed, "posts",
          [[_post(2, "blue sky gadgets daily", 1, late),
            _post(7, "acme gadgets arrive", 2, late, day=1)]], SCHEMAS["posts"])
    post_streams.track_post_matches(spark, landed, state, fan_in=2)
    assert {"0-1", "2-3", "0-3"} <= set(os.listdir(f"{state}/matches"))
    searches = read_table(spark, landed, "searches")
    selected = selection.select_posts(read_table(spark, landed, "posts"), searches)
    expected = words.word_counts(words.filter_post_words(words.explode_post_words(selected),
                                                         searches))
    assert rows_of_spark(post_streams.word_totals(spark, landed, state), ["search_id", "word", "n"]) == \
        rows_of_spark(expected, ["search_id", "word", "n"])


def test_a_stop_while_writing_loses_and_repeats_nothing(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint", lambda rows: rows, fan_in=2)
    log.append(spark.range(3), 0)
    log.append(spark.range(3, 5), 1)
    # What a stop before the end of a write leaves behind: files without the completion mark.
    os.remove(tmp_path / "log" / "0-1" / "_SUCCESS")
    spark.range(5, 9).write.parquet(str(tmp_path / "log" / "2-2"))
    os.remove(tmp_path / "log" / "2-2" / "_SUCCESS")
    assert sorted(r.id for r in log.read().collect()) == [0, 1, 2, 3, 4]
    log.append(spark.range(3, 5), 1)
    log.append(spark.range(5, 7), 2)
    log.append(spark.range(5, 7), 2)
    assert sorted(r.id for r in log.read().collect()) == list(range(7))


def test_a_new_model_scores_only_new_versions(spark, landed):
    state = f"{landed}/_retrained_state"

    def constant(value):  # a made-up model
        return lambda df: df.withColumn("prediction", F.lit(value))

    post_streams.track_post_matches(spark, landed, state, predict=constant(4.0))
    late = T0 + dt.timedelta(days=12)
    _land(spark, landed, "posts", [[_post(4, "acme launches phones", 9, late, day=2),
                                    _post(8, "acme phones", 2, late)]], SCHEMAS["posts"])
    post_streams.track_post_matches(spark, landed, state, predict=constant(0.0))
    got = {(r["search_id"], r["day"].day): (r["n_posts"], r["pos_pct"], r["neg_pct"])
           for r in post_streams.sentiment_totals(spark, state).collect()}
    assert got == {(1, 1): (2, 50.0, 50.0), (1, 3): (1, 0.0, 100.0), (2, 1): (1, 100.0, 0.0)}


def test_lines_of_a_search_may_come_in_several_files(spark, tmp_path):
    root, state = str(tmp_path / "tables"), str(tmp_path / "state")
    # Invented lines; number 2 lands again, corrected.
    first = [(1, 1, "Acme", "11", "0", "1", "2024-1-2", "one"), (1, 2, "Acme", "12", "x", "1", "2024-1-2", "two")]
    second = [(1, 2, "Acme", "12", "5", "1", "2024-1-2", "two"), (1, 3, "Acme", "z", "0", "1", "2024-1-2", "three")]
    _land(spark, root, "staged_posts", [first, second], SCHEMAS["staged_posts"])
    got = staged_streams.ingest_staged_posts(spark, root, state)
    assert sorted((r["line_no"], r["favorites"]) for r in got.collect()) == [(1, 0), (2, 5)]
    bad = staged_streams.quarantined_posts(spark, state).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(3, "bad_post_id")]
