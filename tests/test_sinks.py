"""Staged files and report tables: exact round trips, one file per search, reruns that
replace rather than append.  All rows are invented."""

from __future__ import annotations

import datetime as dt
import os

from media_pulse.plans import jobs
from media_pulse.sources import sinks

STAGED_SCHEMA = ("search_id bigint, term string, post_id string, favorites string, "
                 "retweets string, day string, text string")


def test_staged_posts_round_trip(spark, tmp_path):
    rows = [
        (1, "Blue%20Sky", "1", "3", "0", "2024-1-2", 'tab\there and "quotes"'),
        (1, "Blue%20Sky", "2", None, "1", "2024-1-2", "  padded  "),
        (2, "%20Acme", "3", "0", None, "2024-1-13", ""),
        (2, "%20Acme", "4", "5", "6", "2024-1-13", "back\\slash, comma"),
    ]
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    target = str(tmp_path / "staged")
    sinks.write_staged(df, target, sinks.STAGED_POST_FIELDS)
    back = sinks.read_staged(spark, target, sinks.STAGED_POST_FIELDS)
    cols = ["search_id", *sinks.STAGED_POST_FIELDS]
    assert sorted(tuple(r[c] for c in cols) for r in back.collect()) == sorted(
        tuple(r[c] for c in cols) for r in df.collect())
    for sid in (1, 2):
        files = [f for f in os.listdir(f"{target}/search_id={sid}") if f.endswith(".csv")]
        assert len(files) == 1
    with open(os.path.join(f"{target}/search_id=1", [
            f for f in os.listdir(f"{target}/search_id=1") if f.endswith(".csv")][0])) as fh:
        lines = fh.read().splitlines()
    assert any('"tab\there and ""quotes"""' in ln for ln in lines)


def test_rerun_replaces_a_search_whole(spark, tmp_path):
    target = str(tmp_path / "staged")
    first = spark.createDataFrame(
        [(1, "A", "1", "0", "0", "2024-1-1", "x"), (1, "A", "2", "0", "0", "2024-1-1", "y"),
         (2, "B", "3", "0", "0", "2024-1-1", "z")], STAGED_SCHEMA)
    sinks.write_staged(first, target, sinks.STAGED_POST_FIELDS)
    second = spark.createDataFrame([(1, "A", "9", "0", "0", "2024-1-1", "new")], STAGED_SCHEMA)
    sinks.write_staged(second, target, sinks.STAGED_POST_FIELDS)
    back = {(r["search_id"], r["post_id"])
            for r in sinks.read_staged(spark, target, sinks.STAGED_POST_FIELDS).collect()}
    assert back == {(1, "9"), (2, "3")}


def test_latest_of_several_runs_is_read(spark, tmp_path):
    for text in ("old", "new"):
        rows = spark.createDataFrame([(1, "A", "1", "0", "0", "2024-1-1", text)], STAGED_SCHEMA)
        sinks.write_staged(rows, f"{tmp_path}/{sinks.new_run_id()}", sinks.STAGED_POST_FIELDS)
    assert [r.text for r in sinks.read_staged(spark, str(tmp_path), sinks.STAGED_POST_FIELDS).collect()] == ["new"]


def test_collection_job_stages_what_it_returns(spark, small):
    rows = jobs.collect_search_posts(spark, small)
    staged_dir = f"{jobs.run_root(spark, small)}/staged/posts"
    back = sinks.read_staged(spark, staged_dir, sinks.STAGED_POST_FIELDS)
    cols = ["search_id", *sinks.STAGED_POST_FIELDS]

    def as_text(df):
        return sorted(tuple(None if r[c] is None else str(r[c]) for c in cols)
                      for r in df.collect())

    assert as_text(back) == as_text(rows)


def test_report_export_names_and_idempotent_reruns(spark, tmp_path):
    reports = str(tmp_path / "reports")
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1.0, 2.0, 3.0, 4.0, 60.0, 40.0),
         (2, dt.date(2024, 1, 1), 0.0, 0.0, 0.0, 0.0, 50.0, 50.0)],
        "search_id bigint, day date, rt_pos double, rt_neg double, fav_pos double, "
        "fav_neg double, pos_pct double, neg_pct double")
    sinks.append_report(daily, reports, "twitterDaily")
    sinks.append_report(daily, reports, "twitterDaily")
    stored = sinks.exported_rows(spark, reports, "twitterDaily")
    assert set(stored.columns) == set(sinks.EXPORT_COLUMNS["twitterDaily"].values())
    assert stored.count() == 2
    sinks.append_report(daily.filter("search_id = 1").withColumn("pos_pct", daily.pos_pct * 0),
                        reports, "twitterDaily")
    back = {r["search_id"]: r["pos_pct"]
            for r in sinks.read_report(spark, reports, "twitterDaily").collect()}
    assert back == {1: 0.0, 2: 50.0}


def test_relational_sink_appends(spark):
    # Embedded in-memory Derby: a relational target inside this JVM, no server.
    url = "jdbc:derby:memory:media_pulse_reports;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    words = spark.createDataFrame([(7, "phone", 100.0), (7, "camera", 50.0)],
                                  "search_id bigint, word string, weight double")
    sinks.append_report(words, "", "twitterFrequentWords", jdbc_url=url, jdbc_properties=props)
    back = spark.read.jdbc(url, "twitterFrequentWords", properties=props)
    assert sorted((r["searchId"], r["word"]) for r in back.collect()) == [
        (7, "camera"), (7, "phone")]


def test_staged_files_read_back_into_the_line_checks(spark, tmp_path):
    from media_pulse.sources import staged

    # Invented lines: a quoted text, a bad count and a five-field copy.
    rows = [(5, "Acme", "10", "2", "1", "2024-1-2", 'he said "go"'),
            (5, "Acme", "11", "1.2K", "0", "2024-1-2", "short")]
    target = str(tmp_path / "staged")
    sinks.write_staged(spark.createDataFrame(rows, STAGED_SCHEMA), target,
                       sinks.STAGED_POST_FIELDS)
    lines = staged.read_post_files(spark, target)
    parsed = staged.parse_staged_posts(lines).collect()
    assert [(r["search_id"], r["post_id"], r["text"]) for r in parsed] == [(5, 10, 'he said "go"')]
    reasons = [r["reason"] for r in staged.quarantine_staged_posts(lines).collect()]
    assert reasons == ["bad_favorites"]


def test_corpus_file_reader(spark, tmp_path):
    from media_pulse.sources import staged

    path = tmp_path / "corpus.csv"
    # Invented corpus lines in the quoted comma layout.
    path.write_text('"4","1","Mon May 25 2026","NO_QUERY","@a","great, really ""great"""\n'
                    '"x","2","Mon May 25 2026","NO_QUERY","@b","bad label"\n'
                    '"0","3","Mon May 25 2026","NO_QUERY","@c","awful"\n')
    parsed = staged.parse_sentiment_corpus(staged.read_corpus_file(spark, str(path))).collect()
    assert [(r["label"], r["id"], r["text"]) for r in parsed] == [
        (4, 1, 'great, really "great"'), (0, 3, "awful")]


def test_searches_from_terms_are_repeatable(spark):
    import datetime as dt

    from media_pulse.operators.searches import register_searches, searches_from_terms

    day = dt.date(2024, 1, 31)
    first = searches_from_terms(spark, ["Acme", "Blue Sky", "!!!"], day)
    again = searches_from_terms(spark, ["Acme", "Blue Sky", "!!!"], day)
    assert sorted(first.collect()) == sorted(again.collect())
    valid = {r["term"]: r["valid"] for r in register_searches(first).collect()}
    assert valid == {"Acme": True, "Blue Sky": True, "!!!": False}
    assert all(0 <= r["search_id"] < 2 ** 31 for r in first.collect())


def test_reports_are_mirrored_to_a_configured_database(spark, tmp_path):
    # Embedded in-memory Derby named through the session settings.
    url = "jdbc:derby:memory:media_pulse_mirror;create=true"
    keys = {"spark.media_pulse.reports.jdbc.url": url,
            "spark.media_pulse.reports.jdbc.driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        daily = spark.createDataFrame(
            [(3, dt.date(2024, 1, 1), 50.0, 50.0)],
            "search_id bigint, day date, pos_pct double, neg_pct double")
        sinks.append_report(daily, str(tmp_path / "reports"), "newsDaily")
    finally:
        for k in keys:
            spark.conf.unset(k)
    back = spark.read.jdbc(url, "newsDaily",
                           properties={"driver": keys["spark.media_pulse.reports.jdbc.driver"]})
    assert [(r["searchId"], r["newsPosPercentage"]) for r in back.collect()] == [(3, 50.0)]
    assert sinks.read_report(spark, str(tmp_path / "reports"), "newsDaily").count() == 1
