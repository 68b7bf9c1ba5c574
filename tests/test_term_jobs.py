"""Jobs that start from typed terms, loose files or a term's whole history, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
from collections import defaultdict

import pytest

from media_pulse.operators import searches as searches_ops
from media_pulse.operators import trends
from media_pulse.plans import collection, jobs, launch, modeling
from media_pulse.session import work_root
from media_pulse.sources.tables import read_table


@pytest.fixture
def copied(small, tmp_path):
    for name in ("searches", "posts", "articles", "interest_points", "sentiment_corpus", "staged_posts", "staged_articles"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def add_searches(spark, root, *changes):
    """Rewrite the searches table with more rows like its first, but for the ``changes``."""
    rows = [r.asDict() for r in read_table(spark, root, "searches").collect()]
    rows += [rows[0] | values for values in changes]
    path = os.path.join(root, "searches.parquet")
    schema = read_table(spark, root, "searches").schema
    os.remove(path)
    spark.createDataFrame(rows, schema).write.parquet(path)
    return rows


def daily(rows, keys):
    """Count and share of positive rows by key."""
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r["prediction"] == 4.0)
    return {k: (len(v), 100 * sum(v) / len(v)) for k, v in found.items()}


def close(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b)


def test_typed_searches_have_their_own_ids(spark):
    day = dt.date(2026, 4, 1)
    rows = [("Blue Harbor", day), ("  Blue   Harbor ", day), ("blue harbor", day), ("!!!", day), ("x", day), ("x", day + dt.timedelta(1))]
    found = searches_ops.typed_searches(spark.createDataFrame(rows, "term string, run_date date")).collect()
    assert sorted((r.term, r.run_date) for r in found) == sorted({("Blue Harbor", day), ("blue harbor", day), ("x", day), ("x", day + dt.timedelta(1))})
    assert len({r.search_id for r in found}) == 4 and all(0 <= r.search_id < 2 ** 31 for r in found)


def test_a_repeated_term_counts_once(spark):
    found = searches_ops.register_searches(searches_ops.searches_from_terms(spark, ["x", "x", "y"], dt.date(2026, 4, 1)))
    assert sorted((r.term, r.valid) for r in found.collect()) == [("x", True), ("y", True)]


def test_launched_searches_report_every_collected_row(spark, copied):
    stored = add_searches(spark, copied, {"search_id": 5, "term": "  Velquor"})
    got = launch.launch_typed_searches(spark, copied).collect()
    posts = daily(modeling.score_posts(spark, copied).collect(), ("search_id", "day"))
    articles = daily(modeling.score_articles(spark, copied).collect(), ("search_id", "day"))
    ids = {(" ".join(r["term"].split()), r["run_date"]): r["search_id"] for r in stored}
    assert len(got) == 7 * len({k for k in ids if any(c.isalnum() for c in k[0])})
    for r in got:
        key = (ids[r.term, r.run_date], r.day)
        for counted, found in ((posts, (r.n_posts, r.post_pos_pct)), (articles, (r.n_articles, r.news_pos_pct))):
            n, share = counted.get(key, (0, None))
            assert found[0] == n and close(found[1], share)
    assert sum(r.n_posts for r in got) > 0
    assert not os.listdir(work_root(spark).removeprefix("file:") + "/launches")


def test_staged_rows_follow_the_archive(spark, copied):
    before = jobs.collect_search_posts(spark, copied).count()
    posts = read_table(spark, copied, "posts")
    rows, schema = posts.where("post_id % 3 = 0").collect(), posts.schema
    path = os.path.join(copied, "posts.parquet")
    os.remove(path)
    spark.createDataFrame(rows, schema).write.parquet(path)
    got = {(r.search_id, r.post_id) for r in jobs.collect_search_posts(spark, copied).collect()}
    assert got == {(r.search_id, r.post_id) for r in collection.collected_posts(spark, copied).collect()}
    assert len(got) < before


def pearson(x, y):
    if len(set(x)) < 2 or len(set(y)) < 2:
        return None
    a, b = sum(x) / len(x), sum(y) / len(y)
    return sum((i - a) * (j - b) for i, j in zip(x, y)) / math.sqrt(sum((i - a) ** 2 for i in x) * sum((j - b) ** 2 for j in y))


def test_interest_correlation_equals_the_formula(spark):
    start = dt.date(2026, 4, 1)
    weights = {1: [5, 9, 40, 41, 3], 2: [7, 7, 7], 3: [50], 4: [1, 2, 3]}
    posts = {1: [2, 0, 9, 8, 1], 2: [1, 2, 3], 3: [4], 4: [0, 0, 0]}
    articles = {1: [0, 5, 1, 0, 4], 2: [1, 0, 0], 3: [0], 4: [3, 2, 1]}

    def rows(counts):
        return spark.createDataFrame([(s, start + dt.timedelta(i)) for s, c in counts.items() for i, n in enumerate(c)
                                      for _ in range(n)], "search_id long, day date")

    interest = spark.createDataFrame([(s, start + dt.timedelta(i), w) for s, ws in weights.items() for i, w in enumerate(ws)],
                                     "search_id long, day date, weight int")
    got = {r.search_id: r for r in trends.interest_correlation(interest, rows(posts), rows(articles)).collect()}
    assert set(got) == set(weights)
    for s, w in weights.items():
        assert got[s].n_days == len(w)
        for found, counts in ((got[s].post_corr, posts[s]), (got[s].news_corr, articles[s])):
            want = pearson(w, counts)
            assert found is want is None or found == pytest.approx(want, abs=1e-6)
