"""Classifier features, training and scoring, checked against brute-force versions."""

from __future__ import annotations

import math
import re
import struct

import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from media_pulse.operators import sentiment
from media_pulse.operators.selection import current_posts
from media_pulse.plans import collection, modeling
from media_pulse.sources.tables import read_table

WHITESPACE = re.compile(r"[ \t\n\x0b\f\r]")


def java_split_tokens(text: str) -> list[str]:
    """Lower-case fully, split at single whitespace, drop trailing empty tokens."""
    if text == "":
        return []
    parts = WHITESPACE.split(text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, returned as a signed value."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    rounded = len(data) - len(data) % 4
    for i in range(0, rounded, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[rounded:]
    if len(tail) == 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def slot_of(token: str) -> int:
    return murmur3_32(token.encode("utf-8")) % sentiment.NUM_FEATURES


def test_model_tokens_follow_the_split_rule(spark, small):
    # Made-up texts for the edge cases next to the archive's own.
    extra = spark.createDataFrame(
        [(-1, ""), (-2, "  lead\t\ttab  "), (-3, "İstanbul DOTS. end\r\n"), (-4, "   ")],
        "post_id bigint, text string")
    posts = current_posts(read_table(spark, small, "posts")).select("post_id", "text")
    rows = sentiment.model_tokens(posts.unionByName(extra)).collect()
    texts = {r["post_id"]: r["text"] for r in posts.unionByName(extra).collect()}
    assert rows
    for r in rows:
        assert list(r["tokens"]) == java_split_tokens(texts[r["post_id"]])


def test_hashed_slots_match_murmur3_and_sum_to_token_count(spark, small):
    tokens = modeling.post_tokens(spark, small)
    slots = sentiment.hashed_slots(tokens)
    expected = {}
    for r in tokens.collect():
        for t in r["tokens"]:
            key = (r["post_id"], slot_of(t))
            expected[key] = expected.get(key, 0) + 1
    got = {(r["post_id"], r["slot"]): r["tf"] for r in slots.collect()}
    assert got == expected


def test_tfidf_per_search_matches_idf_fitted_per_search(spark, small):
    weights = modeling.post_tfidf_per_search(spark, small)
    got = {(r["search_id"], r["post_id"], r["slot"]): r["weight"] for r in weights.collect()}
    posts = collection.collected_posts(spark, small).select("search_id", "post_id", "text")
    tokens = sentiment.model_tokens(posts)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=sentiment.NUM_FEATURES)
    expected = {}
    for (sid,) in posts.select("search_id").distinct().collect():
        one = tf.transform(tokens.filter(F.col("search_id") == sid))
        fitted = IDF(inputCol="tf", outputCol="w").fit(one).transform(one)
        for r in fitted.collect():
            for i, v in zip(r["w"].indices, r["w"].values):
                expected[(sid, r["post_id"], int(i))] = float(v)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12)


def test_separable_corpus_is_learned_and_reload_predicts_the_same(spark, tmp_path):
    # Invented labelled rows: two vocabularies that never mix.
    pos = [(4, i, f"wonderful brilliant delight number{i}") for i in range(40)]
    neg = [(0, 100 + i, f"terrible awful disaster number{i}") for i in range(40)]
    train = spark.createDataFrame(pos + neg, "label int, id bigint, text string")
    model = sentiment.train_sentiment(sentiment.clean_training_text(train))
    probe = spark.createDataFrame(
        [(1, "What a wonderful, brilliant day"), (2, "an AWFUL terrible mess"), (3, "")],
        "k int, text string")
    scored = {r["k"]: r["prediction"] for r in sentiment.score(model, probe).collect()}
    assert scored[1] == 4.0 and scored[2] == 0.0 and scored[3] in (0.0, 4.0)
    path = str(tmp_path / "model")
    model.write().save(path)
    from pyspark.ml import PipelineModel

    again = {r["k"]: r["prediction"]
             for r in sentiment.score(PipelineModel.load(path), probe).collect()}
    assert again == scored


def test_batch_idf_scores_equal_weights_times_coefficients(spark, small):
    weights = modeling.train_sentiment_model(spark, small)
    coef = {r["slot"]: r["coefficient"] for r in weights.collect()}
    intercept = coef.pop(-1)
    tfidf = modeling.post_tfidf_per_search(spark, small).collect()
    score = {}
    for r in tfidf:
        key = (r["search_id"], r["post_id"])
        score[key] = score.get(key, 0.0) + r["weight"] * coef.get(r["slot"], 0.0)
    got = modeling.score_posts_batch_idf(spark, small).collect()
    assert got
    for r in got:
        s = score.get((r["search_id"], r["post_id"]), 0.0) + intercept
        if abs(s) > 1e-9:
            assert r["prediction"] == (4.0 if s > 0 else 0.0)


def test_trained_scores_keep_every_row(spark, small):
    posts = collection.collected_posts(spark, small)
    scored = modeling.score_posts(spark, small)
    assert scored.count() == posts.count()
    assert {r["prediction"] for r in scored.select("prediction").distinct().collect()} <= {0.0, 4.0}


def test_split_is_by_id_and_near_ten_percent(spark, medium):
    split = modeling.split_corpus(spark, medium)
    rows = split.select("id", "part").collect()
    parts = {}
    for r in rows:
        parts.setdefault(r["id"], set()).add(r["part"])
    assert all(len(p) == 1 for p in parts.values())
    share = sum(1 for r in rows if r["part"] == "test") / len(rows)
    assert 0.09 <= share <= 0.11
    again = {r["id"]: r["part"] for r in modeling.split_corpus(spark, medium).collect()}
    assert again == {r["id"]: r["part"] for r in rows}
    # An id keeps its part when other rows leave the corpus.
    fewer = sentiment.split_corpus(modeling.cleaned_corpus(spark, medium).where("id % 10 <> 0"))
    assert all(again[r["id"]] == r["part"] for r in fewer.select("id", "part").collect())


def test_training_job_reports_consistent_quality(spark, small):
    row = modeling.train_sentiment_job(spark, small).first()
    cleaned = modeling.cleaned_corpus(spark, small).count()
    assert row["n_train"] + row["n_test"] == cleaned
    for k in ("accuracy", "tpr", "tnr"):
        assert row[k] is None or 0.0 <= row[k] <= 1.0
    if row["tpr"] is not None and row["tnr"] is not None:
        lo, hi = sorted((row["tpr"], row["tnr"]))
        assert lo - 1e-12 <= row["accuracy"] <= hi + 1e-12


@pytest.mark.parametrize("fn", [modeling.save_and_reload_model])
def test_reloaded_model_predicts_the_same(spark, small, fn):
    rows = fn(spark, small).collect()
    assert rows and all(r["same"] for r in rows)
