"""Reactions to news, related topics and tuning, against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from media_pulse.operators import sentiment, trends
from media_pulse.operators.searches import valid_searches
from media_pulse.plans import modeling

WORD = set("abcdefghijklmnopqrstuvwxyz0123456789_")


def split(*texts):
    """Words of the texts together."""
    found = []
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found += "".join(c if c in WORD else " " for c in lower).split()
    return found


def share(predictions):
    return 100 * sum(p == 4 for p in predictions) / len(predictions) if predictions else None


def test_queries_match_by_their_words(spark):
    top = spark.createDataFrame([(1, 1, "Blue blue SKY", 9), (1, 2, "sky, blue", 8), (1, 3, "?!", 7), (2, 1, "sky", 6)],
                                "search_id long, rank int, query string, weight int")
    posts = spark.createDataFrame([(1, 1, "sky so blue", 4.0), (1, 2, "#Blue @sky", 0.0), (1, 3, "blue", 4.0), (1, 4, None, 4.0)],
                                  "search_id long, post_id long, text string, prediction double")
    articles = spark.createDataFrame([(1, 1, "Blue", "sky", 4.0), (1, 2, "blues", "ky", 4.0)],
                                     "search_id long, article_id long, title string, content string, prediction double")
    got = {(r.search_id, r["rank"]): tuple(r)[4:] for r in trends.related_topics(top, posts, articles).collect()}
    assert got == {(1, 1): (2, 50.0, 1, 100.0), (1, 2): (2, 50.0, 1, 100.0), (1, 3): (0, None, 0, None), (2, 1): (0, None, 0, None)}


def test_tuning_chooses_the_best_penalty(spark, small):
    rows = modeling.tune_sentiment_job(spark, small).collect()
    assert [r.reg_param for r in rows] == modeling.REG_PARAMS
    best = max(rows, key=lambda r: (r.cv_accuracy, -r.reg_param))
    assert [r for r in rows if r.chosen] == [best] and all((r.test_accuracy is None) != r.chosen for r in rows)
    saved = PipelineModel.load(modeling.tuned_model_path(spark, small))
    assert saved.stages[3].getRegParam() == best.reg_param
    test = sentiment.score(saved, modeling.split_corpus(spark, small).where("part = 'test'")).collect()
    assert best.test_accuracy == pytest.approx(sum(r.prediction == r.label for r in test) / len(test))


def test_cross_validation_fits_each_fold_anew(spark, small):
    train = modeling.split_corpus(spark, small).where("part = 'train'")
    fold = F.pmod(F.xxhash64("id", F.lit(sentiment.FOLD_SEED)), F.lit(3))
    want = []
    for i in range(3):
        model = sentiment.train_sentiment(train.where(fold != i), max_iter=5, reg_param=0.1)
        want.append(sentiment.evaluate_sentiment(sentiment.score(model, train.where(fold == i))).first().accuracy)
    assert sentiment.cross_validate(train, [0.1], folds=3, max_iter=5) == [pytest.approx(sum(want) / 3, abs=0.02)]
