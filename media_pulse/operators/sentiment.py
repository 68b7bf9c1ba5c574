"""Sentiment classifier: corpus cleanup, split, features, training, scoring, evaluation.

Features are token counts hashed into 65,536 slots (MurmurHash3, as ``HashingTF``)
scaled by inverse document frequency ``ln((N + 1) / (df + 1))``; the classifier is a
two-class logistic regression without regularisation.  Labels and predictions use the
corpus codes 0 (negative) and 4 (positive).

Two feature modes exist:

* ``trained`` (default): the text gets the training cleanup and the idf fitted on the
  training rows.  Everything is one saved ``PipelineModel``, scoring is a row-local
  map and a text's prediction never depends on other rows.
* ``batch``: raw-text tokens with an idf refitted within each search.  Documents are counted
  relationally and posts are scored in groups of one day, so one job serves every search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, Tokenizer
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from media_pulse.functions.stopwords import BASE_STOPWORDS, MIN_TRAINING_WORD
from media_pulse.functions.text import ASCII_LOWER, ASCII_UPPER, WORD_PATTERN, keep_words, words
from media_pulse.operators.selection import SearchLookup
from media_pulse.session import checkpointed

NUM_FEATURES = 1 << 16
MAX_ITER = 50
TEST_SHARE = 0.1
SPLIT_BUCKETS = 1000
SPLIT_SEED = 20181108
FOLD_SEED = 5


# --- corpus ---------------------------------------------------------------------------

def training_words(text) -> F.Column:
    """Words the training cleanup keeps: at least 3 characters, not a base stop word."""
    return keep_words(words(text), MIN_TRAINING_WORD, BASE_STOPWORDS)


def clean_training_text(parsed: DataFrame) -> DataFrame:
    """Rebuild each labelled text from its kept words; texts left empty are dropped.

    Exact repeated rows count once; different rows sharing an id stay separate."""
    return (
        parsed.dropDuplicates(["label", "id", "text"])
        .withColumn("clean_text", F.array_join(training_words("text"), " "))
        .filter(F.length("clean_text") > 0)
        .select("id", "label", "text", "clean_text")
    )


def split_corpus(cleaned: DataFrame, test_share: float = TEST_SHARE,
                 seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``part`` ('train' or 'test'), a function of the id alone.

    An id is in the test part when its hash bucket is below ``test_share`` of all buckets,
    so it keeps its part whatever other rows the corpus holds."""
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(SPLIT_BUCKETS))
    is_test = bucket < round(test_share * SPLIT_BUCKETS)
    return cleaned.withColumn("part", F.when(is_test, "test").otherwise("train"))


# --- features -------------------------------------------------------------------------

def model_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Tokens the way the feature step splits raw text: full Unicode lower-casing, split
    at each single whitespace character; inner and leading empty tokens stay, trailing
    ones are dropped (an empty text has no token)."""
    src = df.withColumn("_tok_text", F.coalesce(F.col(text_col), F.lit("")))
    tokens = Tokenizer(inputCol="_tok_text", outputCol="_tokens").transform(src)
    empty = F.array().cast("array<string>")
    return tokens.withColumn(
        out_col, F.when(F.col("_tok_text") == "", empty).otherwise(F.col("_tokens"))
    ).drop("_tok_text", "_tokens")


def hashed_slots(df: DataFrame, tokens_col: str = "tokens",
                 keys: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per key and hashed slot a token hits, with the number of tokens ``tf``.

    The sparse vector is opened with ``unwrap_udt``; no dense array is built."""
    tf = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=NUM_FEATURES).transform(df)
    opened = tf.select(*keys, F.unwrap_udt("_tf").alias("_v"))
    pairs = opened.select(*keys, F.explode(F.arrays_zip("_v.indices", "_v.values")).alias("_p"))
    return pairs.select(
        *keys,
        F.col("_p.indices").cast("int").alias("slot"),
        F.col("_p.values").cast("bigint").alias("tf"),
    )


def tfidf_per_search(slots: DataFrame, docs: DataFrame) -> DataFrame:
    """Scale hashed counts by an idf computed within each search.

    ``slots`` has (search_id, post_id, slot, tf); ``docs`` has one row per (search_id,
    post_id).  ``weight = tf * ln((N + 1) / (df + 1))`` with N the search's posts and
    df those with a token in the slot.  Document frequencies are a grouped count joined
    back, so a hot search is split across tasks by the partial aggregate and AQE."""
    n_docs = docs.groupBy("search_id").agg(F.count(F.lit(1)).alias("_n"))
    doc_freq = slots.groupBy("search_id", "slot").agg(F.count(F.lit(1)).alias("_df"))
    return (
        slots.join(doc_freq, ["search_id", "slot"])
        .join(n_docs, "search_id")
        .select(
            "search_id", "post_id", "slot",
            (F.col("tf") * F.log((F.col("_n") + 1.0) / (F.col("_df") + 1.0))).alias("weight"),
        )
    )


def tfidf_of_shared(slots: DataFrame, docs: DataFrame, lookup: SearchLookup) -> DataFrame:
    """:func:`tfidf_per_search` for posts that several searches share.

    ``slots`` and ``docs`` have the rows of the lookup's leads and their ``day``.  Only document
    counts, not the posts, are repeated for every search before the last join."""
    return slots.join(idf_of_shared(slots, docs, lookup), ["search_id", "day", "slot"]).select(
        F.col("served_id").alias("search_id"), "post_id", "slot", (F.col("tf") * F.col("idf")).alias("weight"))


def idf_of_shared(slots: DataFrame, docs: DataFrame, lookup: SearchLookup) -> DataFrame:
    """The ``idf`` that each search (``served_id``) has for the slots of its leads' days.

    Documents are counted by day and added up for each search."""
    n_docs = lookup.share(docs.groupBy("search_id", "day").agg(F.count(F.lit(1)).alias("_n"))) \
        .groupBy("search_id").agg(F.sum("_n").alias("_n"))
    daily = slots.groupBy("search_id", "day", "slot").agg(F.count(F.lit(1)).alias("_df"))
    each = lookup.share(daily.withColumn("_lead", F.col("search_id")))
    window_df = F.sum("_df").over(Window.partitionBy("search_id", "slot"))
    return each.withColumn("_df", window_df).join(n_docs, "search_id").select(
        F.col("search_id").alias("served_id"), F.col("_lead").alias("search_id"), "day", "slot",
        F.log((F.col("_n") + 1.0) / (F.col("_df") + 1.0)).alias("idf"))


# --- model ----------------------------------------------------------------------------

_STOP_SQL = ", ".join(f"'{w}'" for w in BASE_STOPWORDS)
# Pipeline stage: training cleanup of `text` into the word array the classifier sees.
CLEANUP_STATEMENT = (
    "SELECT *, coalesce(filter(regexp_extract_all("
    f"translate(text, '{ASCII_UPPER}', '{ASCII_LOWER}'), '{WORD_PATTERN}', 1), "
    f"w -> length(w) >= {MIN_TRAINING_WORD} AND NOT array_contains(array({_STOP_SQL}), w)), "
    "CAST(array() AS array<string>)) AS model_words FROM __THIS__"
)
# Pipeline stage: classifier output 0/1 back to the corpus codes 0.0/4.0.
CODES_STATEMENT = "SELECT *, prediction * CAST(4 AS DOUBLE) AS sentiment FROM __THIS__"


def _counting_stages() -> list:
    """Cleanup and hashed counts, which learn nothing from the data."""
    return [SQLTransformer(statement=CLEANUP_STATEMENT),
            HashingTF(inputCol="model_words", outputCol="tf", numFeatures=NUM_FEATURES)]


def _learning_stages(max_iter: int, reg_param: float) -> list:
    """Inverse document frequencies and the classifier."""
    return [IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="target", maxIter=max_iter,
                               regParam=reg_param, elasticNetParam=0.0, family="binomial")]


def sentiment_pipeline(max_iter: int = MAX_ITER, reg_param: float = 0.0) -> Pipeline:
    """Cleanup, hashed counts, idf, logistic regression and code mapping as one model.

    The input column is ``text``; ``target`` is the label as 0/1 while fitting; the
    output column is ``sentiment`` (0.0 or 4.0)."""
    return Pipeline(stages=[*_counting_stages(), *_learning_stages(max_iter, reg_param),
                            SQLTransformer(statement=CODES_STATEMENT)])


def _target() -> F.Column:
    return (F.col("label") / 4).cast("double").alias("target")


def train_sentiment(train_rows: DataFrame, max_iter: int = MAX_ITER, reg_param: float = 0.0) -> PipelineModel:
    """Fit the classifier on labelled rows (``text``, ``label`` in {0, 4})."""
    return sentiment_pipeline(max_iter, reg_param).fit(train_rows.select("text", _target()))


def cross_validate(train_rows: DataFrame, reg_params: list[float], folds: int = 5,
                   max_iter: int = MAX_ITER) -> list[float]:
    """Mean share of correctly classified rows over the folds, for each strength of the L2 penalty.

    Rows are dealt to folds by ``id``, so rows that share one stay together.  Document frequencies
    and weights are fitted anew without each fold; words are counted once for all fits."""
    fold = F.pmod(F.xxhash64("id", F.lit(FOLD_SEED)), F.lit(folds)).cast("int").alias("fold")
    counted = Pipeline(stages=_counting_stages()).fit(train_rows).transform(train_rows.select("text", _target(), fold))
    learner = Pipeline(stages=_learning_stages(max_iter, 0.0))
    grid = ParamGridBuilder().addGrid(learner.getStages()[-1].regParam, reg_params).build()
    accuracy = MulticlassClassificationEvaluator(labelCol="target", metricName="accuracy")
    rows = checkpointed(counted.select("tf", "target", "fold"))
    sums = [0.0] * len(grid)
    filled = [r.fold for r in rows.select("fold").distinct().orderBy("fold").collect()]
    for held_out in filled:
        rest, part = rows.where(F.col("fold") != held_out).persist(), rows.where(F.col("fold") == held_out)
        for i, model in learner.fitMultiple(rest, grid):
            sums[i] += accuracy.evaluate(model.transform(part))
        rest.unpersist()
    return [s / len(filled) for s in sums]


def score(model: PipelineModel, df: DataFrame, text_col: str = "text",
          out_col: str = "prediction") -> DataFrame:
    """Add ``out_col`` (0.0 or 4.0) to every row of ``df``, scored on ``text_col``.

    Row-local: no shuffle, no row dropped; a text without kept words is scored on the
    intercept alone.  The input row travels packed in a struct, so its columns never
    clash with the model's own."""
    cols = [c for c in df.columns if c != out_col]
    packed = df.select(F.struct(*cols).alias("_row"), F.col(text_col).alias("text"))
    return model.transform(packed).select("_row.*", F.col("sentiment").alias(out_col))


def model_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per slot with a non-zero coefficient (``slot``, ``idf``, ``coefficient``)
    plus ``slot = -1`` for the intercept.  At most 65,537 rows, from the model object."""
    idf = model.stages[2].idf.toArray()
    lr = model.stages[3]
    coef = lr.coefficients.toArray()
    rows = [(int(i), float(idf[i]), float(coef[i])) for i in range(len(coef)) if coef[i] != 0.0]
    rows.append((-1, None, float(lr.intercept)))
    schema = StructType([
        StructField("slot", IntegerType(), False),
        StructField("idf", DoubleType(), True),
        StructField("coefficient", DoubleType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def score_batch_idf(docs: DataFrame, weights: DataFrame, lookup: SearchLookup) -> DataFrame:
    """Score posts on raw-text tokens with an idf refitted within each search.

    ``docs`` has ``search_id``, ``day``, ``post_id`` and ``text`` of the posts of the lookup's leads and is
    read several times; ``weights`` is :func:`model_weights` output (bounded by the number of slots, so
    broadcast).  ``score = intercept + sum(weight * coefficient)``; positive means 4.0.

    Returns ``search_id``, ``post_id``, ``day`` and ``prediction`` for every search.  A day's posts meet the
    weights of all its searches in one group, which the daily cap bounds, so neither posts nor
    their slots are repeated for each search."""
    keys = ["search_id", "day"]
    slots = hashed_slots(model_tokens(docs), keys=(*keys, "post_id"))
    served = lookup.served.select(*keys, "served_id")
    coef = weights.filter(F.col("slot") >= 0).select("slot", "coefficient")
    intercept = weights.filter(F.col("slot") < 0).first()["coefficient"]
    # Every post holds slot -1 once, where every search has the intercept.
    counts = slots.unionByName(docs.select(*keys, "post_id", F.lit(-1).alias("slot"), F.lit(1).cast("bigint").alias("tf")))
    fitted = idf_of_shared(slots, docs, lookup).join(F.broadcast(coef), "slot").select(
        *keys, "served_id", "slot", (F.col("idf") * F.col("coefficient")).alias("weight")
    ).unionByName(served.select("*", F.lit(-1).alias("slot"), F.lit(float(intercept)).alias("weight")))
    # New column identities: both sides stem from ``docs``.
    fitted = fitted.toDF(*fitted.columns)
    return counts.groupBy(*keys).cogroup(fitted.groupBy(*keys)).applyInPandas(
        _day_scores, "search_id bigint, post_id bigint, day date, prediction double")


def _day_scores(key: tuple, counts: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
    """Predictions for one day's posts (``post_id``, ``slot``, ``tf``) by each search's weights."""
    posts, row = np.unique(counts["post_id"].to_numpy(), return_inverse=True)
    slots, at = np.unique(counts["slot"].to_numpy(), return_inverse=True)
    tf = counts["tf"].to_numpy()
    found = []
    for search_id, own in fitted.groupby("served_id") if len(posts) else ():
        weight = np.zeros(len(slots))
        weight[np.searchsorted(slots, own["slot"].to_numpy())] = own["weight"].to_numpy()
        score = np.bincount(row, tf * weight[at], len(posts))
        found.append(pd.DataFrame({"search_id": search_id, "post_id": posts, "day": key[1],
                                   "prediction": np.where(score > 0, 4.0, 0.0)}))
    return pd.concat(found) if found else pd.DataFrame(columns=["search_id", "post_id", "day", "prediction"])


def evaluate_sentiment(scored: DataFrame) -> DataFrame:
    """Accuracy, true-positive rate (label 4) and true-negative rate (label 0); a rate is
    null when its class has no rows."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")), F.count(F.lit(1))).alias("accuracy"),
        F.try_divide(F.count_if((F.col("label") == 4) & (F.col("prediction") == 4.0)),
                     F.count_if(F.col("label") == 4)).alias("tpr"),
        F.try_divide(F.count_if((F.col("label") == 0) & (F.col("prediction") == 0.0)),
                     F.count_if(F.col("label") == 0)).alias("tnr"),
    ).select(F.col("n").cast("bigint"), "accuracy", "tpr", "tnr")
