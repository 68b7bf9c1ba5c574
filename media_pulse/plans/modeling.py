"""Runnable training and scoring steps.

The training job writes one ``PipelineModel`` (cleanup, hashed counts, idf, classifier)
under the work root; the scoring jobs load it from the same place.  The model's folder
is named after the corpus it was trained on, so scoring never mixes corpora, and a
scoring step trains the model first only when none has been saved yet.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.operators import sentiment
from media_pulse.operators.selection import SearchLookup, current_posts, search_lookup, shared_collected_posts
from media_pulse.plans import collection
from media_pulse.session import checkpointed, new_work_dir, qualified_path, work_root
from media_pulse.sources.staged import parse_sentiment_corpus
from media_pulse.sources.tables import read_table, table_path


def corpus_key(spark: SparkSession, root: str) -> str:
    """Names the model after its corpus: path, modification time and length, so a corpus
    rewritten in place gets a new model instead of the stale one."""
    path = table_path(root, "sentiment_corpus")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    length = fs.getContentSummary(hpath).getLength()
    stamp = f"{qualified_path(spark, path)}|{status.getModificationTime()}|{length}"
    return hashlib.sha1(stamp.encode()).hexdigest()[:16]


def model_path(spark: SparkSession, root: str) -> str:
    """Where the training job saves, and the scoring jobs load, the classifier."""
    return f"{work_root(spark)}/models/sentiment-{corpus_key(spark, root)}"


def _model_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/metadata")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def parsed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with label 0 or 4 and a text."""
    return parse_sentiment_corpus(read_table(spark, root, "sentiment_corpus"))


def cleaned_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Labelled texts rebuilt from their kept words; empty ones dropped."""
    return sentiment.clean_training_text(parsed_corpus(spark, root))


def split_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned corpus with a repeatable train/test part per id."""
    return sentiment.split_corpus(cleaned_corpus(spark, root))


def split_corpus_parts(spark: SparkSession, root: str) -> DataFrame:
    return split_corpus(spark, root).select("id", "text", "part")


def fit_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the train part only; returns the model and the split corpus."""
    split = split_corpus(spark, root).persist()
    model = sentiment.train_sentiment(split.filter(F.col("part") == "train"))
    return model, split


def train_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean, split, fit, evaluate on the held-out part and save the model.

    Returns one row: n_train, n_test, accuracy, tpr, tnr."""
    model, split = fit_model(spark, root)
    path = model_path(spark, root)
    model.write().overwrite().save(path)
    _LOADED[path] = PipelineModel.load(path)
    test = sentiment.score(model, split.filter(F.col("part") == "test"))
    quality = sentiment.evaluate_sentiment(test).first()
    sizes = split.agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
    ).first()
    split.unpersist()
    row = (sizes["n_train"], sizes["n_test"], quality["accuracy"], quality["tpr"], quality["tnr"])
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, accuracy double, "
                                        "tpr double, tnr double")


REG_PARAMS = [0.0, 0.001, 0.01, 0.1]


def tuned_model_path(spark: SparkSession, root: str) -> str:
    """Where the tuning job saves the classifier it chose; the scoring jobs keep their own."""
    return f"{work_root(spark)}/models/tuned-sentiment-{corpus_key(spark, root)}"


def tune_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    """Choose the strength of the classifier's L2 penalty by five-fold cross-validation on the
    training part, test the winner once on the held-out part and save it with its features.

    Returns one row per strength: reg_param, cv_accuracy, chosen, and the winner's test_accuracy."""
    split = checkpointed(split_corpus(spark, root))
    train = split.filter(F.col("part") == "train")
    found = sentiment.cross_validate(train, REG_PARAMS)
    best = max(range(len(found)), key=lambda i: (found[i], -REG_PARAMS[i]))
    model = sentiment.train_sentiment(train, reg_param=REG_PARAMS[best])
    model.write().overwrite().save(tuned_model_path(spark, root))
    tested = sentiment.evaluate_sentiment(sentiment.score(model, split.filter(F.col("part") == "test"))).first()
    rows = [(reg, accuracy, i == best, tested["accuracy"] if i == best else None)
            for i, (reg, accuracy) in enumerate(zip(REG_PARAMS, found))]
    return spark.createDataFrame(rows, "reg_param double, cv_accuracy double, chosen boolean, test_accuracy double")


_LOADED: dict[str, PipelineModel] = {}


def load_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved classifier for this corpus, trained first if none is saved yet.

    A model read once is kept for the rest of the process; the training job replaces
    the kept copy when it saves a new model."""
    path = model_path(spark, root)
    if path in _LOADED:
        return _LOADED[path]
    if not _model_exists(spark, path):
        train_sentiment_job(spark, root)
    _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path]


def train_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """The fitted classifier's weights: slot, idf and coefficient, plus the intercept at
    slot -1."""
    return sentiment.model_weights(spark, load_model(spark, root))


def score_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every collected post classified with the trained features."""
    model = load_model(spark, root)
    scored = collection.collected_posts(spark, root, lambda rows: sentiment.score(model, rows))
    return scored.select("search_id", "post_id", "day", "favorites", "retweets", "prediction")


def score_articles(spark: SparkSession, root: str) -> DataFrame:
    """Every collected article classified from its content only."""
    model = load_model(spark, root)
    scored = collection.collected_articles(
        spark, root, lambda rows: sentiment.score(model, rows, text_col="content"))
    return scored.select("search_id", "article_id", "day", "source", "prediction")


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Raw-text tokens of the current version of every archived post."""
    current = current_posts(read_table(spark, root, "posts")).select("post_id", "text")
    return sentiment.model_tokens(current).select("post_id", "tokens")


def post_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Hashed token counts of every archived post: (post_id, slot, tf)."""
    return sentiment.hashed_slots(post_tokens(spark, root))


def _shared_texts(spark: SparkSession, root: str) -> tuple[SearchLookup, DataFrame]:
    """The lookup of all searches and the texts collected for its leads, stored for several reads."""
    lookup = search_lookup(read_table(spark, root, "searches"))
    return lookup, checkpointed(shared_collected_posts(read_table(spark, root, "posts"), lookup).select(
        "search_id", "day", "post_id", "text"))


def post_tfidf_per_search(spark: SparkSession, root: str) -> DataFrame:
    """Hashed counts of collected posts scaled by an idf fitted within each search."""
    lookup, posts = _shared_texts(spark, root)
    slots = sentiment.hashed_slots(sentiment.model_tokens(posts), keys=("search_id", "day", "post_id"))
    return sentiment.tfidf_of_shared(slots, posts, lookup)


def score_posts_batch_idf(spark: SparkSession, root: str) -> DataFrame:
    """Collected posts classified on raw-text tokens with an idf refitted per search."""
    lookup, posts = _shared_texts(spark, root)
    return sentiment.score_batch_idf(posts, train_sentiment_model(spark, root), lookup)


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Save a freshly fitted model to a new durable folder, load it in a new session with no access
    to the training data, and score the collected posts with both copies."""
    model, split = fit_model(spark, root)
    path = new_work_dir(spark, "model-copies")
    model.write().save(path)
    split.unpersist()
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    both = collection.collected_posts(spark, root, lambda rows: sentiment.score(
        reloaded, sentiment.score(model, rows, out_col="before"), out_col="after"))
    return both.select("search_id", "post_id", "before", "after",
                       (F.col("before") == F.col("after")).alias("same"))
