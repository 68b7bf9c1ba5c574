"""Quality classifier on document statistics: kernel ridge regression by random features.

Random Fourier features stand in for a Gaussian kernel, so that fitting only needs sums over the
examples, which partitions build by themselves.  Scores are calibrated by isotonic regression on
examples that the fit has not seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from media_pulse.llm import textarrays as ta
from media_pulse.session import checkpointed

# Most labelled examples that a model is fitted on, chosen by a hash of their text.
MAX_EXAMPLES = 200_000
FEATURES = 300
KERNEL_WIDTH = 2.5
RIDGE = 1e-3
# Partitions of the examples, and so the partial sums that reach the driver.
PARTS = 16

# Byte classes whose shares are statistics: other, upper case, digits, symbols, sentence marks,
# spaces, line breaks, non-ASCII.
_CLASS = np.zeros(256, np.int64)
_CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[list(b"#*$%&|<>{}[]\\^~_=+@/")] = 1, 2, 3
_CLASS[list(b".,;:!?'\"()-")], _CLASS[list(b" \t")], _CLASS[list(b"\n\r")], _CLASS[0x80:] = 4, 5, 6, 7


class QualityModel(NamedTuple):
    """The statistics' scale, the random features and their weights, and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray


def text_statistics(column: pa.Array) -> np.ndarray:
    """Statistics of each whole text; one row of finite numbers, also for null and empty texts."""
    return np.concatenate([np.zeros((0, 13)), *map(_statistics, ta.text_slices(column))])


def _statistics(part: ta.TextSlice) -> np.ndarray:
    rows, size = part.last - part.first, np.diff(part.bounds)
    row = np.repeat(np.arange(rows) * 8, size)
    shares = np.bincount(row + _CLASS[part.data], minlength=8 * rows).reshape(rows, 8) / np.maximum(size, 1)[:, None]
    words = ta.words_of(part, ta.WHITE_SPACE)
    n = np.diff(words.bounds)
    group = np.repeat(np.arange(rows), n)
    distinct = np.diff(ta.distinct_by_group(words.hashes, group, rows)[1])
    same = np.bincount(group[1:], (words.hashes[1:] == words.hashes[:-1]) & (group[1:] == group[:-1]), rows)
    grams = ta.grams_of(words, 8)
    runs = np.bincount(grams.group, minlength=rows)
    repeated = 1 - np.diff(ta.distinct_by_group(grams.hashes, grams.group, rows)[1]) / np.maximum(runs, 1)
    least = np.maximum(n, 1)
    return np.column_stack([shares, np.log1p(n), np.minimum(size / least, 50) / 10, distinct / least ** 0.8,
                            same / least, np.where(runs > 0, repeated, 0)])


def _random_features(model: QualityModel, statistics: np.ndarray) -> np.ndarray:
    scaled = np.clip((statistics - model.mean) / model.deviation, -6, 6)
    return np.column_stack([np.cos(scaled @ model.directions + model.phases), np.ones(len(scaled))])


def bounded_labels(labels: DataFrame, key: str = "doc_id", limit: int = MAX_EXAMPLES) -> DataFrame:
    """All labels, or about ``limit`` of them, chosen by a hash of their key, if there are more.

    So few rows can be sent to every executor, and texts are measured where they are read."""
    n = labels.count()
    if n > limit:
        labels = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < (limit << 30) // n)
    return F.broadcast(labels)


def train_quality(examples: DataFrame, text: str = "text", label: str = "label",
                  max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit a model on texts labelled 0 (poor) or 1 (good); rows with a null label are left out.

    At most ``max_examples`` are used.  Without examples every score is 0.5.
    """
    chosen = examples.where(F.col(label).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(label).cast("double").alias("label"))

    def measure(batches):
        for batch in batches:
            stats = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), stats.shape[1]).cast(pa.list_(pa.float64())),
                 batch.column("label"), batch.column("order")], ["stats", "label", "order"])

    measured = chosen.withColumn("order", F.xxhash64("text")).mapInArrow(
        measure, "stats array<double>, label double, order long").orderBy("order").limit(max_examples)
    measured = checkpointed(measured.repartition(PARTS))
    scale = _gather(measured, lambda x, y: [len(x), x.sum(0), (x ** 2).sum(0)])
    width = 13
    n = scale[0] if scale else 0
    mean = scale[1] / n if n else np.zeros(width)
    deviation = np.sqrt(np.maximum(scale[2] / n - mean ** 2, 1e-6)) if n else np.ones(width)
    random = np.random.default_rng(11)
    model = QualityModel(mean, deviation, random.normal(0, 1 / KERNEL_WIDTH, (width, FEATURES)),
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not n:
        return model

    def normal_equations(x, y):
        z = _random_features(model, x)
        return [z.T @ z, z.T @ y]

    held = F.pmod("order", F.lit(4)) == 0
    sums = _gather(measured.where(~held), normal_equations) or _gather(measured, normal_equations)
    weights = np.linalg.solve(sums[0] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, sums[1])
    model = model._replace(weights=weights)
    unseen = measured.where(held).toArrow()
    unseen = unseen if len(unseen) else measured.toArrow()
    raw = _random_features(model, np.array(unseen["stats"].to_pylist())) @ weights
    return model._replace(**dict(zip(("raw", "calibrated"), isotonic(raw, unseen["label"].to_numpy()))))


def _gather(measured: DataFrame, sums) -> list | None:
    """Element-wise total of ``sums(statistics, labels)`` over all partitions."""
    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = sums(np.array(batch.column("stats").to_pylist()), batch.column("label").to_numpy())
                total = part if total is None else [a + b for a, b in zip(total, part)]
        if total is not None:
            flat = np.concatenate([np.ravel(np.asarray(x, np.float64)) for x in total])
            shapes = [list(np.shape(x)) for x in total]
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()]), pa.array([shapes])], ["sums", "shapes"])

    flat, shapes = 0.0, None
    for part in measured.mapInArrow(run, "sums binary, shapes array<array<long>>").toLocalIterator():
        flat, shapes = flat + np.frombuffer(part.sums), part.shapes
    if shapes is None:
        return None
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return [x.reshape(s) if s else float(x[0]) for x, s in zip(np.split(flat, cuts), shapes)]


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve closest to the labels, as the ends of its flat pieces."""
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []
    for x, y in zip(raw[order], labels[order]):
        pools.append([x, x, y, 1.0])
        while len(pools) > 1 and (pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]
                                  or pools[-2][1] == pools[-1][0]):
            last = pools.pop()
            pools[-1] = [pools[-1][0], last[1], pools[-1][2] + last[2], pools[-1][3] + last[3]]
    curve = np.array(pools)
    return curve[:, :2].ravel(), np.repeat(curve[:, 2] / curve[:, 3], 2)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) and ``quality_score``: from 0 to 1, higher for texts
    likelier to be good.  Null and empty texts are scored like any others."""
    columns = columns or docs.columns
    kept = docs.select(*columns, F.col(text).cast("string").alias("_scored_text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = sent.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            raw = _random_features(model, text_statistics(texts)) @ model.weights
            score = np.interp(raw, model.raw, model.calibrated)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*columns, "quality_score"])

    schema = kept.drop("_scored_text").schema.add("quality_score", "double")
    return kept.mapInArrow(run, schema)
