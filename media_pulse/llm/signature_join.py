"""Near copies of documents by an inverted join of MinHash signatures.

Two sets of shingles agree in each signature coordinate with the probability of their Jaccard
similarity.  Every set is posted under its coordinate-value pairs.  Linked sets share at least
``t`` of the ``h`` pairs, so they meet in one of the ``h - t + 1`` whose lists are shortest, and
only those lists are merged.  The longer lists are skipped: the collisions in them are counted
just for the pairs of sets that the short ones brought together.  What has ``t`` collisions is
confirmed on the full sets.

Elements that no other set has bound the overlap that a set can reach, which rules out most pairs of
edited copies that just miss the similarity before they are formed.

``t`` lies five standard deviations below the expected number of collisions at the similarity
asked for, so a link goes unnoticed about once in a million times.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.llm import textarrays as ta
from media_pulse.llm.graphs import linked_groups, similar_pairs
from media_pulse.session import checkpointed, counted_broadcast

SHINGLE_WORDS = 4
SIMILARITY = 80
COORDINATES = 64
# Coordinates of the first look, which drops the sets that resemble no other one.
FIRST_COORDINATES = 16

_FACTORS = np.random.default_rng(64).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def least_collisions(coordinates: int, similarity: int) -> int:
    """Collisions that linked sets have at least, but for about one pair in a million."""
    s = similarity / 100
    return max(1, math.floor(coordinates * s - 5 * math.sqrt(coordinates * s * (1 - s))))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The component of every document under the link "Jaccard similarity of at least
    ``similarity`` percent" on sets of ``words``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of fewer
    words is one shingle.  A text that is null or has no word has an empty set and links with
    nothing.  Rows with a null key are not compared and have a null component.  Repeated keys are
    compared like any other rows.  ``key`` is an integer column; other columns are ignored.

    Returns one row per input row: the key, ``n_shingles``, ``component_id``, the smallest key
    reachable by links (its own if there is none), and ``kept``, whether that is the row's own.
    """
    if not 50 <= similarity <= 100:
        raise ValueError("similarity is a percentage from 50 to 100")
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    sizes = checkpointed(source.mapInArrow(_digests(words), "key long, n long, digest long"))
    classes = sizes.where("n > 0 and key is not null").groupBy("digest").agg(F.min("key").alias("key"))
    sets = _sets_with_neighbours(source.where("key is not null"), classes, words, similarity)
    groups = linked_groups(_short_lists(sets, similarity), lambda pairs: _confirmed(pairs, sets, similarity), _room(similarity))
    named = classes.join(groups.withColumnRenamed("id", "digest"), "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    found = sizes.join(named.join(least, "component").select("digest", "component_id"), "digest", "left")
    component = F.when((F.col("n") > 0) & F.col("key").isNotNull(), F.col("component_id")).otherwise(F.col("key"))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"))


def _shingle_sets(column: pa.Array, words: int):
    for part in ta.text_slices(column):
        grams = ta.grams_of(ta.words_of(part, ta.WHITE_SPACE, lower=True), words, whole_if_shorter=True)
        yield part, *ta.distinct_by_group(grams.hashes, grams.group, part.last - part.first)


def _digests(words: int):
    def run(batches):
        for batch in batches:
            for part, values, bounds in _shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[part.first:part.last], pa.array(np.diff(bounds)),
                     pa.array(ta.set_digests(values, bounds).view(np.int64))], ["key", "n", "digest"])
    return run


def signatures(values: np.ndarray, bounds: np.ndarray, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the groups that are not empty, and a row of coordinates for each of them.

    A coordinate is the least product of the group's values with a factor of its own, so a value
    names its coordinate too.
    """
    filled = np.flatnonzero(np.diff(bounds))
    out = np.empty((len(filled), coordinates), np.uint64)
    for i in range(coordinates if len(filled) else 0):
        out[:, i] = np.minimum.reduceat(values * _FACTORS[i], bounds[:-1][filled])
    return filled, out


def _first_postings(words: int):
    def run(batches):
        for batch in batches:
            for _, values, bounds in _shingle_sets(batch.column("text"), words):
                filled, found = signatures(values, bounds, FIRST_COORDINATES)
                digest = ta.set_digests(values, bounds).view(np.int64)[filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.reshape(-1).view(np.int64)), pa.array(np.repeat(digest, FIRST_COORDINATES))],
                    ["posting", "digest"])
    return run


def _signed_sets(words: int):
    def run(batches):
        for batch in batches:
            for _, values, bounds in _shingle_sets(batch.column("text"), words):
                filled, found = signatures(values, bounds, COORDINATES)
                bounds = np.append(bounds[:-1][filled], bounds[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ta.set_digests(values, bounds).view(np.int64)), pa.array(np.diff(bounds)),
                     ta.long_lists(values, bounds),
                     ta.long_lists(found.reshape(-1), np.arange(len(filled) + 1) * COORDINATES)],
                    ["id", "n", "elements", "signature"])
    return run


def _sets_with_neighbours(source: DataFrame, classes: DataFrame, words: int, similarity: int) -> DataFrame:
    """One row for each different set that collides with another one often enough in the first
    coordinates: ``id``, ``n``, ``elements`` and the whole ``signature``."""
    posted = source.mapInArrow(_first_postings(words), "posting long, digest long")
    lists = posted.groupBy("posting").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    shared = checkpointed(lists.where("low <> high").select("posting"))
    met = posted.join(counted_broadcast(shared), "posting", "left_semi").distinct().groupBy("digest").count()
    near = checkpointed(met.where(F.col("count") >= least_collisions(FIRST_COORDINATES, similarity))
                        .join(classes, "digest").select(F.col("digest").alias("id"), "key"))
    sets = source.join(counted_broadcast(near.select("key").distinct()), "key", "left_semi").mapInArrow(
        _signed_sets(words), "id long, n long, elements array<long>, signature array<long>")
    return checkpointed(sets.join(counted_broadcast(near.select("id")), "id", "left_semi").dropDuplicates(["id"]))


def _short_lists(sets: DataFrame, similarity: int) -> DataFrame:
    """Each set under those of its coordinate-value pairs whose lists are merged, with the number of
    elements it shares with any other set.  Sets that share too few for a link are left out."""
    held = sets.select("id", F.explode("elements").alias("element")).groupBy("element").agg(
        F.min("id").alias("id"), F.max("id").alias("last"))
    own = held.where("id = last").groupBy("id").agg(F.count("*").alias("own"))
    linkable = checkpointed(sets.select("id", "n", "signature").join(own, "id", "left").withColumn(
        "shared", F.col("n") - F.coalesce("own", F.lit(0))).where(F.col("shared") * 100 >= F.col("n") * similarity))
    postings = linkable.select("id", "n", "shared", F.explode("signature").alias("bucket"))
    lengths = checkpointed(postings.groupBy("bucket").count().where("count > 1"))
    shared = postings.join(counted_broadcast(lengths), "bucket")
    by_set = Window.partitionBy("id")
    placed = shared.withColumn("alone", COORDINATES - F.count("*").over(by_set)).withColumn(
        "position", F.col("alone") + F.row_number().over(by_set.orderBy("count", "bucket")))
    last = COORDINATES - least_collisions(COORDINATES, similarity) + 1
    return checkpointed(placed.where(F.col("position") <= last).select("bucket", "id", "n", "shared", F.col("alone").alias("rank")))


def _room(similarity: int):
    """Whether the elements that both sets share with others can make up the overlap they need."""
    return lambda x, y: F.expr(
        f"{100 + similarity} * least({x}.shared, {y}.shared) >= {similarity} * ({x}.n + {y}.n)")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs with enough collisions whose full sets are similar enough."""
    signed = sets.select("id", "signature")
    counted = pairs.join(signed.toDF("a", "of_a"), "a").join(signed.toDF("b", "of_b"), "b").where(
        F.size(F.array_intersect("of_a", "of_b")) >= least_collisions(COORDINATES, similarity))
    return similar_pairs(checkpointed(counted.select("a", "b")), sets, similarity)
