"""Similarity join of documents by the Jaccard similarity of their word n-gram sets.

Exact, not approximate: two documents link when the sets' intersection is at least
``similarity`` percent of their union.  The work is cut down by relations between sets:

* Equal sets are one class from the start.
* Linked sets differ in few elements, so of the lowest hashes of a linked set a known share
  occurs in another set too.  Sets without that share are alone and go no further.
* Of the rest, each set is indexed under its rarest elements, with its position there.  Two
  linked sets share one of them at positions that leave room for the overlap they need.
  Index lists are cut into blocks by set size, and entries and blocks whose positions or sizes
  leave no room are skipped.
* Within a list, the answers of one set settle those of the sets that are linked with it:
  they are in one component and need no comparison with one another.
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

SHINGLE_WORDS = 3
SIMILARITY = 90


def jaccard_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The component of every document under the link "Jaccard similarity of at least
    ``similarity`` percent" on sets of ``words``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of fewer
    words is one shingle.  A text that is null or has no word has an empty set and links with
    nothing.  Rows with a null key are not compared and have a null component.  Repeated keys
    are compared like any other rows.  ``key`` is an integer column, ``similarity`` from 80 to 100.

    Returns one row per input row: the key, ``n_shingles`` and ``component_id``, the smallest
    key reachable by links (its own if there is none).
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    sizes = checkpointed(source.mapInArrow(_digests(words), "key long, n long, digest long"))
    named = _components(source, sizes, words, similarity).select("digest", F.col("first.key").alias("component_id"))
    return sizes.join(named, "digest", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("key").isNotNull(), F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each component of :func:`jaccard_groups`, that of the smallest key.

    Of rows that are equal in key and shingles one stays.  Rows without words or with a null key
    all stay.  Columns are those of ``docs``.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    sizes = checkpointed(source.mapInArrow(_digests(words), "key long, n long, digest long"))
    compared = sizes.where("n > 0 and key is not null")
    first = _components(source, sizes, words, similarity).select("first.*").distinct()
    later = checkpointed(compared.join(first, ["key", "digest"], "left_anti").select("key", "digest").distinct())
    extra = [F.col(key).cast("long").alias("_key"), F.col(text).cast("string").alias("_text")]

    names = [*docs.columns, "_key", "_digest"]

    def digest(batches):
        for batch in batches:
            found = [ta.set_digests(v, b) for _, v, b in _shingle_sets(batch.column(batch.num_columns - 1), words)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))],
                names)

    marked = docs.select("*", *extra).mapInArrow(
        digest, docs.select("*", extra[0]).schema.add("_digest", "long"))
    kept = marked.join(later.toDF("_key", "_digest"), ["_key", "_digest"], "left_anti")
    repeats = compared.groupBy("key", "digest").count().where("count > 1")
    if not repeats.isEmpty():
        alone = (F.col("_digest") == 0) | F.col("_key").isNull()
        kept = kept.where(~alone).dropDuplicates(["_key", "_digest"]).unionAll(kept.where(alone))
    return kept.select(*docs.columns)


def _components(source: DataFrame, sizes: DataFrame, words: int, similarity: int) -> DataFrame:
    """``digest`` of every set and ``first``, the smallest (key, digest) of its component."""
    if not 80 <= similarity <= 100:
        raise ValueError("similarity is a percentage from 80 to 100")
    classes = sizes.where("n > 0 and key is not null").groupBy("digest").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.count("*").alias("copies"))
    near = checkpointed(_with_neighbours(source, classes, words, similarity))
    holders = counted_broadcast(checkpointed(near.select("key").distinct()))
    sets = source.join(holders, "key", "left_semi").mapInArrow(_sets(words), "id long, n long, elements array<long>")
    sets = sets.join(counted_broadcast(near.select(F.col("digest").alias("id"))), "id", "left_semi")
    sets = checkpointed(sets.dropDuplicates(["id"]))
    groups = similar_groups(sets, similarity)
    named = classes.join(groups.withColumnRenamed("id", "digest"), "digest", "left").select(
        "digest", F.struct("key", "digest").alias("own"), F.coalesce("component", "digest").alias("component"))
    first = named.groupBy("component").agg(F.min("own").alias("first"))
    return named.join(first, "component").select("digest", "first")


def similar_groups(sets: DataFrame, similarity: int) -> DataFrame:
    """Components (``id``, ``component``) of sets under exact Jaccard similarity.

    ``sets``: unique ``id``, size ``n`` and distinct ``elements``.  Sets without a link may be missing.
    """
    return linked_groups(_index(sets, similarity), lambda pairs: similar_pairs(pairs, sets, similarity),
                         _room(similarity))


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


def _sets(words: int):
    def run(batches):
        for batch in batches:
            for part, values, bounds in _shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ta.set_digests(values, bounds).view(np.int64)), pa.array(np.diff(bounds)),
                     ta.long_lists(values, bounds)], ["id", "n", "elements"])
    return run


def _lowest(words: int, share: int):
    """The lowest ``n // share + 1`` hashes of each set, a row for each."""
    def run(batches):
        for batch in batches:
            for _, values, bounds in _shingle_sets(batch.column("text"), words):
                sizes = np.diff(bounds)
                taken = np.minimum(sizes // share + 1, sizes)
                group = np.repeat(np.arange(len(sizes)), taken)
                at = np.arange(len(group)) - (np.cumsum(taken) - taken)[group] + bounds[:-1][group]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[at].view(np.int64)),
                     pa.array(ta.set_digests(values, bounds).view(np.int64)[group])], ["element", "digest"])
    return run


def _with_neighbours(source: DataFrame, classes: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of the classes of equal sets that may be linked with another one.

    Linked sets x and y differ in at most (1 - s) / (1 + s) * (\\|x\\| + \\|y\\|) elements.  So
    among the lowest K elements of both together, all but that many are common, and both sets
    publish those if each publishes at least its K lowest.  With y as small as s * \\|x\\|, x
    sees at least (s / share - (1 - s)) * \\|x\\| of its published elements in another set.
    """
    s = similarity / 100
    share = next(k for k in (5, 3, 2, 1) if s / k - (1 - s) >= 0.07)
    least = math.floor(1000 * (s / share - (1 - s))) / 1000
    published = source.where("key is not null").mapInArrow(_lowest(words, share), "element long, digest long")
    others = Window.partitionBy("element")
    shared = published.select("digest", F.min("digest").over(others).alias("low"),
                              F.max("digest").over(others).alias("high"))
    seen = shared.where("low <> high").groupBy("digest").agg(F.count("*").alias("seen"))
    return classes.join(seen, "digest").where(
        F.col("seen") >= F.col("copies") * F.col("n") * F.lit(least)).select("key", "digest")


def _index(sets: DataFrame, similarity: int) -> DataFrame:
    """Index entries: each set under its rarest elements, rarest first, as far as a set with
    that element as the first common one can still be linked.

    An entry stands in its own size block and the next one, so that two sets meet if one is
    at least ``similarity`` percent of the other's size.
    """
    elements = sets.select("id", "n", F.explode("elements").alias("element"))
    common = elements.withColumn("sets", F.count("*").over(Window.partitionBy("element"))).where("sets > 1")
    by_set = Window.partitionBy("id")
    placed = common.withColumn("alone", F.col("n") - F.count("*").over(by_set)).withColumn(
        "position", F.col("alone") + F.row_number().over(by_set.orderBy("sets", "element")) - 1)
    kept = placed.where(F.col("position") * 100 <= F.col("n") * (100 - similarity))
    step = math.log(100 / similarity) if similarity < 100 else 0.01
    block = F.floor(F.log("n") / F.lit(step)).cast("long")
    return checkpointed(kept.select(
        "id", "n", "alone", "position", F.explode(F.array(block, block + 1)).alias("block"), "element").select(
        F.xxhash64("element", "block").alias("bucket"), "id", "n", "position", F.col("alone").alias("rank")))


def _room(similarity: int):
    """Whether the elements from this common one on can make up the overlap that is needed."""
    return lambda x, y: F.expr(
        f"{100 + similarity} * least({x}.n - {x}.position, {y}.n - {y}.position)"
        f" >= {similarity} * ({x}.n + {y}.n)")
