"""Near-duplicate paragraphs and passages across a corpus, by MinHash banding.

Besides every line with enough words, short passages are compared, so that a repeated stretch is
found wherever it stands in a line.  Passages begin at words that the text around them picks, and so
at the same words in every copy.

The word shingles of each are reduced to a few minima of random hashes.  Bands of them are joined to
find those that collide with another one.  These are verified on their exact shingle sets, and the
clusters of linked ones tell which copies can go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from media_pulse.llm import textarrays as ta
from media_pulse.llm.jaccard_join import similar_groups
from media_pulse.session import checkpointed, counted_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 80
MIN_WORDS = 20
BAND_ROWS = 3
RECALL = 0.995
# Every stretch of SPAN_WORDS words holds a whole passage of PASSAGE_WORDS that its copies hold too.
SPAN_WORDS = 50
PASSAGE_WORDS = 24
# Exact copies always collide, and a near copy of a long stretch holds several passages.
PASSAGE_RECALL = 0.9
_ANCHOR_WORDS = 3
# Keeps the shingles of passages apart from those of lines.
_PASSAGE = np.uint64(0xA5A5A5A5A5A5A5A5)


def bands_for(similarity: int, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` minima that let a pair of just this similarity collide with this
    probability; more similar pairs collide more surely."""
    hit = (similarity / 100) ** rows
    return 1 if hit >= recall else math.ceil(math.log(1 - recall) / math.log(1 - hit))


def repeated_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS, words: int = SHINGLE_WORDS,
                        similarity: int = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Paragraphs and passages that have a near copy, with the first one of their cluster.

    A paragraph is a line of at least ``min_words`` words (runs of anything but ASCII white space,
    A-Z in lower case).  A passage is ``PASSAGE_WORDS`` consecutive words of a text, across lines;
    every stretch of ``SPAN_WORDS`` words that stands in two texts has one in common, unless it
    repeats itself.  Two of a kind link at a Jaccard similarity of ``similarity`` percent or more on
    their ``words``-word shingles; a cluster is everything reachable by links.  Passages that only
    resemble an overlapping one of their own text are no copies.  Null and empty texts have
    neither; rows with a null key are not compared.  ``key`` is an integer column.

    Returns one row per member of a cluster with a copy: ``key``, ``paragraph`` (the line's number in
    its text, from 0; null for a passage), ``start`` (words of the text before it), ``n_words``,
    ``first_key`` and ``first_start`` of the cluster's first member in the order of keys, and
    ``duplicate``: whether it is a copy, and not that first member or a part of the same words.
    """
    source = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    bands = bands_for(similarity, recall), bands_for(similarity, PASSAGE_RECALL)
    banded = source.mapInArrow(
        _sketches(min_words, words, bands),
        "key long, paragraph int, start int, n_words int, digest long, bands array<long>")
    # Bands take more room than all else and little time, so they are computed anew and not stored.
    sketches = checkpointed(banded.drop("bands"))
    members = banded.select(F.col("digest").alias("id"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = checkpointed(shared.where("low < high").select("bucket"))
    colliding = checkpointed(members.join(counted_broadcast(shared), "bucket").select("id").distinct())
    sets = _sets_of(source, sketches, colliding, min_words, words)
    groups = similar_groups(sets, similarity)
    place = F.struct("key", "start", "n_words")
    classes = sketches.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    named = classes.join(groups.withColumnRenamed("id", "digest"), "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    clusters = named.groupBy("component").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    clusters = named.select("digest", "component").join(clusters.where(_apart("last")), "component")
    found = sketches.join(clusters.select("digest", "first"), "digest")
    return found.withColumn("place", place).select(
        F.col("key").alias(key), "paragraph", "start", "n_words", F.col("first.key").alias(f"first_{key}"),
        F.col("first.start").alias("first_start"), _apart("place").alias("duplicate"))


def _apart(place: str) -> Column:
    """Whether a place has no word in common with the first one of its cluster."""
    return F.expr(f"{place}.key <> first.key or {place}.start >= first.start + first.n_words")


class _Units(NamedTuple):
    """Lines or passages of a slice: row, line number (-1 for a passage), first word and number of
    words of each, and the shingles of all with the unit they belong to."""

    row: np.ndarray
    line: np.ndarray
    start: np.ndarray
    size: np.ndarray
    hashes: np.ndarray
    group: np.ndarray


def _units(column: pa.Array, min_words: int, words: int) -> Iterator[_Units]:
    for part in ta.text_slices(column):
        yield _lines(part, min_words, words)
        yield _passages(part, words)


def _lines(part: ta.TextSlice, min_words: int, words: int) -> _Units:
    rows = part.last - part.first
    ends = np.flatnonzero(part.data == 0x0A) + 1
    row = np.concatenate([np.arange(rows), np.searchsorted(part.bounds, ends - 1, "right") - 1])
    begins = np.concatenate([part.bounds[:-1], ends])
    order = np.lexsort((begins, row))
    row, begins = row[order], begins[order]
    first = np.searchsorted(row, row)
    found = ta.words_of(part, ta.WHITE_SPACE, lower=True, breaks=np.append(begins, len(part.data)))
    sizes = np.diff(found.bounds)
    grams = ta.grams_of(found, words)
    chosen = sizes >= max(min_words, words)
    inside = chosen[grams.group]
    place = np.cumsum(chosen) - 1
    return _Units(part.first + row[chosen], (np.arange(len(row)) - first)[chosen],
                  (found.bounds[:-1] - found.bounds[first])[chosen], sizes[chosen],
                  grams.hashes[inside], place[grams.group[inside]])


def _passages(part: ta.TextSlice, words: int) -> _Units:
    """Passages from the word with the lowest hash in every run of neighbouring words."""
    found = ta.words_of(part, ta.WHITE_SPACE, lower=True)
    anchors = ta.grams_of(found, _ANCHOR_WORDS)
    run = SPAN_WORDS - PASSAGE_WORDS + 1
    at = np.zeros(0, np.int64)
    if len(anchors.hashes) >= run:
        at = np.arange(len(anchors.hashes) - run + 1)
        at += np.lib.stride_tricks.sliding_window_view(anchors.hashes, run).argmin(axis=1)
        inside = anchors.group[:len(at)] == anchors.group[run - 1:]
        at = at[inside]
        fresh = np.ones(len(at), bool)
        # Equal words in a row would otherwise begin a passage each.
        fresh[1:] = (anchors.hashes[at[1:]] != anchors.hashes[at[:-1]]) | (anchors.group[at[1:]] != anchors.group[at[:-1]])
        at = at[fresh]
    row, start = anchors.group[at], anchors.start[at]
    whole = start + PASSAGE_WORDS <= found.bounds[row + 1]
    row, start = row[whole], start[whole]
    grams = ta.grams_of(found, words)
    each = PASSAGE_WORDS - words + 1
    taken = (np.searchsorted(grams.start, start)[:, None] + np.arange(each)).ravel()
    return _Units(part.first + row, np.full(len(row), -1), start - found.bounds[row], np.full(len(row), PASSAGE_WORDS),
                  grams.hashes[taken] ^ _PASSAGE, np.repeat(np.arange(len(row)), each))


def _sketches(min_words: int, words: int, bands: tuple[int, int]):
    """``bands``: of a line and of a passage."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, max(bands) * BAND_ROWS, dtype=np.uint64) | np.uint64(1)

    def run(batches):
        for batch in batches:
            for unit in _units(batch.column("text"), min_words, words):
                count = len(unit.row)
                if not count:
                    continue
                values, bounds = ta.distinct_by_group(unit.hashes, unit.group, count)
                keys = np.empty((count, bands[0] if unit.line[0] >= 0 else bands[1]), np.uint64)
                for band in range(keys.shape[1]):
                    key = np.full(count, band, np.uint64)
                    for factor in factors[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                        key = ta.mix(key + np.minimum.reduceat(values * factor, bounds[:-1]))
                    keys[:, band] = key
                # Overlapping passages of a text resemble each other; the first stands for them all.
                known = np.zeros(keys.shape, bool)
                overlap = (unit.row[1:] == unit.row[:-1]) & (unit.start[1:] < unit.start[:-1] + unit.size[:-1])
                known[1:] = (keys[1:] == keys[:-1]) & overlap[:, None]
                ends = np.concatenate([[0], np.cumsum((~known).sum(axis=1))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(unit.row)), pa.array(unit.line.astype(np.int32), mask=unit.line < 0),
                     pa.array(unit.start.astype(np.int32)), pa.array(unit.size.astype(np.int32)),
                     pa.array(ta.set_digests(values, bounds).view(np.int64)),
                     ta.long_lists(keys[~known], ends)],
                    ["key", "paragraph", "start", "n_words", "digest", "bands"])
    return run


def _shingles(min_words: int, words: int):
    def run(batches):
        for batch in batches:
            for unit in _units(batch.column("text"), min_words, words):
                values, bounds = ta.distinct_by_group(unit.hashes, unit.group, len(unit.row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ta.set_digests(values, bounds).view(np.int64)), pa.array(np.diff(bounds)),
                     ta.long_lists(values, bounds)], ["id", "n", "elements"])
    return run


def _sets_of(source: DataFrame, sketches: DataFrame, wanted: DataFrame, min_words: int, words: int) -> DataFrame:
    """The shingle sets of the ``wanted`` digests, each read from the first text that holds it."""
    holders = sketches.groupBy(F.col("digest").alias("id")).agg(F.min("key").alias("key")).join(wanted, "id")
    texts = source.join(counted_broadcast(checkpointed(holders.select("key").distinct())), "key", "left_semi")
    sets = texts.mapInArrow(_shingles(min_words, words), "id long, n long, elements array<long>")
    return checkpointed(sets.join(counted_broadcast(wanted), "id", "left_semi").dropDuplicates(["id"]))
