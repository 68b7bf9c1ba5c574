"""Benchmark passages inside training documents, found by winnowing.

Of every run of neighbouring word k-grams only the one with the lowest hash is kept as a
fingerprint.  Two texts that share a span as long as that run keep the same fingerprint in it,
so joining fingerprints finds every shared window; the hits are then extended word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.llm import textarrays as ta
from media_pulse.session import checkpointed, counted_broadcast

WINDOW_WORDS = 13
MIN_SHARE_PERCENT = 5


class Winnow(NamedTuple):
    """Keeps a fingerprint in every run of ``span`` words, from grams of ``gram`` words."""

    span: int
    gram: int


def winnowings(lengths: list[int], window: int) -> list[Winnow]:
    """One winnowing for full windows and one for each class of shorter items.

    An item shorter than a window must be found whole; its class halves the span until the
    item is long enough to be sure of a fingerprint.
    """
    spans = set()
    for length in lengths:
        span = window
        while span > length:
            span = (span + 1) // 2
        spans.add(span)
    return [Winnow(s, (s + 2) // 3) for s in sorted(spans)]


def fingerprints(words: ta.Words, rule: Winnow) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints (hash, group) of each group of words."""
    grams = ta.grams_of(words, rule.gram)
    run = rule.span - rule.gram + 1
    if len(grams.hashes) < run:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(grams.hashes, run).min(axis=1)
    inside = grams.group[:len(lowest)] == grams.group[run - 1:]
    lowest, group = lowest[inside], grams.group[:len(lowest)][inside]
    fresh = np.ones(len(lowest), bool)
    fresh[1:] = (lowest[1:] != lowest[:-1]) | (group[1:] != group[:-1])
    return lowest[fresh], group[fresh]


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text",
                       window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark windows found in documents.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  A
    window is ``window`` consecutive words of an item; an item of fewer words, but not none, is
    one window.  Null texts have no words.

    Returns one row per input document: the key, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted array of the item keys with occurrences, as
    strings) and ``spans`` (sorted array of structs ``start``, ``end``: the hit stretches, in
    words, end excluded).  Rows that repeat a key each get the result of their own text.
    """
    tests = items.select(F.col(item_key).cast("string").alias("item"),
                         F.col(item_text).cast("string").alias("item_text")).where("item is not null").distinct()
    lengths = [r.n for r in tests.mapInArrow(_word_counts, "n long").select(
        F.least("n", F.lit(window)).alias("n")).where("n > 0").distinct().collect()]
    rules = winnowings(lengths, window)
    # A row's identity is its text, so that copies are searched once and repeated keys do no harm.
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    marks = tests.mapInArrow(_marks(rules, "item", "item_text"), "mark long, item string").distinct()
    per_text = source.select(F.xxhash64("text").alias("digest"), F.length("text").alias("size"), "text")
    lookup = counted_broadcast(checkpointed(marks.select("mark").distinct()))
    found = checkpointed(per_text.mapInArrow(_marks(rules, "digest", "text"), "mark long, digest long")
                         .join(lookup, "mark").distinct())
    candidates = found.join(marks, "mark").select("digest", "item").distinct()
    suspects = counted_broadcast(checkpointed(found.select("digest").distinct()))
    texts = per_text.join(suspects, "digest", "left_semi").dropDuplicates(["digest"])
    hits = (texts.join(candidates, "digest").join(counted_broadcast(tests), "item")
            .select("digest", "item", "text", "item_text")
            .mapInArrow(_extend(window), "digest long, item string, start long, end long"))
    hits = checkpointed(hits)
    names = hits.groupBy("digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    before = Window.partitionBy("digest").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    joined = (hits.select("digest", "start", "end").distinct()
              .withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
              .where("start < end"))
    spans = joined.groupBy("digest").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    sizes = source.select("key", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        _sizes, f"key {source.schema['key'].dataType.simpleString()}, digest long, n_words long")
    return sizes.join(names.join(spans, "digest"), "digest", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"))


def is_contaminated(percent: int = MIN_SHARE_PERCENT):
    """Whether at least ``percent`` of a document's words are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def _words(part: ta.TextSlice) -> ta.Words:
    return ta.words_of(part, ta.NOT_ALPHANUMERIC, lower=True)


def _word_counts(batches):
    for batch in batches:
        for part in ta.text_slices(batch.column("item_text")):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(_words(part).bounds))], ["n"])


def _sizes(batches):
    for batch in batches:
        for part in ta.text_slices(batch.column("text")):
            rows = slice(part.first, part.last)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key")[rows], batch.column("digest")[rows],
                 pa.array(np.diff(_words(part).bounds))], ["key", "digest", "n_words"])


def _marks(rules: list[Winnow], key: str, text: str):
    def run(batches):
        for batch in batches:
            for part in ta.text_slices(batch.column(text)):
                words = _words(part)
                for rule in rules:
                    hashes, group = fingerprints(words, rule)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((hashes ^ np.uint64(rule.span)).view(np.int64)),
                         batch.column(key).take(pa.array(group + part.first))], ["mark", key])
    return run


def _extend(window: int):
    """Stretches of the document that are covered by windows of the item."""
    def run(batches):
        for batch in batches:
            digests, items, starts, ends = [], [], [], []
            both = zip(_each_row(batch.column("text")), _each_row(batch.column("item_text")))
            for row, (doc, item) in enumerate(both):
                size = min(window, len(item.hashes))
                if not size or len(doc.hashes) < size:
                    continue
                at = np.flatnonzero(np.isin(ta.grams_of(doc, size).hashes, ta.grams_of(item, size).hashes))
                if not len(at):
                    continue
                cut = np.flatnonzero(np.diff(at) > size)
                first = np.concatenate([at[:1], at[cut + 1]])
                digests += [batch.column("digest")[row].as_py()] * len(first)
                items += [batch.column("item")[row].as_py()] * len(first)
                starts.append(first)
                ends.append(np.concatenate([at[cut], at[-1:]]) + size)
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.int64()), pa.array(items, pa.string()),
                 pa.array(np.concatenate(starts or none)), pa.array(np.concatenate(ends or none))],
                ["digest", "item", "start", "end"])
    return run


def _each_row(column: pa.Array):
    """The words of each row by itself."""
    for part in ta.text_slices(column):
        words = _words(part)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield ta.Words(words.hashes[a:b], np.array([0, b - a]))
