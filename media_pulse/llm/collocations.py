"""Phrases whose words occur together far more often than apart.

Phrases are counted in the suffix tree of the corpus, whose symbols are words and which is cut off
at four of them.  The tree is never held as a whole.  Its suffixes are divided by their first word,
or first two where many begin with the same word, into groups of bounded size, and each group's
subtree is built on its own by sorting its suffixes; a node's count is the sum of its leaves.

The tree grows in two scans.  The first adds two levels; the second goes on only below pairs of
words that are frequent enough for a phrase.  Which ones are is sent as a bitmap of fixed size, so a
pair may be followed in vain, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from media_pulse.llm import textarrays as ta
from media_pulse.session import checkpointed, counted_broadcast, ensure_group_limit

LEAST_COUNT = 30
LONGEST = 4
TOP_PHRASES = 2000
COVERED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
# Suffixes of a group, and those a task gathers before it hands them on; bounds memory.
GROUP_SUFFIXES = 1_500_000
# The bitmap of frequent words or pairs has 2 ** 26 bits (8 MB).
BITMAP_BITS = 26

_U = np.uint64
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATOR = _BREAK | np.isin(np.arange(256), [0x20, 0x09])


def top_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                     top: int = TOP_PHRASES, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two to four words in each language.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and those into words at spaces and
    tabs, with A-Z in lower case.  A phrase counts from ``least`` occurrences within pieces.  Cut
    after its first k words, it scores its count against the mean count of both parts, in millionths
    and rounded down; its weakest cut is its score, the smallest k on ties.  A phrase that
    stands inside a longer one in at least 80 % of its occurrences is left out.

    A null text is empty, a null language counts as ``und``, repeated rows count each, and other
    columns are ignored.  Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the parts, the language's words ``n``, and ``score``; equal scores are
    ordered by count, then by phrase.  An empty table gives no rows.
    """
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                         F.col(text).cast("string").alias("text"))
    counted = source.mapInArrow(_count_words, "lang string, word string, id long, n long").groupBy(
        "lang", "word", "id").agg(F.sum("n").alias("n"))
    # Rows without a word hold all words of a language.
    counted = checkpointed(counted.where((F.col("n") >= least) | F.col("word").isNull()))
    words = counted.where("word is not null")
    pairs = _grow(source, words, 2, least, group_suffixes)
    longer = _grow(source, pairs, LONGEST, least, group_suffixes)
    nodes = checkpointed(words.select(F.array("id").alias("path"), "n").unionAll(
        pairs.select("path", "n")).unionAll(longer.select("path", "n")))
    total = counted.where("word is null").select("lang", F.col("n").alias("total"))
    return _ranked(_without_covered(_scored(nodes)), words, total, top)


# --- words of a slice -----------------------------------------------------------------------

def _language_codes(column: pa.Array) -> np.ndarray:
    """A random number for each row's language, to tell apart equal words of two languages."""
    part = next(ta.text_slices(column, 1 << 62))
    return ta.span_hashes(part, part.bounds[:-1], part.bounds[1:])


def _words(batch: pa.RecordBatch):
    """Slices of a batch: the slice, bounds of its words, their ids, rows and pieces."""
    codes = _language_codes(batch.column("lang")) if len(batch) else np.zeros(0, _U)
    for part in ta.text_slices(batch.column("text")):
        if not len(part.data):
            continue
        start, end = ta.word_spans(part, _SEPARATOR)
        row = np.searchsorted(part.bounds, start, "right") - 1 + part.first
        ids = _fold(codes[row], ta.span_hashes(part, start, end, lower=True))
        ids[ids == 0] = 1
        piece = np.cumsum(_BREAK[part.data])[start] + row
        yield part, start, end, ids, row, piece


def _count_words(batches):
    for batch in batches:
        lang = batch.column("lang")
        for part, start, end, ids, row, _ in _words(batch):
            rows, n = np.unique(row, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [lang.take(pa.array(rows)), pa.nulls(len(rows), pa.string()), pa.array(np.zeros(len(rows), np.int64)), pa.array(n)],
                ["lang", "word", "id", "n"])
            _, first, n = np.unique(ids, return_index=True, return_counts=True)
            order = np.argsort(first)
            first, n = first[order], n[order]
            bounds = np.stack([start[first], end[first]], 1).ravel()
            text = pa.LargeStringArray.from_buffers(
                max(0, len(bounds) - 1), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ta.lower(part.data)))
            yield pa.RecordBatch.from_arrays(
                [lang.take(pa.array(row[first])), text.take(pa.array(np.arange(0, len(bounds), 2))).cast(pa.string()),
                 pa.array(ids[first].view(np.int64)), pa.array(n)], ["lang", "word", "id", "n"])


# --- the tree -----------------------------------------------------------------------------

def _fold(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The id of a phrase, from that of all words but the last and that of the last."""
    return ta.mix(x * _U(3) + ta.mix(y))


def _bitmap(ids: DataFrame) -> np.ndarray:
    """Which values the highest bits of the ids take."""
    slot = F.shiftrightunsigned("id", 64 - BITMAP_BITS) + 1
    blocks = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for block, part in blocks:
        bits[(block - 1) * len(part):block * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids >> _U(64 - BITMAP_BITS)
    return bits[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8) & 1 == 1


def _grow(source: DataFrame, known: DataFrame, depth: int, least: int, group_suffixes: int) -> DataFrame:
    """Nodes below the known ones down to ``depth`` words: ``id``, ``path`` and count ``n``.

    ``known``: all nodes of half that depth that occur at least ``least`` times.
    """
    suffixes = known.agg(F.sum("n")).first()[0] or 0
    groups = 1 + suffixes // group_suffixes
    # At most 8 nodes for each group are that frequent.
    crowded = known.where(F.col("n") * 8 > group_suffixes).select("id").toArrow()["id"].to_numpy().view(_U)
    sent = source.sparkSession.sparkContext.broadcast((_bitmap(known), np.sort(crowded)))
    return checkpointed(source.mapInArrow(_deal_suffixes(sent, depth, groups, group_suffixes), "number long, suffixes binary")
                        .groupBy("number").applyInArrow(_build_subtree(depth, least), "id long, path array<long>, n long"))


def _deal_suffixes(sent, depth: int, groups: int, limit: int):
    """Suffixes of ``depth`` words with their counts, packed by group."""
    def packed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        _, n, prefix, *path = gathered
        number = (ta.mix(prefix) % _U(groups)).astype(np.int64)
        order = np.argsort(number)
        rows = np.stack([*path, n.view(_U)], 1)[order]
        number = number[order]
        first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        bounds = np.append(first, len(number)) * rows.itemsize * rows.shape[1]
        data = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(rows)])
        return pa.RecordBatch.from_arrays([pa.array(number[first]), data.cast(pa.binary())], ["number", "suffixes"])

    def run(batches):
        bits, crowded = sent.value
        gathered = ta.Tally(limit)
        for batch in batches:
            for _, _, _, ids, _, piece in _words(batch):
                gathered.add(*_suffixes(ids, piece, bits, crowded, depth))
                if gathered.full:
                    yield packed(gathered.take())
        rest = gathered.take()
        if rest:
            yield packed(rest)
    return run


def _suffixes(ids: np.ndarray, piece: np.ndarray, bits: np.ndarray, crowded: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Id, count, prefix that decides the group, and words of every suffix worth following.

    A suffix ends with its piece or before a node that is not marked; missing words are 0.
    """
    half = depth // 2
    ahead = [np.append(ids[k:], np.zeros(min(k, len(ids)), _U)) for k in range(depth)]
    within = [np.append(piece[k:], np.full(min(k, len(ids)), -1)) == piece for k in range(depth)]
    node = ids if half == 1 else _fold(ids, ahead[1])
    good = _marked(bits, node) & within[half - 1]
    # Each further word needs the node that ends with it.
    for k in range(1, depth - half + 1):
        follows = np.append(good[k:], np.zeros(min(k, len(ids)), bool)) & within[k + half - 1]
        if k == 1:
            kept = good & follows
        else:
            ahead[k + half - 1] = np.where(follows, ahead[k + half - 1], _U(0))
    kept = np.flatnonzero(kept)
    path = [a[kept] for a in ahead]
    prefix = node[kept]
    if len(crowded):
        full = crowded[np.minimum(np.searchsorted(crowded, prefix), len(crowded) - 1)] == prefix
        prefix = np.where(full, _fold(prefix, path[half]), prefix)
    whole = path[0]
    for word in path[1:]:
        whole = _fold(whole, word)
    return whole, np.ones(len(kept), np.int64), prefix, *path


def _build_subtree(depth: int, least: int):
    """Sort a group's suffixes and sum up the leaves below each node of more than half the depth."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = ta.Tally(1 << 20)
        for batch in batches:
            for packed in batch.column("suffixes"):
                *path, n = np.frombuffer(packed.as_buffer(), _U).reshape(-1, depth + 1).T
                whole = path[0]
                for word in path[1:]:
                    whole = _fold(whole, word)
                leaves.add(whole, n.view(np.int64), *path)
        _, n, *path = leaves.take()
        order = np.lexsort(path[::-1])
        n, path = n[order], [w[order] for w in path]
        begins = np.zeros(len(n), bool)
        begins[0] = True
        node = path[0]
        for level, word in enumerate(path):
            begins[1:] |= word[1:] != word[:-1]
            node = _fold(node, word) if level else node
            if level < depth // 2:
                continue
            first = np.flatnonzero(begins)
            total = np.add.reduceat(n, first)
            kept = (total >= least) & (word[first] != 0)
            first = first[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[first].view(np.int64)),
                 ta.long_lists(np.stack([w[first] for w in path[:level + 1]], 1).ravel(), np.arange(len(first) + 1) * (level + 1)),
                 pa.array(total[kept])], ["id", "path", "n"])
    return run


# --- phrases -----------------------------------------------------------------------------------

def _scored(nodes: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its weakest cut: ``path``, ``a``, ``score``, ``k``, ``l``, ``r``."""
    cuts = nodes.where(F.size("path") > 1).select(
        "path", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(path) - 1)")).alias("k")).select(
        "*", F.expr("slice(path, 1, k)").alias("left"), F.expr("slice(path, k + 1, size(path))").alias("right"))
    parts = counted_broadcast(nodes)
    both = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
    score = F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)")
    return both.groupBy("path", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "path", "a", "cut.*")


def _without_covered(phrases: DataFrame) -> DataFrame:
    """Phrases that no longer one contains in most of their occurrences."""
    phrases = checkpointed(phrases)
    inner = F.expr("flatten(transform(sequence(2, size(path) - 1), m -> "
                   "transform(sequence(1, size(path) - m + 1), i -> slice(path, i, m))))")
    longest = phrases.where(F.size("path") > 2).select(F.explode(inner).alias("path"), "a").groupBy("path").agg(
        F.max("a").alias("inside"))
    covered = F.expr(f"100 * cast(inside as decimal(20)) >= {COVERED_PERCENT} * cast(a as decimal(20))")
    return phrases.join(longest, "path", "left").where(~F.coalesce(covered, F.lit(False))).drop("inside")


def _ranked(phrases: DataFrame, words: DataFrame, total: DataFrame, top: int) -> DataFrame:
    ensure_group_limit(phrases.sparkSession, top)
    words = counted_broadcast(words.select("id", "lang", "word"))
    order = [F.desc("score"), F.desc("a")]
    # Ties at the last rank stay until the words are known.
    first = phrases.withColumn("id", F.col("path")[0]).join(words, "id").withColumn(
        "place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelt = first.select("lang", "path", "a", "l", "r", "score", F.posexplode("path").alias("at", "id")).join(
        words.drop("lang"), "id").groupBy("lang", "path", "a", "l", "r", "score").agg(
        F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = spelt.withColumn("phrase", F.array_join("words.word", " ")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return named.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
