"""Packing of documents into training windows next to lexically similar ones.

The corpus is dealt into shards of bounded size.  Each shard has a BM25 inverted index whose term
statistics come from the whole corpus.  A window starts with a seed document, and its room is
filled with the unused documents that the index ranks highest for the seed.  The last document is
cut where the window is full and its rest becomes the next seed, so nothing is padded or lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from media_pulse.llm import textarrays as ta
from media_pulse.llm import tokens

WINDOW_TOKENS = 2048
END_ID = 1
# Text of a shard, in characters; bounds a task's memory and the length of index lists.
SHARD_CHARS = 12_000_000
# Slots that words are hashed to; bounds the table of document frequencies.
SLOT_BITS = 18
QUERY_TERMS = 16
K1, B = 1.2, 0.75


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW_TOKENS, end_id: int = END_ID,
                   shard_chars: int = SHARD_CHARS) -> DataFrame:
    """Cut and pack every document into sequences of at most ``window`` tokens.

    A document is its byte-level BPE ids followed by ``end_id``; a null text is empty and so one
    token.  All sequences are full, but for the last of a shard, whose lengths are falling powers
    of two.  Repeated rows are packed as often as they occur; null keys are kept.  ``window`` is a
    power of two.

    Returns one row per piece: the key, ``start`` and ``length`` in its document's tokens,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``, the piece's tokens as
    little-endian unsigned 32-bit integers.  An empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size = source.agg(F.count("*").alias("docs"), F.sum(F.length("text") + 100).alias("chars")).first()
    shards = max(1, -(-(size.chars or 0) // shard_chars))
    sent = spark.sparkContext.broadcast((content, _rarity(source, size.docs)))
    dealt = source.withColumn("shard", F.pmod(F.xxhash64("key", "text"), F.lit(shards)))
    kind = source.schema["key"].dataType.simpleString()
    return dealt.groupBy("shard").applyInArrow(
        _pack_shard(sent, window, end_id),
        f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    ).withColumnRenamed("key", key)


def _slots(column: pa.Array):
    """Row and slot of every word, as one number, in slices."""
    for part in ta.text_slices(column):
        words = ta.words_of(part, ta.NOT_ALPHANUMERIC, lower=True)
        row = np.repeat(np.arange(part.first, part.last), np.diff(words.bounds))
        yield row << SLOT_BITS | (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _rarity(source: DataFrame, docs: int) -> np.ndarray:
    """Inverse document frequency of each slot over the whole corpus."""
    def run(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for slots in _slots(batch.column("text")):
                total += np.bincount(np.unique(slots) & ((1 << SLOT_BITS) - 1), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "docs"])

    counts = source.select("text").mapInArrow(run, "slot long, docs long").groupBy("slot").agg(F.sum("docs").alias("docs"))
    found = counts.toArrow()
    frequency = np.zeros(1 << SLOT_BITS)
    frequency[found["slot"].to_numpy()] = found["docs"].to_numpy()
    return np.log1p((docs - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)


class _Index:
    """BM25 index of a shard's texts."""

    def __init__(self, column: pa.Array, rarity: np.ndarray):
        self.size = len(column)
        keys, times = np.unique(np.concatenate([*_slots(column), np.zeros(0, np.int64)]), return_counts=True)
        row, slot = keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)
        length = np.bincount(row, times, self.size)
        norm = K1 * (1 - B + B * length / max(1.0, length.mean()))
        weight = (rarity[slot] * times * (K1 + 1) / (times + norm[row])).astype(np.float32)
        # A document asks with its heaviest terms.
        order = np.lexsort((-weight, row))
        first = np.searchsorted(row, np.arange(self.size + 1))
        self.terms = [slot[order[a:min(b, a + QUERY_TERMS)]] for a, b in zip(first[:-1], first[1:])]
        order = np.argsort(slot, kind="stable")
        self.rows, self.weights = row[order], weight[order]
        self.first = np.searchsorted(slot[order], np.arange((1 << SLOT_BITS) + 1))

    def scores(self, row: int) -> np.ndarray:
        lists = [slice(self.first[t], self.first[t + 1]) for t in self.terms[row]]
        if not lists:
            return np.zeros(self.size)
        return np.bincount(np.concatenate([self.rows[x] for x in lists]),
                           np.concatenate([self.weights[x] for x in lists]), self.size)


def _sequence_sizes(total: int, window: int):
    """Full windows, then falling powers of two for the rest."""
    yield from (window for _ in range(total // window))
    rest = total % window
    while rest:
        size = 1 << (rest.bit_length() - 1)
        yield size
        rest -= size


def _pack_shard(sent, window: int, end_id: int):
    def run(table: pa.Table) -> pa.Table:
        content, rarity = sent.value
        # The same order whenever the shard is packed again, so that a rerun repeats its result.
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        texts = table["text"].combine_chunks()
        index = _Index(texts, rarity)
        end = np.array([end_id], np.uint32).tobytes()
        ids = [tokens.text_ids(content, t.as_py()) + end for t in texts]
        shard = table["shard"][0].as_py()
        free = np.ones(len(ids), bool)
        pieces = []
        current = seed = -1
        start = unplaced = 0
        for number, room in enumerate(_sequence_sizes(sum(map(len, ids)) // 4, window)):
            offset, near = 0, None
            while offset < room:
                if current < 0:
                    if offset and near is None:
                        near = index.scores(seed)
                    current = int(np.argmax(near * free)) if near is not None else unplaced
                    if not free[current] or near is None or near[current] <= 0:
                        while not free[unplaced]:
                            unplaced += 1
                        current = unplaced
                    free[current], start = False, 0
                if not offset:
                    seed = current
                length = min(room - offset, len(ids[current]) // 4 - start)
                pieces.append((current, start, length, shard << 32 | number, offset))
                offset, start = offset + length, start + length
                if 4 * start == len(ids[current]):
                    current = -1
        row, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        return pa.table({
            "key": table["key"].take(pa.array(row)), "start": start, "length": length,
            "doc_tokens": np.array([len(x) // 4 for x in ids], np.int64)[row], "sequence_id": sequence, "offset": offset,
            "ids": pa.array([ids[r][4 * s:4 * (s + n)] for r, s, n in zip(row, start, length)], pa.binary())})
    return run
