"""Alignment of two tokenizers on the same texts.

Where a token of both ends at the same byte, the text can be cut.  Cuts are found by dividing: an
interval is searched for a shared end near its middle, each candidate by bisecting the other
tokenizer's ends, and the two halves are divided in turn.  An interval without a shared end inside
is a group: its tokens of one side correspond to those of the other.  How many documents hold a
pair of corresponding tokens tells usual correspondences from accidental ones.
"""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.llm import textarrays as ta
from media_pulse.llm import tokens
from media_pulse.session import checkpointed

# Before a space after another character, neither tokenizer has a token across.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUND = re.compile(f"(?<=[^{_WHITE}])(?= )")
# Encoded stretches that a worker remembers, and the longest of them; bounds its memory.
REMEMBERED = 500_000
REMEMBERED_CHARS = 64
# Pairs whose document counts are sent to the executors at a time.
SENT_PAIRS = 8_000_000
# Pairs that a task gathers before it hands on their counts.
GATHERED_PAIRS = 2_000_000
# Intervals with no more inner ends are not halved any further: each of the ends is tried.
SHORT_INTERVAL = 32
# Shared ends tried one by one around the middle of an interval before all are looked at.
NEAR_MIDDLE = 32
# Groups with more links are counted by their different tokens.
LARGE_GROUP = 4096


class _Vocabularies:
    """Both tokenizers and the byte length and decimal text of each id."""

    def __init__(self, content: str, model: bytes):
        self.content, self.pieces = content, tokens.Pieces(model)
        bpe = tokens.parse_byte_bpe(content)
        self.a_bytes = np.zeros(1 + max(*bpe.ranks.values(), *bpe.special.values(), 0), np.int64)
        self.a_bytes[list(bpe.ranks.values())] = [len(t) for t in bpe.ranks]
        self.b_bytes = np.array([len(s) for s in self.pieces.surfaces])
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.digits = np.array([str(i).encode() for i in range(size)], "S8").view(np.uint64)
        self.kind = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
        self.known: dict[str, tuple[bytes, bytes, bytes]] = {}

    def _learn(self, new: list[str]) -> None:
        """Ids of both tokenizers for new stretches, and the text that the second one's pieces spell."""
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        b = self.pieces.encode(new)
        spelt = [b"".join(map(self.pieces.surfaces.__getitem__, ids)) for ids in b]
        a = [tokens.plain_ids(self.content, s) for s in new]
        packed = []
        for ids, sizes in ((np.frombuffer(b"".join(a), np.uint32), [len(x) // 4 for x in a]),
                           (np.fromiter(itertools.chain.from_iterable(b), np.uint32), map(len, b))):
            data, size = ids.astype(self.kind).tobytes(), self.kind.itemsize
            ends = [size * n for n in itertools.accumulate(sizes, initial=0)]
            packed.append([data[i:j] for i, j in itertools.pairwise(ends)])
        self.known.update(zip(new, zip(*packed, spelt)))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of both tokenizers; none if the second one does not keep the text as it is."""
        parts = [_BOUND.split(" " + t) if t else [] for t in texts]
        used = set(itertools.chain.from_iterable(parts))
        new = [s for s in used if s not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            new = list(used)
        self._learn(new)
        out = []
        for text, stretches in zip(texts, parts):
            a, b, spelt = zip(*map(self.known.__getitem__, stretches)) if stretches else ((), (), ())
            kept = b"".join(spelt) == (" " + text).encode() if text else False
            out.append((b"".join(a), b"".join(b)) if kept else (b"", b""))
        for s in new:
            if len(s) > REMEMBERED_CHARS:
                del self.known[s]
        return out


@functools.lru_cache(maxsize=1)
def _vocabularies(content: str, model: bytes) -> _Vocabularies:
    return _Vocabularies(content, model)


def shared_cuts(a_end: np.ndarray, b_end: np.ndarray, first: np.ndarray, last: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Where both rising lists of ends can be cut: indices ``i`` and ``j`` such that the first ``i``
    tokens of one and ``j`` of the other end at the same byte.

    ``first`` and ``last``: bounds of the texts among ``a_end``; every text ends in a shared end.
    """
    found = [last]
    low, high, tried = first, last, np.zeros(len(first), np.int64)
    while True:
        inner = high - low - 1
        open_ = tried < inner
        short = open_ & (inner <= SHORT_INTERVAL)
        size = inner[short]
        at = np.repeat(low[short] - np.cumsum(size) + size, size) + np.arange(size.sum())
        found.append(at[b_end[np.searchsorted(b_end, a_end[at])] == a_end[at]] + 1)
        open_ &= ~short
        low, high, tried, inner = low[open_], high[open_], tried[open_], inner[open_]
        if not len(low):
            break
        at = low + (inner - 1) // 2 + np.where(tried % 2, (tried + 1) // 2, -(tried // 2))
        hit = b_end[np.searchsorted(b_end, a_end[at])] == a_end[at]
        for i in np.flatnonzero(~hit & (tried == NEAR_MIDDLE)):
            ends = a_end[low[i]:high[i] - 1]
            cuts = np.flatnonzero(b_end[np.searchsorted(b_end, ends)] == ends)
            tried[i] = inner[i]
            if len(cuts):
                hit[i], at[i] = True, low[i] + cuts[np.argmin(np.abs(cuts - inner[i] // 2))]
        cut = at[hit] + 1
        found.append(cut)
        low, high, tried = (np.concatenate(x) for x in (
            (low[~hit], low[hit], cut), (high[~hit], cut, high[hit]),
            (tried[~hit] + 1, np.zeros(2 * len(cut), np.int64))))
    a = np.sort(np.concatenate(found))
    return a, np.searchsorted(b_end, a_end[a - 1]) + 1


class _Aligned:
    """The groups of several encoded texts, ``a`` and ``b`` being columns of ids."""

    def __init__(self, vocabularies: _Vocabularies, a: list[bytes], b: list[bytes]):
        self.v, kind = vocabularies, vocabularies.kind
        self.a, self.b = (np.frombuffer(b"".join(x), kind).astype(np.int64) for x in (a, b))
        self.n_a, self.n_b = (np.array([len(t) // kind.itemsize for t in x], np.int64) for x in (a, b))
        stop = np.cumsum(self.n_a)
        filled = self.n_a > 0
        if len(self.a):
            cut_a, cut_b = shared_cuts(np.cumsum(self.v.a_bytes[self.a]), np.cumsum(self.v.b_bytes[self.b]),
                                       (stop - self.n_a)[filled], stop[filled])
        else:
            cut_a = cut_b = np.zeros(0, np.int64)
        self.cut_a, self.cut_b = cut_a, cut_b
        self.size_a, self.size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        # Groups of text i: bounds[i] to bounds[i + 1].
        self.bounds = np.append(0, np.searchsorted(cut_a, stop, "right"))
        self.row = np.repeat(np.arange(len(a)), np.diff(self.bounds))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, pair of ids and number of occurrences of links; a pair can come up repeatedly."""
        size = self.size_a * self.size_b
        small = np.flatnonzero(size <= LARGE_GROUP)
        group = np.repeat(small, size[small])
        place = np.arange(len(group)) - np.repeat(np.cumsum(size[small]) - size[small], size[small])
        of_a, of_b = np.divmod(place, self.size_b[group])
        pair = (self.a[self.cut_a[group] - self.size_a[group] + of_a] * len(self.v.b_bytes)
                + self.b[self.cut_b[group] - self.size_b[group] + of_b])
        rows, pairs, times = [self.row[group]], [pair], [np.ones(len(pair), np.int64)]
        for g in np.flatnonzero(size > LARGE_GROUP):
            x, of_x = np.unique(self.a[self.cut_a[g] - self.size_a[g]:self.cut_a[g]], return_counts=True)
            y, of_y = np.unique(self.b[self.cut_b[g] - self.size_b[g]:self.cut_b[g]], return_counts=True)
            pairs.append(np.add.outer(x * len(self.v.b_bytes), y).ravel())
            times.append(np.multiply.outer(of_x, of_y).ravel())
            rows.append(np.full(len(pairs[-1]), self.row[g]))
        return np.concatenate(rows), np.concatenate(pairs), np.concatenate(times)

    def texts(self) -> list[bytes]:
        """Each text's groups: ids of the first tokenizer, those of the second, next group."""
        out = np.zeros(len(self.a) + len(self.b), np.uint64)
        at = np.arange(len(self.a)) + np.repeat(self.cut_b - self.size_b, self.size_a)
        out[at] = self.v.digits[self.a] | _mark(",")
        at = np.arange(len(self.b)) + np.repeat(self.cut_a, self.size_b)
        out[at] = self.v.digits[self.b] | _mark(",")
        for end, mark in ((self.cut_a + self.cut_b - self.size_b, "|"), (self.cut_a + self.cut_b, ";")):
            out[end - 1] = out[end - 1] & np.uint64((1 << 56) - 1) | _mark(mark)
        stop = np.cumsum(self.n_a + self.n_b)
        return [out[i:j].tobytes().translate(None, b"\0")[:-1] for i, j in zip(np.append(0, stop), stop)]


def _mark(letter: str) -> np.uint64:
    """A separator in the last byte of a number's text."""
    return np.uint64(ord(letter) << 56)


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
                 sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE file with those of a SentencePiece model.

    The first encodes a space and the text, the second the text, to which it adds that space;
    strings of special tokens are ordinary text.  A text that is null, empty or not kept by the
    second tokenizer as it is has no tokens.  Null and repeated keys are kept; a repeated row
    counts as another document.  Other columns are ignored.

    Returns one row per input row: the key, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``groups`` (``a1,a2|b1;a3|b2`` by ids), ``n_links``, the pairs of tokens that share a group,
    ``count_sum``, in how many documents each link's pair of ids is linked, added up, and
    ``n_best``, the links that are the most frequent ones of their first id, ties included.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        sent = spark.sparkContext.broadcast((one.read(), other.read()))
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    encoded = checkpointed(source.mapInArrow(_encode(sent), f"key {kind}, a binary, b binary"))
    pieces = len(tokens.Pieces(sent.value[1]).surfaces)
    counts = encoded.select("a", "b").mapInArrow(_count_pairs(sent), "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs"))
    first = F.floor(F.col("pair") / pieces)
    best = F.max("docs").over(Window.partitionBy(first))
    # The sign tells whether a pair is the most frequent one of its first id.
    weights = checkpointed(counts.select("pair", F.when(F.col("docs") == best, F.col("docs")).otherwise(-F.col("docs")).alias("docs")))
    blocks = max(1, -(-weights.count() // sent_pairs))
    found = encoded.withColumns({"count_sum": F.lit(0).cast("long"), "n_best": F.lit(0).cast("long")})
    for i in range(blocks):
        block = weights.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == i).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast((block["pair"].to_numpy(), block["docs"].to_numpy()))
        if i < blocks - 1:
            found = checkpointed(found.mapInArrow(_add_counts(sent, table), found.schema))
    found = found.mapInArrow(_describe(sent, table), f"key {kind}, n_a long, n_b long, n_groups long, groups string, "
                                                     "n_links long, count_sum long, n_best long")
    return found.withColumnRenamed("key", key)


def _encode(sent):
    def run(batches):
        vocabularies = _vocabularies(*sent.value)
        for batch in batches:
            texts = batch.column("text")
            for part in ta.text_slices(texts):
                rows = slice(part.first, part.last)
                ids = vocabularies.encode(texts[rows].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[rows], *(pa.array([x[i] for x in ids], pa.binary()) for i in (0, 1))], ["key", "a", "b"])
    return run


def _aligned_slices(batch: pa.RecordBatch, vocabularies: _Vocabularies):
    """A batch in slices of a few megabytes, each with its alignment."""
    first, room = 0, 0
    for i, size in enumerate(pc.binary_length(batch.column("a")).to_pylist()):
        room += size
        if room >= ta.SLICE_BYTES // 2 or i == len(batch) - 1:
            part = batch.slice(first, i + 1 - first)
            yield part, _Aligned(vocabularies, part.column("a").to_pylist(), part.column("b").to_pylist())
            first, room = i + 1, 0


def _count_pairs(sent):
    """In how many texts each pair of ids is linked, summed over what a task has gathered."""
    def run(batches):
        vocabularies = _vocabularies(*sent.value)
        gathered = ta.Tally(GATHERED_PAIRS)
        for batch in batches:
            for _, aligned in _aligned_slices(batch, vocabularies):
                row, pair, _ = aligned.links()
                pair = np.unique(row << 40 | pair) & ((1 << 40) - 1)
                gathered.add(pair, np.ones(len(pair), np.int64))
                if gathered.full:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, gathered.take())), ["pair", "docs"])
        rest = gathered.take()
        if rest:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, rest)), ["pair", "docs"])
    return run


def _contributions(aligned: _Aligned, table) -> tuple[np.ndarray, np.ndarray]:
    """What the sent pairs add to each text's sum of counts and number of best links."""
    pairs, docs = table.value
    rows = len(aligned.n_a)
    row, pair, times = aligned.links()
    if not len(pairs) or not len(pair):
        return np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    order = np.argsort(pair)
    row, pair, times = row[order], pair[order], times[order]
    at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
    weight = np.where(pairs[at] == pair, docs[at], 0)
    total, best = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    np.add.at(total, row, np.abs(weight) * times)
    np.add.at(best, row, (weight > 0) * times)
    return total, best


def _add_counts(sent, table):
    def run(batches):
        vocabularies = _vocabularies(*sent.value)
        for batch in batches:
            for part, aligned in _aligned_slices(batch, vocabularies):
                sums = [pc.add(part.column(c), pa.array(x)) for c, x in zip(("count_sum", "n_best"), _contributions(aligned, table))]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *sums], ["key", "a", "b", "count_sum", "n_best"])
    return run


def _describe(sent, table):
    """The texts' rows, with the contributions of the last pairs."""
    def run(batches):
        vocabularies = _vocabularies(*sent.value)
        for batch in batches:
            for part, aligned in _aligned_slices(batch, vocabularies):
                size = np.append(0, np.cumsum(aligned.size_a * aligned.size_b))
                sums = [pc.add(part.column(c), pa.array(x)) for c, x in zip(("count_sum", "n_best"), _contributions(aligned, table))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(aligned.n_a), pa.array(aligned.n_b), pa.array(np.diff(aligned.bounds)),
                     pa.array([t.decode() for t in aligned.texts()], pa.string()), pa.array(np.diff(size[aligned.bounds])), *sums],
                    ["key", "n_a", "n_b", "n_groups", "groups", "n_links", "count_sum", "n_best"])
    return run
