"""Token counts of whole texts without encoding most of them.

Before the job starts, every vocabulary string is tried alone: those that come back as one token
need no merging wherever a text is split into exactly that string.  On the executors a text is
only split into pre-tokens; the proven ones count as one, and the merges run once for each other
string, not for each occurrence.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from media_pulse.llm import tokens

# Counts of merged strings that a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 300_000
TOKEN_LIMIT = 1024


class _Counts(dict):
    """Tokens of each pre-token; merges those that it does not hold yet."""

    def __init__(self, whole: frozenset[str], content: str):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.merge = whole, tokens.encoding(content)._core_bpe.encode_single_piece

    def __missing__(self, piece: str) -> int:
        count = self[piece] = len(self.merge(piece.encode()))
        return count

    def trim(self) -> None:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every whole text under a byte-level BPE file of the ``tokenizers`` library.

    Counts are those of the library without added begin or end tokens; a special token's string
    inside a text counts as that token.  A null text is empty: 0 bytes and 0 tokens.

    Returns one row per input row: the key (any type, nulls and repeats kept), ``n_bytes`` in
    UTF-8, ``n_tokens``, and ``over_limit``, whether there are more than ``limit`` tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    sent = docs.sparkSession.sparkContext.broadcast((content, tokens.whole_tokens(content)))

    def run(batches):
        content, whole = sent.value
        counts = _Counts(whole, content)
        special = sorted(tokens.parse_byte_bpe(content).special, key=len, reverse=True)
        apart = re.compile("|".join(map(re.escape, special))) if special else None
        split = regex.compile(tokens.PRE_TOKEN).findall
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            total = []
            for value in texts:
                value = value.as_py()
                parts = apart.split(value) if apart else [value]
                total.append(len(parts) - 1 + sum(sum(map(counts.__getitem__, split(p))) for p in parts))
                counts.trim()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pc.binary_length(texts).cast(pa.int64()), pa.array(total, pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
