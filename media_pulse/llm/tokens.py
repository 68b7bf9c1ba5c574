"""Vocabularies of public tokenizers, for counting and encoding whole texts.

A file is read once, where the job is started, and its content is sent to the executors; they
need no access to the path.
"""

from __future__ import annotations

import array
import functools
import itertools
import json
from typing import NamedTuple

import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# The split pattern that byte-level BPE files imply (\s spelled out as the Unicode property).
PRE_TOKEN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# What stands for a space in the pieces of SentencePiece models.
SPACE = "\u2581"
_TIKTOKEN_PATTERN = PRE_TOKEN.replace(r"^\p{White_Space}", r"^\s").replace(
    r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s")


class ByteBpe(NamedTuple):
    """``ranks``: id of each token's bytes; ``special``: id of each string that stands for one
    token wherever it occurs in a text."""

    ranks: dict[bytes, int]
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file's vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in plain}
    rest = (b for b in range(256) if b not in set(plain))
    return letters | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def parse_byte_bpe(content: str) -> ByteBpe:
    """Vocabulary of a byte-level BPE file; other kinds of tokenizer raise ``ValueError``."""
    spec = json.loads(content)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or spec["normalizer"] or model.get("ignore_merges")):
        raise ValueError("only plain byte-level BPE files are supported")
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of merges")
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that take up their surroundings are not supported")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    return ByteBpe(ranks, special)


@functools.lru_cache(maxsize=2)
def encoding(content: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of the file's own library, several times faster."""
    bpe = parse_byte_bpe(content)
    return tiktoken.Encoding("vocabulary", pat_str=_TIKTOKEN_PATTERN, mergeable_ranks=bpe.ranks,
                             special_tokens=bpe.special)


def whole_tokens(content: str) -> frozenset[str]:
    """Vocabulary strings proven to be one pre-token and to encode alone as one token."""
    bpe = parse_byte_bpe(content)
    texts = []
    for token in bpe.ranks:
        try:
            texts.append(token.decode())
        except UnicodeDecodeError:
            continue
    split = regex.compile(PRE_TOKEN)
    library = Tokenizer.from_str(content)
    encoded = library.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1 and split.fullmatch(t))


# Longer texts are split by another library, since the encoder's own split overflows its stack on
# long runs of white space.
LONG_TEXT = 100_000


def plain_ids(content: str, text: str) -> bytes:
    """Ids of a text as unsigned 32-bit integers; strings of special tokens are ordinary text."""
    encoder = encoding(content)._core_bpe
    if len(text) < LONG_TEXT:
        return bytes(encoder.encode_to_tiktoken_buffer(text, set()))
    pieces = regex.compile(PRE_TOKEN).findall(text)
    return array.array("I", itertools.chain.from_iterable(
        encoder.encode_single_piece(p.encode()) for p in pieces)).tobytes()


def text_ids(content: str, text: str) -> bytes:
    """Ids of a text, in which a special token's string stands for that token."""
    special = parse_byte_bpe(content).special
    if len(text) < LONG_TEXT:
        return bytes(encoding(content)._core_bpe.encode_to_tiktoken_buffer(text, set(special)))
    if not special:
        return plain_ids(content, text)
    names = sorted(special, key=len, reverse=True)
    parts = regex.split("(" + "|".join(map(regex.escape, names)) + ")", text)
    return b"".join(array.array("I", [special[p]]).tobytes() if i % 2 else plain_ids(content, p) for i, p in enumerate(parts))


class Pieces:
    """A SentencePiece model that encodes stretches of a text as it does within the whole text.

    That holds for stretches that begin with a space after another character: no piece of the
    vocabulary spans such a place.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("only models that split before spaces are supported")
        self.surfaces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
                         for i, name in enumerate(names)]
        self.space = self.model.piece_to_id(SPACE)

    def encode(self, stretches: list[str]) -> list[list[int]]:
        """Ids of stretches; the model adds their leading space itself."""
        found = self.model.encode([s[1:] for s in stretches], num_threads=1)
        return [[self.space] if s == " " else ids for s, ids in zip(stretches, found)]
