"""Signature join, collocations and token alignment against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from media_pulse.llm import collocations, kernel_quality, packing, queries, signature_join, token_alignment

SCHEMA = "doc_id long, text string, lang string, n long, id int, pair string"


def frame(spark, rows):
    """Rows of id, text and language, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, g, 1, 1, "x") for i, t, g in rows], SCHEMA)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(10):
        base = [rng.choice(words) for _ in range(rng.randint(40, 150))]
        texts += [" ".join(w if rng.random() > 0.01 * (k % 4) else rng.choice(words).upper() for w in base) for k in range(8)]
    texts += [None, "", " \n", "one", "ONE", "two words", texts[0], "a " * 30000]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "one", "en"), (3, texts[3], "en")]
    sets = []
    for i, t, _ in rows:
        w = ascii_lower(t).split()
        sets.append((i, {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())))
    component = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if None not in (i, j) and x and component[j] < component[i] and 100 * len(x & y) >= 80 * len(x | y):
                    component[i], changed = component[j], True
    found = Counter(tuple(r) for r in signature_join.near_copies(frame(spark, rows)).collect())
    assert found == Counter((i, len(x), component[i], component[i] == i) for i, x in sets)
    assert signature_join.near_copies(frame(spark, [])).isEmpty()


def expected_phrases(rows, least, top):
    count, total, inside = Counter(), Counter(), defaultdict(int)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", ascii_lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    count = {p: n for p, n in count.items() if n >= least}
    best = defaultdict(list)
    for (lang, *w), n in count.items():
        for m in range(2, len(w)):
            for i in range(len(w) - m + 1):
                inside[lang, *w[i:i + m]] = max(inside[lang, *w[i:i + m]], n)
    for (lang, *w), n in count.items():
        if len(w) > 1 and 100 * inside[lang, *w] < 80 * n:
            parts = [(count[lang, *w[:k]], count[lang, *w[k:]]) for k in range(1, len(w))]
            score, k = min((2000000 * n // (x + y), k) for k, (x, y) in enumerate(parts))
            best[lang].append((-score, -n, " ".join(w).encode(), *parts[k]))
    return {(g, i + 1, p.decode(), -n, x, y, total[g], -s) for g, found in best.items()
            for i, (s, n, p, x, y) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("group_suffixes, top", [(1_500_000, 2000), (50, 7)])
def test_collocations_equal_all_phrases(spark, group_suffixes, top):
    rng = random.Random(6)
    words = ["the", "The", "of", "new", "york", "city", "x", "en", "de", "été", "a b"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(40)) + "New York City",
             rng.choice(["en", "de", None])) for i in range(120)]
    rows += [(1, None, "en"), (2, "", None), (3, " ,, ", "fr"), (4, "the " * 5000, "en"), (None, "new york", "en")]
    found = collocations.top_collocations(frame(spark, rows), least=5, top=top, group_suffixes=group_suffixes)
    assert {tuple(r) for r in found.collect()} == expected_phrases(rows, 5, top)
    assert collocations.top_collocations(frame(spark, [])).isEmpty()


def test_shared_cuts_are_all_shared_ends():
    rng = np.random.default_rng(2)
    for size, share in ((1, 0.5), (40, 0.5), (3000, 0.3), (3000, 0.002)):
        total = 4 * size
        ends = [np.union1d(rng.choice(total, max(1, int(total * share)), replace=False) + 1, [total]) for _ in range(2)]
        a, b = token_alignment.shared_cuts(*ends, np.array([0]), np.array([len(ends[0])]))
        assert ends[0][a - 1].tolist() == ends[1][b - 1].tolist() == np.intersect1d(*ends).tolist()


@pytest.mark.parametrize("sent_pairs", [8_000_000, 40])
def test_aligned_tokens_equal_the_libraries(spark, sent_pairs):
    texts = ["Hello world, it's 2026!", "Hello  world\r\n\tcafé 你好 \U0001f600", " lead and trail ", "<|endoftext|> </s>", None, "",
             "a▁b", "x" * 300, "unbelievable" * 40, " ", "Hello world, it's 2026!", "); }\r\nnext", "=" * 5000, " " * 300_000 + "end"]
    encoder = Tokenizer.from_file(queries.tokenizer_file())
    encoder.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=queries.piece_file())
    letters = {i: c for c, i in encoder.get_vocab().items()}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    codes = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    linked, expected = Counter(), []
    for text in texts:
        a = encoder.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        of_a = [bytes(codes[c] for c in letters[i]) for i in a]
        of_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            expected.append((0, 0, [], Counter()))
            continue
        ends = [np.cumsum([len(t) for t in x]) for x in (of_a, of_b)]
        groups, i, j = [], 0, 0
        for end in np.intersect1d(*ends):
            k, m = (int(np.searchsorted(e, end)) + 1 for e in ends)
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        links = Counter()
        for x, y in groups:
            for u, p in Counter(x).items():
                for v, q in Counter(y).items():
                    links[u, v] += p * q
        linked.update(links.keys())
        expected.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (u, _), n in linked.items():
        best[u] = max(best[u], n)
    found = token_alignment.align_tokens(frame(spark, [(i, t, "en") for i, t in enumerate(texts)]), queries.tokenizer_file(),
                                         queries.piece_file(), sent_pairs=sent_pairs)
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(texts) and expected[6][0] == 0 < expected[13][0]
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), links.total())
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert r.count_sum == sum(n * linked[p] for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if linked[p] == best[p[0]])


def test_long_white_space_is_packed_whole(spark):
    texts = [" " * 2_000_000 + "<|endoftext|>end", "\n" * 1_000_000, "short"]
    encoder = Tokenizer.from_file(queries.tokenizer_file())
    pieces = packing.pack_documents(frame(spark, [(i, t, "en") for i, t in enumerate(texts)]), queries.tokenizer_file()).collect()
    for i, text in enumerate(texts):
        ids = b"".join(r.ids for r in sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start))
        assert np.frombuffer(ids, np.uint32).tolist() == encoder.encode(text, add_special_tokens=False).ids + [1]


def test_labels_are_bounded(spark):
    labels = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert kernel_quality.bounded_labels(labels, limit=20_000).count() == 20_000
    assert 4_500 < kernel_quality.bounded_labels(labels, limit=5_000).count() < 5_500
