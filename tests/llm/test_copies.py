"""Similarity join, paragraph and line deduplication and decontamination against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from media_pulse.llm import decontamination, jaccard_join, line_runs, paragraph_dedup

SCHEMA = "doc_id long, text string, digest string, id int"


def frame(spark, texts):
    """Rows with two extra columns whose names the operators also use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(30, 150))]
        for copy in range(8):
            new = [w if rng.random() > 0.012 * (copy % 4) else rng.choice(words).upper() for w in base]
            lines = [" ".join(new[k:k + 25]) for k in range(0, len(new), 25)]
            out.append("\n".join(lines[copy % 2:] + lines[:copy % 2]))
    out += [None, "", " \n\t", "one", "ONE", "two words", out[0], "a " * 3000, "a " * 3100]
    return list(enumerate(out))


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def shingles(text, k, whole=True):
    words = (text or "").lower().split()
    if len(words) < k:
        return frozenset([tuple(words)]) if words and whole else frozenset()
    return frozenset(tuple(words[i:i + k]) for i in range(len(words) - k + 1))


def test_similar_documents_equal_all_pairs(spark, texts):
    sets = {i: shingles(t, 3) for i, t in texts}
    expected = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(frame(spark, texts)).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}
    kept = jaccard_join.first_of_each_group(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "digest", "id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if expected[i] == i)


def test_similar_documents_with_null_and_repeated_keys(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (5, "a b c d"), (3, "other text here")]
    found = [tuple(r) for r in jaccard_join.jaccard_groups(frame(spark, rows)).collect()]
    assert Counter(found) == Counter({(None, 2, None): 2, (3, 2, 3): 2, (5, 2, 3): 1, (3, 1, 3): 1})
    kept = Counter((r.doc_id, r.text) for r in jaccard_join.first_of_each_group(frame(spark, rows)).collect())
    assert kept == {(None, "a b c d"): 2, (3, "a b c d"): 1, (3, "other text here"): 1}


def test_pipeline_drops_a_copy_with_one_changed_word(spark):
    words = [f"w{i}" for i in range(54)]
    changed = words[:27] + ["other"] + words[28:]
    texts = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[:27] + ["x"] * 27))]
    kept = corpus_pipeline.drop_similar_documents(spark, frame(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_repeated_paragraphs_equal_all_pairs(spark, texts):
    sets = {}
    for i, t in texts:
        start = 0
        for line in (t or "").split("\n"):
            if len(line.split()) >= 20:
                sets[i, start] = shingles(line, 5, False)
            start += len(line.split())
    expected = components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    size = Counter(expected.values())
    found = {(r.doc_id, r.start): ((r.first_doc_id, r.first_start), r.duplicate)
             for r in paragraph_dedup.repeated_paragraphs(frame(spark, texts)).where("paragraph is not null").collect()}
    assert found == {p: (c, p != c) for p, c in expected.items() if size[c] > 1}


def test_repeated_passages_inside_lines(spark):
    rng = random.Random(9)

    def some(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    shared = [some(50) for _ in range(40)]
    texts, spans = [], {}
    for i in range(200):
        before, passage = some(rng.randrange(200)), shared[i % 40] if i < 120 else some(50)
        texts.append((i, " ".join(before + passage + some(rng.randrange(200)))))
        spans[i] = len(before)
    found = paragraph_dedup.repeated_paragraphs(frame(spark, texts)).where("paragraph is null").collect()
    assert {r.doc_id for r in found} == set(range(120))
    assert {r.doc_id for r in found if r.duplicate} == set(range(40, 120))
    assert all(r.first_doc_id % 40 == r.doc_id % 40 for r in found)
    # A near copy may reach a few words beyond the shared stretch.
    assert all(spans[r.doc_id] - 4 <= r.start and r.start + r.n_words <= spans[r.doc_id] + 54 for r in found)


def later_copies(texts, least, many):
    seen, gone = set(), set()
    held = Counter(x for _, t in texts for x in {x.strip() for x in (t or "").split("\n")})
    for i, t in texts:
        lines = [(k, x.strip()) for k, x in enumerate((t or "").split("\n")) if x.strip()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(x for _, x in lines[a:b])
                if sum(len(x.split()) for x in run) >= least or (
                        len(run) == 1 and len(run[0].split()) >= 5 and held[run[0]] >= many):
                    if run in seen:
                        gone.update((i, k) for k, _ in lines[a:b])
                    seen.add(run)
    return gone


@pytest.mark.parametrize("many", [15, 41])
def test_repeated_lines_equal_all_runs(spark, many):
    rng = random.Random(3)
    lines = ["a b c", "d e f g h", "i", " i ", "j k l m n o p q r s t", "", "u v"]
    texts = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14)))) for i in range(40)] + [(90, None)]
    gone = later_copies(texts, 12, many)
    found = {(r.key, r.line) for r in line_runs.repeated_lines(frame(spark, texts), min_words=12, min_texts=many).collect()}
    assert found == gone and gone
    left = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(frame(spark, texts), min_words=12, min_texts=many).collect()}
    for i, t in texts:
        rest = None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone)
        assert left.get(i) == rest or i not in left and not rest.strip() and any(d == i for d, _ in gone)


def test_short_lines_of_many_texts_repeat(spark):
    passage = "\n".join(" ".join(f"p{k}{i}" for i in range(15)) for k in range(4))
    texts = [(i, f"own {i}\nAll rights reserved by the site\nSee also" + f"\nmore {i}\n{passage}" * (i < 2)) for i in range(8)]
    found = {(r.key, r.line): r.run_words for r in line_runs.repeated_lines(frame(spark, texts)).collect()}
    assert found == {(i, 1): 6 for i in range(1, 8)} | {(1, k): 60 for k in range(4, 8)}


def test_benchmark_hits_equal_all_windows(spark):
    rng = random.Random(8)
    words = ["é", "the", "Of", "a1", "x", "y", "z", "q"] + [f"v{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate([30, 13, 14, 12, 7, 4, 2, 1, 0, 40])]
    texts = [(i, ", ".join(rng.choice(words) for _ in range(20)) + "! " + " ".join(
        items[rng.randrange(10)][1].split(" ")[rng.randrange(4):]).upper() + " end") for i in range(60)] + [(70, None), (71, "")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, t in texts:
        own, hit, names = split(t), set(), set()
        for item, passage in items:
            other = split(passage)
            n = min(13, len(other))
            windows = {tuple(other[k:k + n]) for k in range(len(other) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(str(item))
        expected[i] = (len(own), len(hit), sorted(names))
    tests = spark.createDataFrame(items + [(None, "the x y"), (11, None)], "item_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(frame(spark, texts), tests).collect()}
    assert found == expected


def test_empty_tables(spark):
    none = frame(spark, [])
    assert jaccard_join.jaccard_groups(none).isEmpty()
    assert paragraph_dedup.repeated_paragraphs(none).isEmpty()
    assert line_runs.drop_repeated_lines(none).isEmpty()
    tests = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.find_contamination(none, tests).isEmpty()
    assert decontamination.find_contamination(frame(spark, [(1, "a b")]), tests).first().n_hit == 0
