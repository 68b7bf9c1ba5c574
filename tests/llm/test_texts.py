"""Token counts, packing, quality models, page texts and quotations.  All texts are made up."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from media_pulse.llm import kernel_quality, packing, quotations, rule_lists, site_tree, token_counts

ODD = [None, "", " ", "a" * 5000, "don't  stop\r\n\n now", "né漢字🙂 12½", "x<|endoftext|>y", "\x1c\x85  z ", "same", "same"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_are_those_of_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in token_counts.count_tokens(docs, vocabulary, limit=100).collect():
        text = ODD[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)


def test_packing_keeps_every_token_once(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = ODD + ["the cat sat on the mat " * 40, "a dog in the fog " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary, window=64, shard_chars=3000).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, p.length, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(x[2] for x in sorted(parts[i])) == ids
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(docs.limit(0), vocabulary).isEmpty()


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("an", "er", "ion", "ly", "ing", "ost")]
    rows = []
    for i in range(400):
        text = [str(w) for w in rng.choice(words, rng.integers(40, 120))]
        if i % 4 == 0:
            text = [w + "$$" for w in text]
        rows.append((i, " ".join(text), int(i % 4 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_model_separates_unseen_texts(labelled):
    model = kernel_quality.train_quality(labelled.where("doc_id < 300"))
    scored = kernel_quality.score_quality(labelled.where("doc_id >= 300"), model).collect()
    assert all((r.quality_score >= 0.5) == (r.label == 1) for r in scored)
    untrained = kernel_quality.train_quality(labelled.limit(0))
    assert {r.quality_score for r in kernel_quality.score_quality(labelled.limit(3), untrained).collect()} == {0.5}


def test_isotonic_curve_is_monotone_and_pools():
    _, y = kernel_quality.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert y.tolist() == [0, 0, 0.5, 0.5, 1, 1]


def test_learned_rules_spare_good_documents(spark, labelled):
    found = rule_lists.document_statistics(labelled).join(labelled.select("doc_id", "label"), "doc_id")
    rules = rule_lists.learn_rules(found.where("doc_id < 300"))
    assert rules
    for row in found.where("doc_id >= 300").withColumn("kept", rule_lists.verdict(rules)).collect():
        assert row.kept == (row.label == 1)
    assert rule_lists.learn_rules(found.limit(0)) == []


def test_document_statistics_of_odd_texts(spark):
    run = " ".join(f"w{i}" for i in range(8))
    texts = [None, "", "a# b\n\na# b\n c", f"{run} x {run}", f"{run} w0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
             for r in rule_lists.document_statistics(docs).collect()}
    assert found == {0: (0,) * 5, 1: (0,) * 5, 2: (5, 7, 2, 1, 0), 3: (17, 33, 0, 0, 16), 4: (9, 18, 0, 0, 0)}


def test_main_text_without_site_parts(spark):
    def page(i):
        return (f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><nav><a href=x>Home</a></nav><div>Every page says this</div>"
                f"<div class='main ad'>Buy</div><article><h1>Title {i}</h1><p>Fish &amp; <b>ch</b>ips\n {i}<p>Second {i * 7}</article>"
                f"<div id=comments><p>me too {i}</p></div><script>var a='<p>'</script><footer>(c)</footer></body></html>")

    rows = [(i, f"https://u@Site.example:80/{i}", page(i)) for i in range(8)] + [(20, None, None), (21, "", "a < b <p>c")]
    found = {r.page_id: r.text for r in site_tree.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Fish & chips {i} Second {i * 7}" for i in range(8)} | {20: "", 21: "a < b c"}


@pytest.mark.parametrize("source", [
    "<html class=no-sidebar><body class='has-sidebar comments-open'>{}</body></html>",
    "<body><div class='has-sidebar'><main class=search>{}</main></div></body>",
    "<html><head><meta charset=utf-8><title>t</title><body>{}</body></html>",
    "<body><form id=page><div>{}</div></form></body>",
    "<body><form><p>Find</form>{}<form><p>Join</form></body>",
    "<body><div class=site-header>x</div>{}<div id='comment-list'>y</div><div class='wide main-nav'>z</div></body>",
])
def test_page_frames_do_not_hide_the_article(source):
    story = "<h1>Fish</h1><p>and a good many chips"
    assert [t for _, t, outside in site_tree.page_blocks(source.format(story)) if not outside] == [
        "Fish", "and a good many chips"]


def test_article_under_many_addresses_stays(spark):
    def page(host, i, story):
        return i, f"https://{host}/{i}", f"<div>Every page says this</div><article><p>Story {story}</p></article>"

    rows = [page("few", i, max(i, 4)) for i in range(6)] + [page("many", i, max(i, 140)) for i in range(100, 150)]
    found = {r.page_id: r.text for r in site_tree.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # Two different pages are too few to tell what belongs to the site.
    assert found == {i: f"Every page says this Story {max(i, 4)}" for i in range(6)} | {
        i: f"Story {max(i, 140)}" for i in range(100, 150)}


def test_quotations_link_replies(spark):
    rows = [(1, 10, "Shall we meet on Monday at noon?"), (2, 11, "Monday is fine.\n\nAnn wrote:\n> Shall we meet\n> on monday, at noon?"),
            (3, 12, "> Monday is fine\n>> Shall we meet on Monday at noon?\nGood!"), (4, 13, "> never written by anyone\nWhat?"),
            (5, 14, None), (6, 9, "Good!"), (None, 1, "x"), (7, None, "y")]
    found = {r.message_id: (r.parent, r.conversation, r.depth, r.text) for r in quotations.link_quotations(
        spark.createDataFrame(rows, "message_id long, sent_at int, text string")).collect()}
    assert found == {1: (None, 1, 0, rows[0][2]), 2: (1, 1, 1, "Monday is fine."), 3: (2, 1, 2, "Good!"),
                     4: (None, 4, 0, "What?"), 5: (None, 5, 0, ""), 6: (None, 6, 0, "Good!")}
