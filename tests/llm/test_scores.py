"""Toxicity, language model, fingerprints, urls and conversations on small made-up rows."""

import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pytest

from lendscope.llm import chat, fingerprints, language_model, toxicity, url_filter
from lendscope.llm.subword_lattice import Lattice


def test_toxicity_on_held_out_rows(frame, spark):
    draw = random.Random(2)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u")]
    labels = [(i, int(i % 4 == 0)) for i in range(900)]
    # The rude words stand for any vocabulary that only toxic texts have.
    texts = [(i, " ".join(draw.choices(words, k=60) + draw.choices(["nasty", "awful", "vile"], k=3) * toxic)) for i, toxic in labels]
    known = spark.createDataFrame([*labels, (5000, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(frame(texts + [(5000, None), (5001, "")]), known).collect()
    assert len(rows) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.97


def test_toxicity_without_labels(odd, empty, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(odd, none).collect()} == {0.5}
    assert toxicity.score_toxicity(empty, none).count() == 0
    assert toxicity.drop_toxic(odd, none).columns == odd.columns


def test_toxic_rows_go_whatever_their_id(frame, spark):
    # Made-up texts; those with the word "vile" are labelled toxic.
    rows = [(i, f"river stone {i} " + "vile " * (i % 3 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    more = [(1, "vile stone"), (None, "vile river"), (None, "river stone")]
    left = {(r.doc_id, r.text) for r in toxicity.drop_toxic(frame(rows + more), labels).collect()}
    assert left == {(i, text) for i, text in rows + more if "vile" not in text}


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice(["▁", "a", "b", "ab", "▁a", "ba", "▁ab"])
    score = dict(zip(lattice.pieces, lattice.scores))

    def by_hand(text):
        if not text:
            return 1.0
        return sum(math.exp(score[text[:n]]) * by_hand(text[n:]) for n in range(1, len(text) + 1) if text[:n] in score)
    words = ["".join(w) for n in range(5) for w in itertools.product("ab", repeat=n)]
    assert np.allclose(np.exp(lattice.log_probability(words)), [by_hand("▁" + w) for w in words])
    assert np.isclose(lattice.log_probability(["é"])[0], score["▁"] + 2 * lattice.scores[-1])


def test_language_model_prefers_texts_like_the_corpus(frame, odd, empty, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    draw = random.Random(3)
    texts = [(i, " ".join(draw.choices(["river", "stone", "cloud", "light"], k=40))) for i in range(200)]
    rows = {r.doc_id: r for r in language_model.score_texts(
        frame(texts + [(900, " ".join(["zyxqv"] * 40)), (901, None)]), model).collect()}
    assert rows[901].n_tokens == 1 and all(r.score < 0 for r in rows.values())
    assert max(rows[900].score, rows[900].base_score) < min(rows[i].score for i in range(200))
    assert language_model.score_texts(odd, model).count() == odd.count()
    assert language_model.score_texts(empty, model).count() == 0


def test_fingerprints(frame, odd, empty):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3000)]
    rows = [(i * 7, " ".join(draw.choices(words, k=80))) for i in range(40)] + [(900, "same"), (901, "same")]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(frame(rows)).collect()}
    assert found[900].fingerprint == found[901].fingerprint and found[900].near_next == 1
    assert all(found[i * 7].near_edited > found[i * 7].near_next for i in range(40))
    by_hand = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        by_hand[i] = text[:len(text) - half] + following[:half]

    assert all(found[i].edited_sha256 == hashlib.sha256(text.encode()).hexdigest() for i, text in by_hand.items())
    assert fingerprints.fingerprint_documents(odd).count() == odd.count()
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_fingerprints_of_texts_without_spaces(frame):
    draw = random.Random(6)
    text = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(5000))  # made up, not real Chinese
    rows = [(1, text), (2, text[:9] + "x" + text[9:])]
    assert fingerprints.fingerprint_documents(frame(rows)).first().near_next > 0.9


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("HTTP://WWW.Example.NET/en/1?x=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.net/", "a.net", "/", "net/", "block"), ("http://a.net", "a.net", "", None, "allow"),
    ("https://notexample.com/de/1#a", "notexample.com", "/de/1", None, "allow"),
    ("x://example.com/de/9://b", "example.com", "/de/9://b", "example.com/de/", "block"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_urls(spark, url, host, path, rule, verdict):
    row = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_url_templates_learn_from_labelled_branches(spark):
    rules = (url_filter.Rule("block", "a.com", "/spam/x"),)
    urls = [f"http://a.com/{kind}/{i}" for kind in ("spam", "news", "spam/x") for i in range(20, 40)]
    urls = [url.replace("x/", "x") for url in urls]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.path.split("/")[1], r.verdict) for r in url_filter.judge_urls(pages, rules).filter("rule is null").collect()}
    assert verdicts == {("spam", "block"), ("news", "allow")}


def test_small_sections_of_a_large_host_are_judged_apart(spark):
    rules = (url_filter.Rule("block", "a.com", "/de/"), url_filter.Rule("block", "a.com", "/at/"))
    sizes = {"de": 40, "at": 2, "es": 30, "it": 2, "en": 926}
    urls = [f"http://a.com/{section}/{i}" for section, n in sizes.items() for i in range(n)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(r.path.split("/")[1], r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {("de", "block"), ("at", "block"), ("es", "allow"), ("it", "allow"), ("en", "allow")}


def test_urls_learn_from_labelled_pages(spark):
    urls = [f"http://a.com/{section}/{i}" for section in ("ads", "news") for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, "block" if i < 40 else "allow") for i in range(0, 80, 4)], "page_id long, label string")
    found = {(r.path.split("/")[1], r.verdict) for r in url_filter.judge_urls(pages, (), labels=labels).collect()}
    assert found == {("ads", "block"), ("news", "allow")}


def test_conversations_keep_the_longest_log(spark):
    # Made-up turns: 1 and 2 are earlier logs of 3, 4 equals 3, and 5 goes on otherwise.
    said = ["hi", "hello", "how are you", "fine"]
    logs = {1: said[:2], 2: said[:3], 3: said, 4: said, 5: [*said[:2], "bye <|end|>"]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", x) for c, own in logs.items() for t, x in enumerate(own)]
    rows += [rows[0], (None, 0, "user", None), (7, None, None, "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.render_conversations(turns).collect()}
    assert set(found) == {3, 5, 7, None} and found[3].logs == 2 and found[3].n_turns == 4
    assert found[5].text.endswith("<|user|>\nbye < |end|><|end|>\n")
    assert chat.render_conversations(turns.limit(0)).count() == 0
