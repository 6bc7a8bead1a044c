"""Exact copies, near copies and repeated passages against plain re-computations."""

import hashlib
import random
import re

import pytest

from lendscope.llm import exact_dedup, near_dedup, repeated_passages

WORDS = [a + b for a in "bcdfghjklm" for b in ("a", "e", "ing", "ou", "the")]


def corpus(seed, n=60):
    """Made-up texts with whole, edited and partial copies."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        kind = draw.random()
        if texts and kind < 0.2:
            texts.append(draw.choice(texts))
        elif texts and kind < 0.5:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.randint(1, 4)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            texts.append(" ".join(words))
        else:
            text = " ".join(draw.choices(WORDS, k=draw.randint(1, 150)))
            if texts and kind < 0.7:
                other = draw.choice(texts)
                at = draw.randrange(len(other))
                text += other[at:at + 120]
            texts.append(text)
    return list(enumerate(texts))


def groups_by_hand(rows):
    sets, root = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()

    def find(i):
        return i if root[i] == i else find(root[i])
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {(i, len(sets[i]), find(i)) for i in sets}


def repeats_by_hand(rows):
    seen, out = set(), set()
    for i, text in sorted(rows):
        data = (text or "").encode()
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, string in enumerate(strings):
            if string in seen:
                gone[j:j + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, x in zip(data, gone) if not x)
        out.add((i, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_near_groups_are_those_of_all_pairs(frame, seed):
    rows = corpus(seed)
    assert {tuple(r) for r in near_dedup.near_groups(frame(rows)).collect()} == groups_by_hand(rows)


@pytest.mark.parametrize("most", [3, 50_000])
def test_repeats_are_those_of_every_string(frame, monkeypatch, most):
    monkeypatch.setattr(repeated_passages.repeated_spans, "__defaults__", (most,))
    rows = corpus(3)
    assert {tuple(r) for r in repeated_passages.measure_repeats(frame(rows)).collect()} == repeats_by_hand(rows)


def test_exact_groups(frame):
    rows = corpus(4)
    by_text = {}
    for i, text in rows:
        by_text.setdefault(text, []).append(i)
    for capacity in (2, 10_000):
        found = exact_dedup.exact_groups(frame(rows), capacity).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {
            (i, own[0], len(own), i == own[0]) for own in by_text.values() for i in own}


def test_odd_texts(odd):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    assert {tuple(r) for r in near_dedup.near_groups(odd).collect()} == groups_by_hand(rows)
    assert {tuple(r) for r in repeated_passages.measure_repeats(odd).collect()} == repeats_by_hand(rows)
    kept = {r.doc_id for r in exact_dedup.exact_groups(odd).filter("kept").collect()}
    assert kept == {0, 2, 4, 5, 6, 7, 8, 9, 11}


@pytest.mark.parametrize("stage, left", [
    (exact_dedup.drop_exact_copies, [(None, None), (3, "one text that two rows have"), (5, "b")]),
    (near_dedup.drop_near_copies, [(None, None), (3, "one text that two rows have"), (5, "b")]),
    (repeated_passages.remove_repeats, [(None, None), (None, "one text that two rows have"),
                                        (3, "one text that two rows have"), (5, "b")])])
def test_stages_keep_columns_and_judge_rows_without_id(empty, nameless, odd, stage, left):
    assert stage(empty).count() == 0
    assert stage(odd).columns == odd.columns
    assert sorted(((r.doc_id, r.text) for r in stage(nameless).collect()), key=str) == sorted(left, key=str)


@pytest.mark.parametrize("stage", [exact_dedup.drop_exact_copies, near_dedup.drop_near_copies])
def test_rows_that_share_an_id_are_judged_apart(frame, stage):
    copied, other = "a b c d e f g h i j", "another text that no other row has"
    found = stage(frame([(1, copied), (2, copied), (2, other), (4, "k l m n o p"), (4, "k l m n o p")])).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, copied), (2, other), (4, "k l m n o p")]


def test_repeats_are_cut_in_the_row_that_has_them(frame):
    passage = " ".join(WORDS[:20])
    rows = [(1, passage), (1, "x" + passage), (1, "".join(reversed(passage)))]
    found = {r.text for r in repeated_passages.remove_repeats(frame(rows)).collect()}
    assert len(found) == 3 and len(found & {text for _, text in rows}) == 2 and min(map(len, found)) < 2


def test_frequent_finds_each_heavy_value(spark):
    values = ["a"] * 40 + ["b"] * 30 + [str(i) for i in range(30)]
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values], "text_sha256 string").repartition(5)
    assert {"a", "b"} <= {r.text_sha256 for r in exact_dedup.frequent(rows, 4).collect()}
