"""Phrase ranking against a count of every phrase by hand."""

import random
import re
from collections import Counter

import pytest

from lendscope.llm import collocations


def ranked_by_hand(rows, least, top):
    """``rows`` are (lang, text) pairs; the result has a dictionary of columns per phrase."""
    words, out = {}, []
    for lang, text in rows:
        counts = words.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(own[i:i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    for lang, f in words.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        known = {phrase: count for phrase, count in f.items() if len(phrase) > 1 and count >= least}
        longest = Counter()
        for phrase, count in known.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    longest[part] = max(longest[part], count)
        found = []
        for phrase, a in known.items():
            if phrase in longest and 100 * longest[phrase] >= 50 * a:
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def frame(spark, rows):
    """Texts by language; the other columns carry names that the operator also uses."""
    return spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, a int, phrase string")


@pytest.mark.parametrize("block, top", [(1 << 20, 2_000), (300, 7)])
def test_phrases_are_those_of_a_full_count(spark, monkeypatch, block, top):
    """Small blocks cut texts anywhere, and every word is common enough to split its stripes."""
    monkeypatch.setattr(collocations, "BLOCK", block)
    draw = random.Random(4)
    parts = ["the", "of the", "New York", "new york city", "Ünï", "a", "b", "c", ".", ", ", "\n", "\t", "  ", "in spite of", "\x1f", "中文"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(parts, k=draw.randint(0, 60)))) for _ in range(200)]
    rows += [("en", None), ("fr", ""), ("fr", "only once"), ("en", "the end " * 3_000), rows[0], rows[0]]
    docs = frame(spark, rows).repartition(3)
    found = sorted(tuple(r) for r in collocations.rank_phrases(docs, top=top).collect())
    assert found == ranked_by_hand(rows, 10, top)


def test_no_texts_have_no_phrases(spark):
    assert collocations.rank_phrases(frame(spark, [])).collect() == []
    assert collocations.rank_phrases(frame(spark, [("en", None), (None, " . ")])).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    a, left, right = 98_765_432_109, 99_999_999_999, 98_765_432_111
    row = spark.range(1).select(collocations.strength(F.lit(a), F.lit(left), F.lit(right))).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_long_texts_are_cut_between_words(monkeypatch):
    text = ("one two,three\tFour" * 3 + " five\n" * 9 + "x" * 50).encode()
    whole = [word for part in collocations.words_of(text) for word in part]
    monkeypatch.setattr(collocations, "BLOCK", 7)
    parts = list(collocations.words_of(text))
    assert len(parts) > 5 and [word for part in parts for word in part] == whole
