"""Secrets by rule against plain patterns, and learned ones on held-out texts. All secrets are made up."""

import hashlib
import random
import re

import numpy as np

from lendscope.llm import secret_scan

WORDS = ["the", "loan", "was", "repaid", "Donaudampfschifffahrt", "responsibilities", "and", "mail", "a"]


def rules_by_hand(text):
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for m in re.finditer("AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 16:
            found.append((m.start(), 1, f"access:{m.start()}:{m.end()}"))
    for m in re.finditer("[0-9a-f]+", text):
        if len(m[0]) >= 32:
            found.append((m.start(), 2, f"hex:{m.start()}:{m.end()}"))
    return [said for *_, said in sorted(found)]


def made_up(draw, characters="0123456789abcdef", n=40):
    return "".join(draw.choices(characters, k=n))


def test_rules_find_what_plain_patterns_find(frame, odd):
    draw = random.Random(3)
    parts = ["password", "PassWD", "secret", "token", "toKen", "api_key", "APIKEY", "'", '"', " ", "  ", "=", ":", "abcdefgh", "x.y-z/1+2",
             "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "K", "ſecret", "\n"]
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    rows += [(i, "".join(draw.choices(parts, k=draw.randint(1, 30)))) for i in range(100, 1500)]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(frame(rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        base, row = rules_by_hand(text or ""), found[i]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [said for said in row.spans.split(",") if said and not said.startswith("learned")] == base
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(said.startswith(kind) for said in base) for kind in ("assign", "access", "hex"))


def test_network_adds_secrets_that_no_rule_names(spark, frame):
    """Upper-case keys without a name are left to the network, which learns from other findings."""
    draw = random.Random(8)
    rows = []
    for i in range(600):
        words = draw.choices(WORDS, k=30)
        if i % 3 == 0:
            words[draw.randrange(30)] = f'token = "{made_up(draw)}"'
        if i % 3 == 1:
            words[draw.randrange(30)] = made_up(draw, "0123456789", 16)  # a card number is no secret of this kind
        rows.append((i, " ".join(words)))
    findings = spark.createDataFrame([(x["before"], x["value"], x["after"], x["label"]) for _, text in rows
                                      for x in secret_scan.candidates(text, secret_scan.by_rules(text))],
                                     "before string, value string, after string, label int")
    hidden = {i: made_up(draw).upper() for i in range(1000, 1060)}
    rows += [(i, f"the loan was repaid {key} and mail") for i, key in hidden.items()]
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(frame(rows), findings).collect()}
    assert sum(found[i] == "learned:20:60" for i in hidden) >= 54
    assert sum("learned" in found[i] for i in range(600)) <= 6


def test_all_findings_count(spark):
    """Where nothing tells made-up secrets from the rest, their chance is their share of all findings."""
    draw = random.Random(5)
    rows = [("the loan ", made_up(draw), " and", int(i % 4 == 0)) for i in range(18_000)]
    findings = spark.createDataFrame(rows, "before string, value string, after string, label int")
    model = secret_scan.learn(findings, secret_scan.Settings(passes=1))
    totals = model["network"].totals(secret_scan.codes(*[[x[i] for x in rows[::20]] for i in range(3)]))
    assert abs(secret_scan.chance(model["slope"] * totals + model["offset"]).mean() - 0.25) < 0.04


def test_threshold_keeps_the_recall():
    draw = np.random.default_rng(1)
    labels = (draw.random(4000) < 0.3).astype(int)
    totals = draw.normal(2 * labels, 1)
    slope, offset, threshold = secret_scan.calibrate(totals, labels, 0.9)
    chance = secret_scan.chance(slope * totals + offset)
    assert 0.9 <= (chance[labels == 1] >= threshold).mean() < 0.91
    for low in np.arange(0, 1, 0.2):
        own = (chance >= low) & (chance < low + 0.2)
        assert abs(chance[own].mean() - labels[own].mean()) < 0.06


def test_very_long_runs_and_no_rows(frame, empty, nameless):
    assert secret_scan.scan_secrets(empty).collect() == []
    assert secret_scan.scan_secrets(nameless).count() == 4
    run = "0aB" * 50_000
    stretches = secret_scan.candidates(run, [])
    assert "".join(x["value"] for x in stretches) == run and max(len(x["value"]) for x in stretches) <= secret_scan.LONGEST
