"""Contracts, replays and read-outs of the request stream against plain loops over its rows."""

import json
import os
import tempfile
from statistics import mean

import pandas as pd
import pytest
from lendscope.operators import decisions
from lendscope.streaming import contracts
from lendscope.streaming.requests import NUMERIC_REQUEST_FIELDS, REQUEST_FEATURES


def failures_by_hand(table, payloads):
    out = {}
    for field in REQUEST_FEATURES:
        column, numeric = table[field], field in NUMERIC_REQUEST_FIELDS
        rules = {"present": None, "type": None, **({} if column.isna().any() else {"not_null": None}),
                 **({"min": float(column.min()), "max": float(column.max())} if numeric and column.notna().any() else {})}
        for rule, bound in rules.items():
            broken = 0
            for features in payloads:
                value = features.get(field)
                typed = isinstance(value, (int, float)) and not isinstance(value, bool) if numeric else isinstance(value, str)
                broken += {"present": field not in features, "not_null": field in features and value is None,
                           "type": value is not None and not typed, "min": typed and bound is not None and value < bound,
                           "max": typed and bound is not None and value > bound}[rule]
            out[field, rule] = (bound, broken, broken == 0)
    return out


def test_each_defect_breaks_only_its_own_rule(spark):
    """The payloads are made up: good, missing, null, of the wrong type, too small, too large."""
    table = spark.createDataFrame([(1.0, "x", None), (5.0, "y", 2)], "n double, s string, maybe int")
    contract = contracts.freeze_contract(table, ["n", "s", "maybe"])
    payloads = ['{"n": 1, "s": "z", "maybe": null}', '{"s": "", "maybe": 2}', '{"n": null, "s": null, "maybe": 2}',
                '{"n": "3", "s": 3, "maybe": true}', '{"n": 0.5, "s": "x", "maybe": 2}', '{"n": 1e9, "s": "x", "maybe": 3}']
    rows = spark.createDataFrame([(f'{{"features": {p}}}',) for p in payloads] + [("[1]",), ('{"features": []}',), (None,)], "payload string")
    found = {(r.field, r.rule): r.failures for r in contracts.enforce_contract(rows, contract).collect()}
    assert found == {("n", "present"): 1, ("n", "not_null"): 1, ("n", "type"): 1, ("n", "min"): 1, ("n", "max"): 1,
                     ("s", "present"): 0, ("s", "not_null"): 1, ("s", "type"): 1,
                     ("maybe", "present"): 0, ("maybe", "type"): 1, ("maybe", "min"): 0, ("maybe", "max"): 1}


def verdict_by_hand(p, strategy):
    score = int((1 - p) * 1000)
    limits = {"A": (700, 400), "B": (650, 350) if p <= 0.05 else (700, 400) if p <= 0.15 else (750, 450)}[strategy]
    return "APPROVE" if score > limits[0] else "MANUAL REVIEW" if score >= limits[1] else "DECLINE"


def test_known_scores_across_hours_and_ties(spark):
    at = "2026-03-01 %s"
    scores = spark.createDataFrame([(1, "a", at % "10:15:00", 0.1), (1, "b", at % "10:15:00", None), (1, "a", at % "12:00:00", 0.3),
                                    (2, "a", at % "23:00:00", 0.2)], "SK_ID_CURR long, model_version string, t string, probability double")
    scores = scores.selectExpr("SK_ID_CURR", "model_version", "timestamp(t) scored_at", "probability")
    times = {"early": (1, "10:14:59"), "tie": (1, "10:15:00"), "next": (1, "11:00:00"), "on time": (1, "12:00:00"), "late": (1, "15:30:00"), "none": (2, "22:59:59"), "new": (3, "12:00:00")}
    rows = spark.createDataFrame([(name, client, at % t) for name, (client, t) in times.items()], "name string, client_id long, t string")
    found = decisions.known_scores(rows.selectExpr("name", "client_id", "timestamp(t) timestamp"), scores).collect()
    assert {r.name: r.known and (r.known.model_version, r.known.probability) for r in found} == {
        "early": None, "tie": ("b", None), "next": ("b", None), "on time": ("a", 0.3), "late": ("a", 0.3), "none": None, "new": None}
