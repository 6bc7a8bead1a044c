"""The request stream: contract checks, restart and replay safety, stream equals batch."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.streaming import requests as rq

NUMERIC = set(rq.NUMERIC_REQUEST_FIELDS)


def python_reason(payload, row_id):
    """Independent reading of the request rules in plain Python."""
    try:
        doc = json.loads(payload)
    except (ValueError, TypeError):
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "malformed_json", None
    pid = doc.get("SK_ID_CURR")
    pid = pid if isinstance(pid, int) and not isinstance(pid, bool) else None
    resolved = pid if pid is not None else row_id
    if resolved is None:
        return "missing_id", None
    if pid is not None and row_id is not None and pid != row_id:
        return "id_mismatch", resolved
    feats = doc.get("features")
    if not isinstance(feats, dict):
        return "missing_features", resolved
    for f in NUMERIC:
        v = feats.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "bad_type", resolved
    inc = feats.get("AMT_INCOME_TOTAL")
    if isinstance(inc, (int, float)) and inc < 0:
        return "negative_income", resolved
    return None, resolved


@pytest.fixture(scope="module")
def stream_run(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return rq.run_request_stream(spark, sf001, os.path.join(out, "stream"))


def test_validation_matches_python_reading(spark, sf001, stream_run):
    raw = pd.read_parquet(os.path.join(sf001, "appraisal_requests.parquet"))
    first = raw.sort_values("received_at").groupby("request_id", as_index=False).first()
    want = {}
    for r in first.itertuples():
        row_id = None if pd.isna(r.SK_ID_CURR) else int(r.SK_ID_CURR)
        want[r.request_id] = python_reason(r.payload, row_id)
    got = {r["request_id"]: (r["reason"], r["SK_ID_CURR"]) for r in rq.validated_view(stream_run).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if got[k][0] != want[k][0]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]


def test_restart_and_replay_add_nothing(spark, sf001, stream_run):
    before = rq.log_view(stream_run).orderBy("request_id").collect()
    # Same checkpoint: a restart finds nothing new to process. A new one replays everything.
    for checkpoint in (None, f"{stream_run.root}/_again"):
        again = rq.run_request_stream(spark, sf001, stream_run.root, checkpoint)
        after = rq.log_view(again).orderBy("request_id").collect()
        assert before == after
    ids = [r["request_id"] for r in after]
    assert len(ids) == len(set(ids))
    assert len({r["id"] for r in after}) == len(after)


def test_counters_sum_to_decisions(spark, stream_run):
    decided = rq.decisions_view(stream_run)
    total = rq.counters_view(stream_run).agg(F.sum("decisions")).first()[0]
    assert total == decided.count() == decided.select("request_id").distinct().count()
    hourly = rq.hourly_view(stream_run).agg(F.sum("decisions")).first()[0]
    assert hourly == total


VIEWS = [rq.validated_view, rq.dedup_view, rq.decisions_view, rq.log_view, rq.counters_view, rq.hourly_view]


@pytest.fixture(scope="module")
def one_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return rq.run_request_stream(spark, sf001, os.path.join(out, "whole"))


@pytest.mark.parametrize("latest_first", [False, True])
def test_files_in_any_order_give_the_answers_of_one_batch(spark, sf001, one_batch, tmp_path_factory, latest_first):
    raw = pd.read_parquet(os.path.join(sf001, "appraisal_requests.parquet")).sort_values("received_at", ascending=not latest_first)
    raw["SK_ID_CURR"] = raw["SK_ID_CURR"].astype("Int64")
    assert raw.drop_duplicates(["request_id", "received_at"])["request_id"].duplicated().any()
    src = tmp_path_factory.mktemp("requests")
    folder = src / "appraisal_requests.parquet"
    folder.mkdir()
    for i, k in enumerate(range(0, len(raw), 97)):
        raw.iloc[k:k + 97].to_parquet(folder / f"part-{i:04d}.parquet")
        os.utime(folder / f"part-{i:04d}.parquet", (1_700_000_000 + i,) * 2)  # files are read oldest first
    for t in ["application", "score_snapshots"]:
        os.symlink(os.path.join(sf001, f"{t}.parquet"), src / f"{t}.parquet")
    out = rq.run_request_stream(spark, str(src), str(src / "out"), files_per_trigger=1)
    assert out.read("answers", rq.ANSWERS).select("batch").distinct().count() > 1
    for view in VIEWS:
        assert sorted(map(repr, view(out).collect())) == sorted(map(repr, view(one_batch).collect()))
    many, one = (rq.latency_view(x).orderBy("le").collect() for x in (out, one_batch))
    assert [r[:2] for r in many] == [r[:2] for r in one] and many[0][2] == pytest.approx(one[0][2])
