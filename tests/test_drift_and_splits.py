"""Drift statistics against numpy brute force; split, fold and sample laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.operators import drift, sampling


def _stacked(spark, base, cur, kind="numeric"):
    rows = ([("baseline", "f", kind, float(v) if kind == "numeric" else None,
              None if kind == "numeric" else v) for v in base]
            + [("current", "f", kind, float(v) if kind == "numeric" else None,
                None if kind == "numeric" else v) for v in cur])
    return spark.createDataFrame(rows, "side string, field string, kind string, num double, text string")


def test_ks_and_wasserstein_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = np.round(rng.normal(0, 1, 300), 2)
    cur = np.round(rng.normal(0.3, 1.2, 200), 2)
    st = _stacked(spark, base, cur)
    ks = drift.ks_tests(st).first()
    grid = np.unique(np.concatenate([base, cur]))
    fb = np.searchsorted(np.sort(base), grid, side="right") / len(base)
    fc = np.searchsorted(np.sort(cur), grid, side="right") / len(cur)
    assert ks["statistic"] == pytest.approx(np.abs(fb - fc).max())
    w = (np.abs(fb - fc)[:-1] * np.diff(grid)).sum() / base.std()
    dist = drift.drift_distances(st).first()
    assert dist["method"] == "wasserstein" and dist["score"] == pytest.approx(w, rel=1e-9)


def test_jensen_shannon_for_categories(spark):
    st = _stacked(spark, ["a"] * 6 + ["b"] * 4, ["a"] * 2 + ["b"] * 6 + ["c"] * 2, kind="string")
    got = drift.drift_distances(st).first()
    p = np.array([0.6, 0.4, 0.0])
    q = np.array([0.2, 0.6, 0.2])
    m = (p + q) / 2
    def kl(a):
        return np.sum([x * math.log(x / y) for x, y in zip(a, m) if x > 0])
    assert got["method"] == "jensen_shannon"
    assert got["score"] == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2))


def test_stratified_split_and_folds(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long")
    split = sampling.stratified_split(df)
    counts = {(r["TARGET"], r["split"]): r["count"] for r in split.groupBy("TARGET", "split").count().collect()}
    pos, neg = 142, 858
    assert counts[(1, "test")] == math.ceil(0.2 * pos) and counts[(0, "test")] == math.ceil(0.2 * neg)
    again = sampling.stratified_split(df.repartition(7).orderBy(F.rand(1)))
    assert sorted(split.collect()) == sorted(again.collect())
    folds = sampling.stratified_folds(df).groupBy("TARGET", "fold").count().collect()
    by_class = {}
    for r in folds:
        by_class.setdefault(r["TARGET"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 3 for v in by_class.values())


def test_sample_n_exact_size_and_repeatable(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(2500)], "SK_ID_CURR long, TARGET long")
    a = sampling.sample_n(df, 1000).collect()
    b = sampling.sample_n(df.repartition(3), 1000).collect()
    assert len(a) == 1000 and sorted(a) == sorted(b)
    assert sampling.sample_n(df.limit(10), 1000).count() == 10


def test_drift_tests_read_their_rows_once(spark):
    """Rows come from parsed and checked requests, which cost much more than the tests."""
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [("baseline" if i % 3 else "current", field, kind, float(i % 7) if kind == "numeric" else None,
             None if kind == "numeric" else "xyz"[i % values])
            for i in range(60) for field, kind, values in (("n", "numeric", 0), ("two", "string", 2), ("three", "string", 3))]
    schema = "side string, field string, kind string, num double, text string"
    tests = drift.drift_tests(spark.createDataFrame(rows, schema).mapInPandas(watched, schema))
    assert {r["field"]: r["test"] for r in tests.collect()} == {"n": "ks", "two": "z", "three": "chi_square"}
    assert drift.drift_share(tests).first()["fields_tested"] == 3
    assert seen.value == len(rows)
