"""Statistics queries against numpy computations on the same applicants."""

import math
import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendscope.functions.distributions import chi2_upper, f_upper, t_two_sided
from lendscope.functions.matrices import whole_groups
from lendscope.operators import correlation
from lendscope.plans import audit

STRINGS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
           "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
           "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE"]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data(request):
    folder = request.getfixturevalue(request.param)
    app = pd.read_parquet(os.path.join(folder, "application.parquet")).drop_duplicates("SK_ID_CURR")
    return folder, app


def _numeric(app):
    return [c for c in app.columns if app[c].dtype.kind in "if" and c not in ("SK_ID_CURR", "TARGET")]


def test_welch(spark, data):
    folder, app = data
    got = {r["variable"]: r for r in audit.welch_ttest(spark, folder).collect()}
    for c in _numeric(app):
        d = app[[c, "TARGET"]].dropna()
        a = d.loc[d.TARGET == 0, c].astype(float)
        b = d.loc[d.TARGET == 1, c].astype(float)
        r = got[c]
        assert r["n0"] == len(a) and r["n1"] == len(b)
        va, vb = (a.var(ddof=1), b.var(ddof=1)) if len(a) > 1 and len(b) > 1 else (np.nan, np.nan)
        if len(a) < 2 or len(b) < 2 or (va == 0 and vb == 0):
            assert r["t_stat"] is None
            continue
        se = va / len(a) + vb / len(b)
        t = (a.mean() - b.mean()) / math.sqrt(se)
        df = se ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
        assert r["t_stat"] == pytest.approx(t, rel=1e-9)
        assert r["df"] == pytest.approx(df, rel=1e-9)
        assert r["p_value"] == pytest.approx(t_two_sided([t], [df])[0], rel=1e-9, abs=1e-300)


def test_pearson(spark, data):
    folder, app = data
    got = {r["variable"]: r for r in audit.pearson_test(spark, folder).collect()}
    for c in _numeric(app):
        d = app[[c, "TARGET"]].dropna().astype(float)
        r = got[c]
        assert r["n"] == len(d)
        if len(d) < 3 or d[c].std() == 0 or d.TARGET.std() == 0:
            assert r["r"] is None
            continue
        rho = np.corrcoef(d[c], d.TARGET)[0, 1]
        assert r["r"] == pytest.approx(rho, abs=1e-9)


def test_anova_and_chi_square(spark, data):
    folder, app = data
    anova = {r["variable"]: r for r in audit.anova_oneway(spark, folder).collect()}
    chi = {r["variable"]: r for r in audit.chi_square(spark, folder).collect()}
    for c in STRINGS:
        d = app[[c, "AMT_INCOME_TOTAL"]].dropna()
        groups = [g.AMT_INCOME_TOTAL.astype(float).values for _, g in d.groupby(c)]
        k, n = len(groups), sum(len(g) for g in groups)
        if c in anova:
            grand = np.concatenate(groups).mean() if n else 0
            ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
            ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
            r = anova[c]
            assert r["groups"] == k and r["n"] == n
            if k >= 2 and n > k and ssw > 0:
                f = (ssb / (k - 1)) / (ssw / (n - k))
                assert r["f_stat"] == pytest.approx(f, rel=1e-9)
                assert r["p_value"] == pytest.approx(f_upper([f], [k - 1], [n - k])[0], rel=1e-7, abs=1e-300)
        t = pd.crosstab(app[c].dropna(), app.loc[app[c].notna(), "TARGET"]).values.astype(float)
        if t.size == 0:
            continue
        e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
        dof = (t.shape[0] - 1) * (t.shape[1] - 1)
        gap = np.abs(t - e)
        if dof == 1:
            gap = gap - np.minimum(0.5, gap)
        stat = 0.0 if dof == 0 else float((gap ** 2 / e).sum())
        r = chi[c]
        assert r["df"] == dof and r["chi2"] == pytest.approx(stat, rel=1e-9, abs=1e-12)
        if dof > 0:
            assert r["p_value"] == pytest.approx(chi2_upper([stat], [dof])[0], rel=1e-7, abs=1e-300)


def test_density_by_class(spark, data):
    folder, app = data
    got = audit.density_by_class(spark, folder).toPandas()
    d = app[["TARGET", "EXT_SOURCE_2"]].dropna()
    d = d[d.TARGET.isin([0, 1])]
    lo, hi = d.EXT_SOURCE_2.min(), d.EXT_SOURCE_2.max()
    grid = lo + np.arange(200) * (hi - lo) / 199
    for cls in (0, 1):
        x = d.loc[d.TARGET == cls, "EXT_SOURCE_2"].values
        rows = got[got.TARGET == cls].sort_values("j")
        if len(x) < 2 or x.std(ddof=1) == 0:
            assert len(rows) == 0
            continue
        h = x.std(ddof=1) * len(x) ** (-0.2)
        want = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert np.allclose(rows.density.values, want, rtol=1e-9)
        assert np.allclose(rows.x.values, grid, rtol=1e-12)


def test_approximate_rank_correlation_of_rare_and_missing_values(spark):
    """Rare flags, a value that only few complete rows share, and constants, against the exact matrix."""
    draw = random.Random(6)
    rows = []
    for i in range(20_000):
        x = draw.gauss(0, 1)
        rare = 1.0 if i % 5000 == 7 else 0.0
        few = draw.random() if i < 300 else None
        rows.append((x, x + draw.gauss(0, 1), rare, rare, few, few and few ** 2 + x / 1e9, 3.0, draw.random() * 1e-3 if i < 40 else float(i)))
    cols = ["x", "y", "flag", "same_flag", "few", "few_too", "constant", "late"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    exact = {(r.variable_a, r.variable_b): (r.n, r.rho) for r in correlation.spearman_matrix(df, cols).collect()}
    found = {(r.variable_a, r.variable_b): (r.n, r.rho) for r in correlation.spearman_matrix_approx(df, cols, buckets=256).collect()}
    assert found.keys() == exact.keys() and found["flag", "same_flag"][1] == pytest.approx(1.0)
    for pair, (n, rho) in exact.items():
        assert found[pair][0] == n and (found[pair][1] is None) == (rho is None), pair
        assert rho is None or abs(found[pair][1] - rho) <= 0.01, pair


def test_feature_rankings_order_the_named_statistics(spark, sf001):
    shape = audit.shape_moments(spark, sf001).collect()
    values = {"iv": [(r.variable, r.iv) for r in audit.information_value(spark, sf001).collect()],
              "kurtosis": [(r.variable, r.kurtosis_corrected) for r in shape],
              "skewness": [(r.variable, r.skewness_corrected) for r in shape],
              "numeric_significance": [(r.variable, r.p_value) for r in audit.welch_ttest(spark, sf001).collect()],
              "category_significance": [(r.variable, r.p_value) for r in audit.chi_square(spark, sf001).collect()]}
    found = {}
    for r in audit.feature_rankings(spark, sf001).orderBy("ranking", "rank").collect():
        found.setdefault(r.ranking, []).append((r.rank, r.variable))
    assert found.keys() == values.keys()
    for name, (size, highest_first) in audit.RANKINGS.items():
        rows = sorted((float(f"{-value if highest_first else value:.8e}"), variable) for variable, value in values[name] if value is not None)
        assert found[name] == [(rank, variable) for rank, (_, variable) in enumerate(rows[:size], 1)]


def test_rank_correlation_ranks_columns_once_for_all_partners(spark):
    draw = np.random.default_rng(3)
    values = draw.integers(0, 40, (3000, 6)).astype(float)
    values[:, 1] += values[:, 0]
    values[draw.random(3000) < 0.3, 2:4] = np.nan  # both missing in the same rows
    values[draw.random(3000) < 0.6, 4] = np.nan
    values[:, 5] = 7
    names = [f"c{i}" for i in range(6)]
    frame = pd.DataFrame(values, columns=names)
    rows = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), ", ".join(f"{n} double" for n in names))
    found = {(r.variable_a, r.variable_b): r for r in correlation.spearman_matrix(rows, names).collect()}
    assert len(found) == 15
    for (a, b), r in found.items():
        both = frame[[a, b]].dropna()
        assert r.n == len(both)
        if "c5" in (a, b):
            assert r.rho is None
        else:
            assert r.rho == pytest.approx(abs(both[a].rank().corr(both[b].rank())), abs=1e-12)
    assert correlation._partner_sets(rows, 6) == [0, 0, 1, 1, 2, 0]


def test_rank_correlation_never_broadcasts_its_rows(spark):
    """Rows unfolded by column are many times larger than their source, so the driver must not gather them."""
    names = [f"c{i}" for i in range(8)]
    rows = spark.range(30_000).select(*[((F.col("id") * (i + 3)) % 11).cast("double").alias(c) for i, c in enumerate(names)])
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "2m")
    try:
        found = correlation.spearman_matrix(rows, names).collect()
    finally:
        spark.conf.set(limit, before)
    assert len(found) == 28 and all(r.n == 30_000 for r in found)


def test_groups_stay_whole_across_batches():
    batches = [pa.RecordBatch.from_pydict({"key": keys}) for keys in ([1, 1, 2], [], [2, 2], [2, 3], [4])]
    assert [b.column(0).to_pylist() for b in whole_groups(iter(batches))] == [[1, 1], [2, 2, 2, 2], [3], [4]]
    assert list(whole_groups(iter([]))) == []
