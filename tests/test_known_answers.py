"""Small hand-built inputs with known answers, including boundary rows."""

import math

import pytest
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.functions.distributions import chi2_upper, t_two_sided
from lendscope.operators import correlation, decisions, encoding, fairness, significance, univariate


def _long(spark, values, label=None):
    rows = [("x", v, None if label is None else label[i]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "variable string, value double, TARGET long")


def test_shape_moments_example(spark):
    out = univariate.shape_moments(_long(spark, [1.0, 2.0, 3.0, 10.0])).first()
    assert out["skewness"] == pytest.approx(1.018234, abs=1e-6)
    assert out["kurtosis"] == pytest.approx(-0.7696, abs=1e-4)
    assert out["skewness_corrected"] == pytest.approx(1.763633, abs=1e-6)
    assert out["kurtosis_corrected"] == pytest.approx(3.228, abs=1e-3)


def test_exact_quantiles_interpolate(spark):
    q = ranks.exact_quantiles(_long(spark, [1.0, 2.0, 3.0, 10.0]), [0.0, 0.5, 0.99, 1.0], ranges=3)
    got = {r["q_index"]: r["quantile"] for r in q.collect()}
    assert got[0] == 1.0 and got[1] == 2.5 and got[3] == 10.0
    assert got[2] == pytest.approx(3 + 0.97 * 7)


def test_quantile_bins_right_closed(spark):
    long_df = _long(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    edges = ranks.quantile_edges(long_df, bins=2).first()["edges"]
    assert edges == [1.0, 3.0, 5.0]
    binned = long_df.crossJoin(spark.createDataFrame([(edges,)], "edges array<double>")) \
        .select("value", ranks.bin_of(F.col("value"), F.col("edges")).alias("b")).orderBy("value")
    assert [r["b"] for r in binned.collect()] == [0, 0, 0, 1, 1]


def test_auc_counts_ties_half(spark):
    # bad values 2, 3; good values 1, 2 -> pairs: (2>1), (2=2 half), (3>1), (3>2) = 3.5 / 4
    long_df = _long(spark, [2.0, 3.0, 1.0, 2.0], [1, 1, 0, 0])
    auc = univariate.univariate_auc(long_df).first()
    assert auc["auc"] == pytest.approx(0.875)
    assert auc["predictive_power"] == pytest.approx(0.375)


def test_auc_is_partition_independent(spark):
    vals = [float(i % 17) for i in range(300)]
    labels = [1 if (i * 7) % 5 == 0 else 0 for i in range(300)]
    a = univariate.univariate_auc(_long(spark, vals, labels)).first()["auc"]
    b = univariate.univariate_auc(_long(spark, vals, labels).repartition(7)).first()["auc"]
    one = ranks.auc_from_running(ranks.class_running(_long(spark, vals, labels), "TARGET", ranges=1)).first()
    assert a == pytest.approx(b) and a == pytest.approx(one["auc"])


def test_scorecard_example(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8), ("m", 0, 0.8)]
    df = spark.createDataFrame(rows, "model_version string, TARGET long, p double")
    r = decisions.scorecard(df).first()
    assert r["auc"] == pytest.approx(0.583333, abs=1e-6)
    assert r["gini"] == pytest.approx(0.166667, abs=1e-6)
    assert r["ks"] == pytest.approx(0.333333, abs=1e-6)
    assert r["pr_auc"] == pytest.approx(0.583333, abs=1e-6)
    assert r["brier"] == pytest.approx(0.2545, abs=1e-6)


def test_credit_score_and_verdicts(spark):
    df = spark.createDataFrame([(0.3,), (0.6,), (0.9,), (0.1514,), (0.55,), (0.7966,)], "p double")
    out = df.select("p", decisions.credit_score(F.col("p")).alias("s")).collect()
    assert [r["s"] for r in out] == [700, 400, 99, 848, 449, 203]
    scores = spark.createDataFrame([(399,), (400,), (700,), (701,)], "s int")
    v = [r[0] for r in scores.select(decisions.uniform_verdict(F.col("s"))).collect()]
    assert v == ["DECLINE", "MANUAL REVIEW", "MANUAL REVIEW", "APPROVE"]
    tier = spark.createDataFrame([(203, "high_risk")], "s int, seg string")
    assert tier.select(decisions.tiered_verdict(F.col("s"), F.col("seg"))).first()[0] == "DECLINE"


def test_md5_routing_examples(spark):
    ids = spark.createDataFrame([(100002,), (100003,), (100017,), (100036,)], "k long")
    out = ids.select(decisions.md5_bucket(F.col("k")).alias("b"), decisions.route_even(F.col("k")).alias("e"),
                     decisions.route_weighted(F.col("k")).alias("w")).collect()
    assert [r["b"] for r in out] == [73, 46, 3, 6]
    assert [r["e"] for r in out] == ["A", "B", "A", "B"]
    assert [r["w"] for r in out] == ["A", "A", "B", "B"]


def test_chi_square_example(spark):
    # Table [[10, 20], [30, 40]]: categories a/b by label 0/1.
    rows = [("v", "a", 0)] * 10 + [("v", "a", 1)] * 20 + [("v", "b", 0)] * 30 + [("v", "b", 1)] * 40
    df = spark.createDataFrame(rows, "variable string, category string, TARGET long")
    r = significance.chi_square(df).first()
    assert r["chi2"] == pytest.approx(0.446429, abs=1e-6)
    assert r["df"] == 1 and r["p_value"] == pytest.approx(0.504036, abs=1e-6)


def test_p_value_helpers():
    assert chi2_upper([0.446429], [1])[0] == pytest.approx(0.504036, abs=1e-6)
    assert t_two_sided([2.0], [10])[0] == pytest.approx(0.073388, abs=1e-6)


def test_spearman_pairwise_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, None), (4.0, 1.0), (5.0, 3.0)],
                               "a double, b double")
    r = correlation.spearman_matrix(df, ["a", "b"]).first()
    assert r["n"] == 3 and r["rho"] == pytest.approx(0.5)


def test_collinearity_walk_prefers_power():
    rows = correlation.collinearity_walk([("a", 0.1), ("b", 0.2), ("c", 0.05)],
                                         {("a", "b"): 0.9, ("a", "c"): 0.1, ("b", "c"): 0.95})
    assert rows == [("a", 0.1, False, "b"), ("b", 0.2, True, None), ("c", 0.05, False, "b")]


def test_equal_width_bands(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (None,)], "x double")
    b = df.select(fairness.equal_width_band(F.col("x"), F.lit(0.0), F.lit(10.0), 5).alias("b")).collect()
    assert [r["b"] for r in b] == [0, 0, 4, None]


def test_days_to_years_and_sentinels(spark):
    df = spark.createDataFrame([(-14610, 365243), (-10000, -365)], "b int, e int")
    out = df.select(encoding.years_birth(F.col("b")).alias("y"), encoding.years_employed(F.col("e")).alias("w")).collect()
    assert out[0]["y"] == pytest.approx(40.0) and out[0]["w"] is None
    assert out[1]["w"] == pytest.approx(365 / 365.25)


def test_sentinel_strings_exact(spark):
    df = spark.createDataFrame([("XNA", 365243.0), ("xna", 1.0), (" XNA", 2.0), ("XAP", None)],
                               "NAME_TYPE_SUITE string, DAYS_TERMINATION double")
    out = encoding.sentinel_to_null(df).collect()
    assert [r[0] for r in out] == [None, "xna", " XNA", None]
    assert out[0][1] is None and out[1][1] == 1.0


def test_align_features_rejects_name_clash(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "SK_ID_CURR long, `A B` double, A_B double")
    with pytest.raises(ValueError):
        encoding.align_features(df, ["A_B"])


def test_group_metrics_zero_positive_group(spark):
    rows = [(1, 0, 0.9, "g1"), (2, 0, 0.1, "g1"), (3, 1, 0.9, "g2"), (4, 0, 0.2, "g2")]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, p double, CODE_GENDER string")
    m = {r["group_value"]: r for r in fairness.group_metrics(df, ["CODE_GENDER"]).collect()}
    assert m["g1"]["recall"] == 0.0 and m["g1"]["false_negative_rate"] == 0.0
    assert m["g1"]["selection_rate"] == 0.5 and m["g2"]["recall"] == 1.0
    assert m[None]["n"] == 4 and math.isclose(m[None]["accuracy"], 0.75)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_spearman_matrix_matches_pandas_pairwise(spark, request, folder):
    import os

    import pandas as pd

    from lendscope.plans import audit

    data = request.getfixturevalue(folder)
    app = pd.read_parquet(os.path.join(data, "application.parquet")).drop_duplicates("SK_ID_CURR")
    cols = [c for c in app.columns if app[c].dtype.kind in "if" and c not in ("SK_ID_CURR", "TARGET")]
    want = app[cols].astype(float).corr(method="spearman").abs()
    got = audit.spearman_matrix(spark, data).toPandas()
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    for r in got.itertuples():
        w = want.loc[r.variable_a, r.variable_b]
        if pd.isna(w):
            assert pd.isna(r.rho)
        else:
            assert r.rho == pytest.approx(w, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_spearman_approx_within_stated_error(spark, request, folder):
    from lendscope.plans import audit

    data = request.getfixturevalue(folder)
    exact = {(r["variable_a"], r["variable_b"]): r for r in audit.spearman_matrix(spark, data).collect()}
    approx = audit.spearman_matrix_approx(spark, data).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["variable_a"], r["variable_b"])]
        assert r["n"] == e["n"]
        assert (r["rho"] is None) == (e["rho"] is None)
        if r["rho"] is not None:
            assert abs(r["rho"] - e["rho"]) <= 0.01


def test_monthly_history_and_roll_rates_known_answers(spark):
    from lendscope.operators import rollups
    people = spark.createDataFrame([(1,), (1,), (2,), (3,)], "SK_ID_CURR long")
    bureau = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (1, 12), (2, 20), (9, 90)], "SK_ID_CURR long, SK_ID_BUREAU long")
    months = [(10, 0, "C"), (10, -1, "1"), (10, -1, "1"), (10, -3, "X"), (11, -5, "X"), (11, -4, "new"), (77, 0, "0"), (77, -1, "0")]
    months = spark.createDataFrame(months, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    found = {r[0]: tuple(r)[1:] for r in rollups.monthly_bureau_history(people, bureau, months).collect()}
    assert found == {1: (3, 2, 5, -5, 0, {"C": 1, "1": 1, "X": 2, "new": 1}, pytest.approx(1 / 3)),
                     2: (1, 0, 0, None, None, {}, None), 3: (0, 0, 0, None, None, {}, None)}
    rates = {tuple(r) for r in rollups.arrears_roll_rates(months).collect()}
    assert rates == {("1", "C", 1, 1.0), ("X", "new", 1, 1.0), ("0", "0", 1, 1.0)}
