"""Model laws: attribution additivity, reproducible scoring, cluster features."""

import math
import random
import threading
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.operators import models, unsupervised
from lendscope.plans import modeling
from lendscope.session import dealt_out
from lendscope.sources.tables import KEY


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modeling.trained(spark, sf001)


def test_attributions_add_up_to_log_odds(spark, sf001, trained):
    attr = modeling.tree_attributions(spark, sf001)
    scores = modeling.score_applicants(spark, sf001)
    check = (attr.groupBy("SK_ID_CURR").agg((F.sum("contribution") + F.first("base_value")).alias("s"),
                                            F.countDistinct("base_value").alias("bases"))
             .join(scores, "SK_ID_CURR")
             .select(F.max(F.abs(F.col("s") - F.log(F.col("p") / (1 - F.col("p"))))).alias("err"),
                     F.max("bases").alias("bases"), F.count(F.lit(1)).alias("n")).first())
    assert check["err"] < 1e-6 and check["bases"] == 1
    assert check["n"] == trained.enriched.count()


def test_unused_features_have_zero_attribution(spark, sf001, trained):
    trees = models.load_trees(spark, trained.champion_path)
    used = {int(f) for t in trees.trees for f in t["feature"] if f >= 0}
    unused = [n for i, n in enumerate(trained.model_names) if i not in used]
    if unused:
        attr = modeling.tree_attributions(spark, sf001).where(F.col("feature").isin(unused))
        assert attr.agg(F.max(F.abs("contribution"))).first()[0] == 0.0


def test_scores_reload_and_do_not_depend_on_partitioning(spark, sf001, trained):
    model = models.load_model(trained.champion_path)
    a = models.predict(model, trained.enriched, keep=("SK_ID_CURR",))
    b = models.predict(model, trained.enriched.repartition(5), keep=("SK_ID_CURR",))
    diff = a.join(b.withColumnRenamed("p", "q"), "SK_ID_CURR").agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert diff == 0.0
    p = a.agg(F.min("p"), F.max("p")).first()
    assert 0.0 <= p[0] and p[1] <= 1.0


@pytest.mark.parametrize("name", ["forest", "gbt_shallow"])
def test_every_kind_of_learner_explains_its_log_odds(spark, trained, tmp_path, name):
    params = dict(models.CANDIDATES)[name]
    params = {**params, **{size: 15 for size in ("numTrees", "maxIter") if size in params}}
    models.fit_trees(trained.enriched, params).save(str(tmp_path / "model"))
    scores = models.predict(models.load_model(str(tmp_path / "model")), trained.enriched)
    rows = (models.attributions(trained.enriched, models.load_trees(spark, str(tmp_path / "model")), trained.model_names)
            .groupBy("SK_ID_CURR").agg((F.sum("contribution") + F.first("base_value")).alias("total")).join(scores, "SK_ID_CURR"))
    assert rows.agg(F.max(F.abs(F.col("total") - F.log(F.col("p") / (1 - F.col("p")))))).first()[0] < 1e-6


def test_leaderboard_has_one_champion(spark, sf001, trained):
    rows = modeling.train_champion(spark, sf001).collect()
    assert sum(r["champion"] for r in rows) == 1
    for r in rows:
        assert math.isclose(r["gini"], 2 * r["auc"] - 1, abs_tol=1e-12)
    best = max(r["auc"] for r in rows)
    assert [r for r in rows if r["champion"]][0]["auc"] == best


def test_reason_codes_are_the_largest_contributions(spark, sf001, trained):
    own = {}
    for r in modeling.tree_attributions(spark, sf001).collect():
        own.setdefault(r["SK_ID_CURR"], []).append((-r["contribution"], r["feature"]))
    codes = modeling.reason_codes(spark, sf001).collect()
    assert len(codes) == len(own)
    for r in codes:
        assert [(-d["shap_impact"], d["feature"]) for d in r["top_risk_drivers"]] == sorted(own[r["SK_ID_CURR"]])[:5]


def test_cluster_feature_laws(spark, sf001, trained):
    cf = modeling.cluster_features(spark, sf001)
    dist = F.array(*[F.col(c) for c in modeling.KM_COLUMNS])
    bad = cf.where((F.array_position(dist, F.array_min(dist)) - 1 != F.col("KM_CLUSTER_ID"))
                   | ((F.col("HDBSCAN_CLUSTER_ID") == -1) != (F.col("HDBSCAN_PROB") == 0))).count()
    assert bad == 0
    summary = modeling.cluster_summary(spark, sf001).first()
    assert 0.0 <= summary["noise_share"] <= 1.0
    sizes = modeling.kmeans_personas(spark, sf001).collect()
    assert len(sizes) == unsupervised.PERSONAS and all(r["size"] > 0 for r in sizes)
    assert sum(r["size"] for r in sizes) == trained.app_matrix.count()


def test_pca_passes_variance_target(spark, sf001):
    rows = modeling.pca_by_variance(spark, sf001).orderBy("component").collect()
    assert rows[-1]["cumulative_ratio"] > 0.8
    assert len(rows) == 1 or rows[-2]["cumulative_ratio"] <= 0.8


def grown(draw, features, depth, cover=100.0):
    """A random tree as nested lists: a leaf's value, or feature, threshold, left, right; each with its cover."""
    if depth == 0 or draw.random() < 0.2:
        return cover, draw.uniform(-1, 1)
    left = cover * draw.uniform(0.1, 0.9)
    return cover, draw.randrange(features), draw.random(), grown(draw, features, depth - 1, left), grown(draw, features, depth - 1, cover - left)


def as_table(tree):
    t = {k: [] for k in ("left", "right", "feature", "threshold", "value", "cover")}

    def add(node):
        i = len(t["left"])
        leaf = len(node) == 2
        for name, value in zip(t, (-1, -1, -1 if leaf else node[1], 0.0 if leaf else node[2], node[1] if leaf else 0.0, node[0])):
            t[name].append(value)
        if not leaf:
            t["left"][i] = add(node[3])
            t["right"][i] = add(node[4])
        return i
    return {"root": add(tree), **{name: np.array(values) for name, values in t.items()}}


def payment(node, row, known):
    """The tree's answer if only the features in ``known`` can be seen."""
    if len(node) == 2:
        return node[1]
    cover, feature, threshold, left, right = node
    if feature in known:
        return payment(left if row[feature] <= threshold else right, row, known)
    return (left[0] * payment(left, row, known) + right[0] * payment(right, row, known)) / cover


@pytest.mark.parametrize("seed", range(6))
def test_attributions_are_shapley_values_over_all_subsets(seed):
    draw, n = random.Random(seed), 5
    tree = grown(draw, n, 6)
    table = as_table(tree)
    rows = np.array([[draw.random() for _ in range(n)] for _ in range(5)])
    found = np.zeros((5, n))
    models.add_shapley(table, rows, found, 1.0)
    assert models.expected_value(table) == pytest.approx(payment(tree, None, set()))
    for row, own in zip(rows, found):
        for i in range(n):
            others = [j for j in range(n) if j != i]
            want = sum((payment(tree, row, {*known, i}) - payment(tree, row, set(known))) / (n * math.comb(n - 1, size))
                       for size in range(n) for known in combinations(others, size))
            assert own[i] == pytest.approx(want, abs=1e-12)


def test_candidates_are_fitted_side_by_side(spark, monkeypatch):
    """Each fit waits until all have begun."""
    begun = threading.Barrier(len(models.CANDIDATES), timeout=60)
    monkeypatch.setattr(models, "fit_trees", lambda rows, params, seed: begun.wait())
    monkeypatch.setattr(models, "predict", lambda model, rows: rows)
    monkeypatch.setattr(models, "evaluate", lambda rows, name: spark.createDataFrame(
        [(name, 0.5 + len(name) % 8 / 10, 0.0, 0.0, 0.0, 0.0)], "model_name string, auc double, gini double, ks double, pr_auc double, brier double"))
    rows, champion, _ = models.train_candidates(spark.range(3), spark.range(3))
    assert [r[0] for r in rows] == [name for name, _ in models.CANDIDATES]
    assert champion == "forest"


def test_starts_of_k_means_share_their_passes(spark):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(10 * c, 1, (200, 3)) for c in range(4)])
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "v array<double>")
    fits = [x[[0, 250, 500]], x[[10, 700]]]
    for centres, sums in zip(fits, unsupervised.assigned_sums(rows, "v", fits)):
        far = ((x[:, None] - centres) ** 2).sum(axis=2)
        for c in range(len(centres)):
            own = far.argmin(axis=1) == c
            assert sums[c] == pytest.approx([*x[own].sum(axis=0), own.sum(), far[own, c].sum()])
    found = unsupervised.fit_personas(rows, "v", k=4, starts=3)
    assert sorted(c[0] for c in found.centres) == pytest.approx([x[200 * c:200 * c + 200, 0].mean() for c in range(4)])


def test_dense_cells_connect_by_sides_and_corners():
    cells = [[0, 0, 0, 0, 0], [1, 1, 1, 1, 1], [1, 1, 1, 1, 2], [3, 1, 1, 1, 2], [7, 7, 7, 7, 7], [7, 7, 7, 7, 6]]
    assert unsupervised.connected_labels(cells, [5, -3, 9, 4, 8, 2]) == [-3, -3, -3, 4, 2, 2]


def test_a_fit_gets_partitions_enough(spark):
    rows = spark.range(9_000).withColumnRenamed("id", KEY).coalesce(1)
    dealt = dealt_out(rows, KEY)
    assert dealt.rdd.getNumPartitions() == 3 and sorted(r[0] for r in dealt.collect()) == list(range(9_000))
    assert dealt_out(rows.where(f"{KEY} < 4000"), KEY).rdd.getNumPartitions() == 1


def test_drivers_are_worked_out_once(spark, monkeypatch):
    fitted, asked = modeling.Fitted("", *[None] * 9), []
    monkeypatch.setattr(modeling, "trained", lambda *_: fitted)
    monkeypatch.setattr(models, "load_trees", lambda *_: None)
    monkeypatch.setattr(models, "top_drivers", lambda *_: asked.append(1) or spark.createDataFrame(
        [(1, [("age", 0.5), ("income", 0.2)])], f"{KEY} long, top_risk_drivers array<struct<feature:string,shap_impact:double>>"))
    assert modeling.reason_codes(spark, "").count() == 1
    assert modeling.reason_query(spark, "").first()["query"].endswith("age, income")
    assert len(asked) == 1
