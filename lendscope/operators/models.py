"""Default models: class-weighted boosted trees, champion selection, tuning, attributions.

Learners are MLlib ``GBTClassifier`` variants (their probability is
``1 / (1 + exp(-2 * margin))``, so log-odds are additive over trees and exact
tree attributions exist). Attributions are path-dependent TreeSHAP
(Lundberg et al.) computed per Arrow batch in ``mapInPandas`` against the
saved trees, whose node table (bounded by trees x nodes) is the only state
shipped to the tasks.
"""

from __future__ import annotations

import math
import random
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.decisions import scorecard
from lendscope.session import side_by_side
from lendscope.sources.tables import KEY, LABEL

TreeModel = GBTClassificationModel | RandomForestClassificationModel

# Candidate learners compared for the champion, in listed order.
CANDIDATES = [
    ("forest", {"numTrees": 200, "maxDepth": 6, "minInstancesPerNode": 10, "subsamplingRate": 0.7}),
    ("gbt_shallow", {"maxIter": 60, "maxDepth": 3, "stepSize": 0.1}),
    ("gbt_medium", {"maxIter": 40, "maxDepth": 5, "stepSize": 0.1}),
    ("gbt_deep", {"maxIter": 30, "maxDepth": 7, "stepSize": 0.05, "subsamplingRate": 0.8}),
]

# Tuning ranges: trees, depth, learning rate (log scale), row and feature fraction, leaf size.
TUNE_TREES = (100, 500)
TUNE_DEPTH = (3, 8)
TUNE_RATE = (0.01, 0.1)
TUNE_FRACTION = (0.5, 1.0)
TUNE_LEAF = (5, 100)


def with_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Positive-class weight = negatives / positives of ``df``; negatives weigh 1."""
    counts = df.agg(F.count_if(F.col(label) == 0).alias("_neg"), F.count_if(F.col(label) == 1).alias("_pos"))
    return df.crossJoin(F.broadcast(counts)).withColumn(
        "weight", F.when(F.col(label) == 1, F.try_divide(F.col("_neg").cast("double"), F.col("_pos")))
        .otherwise(F.lit(1.0))).drop("_neg", "_pos")


def as_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn("fv", array_to_vector(F.col(col)))


def fit_trees(train: DataFrame, params: dict, seed: int = 42) -> TreeModel:
    """Fit one class-weighted model, a forest if ``params`` sets ``numTrees``, else boosted trees.

    The weight is recomputed on the rows given.
    """
    kind = RandomForestClassifier if "numTrees" in params else GBTClassifier
    learner = kind(featuresCol="fv", labelCol=LABEL, weightCol="weight", seed=seed, maxBins=64, **params)
    data = as_vectors(with_weights(train.drop("weight"))).select(
        "fv", F.col(LABEL).cast("double").alias(LABEL), "weight")
    return learner.fit(data)


def load_model(path: str) -> TreeModel:
    """A saved model of either kind."""
    return DefaultParamsReader.loadParamsInstance(path, SparkSession.active())


#: A forest's probabilities stay this far from 0 and 1, so that their log-odds are finite.
MARGIN = 1e-6


def predict(model: TreeModel, df: DataFrame, keep=(KEY, LABEL)) -> DataFrame:
    p = vector_to_array(F.col("probability"))[1]
    if isinstance(model, RandomForestClassificationModel):
        p = F.greatest(F.least(p, F.lit(1 - MARGIN)), F.lit(MARGIN))
    return model.transform(as_vectors(df)).select(*keep, p.alias("p"))


def evaluate(scored: DataFrame, name: str) -> DataFrame:
    return scorecard(scored.withColumn("model_name", F.lit(name)), group="model_name")


def train_candidates(fit_rows: DataFrame, valid_rows: DataFrame, seed: int = 42):
    """Fit each candidate; return metric rows, the champion's name and model."""
    fit_rows, valid_rows = fit_rows.checkpoint(), valid_rows.checkpoint()

    def candidate(name: str, params: dict) -> tuple[dict, TreeModel]:
        start = time.time()
        model = fit_trees(fit_rows, params, seed)
        seconds = time.time() - start
        return evaluate(predict(model, valid_rows), name).first().asDict() | {"fit_seconds": seconds}, model

    # Trees grow level by level in many short jobs, so the learners share the cluster.
    fits = side_by_side(fit_rows.sparkSession, [partial(candidate, *c) for c in CANDIDATES])
    results = [metrics for metrics, _ in fits]
    models = {metrics["model_name"]: model for metrics, model in fits}
    best = None
    for r in results:
        if r["auc"] is not None and (best is None or r["auc"] > best["auc"]):
            best = r
    champion = best["model_name"] if best else results[0]["model_name"]
    rows = [(r["model_name"], r["auc"], r["gini"], r["ks"], r["pr_auc"], r["brier"], r["fit_seconds"],
             r["model_name"] == champion) for r in results]
    return rows, champion, models[champion]


def draw_settings(trials: int = 30, seed: int = 42) -> list[dict]:
    """Seeded random settings within the tuning ranges."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        out.append({
            "maxIter": float(rng.randint(*TUNE_TREES)),
            "maxDepth": float(rng.randint(*TUNE_DEPTH)),
            "stepSize": float(math.exp(rng.uniform(math.log(TUNE_RATE[0]), math.log(TUNE_RATE[1])))),
            "subsamplingRate": rng.uniform(*TUNE_FRACTION),
            "featureSubsetStrategy": rng.uniform(*TUNE_FRACTION),
            "minInstancesPerNode": float(rng.randint(*TUNE_LEAF)),
        })
    return out


# ---------------------------------------------------------------- attributions

@dataclass
class TreeTable:
    """Flattened trees: per tree, its factor in the sum, and arrays indexed by node id.

    The sum over boosted trees is in log-odds, that over a forest a probability.
    """

    factors: list[float]
    trees: list[dict]
    forest: bool

    def base(self) -> float:
        return sum(factor * t["expected"] for factor, t in zip(self.factors, self.trees))


def load_trees(spark: SparkSession, model_path: str) -> TreeTable:
    """Read a saved model's node table (trees x nodes rows) and tree weights."""
    forest = "RandomForest" in spark.read.json(f"{model_path}/metadata").first()["class"]
    stats = F.col("nodeData.impurityStats")
    # A forest's nodes count their rows by class, boosted ones hold the number of rows first.
    rows = F.try_add(stats[0], stats[1]) if forest else stats[0]
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", (stats[1] / rows if forest else F.col("nodeData.prediction")).alias("prediction"),
        "nodeData.leftChild", "nodeData.rightChild", rows.alias("cover"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold")).collect()
    meta_df = spark.read.parquet(f"{model_path}/treesMetadata")
    # Stored as (tree id, metadata, weight) tuples.
    tid_col, w_col = ("treeID", "weights") if "treeID" in meta_df.columns else ("_1", "_3")
    weights = {r[0]: float(r[1]) for r in meta_df.select(tid_col, w_col).collect()}
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = by_tree[tid]
        n = max(r["id"] for r in rows) + 1
        t = {k: np.zeros(n) for k in ("value", "cover", "threshold")}
        t["left"] = -np.ones(n, dtype=int)
        t["right"] = -np.ones(n, dtype=int)
        t["feature"] = -np.ones(n, dtype=int)
        for r in rows:
            i = r["id"]
            t["value"][i] = r["prediction"]
            t["cover"][i] = r["cover"]
            t["left"][i] = r["leftChild"]
            t["right"][i] = r["rightChild"]
            if r["leftChild"] >= 0:
                t["feature"][i] = r["feature"]
                t["threshold"][i] = r["threshold"]
        root = _root(t)
        t["root"] = root
        t["expected"] = expected_value(t)
        trees.append(t)
    scale = 1 / len(trees) if forest else 2.0
    return TreeTable([scale * (1.0 if forest else weights[tid]) for tid in sorted(by_tree)], trees, forest)


def _root(t: dict) -> int:
    children = set(t["left"][t["left"] >= 0]) | set(t["right"][t["right"] >= 0])
    for i in range(len(t["value"])):
        if i not in children and t["cover"][i] > 0:
            return i
    return 0


def leaf_paths(t: dict, node: int | None = None, path: dict | None = None) -> Iterator[tuple[float, dict]]:
    """Each leaf's value and, per feature on its path, ``(low, high, share)``.

    A row agrees with the path in a feature if its value lies in ``(low, high]``; ``share`` is the part
    of the training rows that went the leaf's way at the splits on that feature.
    """
    node, path = t["root"] if node is None else node, path or {}
    if t["left"][node] < 0:
        yield float(t["value"][node]), path
        return
    feature, threshold = int(t["feature"][node]), t["threshold"][node]
    low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
    for child, bounds in ((t["left"][node], (low, min(high, threshold))), (t["right"][node], (max(low, threshold), high))):
        part = share * t["cover"][child] / t["cover"][node]
        yield from leaf_paths(t, child, {**path, feature: (*bounds, part)})


def expected_value(t: dict) -> float:
    """The tree's mean prediction over its training rows."""
    return sum(value * math.prod(share for *_, share in path.values()) for value, path in leaf_paths(t))


@dataclass
class Leaf:
    """What a leaf adds to its features' Shapley values, for each way a row can agree with its path."""

    bounds: list[tuple[int, float, float]]  # feature, low, high
    shares: np.ndarray                      # ways x features; bit i of the way: the row agrees in feature i


def leaf_shares(value: float, path: dict) -> Leaf:
    """The Shapley values that one leaf pays.

    When only the features in S are known, a leaf pays its value times one factor per feature on its
    path: 1 or 0 (the row agrees or not) for those in S, the share of training rows for the others.
    The Shapley value of such a product is an integral: if every other feature is known with chance
    u, feature i changes the payment by (agrees - share) times the product of the others' mean
    factors, and u runs from 0 to 1. That product is a polynomial in u, which Gauss-Legendre nodes
    integrate exactly.
    """
    nodes, weights = np.polynomial.legendre.leggauss(len(path) // 2 + 1)
    chance = (nodes + 1) / 2
    agrees = (np.arange(2 ** len(path))[:, None] >> np.arange(len(path)) & 1).astype(float)
    share = np.array([part for *_, part in path.values()])
    factors = agrees[:, :, None] * chance + share[:, None] * (1 - chance)
    others = np.stack([(np.delete(factors, i, axis=1).prod(axis=1) * (weights / 2)).sum(axis=1)
                       for i in range(len(path))], axis=1)
    return Leaf([(feature, low, high) for feature, (low, high, _) in path.items()], value * (agrees - share) * others)


def add_shapley(t: dict, x: np.ndarray, phi: np.ndarray, scale: float) -> None:
    """Add one tree's Shapley values for every row of ``x`` to ``phi`` (rows x features).

    What its leaves pay is worked out once and kept with the tree.
    """
    if "leaves" not in t:
        t["leaves"] = [leaf_shares(value, path) for value, path in leaf_paths(t) if path]
    for leaf in t["leaves"]:
        way = np.zeros(len(x), np.int64)
        for i, (feature, low, high) in enumerate(leaf.bounds):
            own = x[:, feature]
            agrees = np.ones(len(x), bool) if high == np.inf else own <= high
            if low > -np.inf:
                agrees &= ~(own <= low)
            way |= agrees.astype(np.int64) << i
        for i, (feature, *_) in enumerate(leaf.bounds):
            phi[:, feature] += scale * leaf.shares[:, i].take(way)


def log_odds(p: np.ndarray | float) -> np.ndarray | float:
    p = np.clip(p, MARGIN, 1 - MARGIN)
    return np.log(p / (1 - p))


def explain(x: np.ndarray, trees: TreeTable) -> tuple[np.ndarray, float]:
    """Contributions (rows x features) and the base value they start from, in log-odds.

    A forest's Shapley values explain its probability; each row's are stretched alike, so that they
    add up to the change in log-odds.
    """
    base, phi, x = trees.base(), np.zeros(x.shape, order="F"), np.asfortranarray(x)  # worked on by feature
    for factor, t in zip(trees.factors, trees.trees):
        add_shapley(t, x, phi, factor)
    if not trees.forest:
        return phi, base
    change = phi.sum(axis=1)
    moved = np.abs(change) > 1e-12
    phi *= np.where(moved, (log_odds(base + change) - log_odds(base)) / np.where(moved, change, 1),
                    1 / (base * (1 - base)) if 0 < base < 1 else 0)[:, None]
    return phi, float(log_odds(base))


def attributions(df: DataFrame, trees: TreeTable, feature_names: list[str], key: str = KEY) -> DataFrame:
    """Long ``(key, feature, contribution, base_value)`` in log-odds units for every row."""
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                phi, base = explain(np.array(b["features"].tolist(), dtype=float), shared.value)
                yield pd.DataFrame({key: b[key].values, "contribution": list(phi), "base_value": base})

    # Names join their values in Spark, so that no text passes through Python.
    names = F.array(*[F.lit(name) for name in feature_names])
    explained = df.select(key, "features").mapInPandas(run, f"{key} long, contribution array<double>, base_value double")
    return (explained.select(key, "base_value", F.inline(F.arrays_zip(names.alias("feature"), "contribution")))
            .select(key, "feature", "contribution", "base_value"))


def top_drivers(df: DataFrame, trees: TreeTable, feature_names: list[str], k: int = 5, key: str = KEY) -> DataFrame:
    """Per row the ``k`` features with the largest signed contributions, ties by name.

    They are picked where the row is explained, so nothing is shuffled.
    """
    by_name = np.argsort(np.array(feature_names, dtype=object))
    names = [feature_names[i] for i in by_name]
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                phi = explain(np.array(b["features"].tolist(), dtype=float), shared.value)[0][:, by_name]
                first = np.argsort(-phi, axis=1, kind="stable")[:, :k]
                yield pd.DataFrame({key: b[key].values, "top_risk_drivers": [
                    [{"feature": names[i], "shap_impact": float(row[i])} for i in own] for row, own in zip(phi, first)]})

    return df.select(key, "features").mapInPandas(
        run, f"{key} long, top_risk_drivers array<struct<feature:string,shap_impact:double>>")
