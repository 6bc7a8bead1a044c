"""Isolation-forest outliers (Liu, Ting and Zhou, 2008) on Spark.

Each tree's 256-row sample is drawn by a seeded per-tree hash: a row joins the
candidates of tree ``t`` when its hash falls under a rate a little above
256 / rows, and each tree keeps the 256 smallest hashes. Only the selected
rows are expanded, so the sampling costs about trees x 300 rows. Trees are
grown in ``groupBy(tree).applyInPandas`` (one small sample each); their node
tables (bounded by trees x 511 nodes) are collected and every row is scored
by average path length in ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.sampling import seeded_hash

TREES = 100
SAMPLE = 256
SEED = 42
CONTAMINATION = 0.01


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def draw_samples(df: DataFrame, key: str, trees: int = TREES, size: int = SAMPLE,
                 seed: int = SEED) -> DataFrame:
    """``(tree, key, features)``: up to ``size`` seeded rows per tree."""
    n = df.count()
    rate = min(1.0, 1.3 * size / max(n, 1) + 20.0 / max(n, 1))
    hashes = F.array(*[F.struct(F.lit(t).alias("tree"),
                                (seeded_hash(F.col(key), seed + 1000 * t) / float(1 << 53)).alias("u"))
                       for t in range(trees)])
    picked = df.select(key, "features", F.explode(F.filter(hashes, lambda h: h["u"] < rate)).alias("h"))
    w = Window.partitionBy("h.tree").orderBy("h.u", key)
    return (picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= size)
            .select(F.col("h.tree").alias("tree"), key, "features"))


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes ``(id, feature, split, left, right, size)``; leaves have feature -1."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx)])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < split]
        right = idx[sub[:, f] >= split]
        nodes[me][1], nodes[me][2] = f, split
        nodes[me][3] = build(left, depth + 1)
        nodes[me][4] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def fit_forest(samples: DataFrame, seed: int = SEED) -> list[dict]:
    """Grow one tree per sample group; return the node tables."""
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = np.array(pdf["features"].tolist(), dtype=float)
        limit = int(math.ceil(math.log2(max(len(x), 2))))
        nodes = _grow(x, np.random.default_rng(seed + tree), limit)
        return pd.DataFrame(nodes, columns=["id", "feature", "split", "left", "right", "size"]).assign(
            tree=tree)

    schema = "id long, feature long, split double, left long, right long, size long, tree long"
    rows = samples.groupBy("tree").applyInPandas(grow, schema).collect()
    forest: dict[int, dict] = {}
    for r in rows:
        t = forest.setdefault(r["tree"], {})
        t[r["id"]] = (r["feature"], r["split"], r["left"], r["right"], r["size"])
    return [forest[k] for k in sorted(forest)]


def _arrays(tree: dict) -> tuple[np.ndarray, ...]:
    n = max(tree) + 1
    feature, split = np.full(n, -1), np.zeros(n)
    left, right, size = np.zeros(n, dtype=int), np.zeros(n, dtype=int), np.zeros(n)
    for i, (f, s, lo, hi, sz) in tree.items():
        feature[i], split[i], left[i], right[i], size[i] = f, s, lo, hi, sz
    adj = np.array([_c(v) for v in size])
    return feature, split, left, right, adj


def path_lengths(arrays: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    """Isolation depth of every row of ``x`` in one tree, all rows moved level by level."""
    feature, split, left, right, adj = arrays
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = feature[node] >= 0
    while active.any():
        idx = np.nonzero(active)[0]
        cur = node[idx]
        goes_left = x[idx, feature[cur]] < split[cur]
        node[idx] = np.where(goes_left, left[cur], right[cur])
        depth[idx] += 1
        active = feature[node] >= 0
    return depth + adj[node]


def score_rows(df: DataFrame, key: str, forest: list[dict], sample: int = SAMPLE) -> DataFrame:
    """``(key, score)``: anomaly score 2^(-E[h] / c(sample)) per row."""
    norm = _c(sample)
    trees = [_arrays(t) for t in forest]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b) == 0:
                continue
            x = np.array(b["features"].tolist(), dtype=float)
            h = sum(path_lengths(t, x) for t in trees) / len(trees)
            score = np.power(2.0, -h / norm) if norm > 0 else np.zeros(len(x))
            yield pd.DataFrame({key: b[key].values, "score": score})

    return df.select(key, "features").mapInPandas(run, f"{key} long, score double")
