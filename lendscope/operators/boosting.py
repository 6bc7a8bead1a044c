"""Searching boosted-tree settings: every fit is a task of its own.

A search fits the same bounded sample hundreds of times. Spark runs these fits side by side, each in
one task that grows its trees on binned features, instead of one after another on all of the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

BINS = 64


def binned(features: np.ndarray) -> np.ndarray:
    """Each column as the number of its quantile bin."""
    edges = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    return np.stack([np.searchsorted(np.unique(edges[:, j]), features[:, j]) for j in range(features.shape[1])], axis=1).astype(np.uint8)


def area(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """ROC AUC with ties counted half; None without both labels."""
    _, place, count = np.unique(scores, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[place]
    bad = int(labels.sum())
    good = len(labels) - bad
    return float((rank[labels == 1].sum() - bad * (bad + 1) / 2) / (bad * good)) if bad and good else None


def sums_by(place: np.ndarray, weights: list[np.ndarray | None], shape: tuple[int, ...]) -> np.ndarray:
    """For every weight its sums by place; without a weight, the number of rows. Places of closed nodes come first and are dropped."""
    size = int(np.prod(shape))
    return np.stack([np.bincount(place, values, size + size // max(1, shape[0]))[-size:].reshape(shape) for values in weights])


def gains(left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    """What each cut gains; -1 if it leaves a side with too few rows."""
    gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
    return np.where((left[2] >= least) & (right[2] >= least), gain, -1)


def may_win(options: list, left: np.ndarray, right: np.ndarray, nodes: int, least: int) -> np.ndarray:
    """The columns whose cut, but for rounding, is the best of some node."""
    gain = gains(left, right, least)
    top = np.maximum(best_cuts(options, nodes, least)[0], gain.max(axis=1))[:, None]
    return np.flatnonzero(((gain >= 0) & (gain >= top - 1e-7 * (1 + top))).any(axis=0))


def best_cuts(options: list[tuple[np.ndarray, np.ndarray, np.ndarray]], nodes: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per node the highest gain and its place, the first one on ties.

    An option holds the slopes, curves and rows left and right of its cuts, by node, and the cuts' places.
    """
    top, where = np.full(nodes, -1.0), np.full(nodes, np.iinfo(np.int64).max)
    for left, right, places in options:
        gain = gains(left, right, least).reshape(nodes, -1)
        first = gain.argmax(axis=1)
        value, place = gain[np.arange(nodes), first], places.ravel()[first]
        better = (value > top) | (value == top) & (place < where)
        top, where = np.where(better, value, top), np.where(better, place, where)
    return top, where


def grow(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, used: np.ndarray, columns: np.ndarray,
         depth: int, least: int) -> np.ndarray:
    """The answer of one new tree for every row; only rows in ``used`` shape it.

    Columns of two bins, such as those of categories, are added up over their few ones alone. Only those
    that may hold a node's best cut are then added up in full, so that rounding never decides between them.
    """
    answer, node, shaping = np.zeros(len(bins)), np.zeros(len(bins), np.int64), np.ascontiguousarray(bins[np.ix_(used, columns)].T)
    two = shaping.max(axis=1) <= 1
    flags, graded = np.flatnonzero(two), np.flatnonzero(~two)
    flagged, shaping = shaping[flags], shaping[graded]
    flag, row = np.nonzero(flagged)
    weights = [slope[used], curve[used], None]
    of_ones = [None if values is None else values[row] for values in weights]
    for level in range(depth + 1):
        own, open_nodes = node[used], node.max() + 1
        whole = sums_by(own + 1, weights, (open_nodes,))
        sums, feature, cut = whole[:2], np.full(open_nodes, -1), np.zeros(open_nodes, np.int64)
        if level < depth:
            options = []
            if len(graded):
                # Column by column, so that the sums stay in the processor's cache.
                first = (own + 1) * BINS
                left = np.stack([sums_by(first + cells, weights, (open_nodes, BINS)) for cells in shaping], axis=2).cumsum(axis=3)
                options.append((left, left[..., -1:] - left, graded[:, None] * BINS + np.arange(BINS)))
            if len(flags):
                right = sums_by((own[row] + 1) * len(flags) + flag, of_ones, (open_nodes, len(flags)))
                near = may_win(options, whole[:, :, None] - right, right, open_nodes, least)
                if len(near):
                    both = np.stack([sums_by(2 * (own + 1) + flagged[i], weights, (open_nodes, 2)) for i in near], axis=2).cumsum(axis=3)
                    options.append((both[..., 0], both[..., 1] - both[..., 0], flags[near] * BINS))
            gain, best = best_cuts(options, open_nodes, least)
            splits = gain > sums[0] ** 2 / (sums[1] + 1) + 1e-9
            feature = np.where(splits, columns[np.where(splits, best // BINS, 0)], -1)
            cut = best % BINS
        there = node >= 0
        closed = there & (feature[node] < 0)
        answer[closed] = (-sums[0] / (sums[1] + 1))[node[closed]]
        goes_on = there & ~closed
        if not goes_on.any():
            break
        number = np.cumsum(feature >= 0) - 1
        own = node[goes_on]
        node[:] = -1
        node[goes_on] = 2 * number[own] + (bins[goes_on, feature[own]] > cut[own])
    return answer


def held_out_scores(bins: np.ndarray, labels: np.ndarray, fit: np.ndarray, setting: dict, seed: int) -> np.ndarray:
    """Log-odds of the rows outside ``fit`` from trees grown on those inside, rare defaults weighing more."""
    draw = np.random.default_rng(seed)
    weight = np.where(labels == 1, (labels[fit] == 0).sum() / max(1, labels[fit].sum()), 1.0)
    total, columns = np.zeros(len(bins)), bins.shape[1]
    for _ in range(int(setting["maxIter"])):
        p = 1 / (1 + np.exp(-total))
        used = np.flatnonzero(fit & (draw.random(len(bins)) < setting["subsamplingRate"]))
        if not len(used):
            continue
        chosen = np.sort(draw.permutation(columns)[:max(1, round(columns * setting["featureSubsetStrategy"]))])
        total += setting["stepSize"] * grow(bins, (p - labels) * weight, p * (1 - p) * weight, used, chosen,
                                            int(setting["maxDepth"]), int(setting["minInstancesPerNode"]))
    return total[~fit]


def search(spark: SparkSession, features: np.ndarray, labels: np.ndarray, folds: np.ndarray, settings: list[dict],
           seed: int = 42) -> DataFrame:
    """``trial``, ``fold`` and ``auc`` of the held-out fold for every setting and fold.

    The sample goes to every executor, one byte a value; its size is bounded by whoever draws it.
    """
    sample = spark.sparkContext.broadcast((binned(features), labels, folds, settings))

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, labels, folds, settings = sample.value
        for frame in frames:
            for trial, fold in frame.itertuples(index=False):
                scores = held_out_scores(bins, labels, folds != fold, settings[trial], seed + trial)
                yield pd.DataFrame({"trial": [trial], "fold": [fold], "auc": pd.array([area(scores, labels[folds == fold])], "Float64")})

    fits = [(trial, int(fold)) for trial in range(len(settings)) for fold in np.unique(folds)]
    return (spark.createDataFrame(fits, "trial int, fold int").repartition(max(1, len(fits)))
            .mapInPandas(fit, "trial int, fold int, auc double"))
