"""The search of boosted-tree settings: it learns, keeps to its rules and repeats itself."""

import time

import numpy as np

from lendscope.operators import boosting, models
from lendscope.plans import modeling

SETTING = {"maxIter": 60, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 0.8, "featureSubsetStrategy": 0.8, "minInstancesPerNode": 5}


def test_held_out_rows_are_told_apart():
    """Made-up rows: defaults follow the product of two features, which no single feature shows."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 6))
    y = (x[:, 0] * x[:, 1] + 0.3 * draw.normal(size=3000) > 0.8).astype(int)
    fit = np.arange(3000) % 3 > 0
    bins = boosting.binned(x)
    assert boosting.area(boosting.held_out_scores(bins, y, fit, SETTING, 1), y[~fit]) > 0.9
    shuffled = draw.permutation(y)
    assert abs(boosting.area(boosting.held_out_scores(bins, shuffled, fit, SETTING, 1), shuffled[~fit]) - 0.5) < 0.1


def test_one_tree_is_the_best_single_split():
    x = np.array([[1.0], [2.0], [3.0], [4.0], [5.0], [6.0]])
    slope, curve = np.array([1.0, 1, 1, -1, -1, -1]), np.ones(6)
    found = boosting.grow(boosting.binned(x), slope, curve, np.arange(6), np.array([0]), 1, 1)
    assert found.tolist() == [-0.75] * 3 + [0.75] * 3
    assert boosting.grow(boosting.binned(x), slope, curve, np.arange(6), np.array([0]), 1, 4).tolist() == [0.0] * 6


def test_area_counts_pairs():
    draw = np.random.default_rng(5)
    scores, labels = draw.integers(0, 9, 200), draw.integers(0, 2, 200)
    pairs = [(a > b) + (a == b) / 2 for a in scores[labels == 1] for b in scores[labels == 0]]
    assert abs(boosting.area(scores, labels) - np.mean(pairs)) < 1e-12
    assert boosting.area(scores, np.zeros(200, int)) is None


def test_search_keeps_its_rules(spark, sf001):
    start = time.time()
    rows = modeling.tune_model(spark, sf001).orderBy("trial").collect()
    assert time.time() - start < 600
    assert [r.trial for r in rows] == list(range(30)) and sum(r.best for r in rows) == 1
    best = max(r.mean_auc for r in rows)
    assert next(r.trial for r in rows if r.mean_auc == best) == next(r.trial for r in rows if r.best)
    for r in rows:
        for name, (low, high) in {"maxIter": models.TUNE_TREES, "maxDepth": models.TUNE_DEPTH, "stepSize": models.TUNE_RATE,
                                  "subsamplingRate": models.TUNE_FRACTION, "minInstancesPerNode": models.TUNE_LEAF}.items():
            assert low <= r.params[name] <= high
    again = modeling.tune_model(spark, sf001, trials=3).orderBy("trial").collect()
    assert [r.mean_auc for r in again] == [r.mean_auc for r in rows[:3]]


def test_columns_of_two_bins_are_summed_over_their_ones(monkeypatch):
    """The best cut is still found among all columns."""
    draw = np.random.default_rng(7)
    x = np.column_stack([draw.normal(size=400), draw.random(400) < 0.1, draw.random(400) < 0.05]).astype(float)
    slope, curve, sizes, sums_by = np.where(x[:, 1] == 1, -1.0, 0.2), np.ones(400), [], boosting.sums_by
    monkeypatch.setattr(boosting, "sums_by", lambda place, *rest: sizes.append(len(place)) or sums_by(place, *rest))
    found = boosting.grow(boosting.binned(x), slope, curve, np.arange(400), np.arange(3), 1, 5)
    for side in (x[:, 1] == 0, x[:, 1] == 1):
        assert np.allclose(found[side], -slope[side].sum() / (side.sum() + 1))
    assert int(x[:, 1:].sum()) in sizes
