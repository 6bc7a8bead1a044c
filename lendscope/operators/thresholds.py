"""Per-group randomised decision thresholds for parity and equalized odds.

Spark reduces the scored portfolio to per-group confusion counts at a fixed
grid of score thresholds (exact quantiles of the score), a table of
``groups x grid`` rows. The rule search runs on that bounded table: for
demographic parity a common selection rate, for equalized odds a common
(FPR, TPR) point under every group's upper ROC hull (Hardt, Price and Srebro,
2016), each chosen to maximise balanced accuracy. Rules mix two thresholds
(and, for equalized odds, a coin with the target rate); the draws are seeded
hashes of the applicant id, so predictions are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.operators.sampling import seeded_hash
from lendscope.sources.tables import KEY, LABEL

GRID = 101
SEED = 42
RULE_SCHEMA = ("constraint string, group_value string, threshold_a double, threshold_b double, "
               "weight_a double, coin_weight double, coin_rate double, selection_rate double, "
               "tpr double, fpr double")


def group_curves(scored: DataFrame, attribute: str, grid: int = GRID) -> list[dict]:
    """Per group and grid threshold t: positives and negatives with p >= t.

    Returns rows ``group_value, t, tp, fp, pos, neg`` including an infinite
    threshold (nothing predicted positive).
    """
    base = scored.where(F.col(attribute).isNotNull() & F.col(LABEL).isNotNull()).select(
        F.col(attribute).cast("string").alias("g"), "p", LABEL)
    long_df = base.select(F.lit("p").alias("variable"), F.col("p").alias("value"))
    q = ranks.exact_quantiles(long_df, [i / (grid - 1) for i in range(grid)])
    edges = q.groupBy().agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))
    # Each row falls in one grid bin (the largest grid value not above p); the
    # per-(group, bin) counts are bounded by groups x grid and cumulated here.
    binned = (base.crossJoin(F.broadcast(edges))
              .withColumn("bin", F.size(F.filter("edges", lambda t: t <= F.col("p"))) - 1)
              .groupBy("g", "bin").agg(F.count_if(F.col(LABEL) == 1).alias("tp"),
                                       F.count_if(F.col(LABEL) == 0).alias("fp")))
    grid_edges = edges.first()["edges"] or []
    totals = {r["g"]: (r["pos"], r["neg"]) for r in base.groupBy("g").agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")).collect()}
    cells: dict[str, dict[int, tuple[int, int]]] = {g: {} for g in totals}
    for r in binned.collect():
        cells[r["g"]][r["bin"]] = (r["tp"], r["fp"])
    curves: dict[str, list[tuple]] = {}
    for g, by_bin in cells.items():
        pts = [(float("inf"), 0, 0)]
        tp = fp = 0
        for j in range(len(grid_edges) - 1, -1, -1):
            a, b = by_bin.get(j, (0, 0))
            tp, fp = tp + a, fp + b
            pts.append((grid_edges[j], tp, fp))
        curves[g] = pts
    tot = totals
    out = []
    for g, pts in curves.items():
        pos, neg = tot[g]
        for t, tp, fp in sorted(pts, key=lambda x: -x[0]):
            out.append({"group_value": g, "t": t, "tp": tp, "fp": fp, "pos": pos, "neg": neg})
    return out


def _by_group(curves: list[dict]) -> dict[str, list[dict]]:
    groups: dict[str, list[dict]] = {}
    for r in curves:
        groups.setdefault(r["group_value"], []).append(r)
    return groups


def _rate(v: int, n: int) -> float:
    return v / n if n else 0.0


def fit_demographic_parity(curves: list[dict], steps: int = 200) -> list[tuple]:
    """Common selection rate maximising balanced accuracy; per-group threshold mixes."""
    groups = _by_group(curves)
    best = None
    for i in range(steps + 1):
        s = i / steps
        tp = fp = pos = neg = 0.0
        rules = []
        for g, pts in groups.items():
            n = pts[0]["pos"] + pts[0]["neg"]
            sel = [(_rate(p["tp"] + p["fp"], n), p) for p in pts]      # ascending in selection
            lo = max((x for x in sel if x[0] <= s), key=lambda x: x[0])
            hi = min((x for x in sel if x[0] >= s), key=lambda x: x[0])
            w = 1.0 if hi[0] == lo[0] else (hi[0] - s) / (hi[0] - lo[0])
            gtp = w * lo[1]["tp"] + (1 - w) * hi[1]["tp"]
            gfp = w * lo[1]["fp"] + (1 - w) * hi[1]["fp"]
            tp, fp, pos, neg = tp + gtp, fp + gfp, pos + pts[0]["pos"], neg + pts[0]["neg"]
            rules.append(("demographic_parity", g, lo[1]["t"], hi[1]["t"], w, 0.0, 0.0, s,
                          _rate(gtp, pts[0]["pos"]), _rate(gfp, pts[0]["neg"])))
        bal = (_rate(tp, pos) + 1 - _rate(fp, neg)) / 2
        if best is None or bal > best[0] + 1e-12:
            best = (bal, rules)
    return best[1]


def _upper_hull(points: list[tuple]) -> list[tuple]:
    """Upper concave hull of (fpr, tpr, threshold) points, by increasing fpr."""
    pts = sorted(set(points), key=lambda x: (x[0], -x[1]))
    hull: list[tuple] = []
    for p in pts:
        while len(hull) >= 2:
            (x1, y1, _), (x2, y2, _) = hull[-2], hull[-1]
            if (x2 - x1) * (p[1] - y1) - (y2 - y1) * (p[0] - x1) >= 0:
                hull.pop()
            else:
                break
        if not hull or p[0] > hull[-1][0]:
            hull.append(p)
    return hull


def _hull_at(hull: list[tuple], f: float) -> tuple[float, tuple, tuple, float]:
    for a, b in zip(hull, hull[1:]):
        if a[0] <= f <= b[0]:
            w = 1.0 if b[0] == a[0] else (b[0] - f) / (b[0] - a[0])
            return w * a[1] + (1 - w) * b[1], a, b, w
    last = hull[-1]
    return last[1], last, last, 1.0


def fit_equalized_odds(curves: list[dict], steps: int = 200) -> list[tuple]:
    """Common (FPR, TPR) under every group's ROC hull, best balanced accuracy.

    A group without defaulters or without repayers lacks one of the rates and
    can't constrain the others; it gets the rule of the largest group.
    """
    groups = _by_group(curves)
    defined = {g: pts for g, pts in groups.items() if pts[0]["pos"] and pts[0]["neg"]} or groups
    hulls = {}
    for g, pts in defined.items():
        pos, neg = pts[0]["pos"], pts[0]["neg"]
        roc = [(_rate(p["fp"], neg), _rate(p["tp"], pos), p["t"]) for p in pts]
        roc.append((1.0, 1.0, float("-inf")))
        hulls[g] = _upper_hull(roc)
    best = None
    for i in range(steps + 1):
        f = i / steps
        t = min(_hull_at(h, f)[0] for h in hulls.values())
        bal = (t + 1 - f) / 2
        if best is None or bal > best[0] + 1e-12:
            best = (bal, f, t)
    _, f, t = best
    rules = []
    for g, h in hulls.items():
        top, a, b, w = _hull_at(h, f)
        # Mix the hull point with a coin of rate f so the expected TPR falls to t.
        lam = 1.0 if top == f else (t - f) / (top - f)
        pos, neg = groups[g][0]["pos"], groups[g][0]["neg"]
        n = pos + neg

        def sel(pt):
            return _rate(pt[1] * pos + pt[0] * neg, n)

        rate = lam * (w * sel(a) + (1 - w) * sel(b)) + (1 - lam) * f
        rules.append(("equalized_odds", g, a[2], b[2], w, 1 - lam, f, rate, t, f))
    size = {g: groups[g][0]["pos"] + groups[g][0]["neg"] for g in groups}
    model = max(rules, key=lambda rule: size[rule[1]])
    return rules + [(model[0], g, *model[2:]) for g in groups if g not in hulls]


def rules_frame(spark, rules: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rules, RULE_SCHEMA)


def apply_rules(scored: DataFrame, attribute: str, rules: DataFrame, seed: int = SEED) -> DataFrame:
    """Seeded randomised predictions from the per-group rules (rules table is bounded)."""
    u1 = seeded_hash(F.col(KEY), seed) / float(1 << 53)
    u2 = seeded_hash(F.col(KEY), seed + 1) / float(1 << 53)
    u3 = seeded_hash(F.col(KEY), seed + 2) / float(1 << 53)
    staged = scored.withColumn("group_value", F.col(attribute).cast("string")).join(
        F.broadcast(rules), "group_value")
    thr = F.when(u1 < F.col("weight_a"), F.col("threshold_a")).otherwise(F.col("threshold_b"))
    by_threshold = F.col("p") >= thr
    coin = u3 < F.col("coin_rate")
    pred = F.when(u2 < F.col("coin_weight"), coin).otherwise(by_threshold)
    return staged.withColumn("prediction", pred)

