"""Credit decisions: scores, risk segments, verdicts, routing and profit back-tests.

All rules are column expressions over a scored portfolio
``(SK_ID_CURR, TARGET, p)``; the strategy limits and payoffs are literals, so
no per-row lookup or join is needed. Portfolio-level cut points (tercile
quantiles) are one-row tables computed exactly and cross-joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.sources.tables import KEY, LABEL

# Serving model version whose scores drive decisions.
LIVE_MODEL_VERSION = "v0.3.0"

# Fixed segment cut-offs on the probability of default (inclusive upper bounds).
LOW_RISK_MAX_P = 0.05
MEDIUM_RISK_MAX_P = 0.15

# Strategy A: one pair of (approve above, decline below) score limits.
UNIFORM_LIMITS = (700, 400)
# Strategy B: (approve above, decline below) score limits per risk segment.
TIERED_LIMITS = {"low_risk": (650, 350), "medium_risk": (700, 400), "high_risk": (750, 450)}

# Back-test payoffs per verdict: (repaid, defaulted).
PAYOFFS = {"APPROVE": (2000.0, -10000.0), "MANUAL REVIEW": (1800.0, -200.0),
           "DECLINE": (-500.0, 0.0)}

SEGMENTS = ["low_risk", "medium_risk", "high_risk"]


def latest_scores(snapshots: DataFrame, version: str | None = LIVE_MODEL_VERSION) -> DataFrame:
    """Probability of each applicant's latest-scored row (per version when ``version`` is None).

    Rows tied on ``scored_at`` are identical copies, so ``max_by`` is exact.
    """
    rows = snapshots if version is None else snapshots.where(F.col("model_version") == version)
    keys = [KEY] if version is not None else [KEY, "model_version"]
    return rows.groupBy(*keys).agg(F.max_by("probability", "scored_at").alias("p"))


def scored_portfolio(applicants: DataFrame, snapshots: DataFrame,
                     version: str = LIVE_MODEL_VERSION) -> DataFrame:
    """``(SK_ID_CURR, TARGET, p)`` for applicants whose latest live score is non-null."""
    scores = latest_scores(snapshots, version).where(F.col("p").isNotNull())
    return applicants.select(KEY, LABEL).join(scores, KEY)


def credit_score(p: Column) -> Column:
    """``int((1 - p) * 1000)``: computed in double, truncated toward zero."""
    return ((F.lit(1.0) - p) * 1000).cast("int")


def fixed_segment(p: Column) -> Column:
    return (F.when(p <= LOW_RISK_MAX_P, "low_risk")
            .when(p <= MEDIUM_RISK_MAX_P, "medium_risk")
            .otherwise("high_risk"))


def cut_segment(p: Column, q1: Column, q2: Column) -> Column:
    return F.when(p <= q1, "low_risk").when(p <= q2, "medium_risk").otherwise("high_risk")


def _verdict(score: Column, approve: Column, decline: Column) -> Column:
    return (F.when(score > approve, "APPROVE")
            .when(score >= decline, "MANUAL REVIEW")
            .otherwise("DECLINE"))


def risk_level(verdict: Column) -> Column:
    return (F.when(verdict == "APPROVE", "LOW")
            .when(verdict == "MANUAL REVIEW", "MEDIUM")
            .otherwise("HIGH"))


def uniform_verdict(score: Column) -> Column:
    return _verdict(score, F.lit(UNIFORM_LIMITS[0]), F.lit(UNIFORM_LIMITS[1]))


def _tier_limit(segment: Column, index: int) -> Column:
    expr = None
    for seg, limits in TIERED_LIMITS.items():
        expr = (F.when(segment == seg, F.lit(limits[index])) if expr is None
                else expr.when(segment == seg, F.lit(limits[index])))
    return expr


def tiered_verdict(score: Column, segment: Column) -> Column:
    return _verdict(score, _tier_limit(segment, 0), _tier_limit(segment, 1))


def payoff(verdict: Column, label: Column) -> Column:
    expr = None
    for v, (good, bad) in PAYOFFS.items():
        value = F.when(label == 1, F.lit(bad)).otherwise(F.lit(good))
        expr = F.when(verdict == v, value) if expr is None else expr.when(verdict == v, value)
    return expr


def md5_bucket(key: Column, modulus: int = 100) -> Column:
    """``md5(decimal id)`` read as an unsigned 128-bit integer, modulo ``modulus``.

    The digest is split into four 32-bit limbs so no step overflows a long:
    ``h = a * 2^96 + b * 2^64 + c * 2^32 + d``.
    """
    h = F.md5(key.cast("long").cast("string"))
    limbs = [F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    weights = [pow(2, 96, modulus), pow(2, 64, modulus), pow(2, 32, modulus), 1]
    total = sum((limb * w for limb, w in zip(limbs, weights)), F.lit(0))
    return F.pmod(total, F.lit(modulus)).cast("int")


def md5_is_even(key: Column) -> Column:
    last = F.conv(F.substring(F.md5(key.cast("long").cast("string")), 32, 1), 16, 10).cast("int")
    return F.pmod(last, F.lit(2)) == 0


def route_even(key: Column) -> Column:
    return F.when(md5_is_even(key), "B").otherwise("A")


def route_weighted(key: Column, weight_b: int = 10) -> Column:
    return F.when(md5_bucket(key) < weight_b, "B").otherwise("A")


def tercile_cuts(portfolio: DataFrame) -> DataFrame:
    """One row ``(q1, q2)``: exact 0.33 and 0.66 quantiles of ``p``."""
    long_df = portfolio.select(F.lit("p").alias("variable"), F.col("p").alias("value"))
    q = ranks.exact_quantiles(long_df, [0.33, 0.66], ranges=1)
    return q.groupBy().agg(F.max(F.when(F.col("q_index") == 0, F.col("quantile"))).alias("q1"),
                           F.max(F.when(F.col("q_index") == 1, F.col("quantile"))).alias("q2"))


def with_terciles(portfolio: DataFrame) -> DataFrame:
    """Attach the portfolio's tercile cut points (one-row broadcast) to every row."""
    return portfolio.crossJoin(F.broadcast(tercile_cuts(portfolio)))


def decision_profit(portfolio: DataFrame) -> DataFrame:
    """Verdicts and profit of both strategies for every labelled applicant."""
    labelled = with_terciles(portfolio.where(F.col(LABEL).isNotNull()))
    score = (F.lit(1.0) - F.col("p")) * 1000
    seg = cut_segment(F.col("p"), F.col("q1"), F.col("q2"))
    staged = labelled.select(KEY, LABEL, score.alias("_score"), seg.alias("risk_segment"))
    va = uniform_verdict(F.col("_score"))
    vb = tiered_verdict(F.col("_score"), F.col("risk_segment"))
    staged = staged.select(KEY, LABEL, "risk_segment", va.alias("verdict_a"), vb.alias("verdict_b"))
    return staged.select(KEY, LABEL, "risk_segment",
                         "verdict_a", payoff(F.col("verdict_a"), F.col(LABEL)).alias("profit_a"),
                         "verdict_b", payoff(F.col("verdict_b"), F.col(LABEL)).alias("profit_b"))


def _by_strategy(profit: DataFrame) -> DataFrame:
    """Long form of the back-test: one row per applicant and strategy."""
    return profit.select(
        KEY, LABEL, "risk_segment",
        F.explode(F.array(
            F.struct(F.lit("A").alias("strategy"), F.col("verdict_a").alias("verdict"),
                     F.col("profit_a").alias("profit")),
            F.struct(F.lit("B").alias("strategy"), F.col("verdict_b").alias("verdict"),
                     F.col("profit_b").alias("profit")))).alias("s")
    ).select(KEY, LABEL, "risk_segment", "s.strategy", "s.verdict", "s.profit")


def strategy_lift(profit: DataFrame) -> DataFrame:
    """Total, mean and positive share of profit per strategy, and the lift of B over A."""
    per = _by_strategy(profit).groupBy("strategy").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit").alias("mean_profit"),
        F.avg((F.col("profit") > 0).cast("double")).alias("positive_share"))
    totals = per.groupBy().agg(
        F.max(F.when(F.col("strategy") == "A", F.col("total_profit"))).alias("_a"),
        F.max(F.when(F.col("strategy") == "B", F.col("total_profit"))).alias("_b"))
    lift = F.when(F.col("_a") != 0, 100.0 * (F.col("_b") - F.col("_a")) / F.col("_a"))
    return (per.crossJoin(F.broadcast(totals))
            .select("strategy", "applicants", "total_profit", "mean_profit", "positive_share",
                    lift.alias("lift_pct")))


def backtest_summary(profit: DataFrame) -> DataFrame:
    """Counts and profit per strategy and segment; empty segments give zero rows."""
    spark = profit.sparkSession
    grid = spark.createDataFrame([(s, g) for s in ("A", "B") for g in SEGMENTS],
                                 "strategy string, risk_segment string")
    agg = _by_strategy(profit).groupBy("strategy", "risk_segment").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col("verdict") == "APPROVE").alias("approvals"),
        F.count_if(F.col("verdict") == "MANUAL REVIEW").alias("reviews"),
        F.count_if(F.col("verdict") == "DECLINE").alias("declines"),
        F.count_if(F.col(LABEL) == 1).alias("defaults"),
        F.sum("profit").alias("total_profit"))
    out = grid.join(F.broadcast(agg), ["strategy", "risk_segment"], "left")
    return out.select("strategy", "risk_segment",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                        ("applicants", "approvals", "reviews", "declines", "defaults")],
                      F.coalesce(F.col("total_profit"), F.lit(0.0)).alias("total_profit"))


def decide(df: DataFrame, key: str = KEY, p: str = "p") -> DataFrame:
    """Serving-path decision: hash route, then score, segment and verdict under it."""
    strategy = route_even(F.col(key))
    score = credit_score(F.col(p))
    segment = F.when(F.col("strategy_used") == "B", fixed_segment(F.col(p))).otherwise("N/A")
    verdict = (F.when(F.col("strategy_used") == "B",
                      tiered_verdict(F.col("credit_score"), fixed_segment(F.col(p))))
               .otherwise(uniform_verdict(F.col("credit_score"))))
    return (df.withColumns({"strategy_used": strategy, "credit_score": score})
              .withColumns({"risk_segment": segment, "verdict": verdict})
              .withColumn("risk_level", risk_level(F.col("verdict"))))


def scorecard(scored: DataFrame, group: str = "model_version", label: str = LABEL,
              p: str = "p") -> DataFrame:
    """AUC, Gini, KS, precision-recall area and Brier score per ``group``.

    All rank metrics come from class-split running counts of the distinct
    scores, so no step sorts a whole group in one task.
    """
    rows = scored.where(F.col(p).isNotNull() & F.col(label).isNotNull())
    long_df = rows.select(F.col(group).alias("variable"), F.col(p).alias("value"), label)
    running = ranks.class_running(long_df, label)
    bad_at = (F.col("n_bad_below") + F.col("n_bad")) / F.col("n_bad_total")
    good_at = (F.col("n_good_below") + F.col("n_good")) / F.col("n_good_total")
    # Threshold t = value: predict default when p >= t.
    tp = F.col("n_bad_total") - F.col("n_bad_below")
    fp = F.col("n_good_total") - F.col("n_good_below")
    tp_above = tp - F.col("n_bad")
    fp_above = fp - F.col("n_good")
    recall = tp / F.col("n_bad_total")
    precision = tp / (tp + fp)
    recall_above = tp_above / F.col("n_bad_total")
    precision_above = F.when(tp_above + fp_above == 0, F.lit(1.0)).otherwise(
        tp_above / (tp_above + fp_above))
    trapezoid = (recall - recall_above) * (precision + precision_above) / 2.0
    curve = running.where((F.col("n_bad_total") > 0) & (F.col("n_good_total") > 0)).groupBy(
        "variable").agg(F.max(F.abs(bad_at - good_at)).alias("ks"),
                        F.sum(trapezoid).alias("pr_auc"))
    auc = ranks.auc_from_running(running)
    brier = long_df.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("value") - F.col(label), 2)).alias("_brier"))
    both = F.col("n_bad") * F.col("n_good") > 0
    return (brier.join(auc, "variable").join(curve, "variable", "left")
            .select(F.col("variable").alias(group), "n",
                    F.when(both, F.col("auc")).alias("auc"),
                    F.when(both, 2 * F.col("auc") - 1).alias("gini"),
                    F.when(both, F.col("ks")).alias("ks"),
                    F.when(both, F.col("pr_auc")).alias("pr_auc"),
                    F.when(both, F.col("_brier")).alias("brier")))


def known_scores(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``requests`` (``client_id``, ``timestamp``, ...) with the last score made by then.

    Adds ``known``: ``scored_at``, ``model_version`` and ``probability`` of the client's latest row in
    ``snapshots``, the greater version at equal times; null if there is none. A client's time is cut
    into hours, and only the last score of each earlier hour is carried over, so the requests of a busy
    client are spread over many tasks.
    """
    cell = ["client_id", "_hour"]
    score = F.struct("scored_at", "model_version", "probability")
    scores = snapshots.select(F.col(KEY).alias("client_id"), F.col("scored_at").alias("_at"), score.alias("_score"))
    rows = (requests.withColumn("_at", F.col("timestamp"))
            .unionByName(scores.withColumn("_is_score", F.lit(True)), allowMissingColumns=True)
            .withColumn("_hour", F.date_trunc("hour", "_at")))
    within = Window.partitionBy(*cell).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("client_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*cell).agg(F.max("_score").alias("_last"))
               .select(*cell, F.max("_last").over(earlier).alias("_carried")))
    found = rows.withColumn("_own", F.max("_score").over(within)).where("_is_score is null").join(carried, cell)
    return found.select(*requests.columns, F.coalesce("_own", "_carried").alias("known"))


def replay_with_known_scores(decided: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Decide each request again with the score that existed when it arrived.

    ``changed`` tells whether that verdict differs; it is null where there was no score yet. Scores
    made later never matter.
    """
    p = F.col("known.probability")
    score = credit_score(p)
    verdict = F.when(p.isNotNull(), F.when(F.col("strategy_used") == "B", tiered_verdict(score, fixed_segment(p)))
                     .otherwise(uniform_verdict(score)))
    return known_scores(decided, snapshots).select(
        "request_id", "client_id", "timestamp", "strategy_used", "verdict",
        F.col("known.model_version").alias("known_version"), p.alias("known_probability"),
        verdict.alias("known_verdict"), (verdict != F.col("verdict")).alias("changed"))


def experiment_readout(decided: DataFrame, applicants: DataFrame) -> DataFrame:
    """Outcome of the live experiment per strategy, each applicant counted once.

    ``profit_diff`` is the mean profit under B minus that under A, and ``p_value`` that of Welch's
    test for it; both are null where a strategy has too few applicants.
    """
    from lendscope.operators.significance import welch_ttest

    once = decided.groupBy("client_id").agg(F.min("strategy_used").alias("strategy"), F.min("verdict").alias("verdict"))
    rows = (once.join(applicants.select(F.col(KEY).alias("client_id"), LABEL), "client_id")
            .select("strategy", "verdict", LABEL, payoff(F.col("verdict"), F.col(LABEL)).alias("profit")))
    per = rows.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(F.col("verdict") == "APPROVE").alias("approvals"),
        F.count_if(F.col("verdict") == "MANUAL REVIEW").alias("reviews"),
        F.count_if(F.col("verdict") == "DECLINE").alias("declines"), F.count_if(F.col(LABEL) == 1).alias("defaults"),
        F.sum("profit").alias("total_profit"), F.avg("profit").alias("mean_profit"))
    both = decided.sparkSession.createDataFrame([("A",), ("B",)], "strategy string").join(per, "strategy", "left")
    test = welch_ttest(rows.select(F.lit("profit").alias("variable"), F.col("profit").alias("value"),
                                   (F.col("strategy") == "B").cast("int").alias("group")), "group")
    whole = Window.partitionBy(F.lit(1))  # two rows
    mean = {name: F.max(F.when(F.col("strategy") == name, F.col("mean_profit"))).over(whole) for name in "AB"}
    return both.withColumn("variable", F.lit("profit")).join(test.select("variable", "p_value"), "variable", "left").select(
        "strategy", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("applicants", "approvals", "reviews", "declines", "defaults")],
        F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"), "mean_profit",
        (mean["B"] - mean["A"]).alias("profit_diff"), "p_value")


#: Score limits that a search tries, and today's (approve above, decline below) per segment.
LIMIT_GRID = list(range(0, 1001, 50))
CURRENT_LIMITS = {**TIERED_LIMITS, "all": UNIFORM_LIMITS}


def limit_search(portfolio: DataFrame) -> DataFrame:
    """Verdict counts and profit of every pair of score limits, per risk segment and for ``all``.

    One pass counts repaid and defaulted loans in the cells between the limits (a score on a limit has
    a cell of its own); the pairs are priced from these counts. ``best`` marks the pair that earns most
    among those that cause no more manual reviews than today's limits.
    """
    book = with_terciles(portfolio.where(F.col(LABEL).isNotNull()))
    score = (F.lit(1.0) - F.col("p")) * 1000
    cell = sum((F.when(score > limit, 2).when(score == limit, 1).otherwise(0) for limit in LIMIT_GRID), F.lit(0))
    segments = F.array(cut_segment(F.col("p"), F.col("q1"), F.col("q2")), F.lit("all"))
    counts = (book.select(LABEL, cell.alias("cell"), F.explode(segments).alias("risk_segment"))
              .groupBy("risk_segment", "cell", LABEL).agg(F.count(F.lit(1)).alias("n")))
    pairs = portfolio.sparkSession.createDataFrame(
        [(segment, a, d, 2 * i + 2, 2 * j + 1, (a, d) == limits) for segment, limits in CURRENT_LIMITS.items()
         for i, a in enumerate(LIMIT_GRID) for j, d in enumerate(LIMIT_GRID) if d <= a],
        "risk_segment string, approve_limit int, decline_limit int, approve_cell int, review_cell int, current boolean")
    verdict = _verdict(F.col("cell") + 1, F.col("approve_cell"), F.col("review_cell") + 1)
    priced = (pairs.join(counts, "risk_segment", "left")
              .withColumns({"verdict": verdict, "profit": F.col("n") * payoff(verdict, F.col(LABEL))})
              .groupBy("risk_segment", "approve_limit", "decline_limit", "current").agg(
                  *[F.coalesce(F.sum(F.when(F.col("verdict") == name, F.col("n"))), F.lit(0)).alias(column)
                    for name, column in (("APPROVE", "approvals"), ("MANUAL REVIEW", "reviews"), ("DECLINE", "declines"))],
                  F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit")))
    segment = Window.partitionBy("risk_segment")
    allowed = F.col("reviews") <= F.max(F.when(F.col("current"), F.col("reviews"))).over(segment)
    order = segment.orderBy(F.desc("allowed"), F.desc("total_profit"), F.desc("approve_limit"), F.desc("decline_limit"))
    return priced.withColumn("allowed", allowed).select(
        "risk_segment", "approve_limit", "decline_limit", "approvals", "reviews", "declines", "total_profit",
        (F.row_number().over(order) == 1).alias("best"))
