"""Fairness mitigation and outlier jobs over the scored portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.operators import fairness, outliers, thresholds
from lendscope.plans.portfolio import portfolio
from lendscope.sources.tables import KEY, LABEL, applicants, numeric_columns


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio(spark, data_dir, tuple(fairness.SENSITIVE_ATTRIBUTES)).where(
        F.col(LABEL).isNotNull()).checkpoint()


def _fit(spark: SparkSession, scored: DataFrame, constraint: str) -> DataFrame:
    rules = []
    for attr in fairness.SENSITIVE_ATTRIBUTES:
        curves = thresholds.group_curves(scored, attr)
        fitted = (thresholds.fit_equalized_odds(curves) if constraint == "equalized_odds"
                  else thresholds.fit_demographic_parity(curves))
        rules += [(attr,) + r for r in fitted]
    return spark.createDataFrame(rules, "attribute string, " + thresholds.RULE_SCHEMA)


def thresholds_equalized_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, _scored(spark, data_dir), "equalized_odds")


def thresholds_demographic_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, _scored(spark, data_dir), "demographic_parity")


def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mitigated predictions per constraint and attribute, with group metrics and gaps."""
    scored = _scored(spark, data_dir)
    parts = []
    for constraint in ("demographic_parity", "equalized_odds"):
        rules = _fit(spark, scored, constraint)
        for attr in fairness.SENSITIVE_ATTRIBUTES:
            r = rules.where(F.col("attribute") == attr).drop("attribute")
            pred = thresholds.apply_rules(scored, attr, r)
            metrics = fairness.group_metrics(pred, [attr], pred=F.col("prediction"))
            gaps = fairness.disparity(metrics).select("attribute", "parity_diff", "odds_diff")
            parts.append(metrics.where(~F.col("overall")).join(gaps, "attribute")
                         .withColumn("constraint", F.lit(constraint)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("constraint", "attribute", "group_value", "n", "accuracy", "recall",
                      "selection_rate", "false_negative_rate", "fpr", "parity_diff", "odds_diff")


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most isolated 1% of applicants; default rate of flagged versus the rest."""
    people = applicants(spark, data_dir)
    cols = numeric_columns(people)
    long_df = ranks.long_form(people, [], cols).where(F.col("value").isNotNull())
    medians = {r["variable"]: r["quantile"] for r in ranks.exact_quantiles(long_df, [0.5]).collect()}
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float(medians.get(c) or 0.0))) for c in cols])
    rows = people.select(KEY, LABEL, feats.alias("features")).checkpoint()
    forest = outliers.fit_forest(outliers.draw_samples(rows, KEY))
    scores = outliers.score_rows(rows, KEY, forest).checkpoint()
    cut = ranks.exact_quantiles(scores.select(F.lit("s").alias("variable"), F.col("score").alias("value")),
                                [1.0 - outliers.CONTAMINATION]).select(F.col("quantile").alias("_cut"))
    flagged = (scores.crossJoin(F.broadcast(cut)).join(rows.select(KEY, LABEL), KEY)
               .withColumn("outlier", (F.col("score") >= F.col("_cut")).cast("int")))
    return flagged.groupBy("outlier").agg(F.count(F.lit(1)).alias("applicants"),
                                          F.avg(LABEL).alias("default_rate"))
