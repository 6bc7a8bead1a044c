"""Portfolio jobs over stored scores: decisions, back-tests, scorecards, fairness.

The portfolio is scored once into ``(SK_ID_CURR, TARGET, p, groups...)``; every
report below is an aggregation over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import decisions as dec
from lendscope.operators import fairness as fair
from lendscope.session import work_path
from lendscope.sources.tables import KEY, LABEL, applicants, read_table


def portfolio(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Applicants with their latest live-model probability of default."""
    people = applicants(spark, data_dir).select(KEY, LABEL, *extra)
    scores = dec.latest_scores(read_table(spark, data_dir, "score_snapshots"))
    return people.join(scores.where(F.col("p").isNotNull()), KEY)


def credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio(spark, data_dir).select(KEY, "p", dec.credit_score(F.col("p")).alias("credit_score"))


def risk_segment_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio(spark, data_dir).select(KEY, "p", dec.fixed_segment(F.col("p")).alias("risk_segment"))


def risk_segment_tercile(spark: SparkSession, data_dir: str) -> DataFrame:
    book = dec.with_terciles(portfolio(spark, data_dir))
    return book.select(KEY, "p", "q1", "q2",
                       dec.cut_segment(F.col("p"), F.col("q1"), F.col("q2")).alias("risk_segment"))


def verdict_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    book = portfolio(spark, data_dir).withColumn("credit_score", dec.credit_score(F.col("p")))
    v = dec.uniform_verdict(F.col("credit_score"))
    return book.select(KEY, "credit_score", v.alias("verdict"), dec.risk_level(v).alias("risk_level"),
                       F.lit("N/A").alias("risk_segment"), F.lit("A").alias("strategy_used"))


def verdict_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    book = portfolio(spark, data_dir).withColumns({
        "credit_score": dec.credit_score(F.col("p")),
        "risk_segment": dec.fixed_segment(F.col("p"))})
    v = dec.tiered_verdict(F.col("credit_score"), F.col("risk_segment"))
    return book.select(KEY, "credit_score", v.alias("verdict"), dec.risk_level(v).alias("risk_level"),
                       "risk_segment", F.lit("B").alias("strategy_used"))


def route_even(spark: SparkSession, data_dir: str) -> DataFrame:
    people = applicants(spark, data_dir).select(KEY)
    return people.select(KEY, dec.md5_bucket(F.col(KEY)).alias("bucket"),
                         dec.route_even(F.col(KEY)).alias("strategy"))


def route_weighted(spark: SparkSession, data_dir: str, weight_b: int = 10) -> DataFrame:
    people = applicants(spark, data_dir).select(KEY)
    return people.select(KEY, dec.md5_bucket(F.col(KEY)).alias("bucket"),
                         dec.route_weighted(F.col(KEY), weight_b).alias("strategy"))


def decision_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.decision_profit(portfolio(spark, data_dir))


def policy_limit_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every pair of score limits would have earned on labelled history."""
    return dec.limit_search(portfolio(spark, data_dir))


def strategy_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.strategy_lift(dec.decision_profit(portfolio(spark, data_dir)))


def run_policy_backtest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the per-applicant profit table and the strategy summary, return the grid.

    The profit table is written once and read back, so the summary, the lift
    and the returned grid do not recompute the portfolio.
    """
    profit_path = f"{out_dir}/decision_profit"
    dec.decision_profit(portfolio(spark, data_dir)).write.mode("overwrite").parquet(profit_path)
    profit = spark.read.parquet(profit_path)
    dec.strategy_lift(profit).write.mode("overwrite").parquet(f"{out_dir}/strategy_summary")
    return dec.backtest_summary(profit)


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_policy_backtest(spark, data_dir, work_path(spark, "policy_backtest"))


def portfolio_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    decided = dec.decide(portfolio(spark, data_dir))
    return decided.select(KEY, F.col("p").alias("probability_of_default"), "credit_score",
                          "strategy_used", "risk_segment", "verdict", "risk_level")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    people = applicants(spark, data_dir).select(KEY, LABEL)
    scores = dec.latest_scores(read_table(spark, data_dir, "score_snapshots"), version=None)
    scored = people.join(scores, KEY)
    return dec.scorecard(scored)


def _fair_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio(spark, data_dir, tuple(fair.SENSITIVE_ATTRIBUTES))


def historical_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    people = applicants(spark, data_dir)
    return fair.historical_risk_ratio(people)


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fair.group_metrics(_fair_portfolio(spark, data_dir))


def demographic_parity_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fair.disparity(fair.group_metrics(_fair_portfolio(spark, data_dir)))
    return d.select("attribute", "groups", "parity_diff")


def equalized_odds_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fair.disparity(fair.group_metrics(_fair_portfolio(spark, data_dir)))
    return d.select("attribute", "tpr_range", "fpr_range", "odds_diff")


def run_fairness_audit(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score once, then write one headed CSV report per attribute.

    The scored table is written first so that every report reads it instead
    of rescoring; reports are partitioned by attribute in a single write.
    """
    scored_path = f"{out_dir}/scored"
    _fair_portfolio(spark, data_dir).write.mode("overwrite").parquet(scored_path)
    report = fair.fairness_report(fair.group_metrics(spark.read.parquet(scored_path)))
    (report.repartition("attribute").write.mode("overwrite").partitionBy("attribute")
     .option("header", True).csv(f"{out_dir}/reports"))
    return report


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_fairness_audit(spark, data_dir, work_path(spark, "fairness_audit"))
