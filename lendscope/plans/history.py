"""Jobs over the raw loan history: roll-ups, the master table and feature power.

Each job takes a session and the folder holding the Parquet tables and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import rollups, univariate
from lendscope.sources.tables import KEY, LABEL, applicants, read_table


def history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.history_span(read_table(spark, data_dir, "bureau_balance"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.status_counts(read_table(spark, data_dir, "bureau_balance"))


def monthly_bureau_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.monthly_bureau_history(*[
        read_table(spark, data_dir, name) for name in ("application", "bureau", "bureau_balance")])


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.arrears_roll_rates(read_table(spark, data_dir, "bureau_balance"))


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.bureau_rollup(read_table(spark, data_dir, "bureau"))


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.installment_rollup(read_table(spark, data_dir, "installments_payments"))


def pos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.pos_rollup(read_table(spark, data_dir, "pos_cash_balance"))


def card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.card_rollup(read_table(spark, data_dir, "credit_card_balance"))


def previous_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.previous_rollup(
        read_table(spark, data_dir, "previous_application"),
        read_table(spark, data_dir, "installments_payments"),
        read_table(spark, data_dir, "pos_cash_balance"),
        read_table(spark, data_dir, "credit_card_balance"))


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.vintage_curves(*[
        read_table(spark, data_dir, name) for name in ("previous_application", "pos_cash_balance", "credit_card_balance")])


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payment_gaps(read_table(spark, data_dir, "installments_payments"))


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table: every applicant with bureau, monthly and previous-loan summaries."""
    return rollups.flatten_history(
        applicants(spark, data_dir),
        read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "bureau_balance"),
        read_table(spark, data_dir, "previous_application"),
        read_table(spark, data_dir, "installments_payments"),
        read_table(spark, data_dir, "pos_cash_balance"),
        read_table(spark, data_dir, "credit_card_balance"))


def history_columns() -> list[str]:
    return rollups.BUREAU_NUMERIC + rollups.previous_rollup_columns()


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with the numeric bureau, monthly and previous-loan summaries only."""
    people, bureau = applicants(spark, data_dir), read_table(spark, data_dir, "bureau")
    bu = rollups.bureau_rollup(bureau).select(KEY, *rollups.BUREAU_NUMERIC)
    months = rollups.monthly_features(people, bureau, read_table(spark, data_dir, "bureau_balance")).drop("status_months")
    prv = previous_rollup(spark, data_dir)
    return people.join(bu, KEY, "left").join(months, KEY, "left").join(prv, KEY, "left")


def history_feature_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and information value of every applicant-level history summary."""
    people = applicants(spark, data_dir).select(KEY, LABEL)
    bu = rollups.bureau_rollup(read_table(spark, data_dir, "bureau")).select(
        KEY, *rollups.BUREAU_NUMERIC)
    prv = previous_rollup(spark, data_dir)
    wide = people.join(bu, KEY, "left").join(prv, KEY, "left")
    long_df = univariate.audit_long(wide, history_columns())
    stats = univariate.auc_and_iv(long_df).select("variable", "n", "auc", "iv", "predictive_power")
    names = spark.createDataFrame([(c,) for c in history_columns()], "variable string")
    return names.join(stats, "variable", "left").select(
        "variable", F.coalesce("n", F.lit(0)).alias("n"), "auc", "iv", "predictive_power",
        univariate.iv_grade(F.col("iv")).alias("iv_interpretation"))
