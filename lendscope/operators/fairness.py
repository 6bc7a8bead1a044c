"""Group fairness of deployed scores and of the historical default rates.

Attributes are unpivoted into ``(attribute, group_value)`` so every attribute
is measured in the same aggregation; confusion cells are conditional counts,
so one pass over the scored portfolio serves all groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.sources.tables import LABEL

# Attributes audited for disparities of the deployed scores.
SENSITIVE_ATTRIBUTES = ["CODE_GENDER", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
                        "NAME_INCOME_TYPE", "ORGANIZATION_TYPE"]
# Attributes compared on historical default rates (age band is derived).
HISTORICAL_ATTRIBUTES = ["CODE_GENDER", "NAME_FAMILY_STATUS", "NAME_EDUCATION_TYPE",
                         "NAME_INCOME_TYPE", "REGION_RATING_CLIENT_W_CITY", "age_band"]
MIN_GROUP_SIZE = 100
DECISION_THRESHOLD = 0.5


def grouped_long(df: DataFrame, attributes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``(keep..., attribute, group_value)`` with groups as strings, nulls dropped."""
    cast = df.select(*keep, *[F.col(a).cast("string").alias(a) for a in attributes])
    return (cast.unpivot(list(keep), list(attributes), "attribute", "group_value")
            .where(F.col("group_value").isNotNull()))


def _rates(tp: Column, fp: Column, tn: Column, fn: Column, n: Column) -> list[Column]:
    pos = tp + fn
    neg = fp + tn
    return [
        ((tp + tn) / n).alias("accuracy"),
        F.when(pos > 0, tp / pos).otherwise(0.0).alias("recall"),
        ((tp + fp) / n).alias("selection_rate"),
        F.when(pos > 0, fn / pos).otherwise(0.0).alias("false_negative_rate"),
        F.when(neg > 0, fp / neg).otherwise(0.0).alias("fpr"),
    ]


def _cells(pred: Column, label: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            F.count_if(pred & (label == 1)).alias("tp"),
            F.count_if(pred & (label == 0)).alias("fp"),
            F.count_if(~pred & (label == 0)).alias("tn"),
            F.count_if(~pred & (label == 1)).alias("fn")]


def group_metrics(portfolio: DataFrame, attributes: Sequence[str] = SENSITIVE_ATTRIBUTES,
                  pred: Column | None = None, label: str = LABEL) -> DataFrame:
    """Accuracy, recall, selection rate, FNR and FPR per group and overall.

    ``portfolio`` holds the label, the group columns and either ``p`` (predict
    default when ``p > 0.5``) or a 0/1 ``prediction`` column given as ``pred``.
    """
    pred = pred if pred is not None else F.col("p") > DECISION_THRESHOLD
    staged = portfolio.where(F.col(label).isNotNull()).withColumn("_pred", pred)
    long_df = grouped_long(staged, attributes, ["_pred", label])
    per_group = long_df.groupBy("attribute", "group_value").agg(
        *_cells(F.col("_pred"), F.col(label)))
    overall = staged.groupBy().agg(*_cells(F.col("_pred"), F.col(label)))
    names = staged.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    overall = names.crossJoin(overall).withColumn("group_value", F.lit(None).cast("string"))
    cols = ["attribute", "group_value", "n", "tp", "fp", "tn", "fn"]
    both = (per_group.withColumn("overall", F.lit(False)).select(*cols, "overall")
            .unionByName(overall.withColumn("overall", F.lit(True)).select(*cols, "overall")))
    return both.select("attribute", "group_value", "overall", "n",
                       *_rates(*[F.col(c) for c in ("tp", "fp", "tn", "fn", "n")]))


def disparity(metrics: DataFrame) -> DataFrame:
    """Per attribute: group count, parity gap, TPR and FPR ranges and the odds gap."""
    groups = metrics.where(~F.col("overall"))
    return groups.groupBy("attribute").agg(
        F.count(F.lit(1)).cast("int").alias("groups"),
        (F.max("selection_rate") - F.min("selection_rate")).alias("parity_diff"),
        (F.max("recall") - F.min("recall")).alias("tpr_range"),
        (F.max("fpr") - F.min("fpr")).alias("fpr_range"),
    ).withColumn("odds_diff", F.greatest("tpr_range", "fpr_range"))


def fairness_report(metrics: DataFrame) -> DataFrame:
    """Per-group rows with both macro gaps of their attribute repeated."""
    groups = metrics.where(~F.col("overall"))
    w = Window.partitionBy("attribute")
    return groups.select(
        "attribute", "group_value", "accuracy", "recall", "selection_rate", "false_negative_rate",
        (F.max("selection_rate").over(w) - F.min("selection_rate").over(w))
        .alias("macro_demographic_parity_diff"),
        F.greatest(F.max("recall").over(w) - F.min("recall").over(w),
                   F.max("fpr").over(w) - F.min("fpr").over(w))
        .alias("macro_equalized_odds_diff"))


def age_bands(df: DataFrame, days_col: str = "DAYS_BIRTH", bands: int = 5,
              out: str = "age_band") -> DataFrame:
    """Equal-width right-closed bands of age in years between min and max age."""
    age = F.col(days_col) / -365.25
    staged = df.withColumn("_age", age)
    bounds = staged.groupBy().agg(F.min("_age").alias("_lo"), F.max("_age").alias("_hi"))
    return (staged.crossJoin(F.broadcast(bounds))
            .withColumn(out, equal_width_band(F.col("_age"), F.col("_lo"), F.col("_hi"), bands))
            .drop("_lo", "_hi"))


def equal_width_band(x: Column, lo: Column, hi: Column, bands: int) -> Column:
    """Band k holds (edge k, edge k+1]; the minimum is in band 0."""
    width = (hi - lo) / bands
    edges = [lo + width * k for k in range(1, bands)]
    count = sum((F.when(x > e, 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(0)).otherwise(count).cast("int")


def historical_risk_ratio(applicants: DataFrame,
                          attributes: Sequence[str] = HISTORICAL_ATTRIBUTES,
                          min_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Highest over lowest default rate among sizeable groups with a positive rate."""
    staged = age_bands(applicants) if "age_band" in attributes else applicants
    long_df = grouped_long(staged, attributes, [LABEL])
    rates = long_df.groupBy("attribute", "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("rate"))
    ok = rates.where((F.col("n") >= min_size) & (F.col("rate") > 0))
    per = ok.groupBy("attribute").agg(F.count(F.lit(1)).cast("int").alias("qualifying_groups"),
                                      (F.max("rate") / F.min("rate")).alias("_ratio"))
    names = applicants.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    return names.join(per, "attribute", "left").select(
        "attribute", F.coalesce("qualifying_groups", F.lit(0)).alias("qualifying_groups"),
        F.coalesce("_ratio", F.lit(1.0)).alias("risk_ratio"))
