"""The feature-selection job over the applicant master table.

Steps run in order on the current column set: sparse/constant drop, the
not-employed sentinel, day offsets to years, the predictive-power filter,
upper capping and log transforms, the significance gate and collinearity
pruning. Each step is one Spark plan over all columns; only per-column
decisions (bounded by the schema) come back to the driver to pick the next
column set. Caps and the log list are stored with the fitted state.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.operators import correlation, encoding, quality, significance, univariate
from lendscope.plans import history
from lendscope.session import work_path
from lendscope.sources.tables import KEY, LABEL, numeric_columns

POWER_FLOOR = 0.01


def _role(name: str, numeric: set[str]) -> str:
    if name == KEY:
        return "id"
    if name == LABEL:
        return "target"
    return "numeric" if name in numeric else "categorical"


def run_select_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    report, _ = fit_selection(spark, history.master_table(spark, data_dir), out_dir)
    return report


def apply_selection(master: DataFrame, manifest: dict) -> DataFrame:
    """Apply a fitted selection: sentinel, years, stored caps and logs, kept columns only."""
    frame = master
    if "DAYS_EMPLOYED" in frame.columns:
        frame = frame.withColumn("DAYS_EMPLOYED", F.when(F.col("DAYS_EMPLOYED") != encoding.NO_DATE,
                                                         F.col("DAYS_EMPLOYED")))
    frame = frame.withColumns({
        "YEARS_BIRTH": encoding.years_birth(F.col("DAYS_BIRTH")),
        "YEARS_EMPLOYED": encoding.years_employed(F.col("DAYS_EMPLOYED"))})
    frame = frame.withColumns({**{c: F.when(F.col(c) > cap, F.lit(cap)).otherwise(F.col(c))
                                  for c, cap in manifest["caps"].items()},
                               **{c: F.log1p(F.col(c).cast("double")) for c in manifest["log1p"]}})
    return frame.select(KEY, LABEL, *manifest["numeric"], *manifest["categorical"])


def fit_selection(spark: SparkSession, master: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Run every selection step on ``master``; return the per-column report and the manifest."""
    dup = master.groupBy(KEY).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("applicant keys are not unique in the master table")
    master = master.checkpoint()
    numeric = set(numeric_columns(master, ()))
    order = master.columns + ["YEARS_BIRTH", "YEARS_EMPLOYED"]
    status = {c: {"kept": True, "drop_step": None, "transform": None} for c in order}

    def drop(cols, step):
        for c in cols:
            if status[c]["kept"] and c not in (KEY, LABEL):
                status[c].update(kept=False, drop_step=step)

    drop(quality.sparse_or_constant(master), "drop_sparse_constant")
    frame = master
    if status.get("DAYS_EMPLOYED", {}).get("kept"):
        frame = frame.withColumn("DAYS_EMPLOYED", F.when(F.col("DAYS_EMPLOYED") != encoding.NO_DATE,
                                                         F.col("DAYS_EMPLOYED")))
    frame = frame.withColumns({
        "YEARS_BIRTH": encoding.years_birth(F.col("DAYS_BIRTH")),
        "YEARS_EMPLOYED": encoding.years_employed(F.col("DAYS_EMPLOYED"))})
    for gone, new in (("DAYS_BIRTH", "YEARS_BIRTH"), ("DAYS_EMPLOYED", "YEARS_EMPLOYED")):
        if not status[gone]["kept"]:
            status[new].update(kept=False, drop_step=status[gone]["drop_step"])
        drop([gone], "days_to_years")
    numeric |= {"YEARS_BIRTH", "YEARS_EMPLOYED"}

    def kept_numeric():
        return [c for c in order if status[c]["kept"] and c in numeric and c not in (KEY, LABEL)]

    power = {r["variable"]: r["predictive_power"] for r in
             univariate.univariate_auc(univariate.audit_long(frame, kept_numeric())).collect()}
    drop([c for c in kept_numeric() if power.get(c) is None or power[c] < POWER_FLOOR], "power_filter")

    cols = kept_numeric()
    long_df = ranks.long_form(frame, [KEY], cols).where(F.col("value").isNotNull())
    shape = encoding.shape_fit(long_df).checkpoint()  # one row per column, read by both fits
    caps = {r["variable"]: r["cap"] for r in encoding.winsorize_fit(long_df, shape=shape).collect()}
    logs = [r["variable"] for r in encoding.log_skewed_fit(long_df, shape=shape).collect() if r["variable"] not in caps]
    frame = frame.withColumns({**{c: F.when(F.col(c) > cap, F.lit(cap)).otherwise(F.col(c))
                                  for c, cap in caps.items()},
                               **{c: F.log1p(F.col(c).cast("double")) for c in logs}})
    for c in caps:
        status[c]["transform"] = "cap"
    for c in logs:
        status[c]["transform"] = "log1p"
    frame = frame.checkpoint()

    strings = [c for c in order if status[c]["kept"] and c not in numeric and c not in (KEY, LABEL)]
    gate = significance.significance_gate(frame, kept_numeric(), strings).collect()
    drop([r["variable"] for r in gate if not r["kept"]], "significance_gate")

    cands = kept_numeric()
    changed = [c for c in cands if status[c]["transform"]]  # the others keep their power
    if changed:
        power |= {c: None for c in changed} | {r["variable"]: r["predictive_power"] for r in univariate.univariate_auc(
            univariate.audit_long(frame, changed)).collect()}
    cands = [(c, power[c]) for c in cands if power.get(c) is not None and power[c] >= POWER_FLOOR]
    rho = {}
    if len(cands) >= 2:
        for r in correlation.spearman_matrix(frame, [c for c, _ in cands]).where(
                F.col("rho").isNotNull()).collect():
            rho[(r["variable_a"], r["variable_b"])] = r["rho"]
    drop([name for name, _, kept, _ in correlation.collinearity_walk(cands, rho) if not kept],
         "collinearity_prune")

    kept = [c for c in order if status[c]["kept"]]
    frame.select(*kept).write.mode("overwrite").parquet(f"{out_dir}/modeling_matrix")
    quality.infer_contract(spark.read.parquet(f"{out_dir}/modeling_matrix")).write.mode(
        "overwrite").parquet(f"{out_dir}/contract")
    manifest = {"numeric": [c for c in kept if c in numeric and c not in (KEY, LABEL)],
                "categorical": [c for c in kept if c not in numeric and c not in (KEY, LABEL)],
                "target": LABEL, "id": KEY, "caps": caps, "log1p": logs}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode(
        "overwrite").text(f"{out_dir}/manifest")
    rows = [(c, _role(c, numeric), status[c]["kept"], status[c]["drop_step"], status[c]["transform"])
            for c in order]
    report = spark.createDataFrame(rows, "column_name string, role string, kept boolean, drop_step string, "
                                         "transform string")
    return report, manifest


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_select_features(spark, data_dir, work_path(spark, "select_features"))
