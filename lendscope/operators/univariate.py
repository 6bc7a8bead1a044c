"""Per-feature audit statistics computed for all features in one long-form plan.

A wide table is unpivoted to ``(key, label, variable, value)`` once; every
statistic is then a ``groupBy(variable, ...)``, so the number of Spark jobs does
not grow with the number of features. Ranks, bins and AUC come from distinct
value counts (see :mod:`lendscope.functions.ranks`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.sources.tables import KEY, LABEL, numeric_columns

# Replacement for a zero class share inside the weight of evidence.
ZERO_SHARE = 1e-6


def audit_long(df: DataFrame, columns: Sequence[str] | None = None, key: str = KEY,
               label: str = LABEL) -> DataFrame:
    """``(key, label, variable, value)`` rows where both value and label are non-null."""
    columns = list(columns) if columns is not None else numeric_columns(df, (key, label))
    long_df = ranks.long_form(df, [key, label], columns)
    return long_df.where(F.col("value").isNotNull() & F.col(label).isNotNull())


def iv_grade(iv: Column) -> Column:
    """Conventional verbal grade of an information value."""
    return (F.when(iv.isNull(), "Unknown")
            .when(iv < 0.02, "Useless")
            .when(iv < 0.1, "Weak")
            .when(iv < 0.3, "Medium")
            .when(iv < 0.5, "Strong")
            .otherwise("Suspicious (Too high)"))


def univariate_auc(long_df: DataFrame, label: str = LABEL) -> DataFrame:
    """ROC AUC of each raw feature against the label (ties count half)."""
    running = ranks.with_running(ranks.value_counts(long_df, label), ("n_good",))
    return (ranks.auc_from_running(running)
            .withColumn("predictive_power", F.abs(F.col("auc") - 0.5)))


def woe_table(long_df: DataFrame, label: str = LABEL, bins: int = 10,
              running: DataFrame | None = None) -> DataFrame:
    """Weight of evidence per right-closed quantile bin of every feature.

    Only features with two or more distinct values and both classes present
    get rows.
    """
    running = running if running is not None else ranks.class_running(long_df, label)
    edges = (ranks.quantiles_from_running(running, [i / bins for i in range(bins + 1)])
             .groupBy("variable")
             .agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges")))
    # edges holds at most bins + 1 values per feature: bounded by the schema.
    binned = (running.select("variable", "value", "n", "n_bad")
              .join(F.broadcast(edges), "variable")
              .withColumn("bin", ranks.bin_of(F.col("value"), F.col("edges"))))
    per_bin = binned.groupBy("variable", "bin").agg(
        F.first("edges").alias("edges"),
        F.sum("n").alias("total"), F.sum("n_bad").alias("bad"))
    whole = Window.partitionBy("variable")
    t = (per_bin
         .withColumn("good", F.col("total") - F.col("bad"))
         .withColumn("_bads", F.sum("bad").over(whole))
         .withColumn("_goods", F.sum("good").over(whole))
         .withColumn("_distinct", F.size("edges"))
         .where((F.col("_bads") > 0) & (F.col("_goods") > 0) & (F.col("_distinct") >= 2)))
    gs = F.col("good") / F.col("_goods")
    bs = F.col("bad") / F.col("_bads")
    t = (t.withColumn("good_share", F.when(gs == 0, ZERO_SHARE).otherwise(gs))
          .withColumn("bad_share", F.when(bs == 0, ZERO_SHARE).otherwise(bs))
          .withColumn("woe", F.log(F.col("good_share") / F.col("bad_share"))))
    return t.select(
        "variable", F.col("bin").cast("int").alias("bin"),
        F.try_element_at("edges", F.col("bin") + 1).alias("lo"),
        F.try_element_at("edges", F.col("bin") + 2).alias("hi"),
        "total", "bad", "good", "good_share", "bad_share", "woe",
        ((F.col("good_share") - F.col("bad_share")) * F.col("woe")).alias("iv_part"))


def information_value(long_df: DataFrame, label: str = LABEL, bins: int = 10,
                      running: DataFrame | None = None) -> DataFrame:
    """Information value over quantile bins, null where the table is undefined."""
    woe = woe_table(long_df, label, bins, running)
    variables = long_df.select("variable").distinct()
    iv = woe.groupBy("variable").agg(F.sum("iv_part").alias("iv"))
    return (variables.join(iv, "variable", "left")
            .select("variable", "iv", iv_grade(F.col("iv")).alias("iv_interpretation")))


def auc_and_iv(long_df: DataFrame, label: str = LABEL, bins: int = 10,
               running: DataFrame | None = None) -> DataFrame:
    """AUC, IV and their grade for every feature from one set of value counts."""
    running = running if running is not None else ranks.class_running(long_df, label)
    auc = ranks.auc_from_running(running)
    woe = woe_table(long_df, label, bins, running)
    iv = woe.groupBy("variable").agg(F.sum("iv_part").alias("iv"))
    return (auc.join(iv, "variable", "left")
            .select("variable", (F.col("n_bad") + F.col("n_good")).alias("n"),
                    "n_bad", "n_good", "auc", "iv",
                    F.abs(F.col("auc") - 0.5).alias("predictive_power"),
                    iv_grade(F.col("iv")).alias("iv_interpretation")))


def shape_moments(long_df: DataFrame) -> DataFrame:
    """Population skewness and excess kurtosis, plus their bias-corrected forms."""
    m = long_df.groupBy("variable").agg(
        F.count("value").alias("n"),
        F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"))
    n = F.col("n").cast("double")
    skew_c = F.when(n > 2, F.col("skewness") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt_c = F.when(n > 3, ((n + 1) * F.col("kurtosis") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return m.select("variable", "n", "skewness", "kurtosis",
                    skew_c.alias("skewness_corrected"), kurt_c.alias("kurtosis_corrected"))


def pillar(name: Column) -> Column:
    """Business pillar of a feature name; the first matching rule wins."""
    u = F.upper(name)

    def has(*parts: str) -> Column:
        cond = F.lit(False)
        for p in parts:
            cond = cond | u.contains(p)
        return cond

    def starts(*parts: str) -> Column:
        cond = F.lit(False)
        for p in parts:
            cond = cond | u.startswith(p)
        return cond

    return (F.when(has("EXT_SOURCE"), "Extern Scores")
            .when(has("YEARS_BIRTH", "YEARS_EMPLOYED", "EDUCATION", "GENDER", "FAMILY_STATUS"),
                  "Client Profile")
            .when(has("DAYS_CREDIT", "BUREAU") | starts("BU_"), "Bureau")
            .when(starts("PRV_") & ~has("INST_", "POS_", "CC_"), "Previous Applications")
            .when(has("INST_", "POS_", "CC_", "PAYMENT", "BALANCE"), "Intern aggregations")
            .when(starts("AMT_", "CNT_", "DAYS_"), "Financial")
            .otherwise("Others"))


def univariate_audit(long_df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per non-constant feature: shape, AUC, IV, power, grade and pillar.

    Every statistic derives from one materialised table of class-split value
    counts, so the source is scanned once.
    """
    running = ranks.class_running(long_df, label)
    stats = auc_and_iv(long_df, label, running=running)
    shape = ranks.moments_from_counts(running.select("variable", "value", "n"))
    return (stats.join(shape.where(F.col("distinct_values") >= 2)
                       .select("variable", "skewness", "kurtosis"), "variable")
            .select("variable", "skewness", "kurtosis", "auc", "iv",
                    pillar(F.col("variable")).alias("pillar"), "predictive_power",
                    "iv_interpretation"))


def top_features(audit: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` features with the highest predictive power (ties by name)."""
    w = Window.orderBy(F.col("predictive_power").desc_nulls_last(), F.col("variable"))
    top = audit.orderBy(F.col("predictive_power").desc_nulls_last(), "variable").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "variable", "predictive_power", "iv")


def bucket_rates(long_df: DataFrame, label: str = LABEL, bins: int = 10) -> DataFrame:
    """Default percent per right-closed quantile bin of every feature.

    ``long_df`` holds non-null values; labels may be null (they count as
    applicants but not in the rate).
    """
    counts = long_df.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("_bad"),
        F.count(F.col(label)).alias("_labelled"))
    running = ranks.with_running(counts, ("n",))
    edges = (ranks.quantiles_from_running(running, [i / bins for i in range(bins + 1)])
             .groupBy("variable")
             .agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges")))
    binned = (counts.join(F.broadcast(edges), "variable")
              .withColumn("bin", ranks.bin_of(F.col("value"), F.col("edges"))))
    per_bin = binned.groupBy("variable", "bin").agg(
        F.first("edges").alias("edges"), F.sum("n").alias("applicants"),
        (100.0 * F.sum("_bad") / F.sum("_labelled")).alias("default_pct"))
    lo = F.try_element_at("edges", F.col("bin") + 1)
    return per_bin.select("variable", F.col("bin").cast("int").alias("bin"), lo.alias("lo"),
                          F.coalesce(F.try_element_at("edges", F.col("bin") + 2), lo).alias("hi"),
                          "applicants", "default_pct")


def category_rates(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Applicants and default percent per exact non-null value of each string column."""
    long_df = (df.select(label, *columns).unpivot([label], list(columns), "variable", "category")
               .where(F.col("category").isNotNull()))
    return long_df.groupBy("variable", "category").agg(
        F.count(F.lit(1)).alias("applicants"), (100.0 * F.avg(label)).alias("default_pct"))


def kernel_density(values: DataFrame, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a shared grid (Scott's bandwidth).

    ``values`` holds ``(group, x)``. Values are reduced to distinct counts
    before the grid is expanded, so the work is distinct values x grid points.
    """
    clean = values.where(F.col("x").isNotNull() & F.col(group).isNotNull())
    stats = clean.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("x").alias("_s"))
    bounds = clean.groupBy().agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    ok = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    counts = clean.groupBy(group, "x").agg(F.count(F.lit(1)).alias("_c"))
    grid = bounds.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"), "_lo", "_hi") \
        .select("j", (F.col("_lo") + F.col("j") * (F.col("_hi") - F.col("_lo")) / (points - 1)).alias("g"))
    # ok has one row per group and grid has ``points`` rows: both bounded.
    staged = counts.join(F.broadcast(ok), group).crossJoin(F.broadcast(grid))
    z = (F.col("g") - F.col("x")) / F.col("_h")
    kern = F.col("_c") * F.exp(-z * z / 2.0) / F.sqrt(F.lit(2.0 * 3.141592653589793))
    agg = staged.groupBy(group, "j", "g", "_n", "_h").agg(F.sum(kern).alias("_k"))
    return agg.select(group, F.col("j").cast("int").alias("j"), F.col("g").alias("x"),
                      (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"))


def histogram_by_class(values: DataFrame, group: str, bins: int = 30) -> DataFrame:
    """Equal-width right-closed histogram per group on shared edges over both groups.

    ``values`` holds ``(group, x)``; bin k covers (lo + k w, lo + (k + 1) w] with
    the minimum in bin 0. The edges are one row of bounds, broadcast.
    """
    clean = values.where(F.col("x").isNotNull() & F.col(group).isNotNull())
    bounds = clean.groupBy().agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    k = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.greatest(F.ceil((F.col("x") - F.col("_lo")) / width) - 1, F.lit(0)), F.lit(bins - 1)))
    staged = clean.crossJoin(F.broadcast(bounds)).withColumn("bin", k.cast("int"))
    counts = staged.groupBy(group, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(group, "bin",
                         (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("lo"),
                         (F.col("_lo") + (F.col("bin") + 1) * (F.col("_hi") - F.col("_lo")) / bins).alias("hi"),
                         "count")
