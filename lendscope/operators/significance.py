"""Significance tests of every feature against the label, in long form.

Spark computes each test's statistic and degrees of freedom with one grouped
aggregation over all features; the tail probability is then evaluated on the
per-feature result (one row per feature) by a vectorised pandas UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import distributions as dist
from lendscope.sources.tables import KEY, LABEL


def welch_ttest(long_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Welch's t statistic, Satterthwaite df and two-sided p per feature."""
    g0 = F.col(label) == 0
    g1 = F.col(label) == 1
    s = long_df.groupBy("variable").agg(
        F.count_if(g0).alias("n0"), F.count_if(g1).alias("n1"),
        F.avg(F.when(g0, F.col("value"))).alias("m0"), F.avg(F.when(g1, F.col("value"))).alias("m1"),
        F.var_samp(F.when(g0, F.col("value"))).alias("v0"),
        F.var_samp(F.when(g1, F.col("value"))).alias("v1"))
    a = F.col("v0") / F.col("n0")
    b = F.col("v1") / F.col("n1")
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2) & ~((F.col("v0") == 0) & (F.col("v1") == 0))
    t = F.when(ok, (F.col("m0") - F.col("m1")) / F.sqrt(a + b))
    df = F.when(ok, F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("n0") - 1) + F.pow(b, 2) / (F.col("n1") - 1)))
    staged = s.select("variable", "n0", "n1", t.alias("t_stat"), df.alias("df"))
    return staged.withColumn("p_value", dist.t_pvalue(F.col("t_stat"), F.col("df")))


def categorical_long(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """``(label, variable, category)`` for non-null categories and labels."""
    return (df.select(label, *columns).unpivot([label], list(columns), "variable", "category")
            .where(F.col("category").isNotNull() & F.col(label).isNotNull()))


def chi_square(cat_long: DataFrame, label: str = LABEL) -> DataFrame:
    """Chi-square independence test of category by label, zero cells included.

    With one degree of freedom each cell's gap is reduced by min(0.5, |O - E|).
    The grid of cells is categories x label values per feature, bounded by the
    vocabulary, so margins use small windows.
    """
    return chi_square_of_counts(cat_long.groupBy("variable", "category", label).agg(F.count(F.lit(1)).alias("o")), label)


def chi_square_of_counts(observed: DataFrame, label: str = LABEL) -> DataFrame:
    """:func:`chi_square` from the number ``o`` of rows per ``(variable, category, label)``."""
    cats = observed.select("variable", "category").distinct()
    labels = observed.select("variable", label).distinct()
    grid = (cats.join(labels, "variable")
            .join(observed, ["variable", "category", label], "left")
            .withColumn("o", F.coalesce("o", F.lit(0)).cast("double")))
    by_var = Window.partitionBy("variable")
    row_t = F.sum("o").over(Window.partitionBy("variable", "category"))
    col_t = F.sum("o").over(Window.partitionBy("variable", label))
    total = F.sum("o").over(by_var)
    cells = grid.select("variable", "category", label, "o",
                        (row_t * col_t / total).alias("e"))
    gap = F.abs(F.col("o") - F.col("e"))
    per = cells.groupBy("variable").agg(
        F.count_distinct("category").alias("r"), F.count_distinct(label).alias("c"),
        F.sum(F.pow(gap - F.least(F.lit(0.5), gap), 2) / F.col("e")).alias("_corrected"),
        F.sum(F.pow(gap, 2) / F.col("e")).alias("_plain"))
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    chi2 = F.when(dof == 0, F.lit(0.0)).when(dof == 1, F.col("_corrected")).otherwise(F.col("_plain"))
    staged = per.select("variable", F.col("r").cast("int").alias("categories"),
                        dof.cast("int").alias("df"), chi2.alias("chi2"))
    return staged.withColumn("p_value", F.when(F.col("df") == 0, F.lit(1.0))
                             .otherwise(dist.chi2_pvalue(F.col("chi2"), F.col("df"))))


def pearson_test(long_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Pearson r of each feature with the numeric label and its two-sided p."""
    y = F.col(label).cast("double")
    s = long_df.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("value", y).alias("_cov"),
        F.stddev_samp("value").alias("_sx"), F.stddev_samp(y).alias("_sy"))
    ok = (F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                    F.col("_cov") / (F.col("_sx") * F.col("_sy")))))
    staged = s.select("variable", "n", r.alias("r"))
    t = F.col("r") * F.sqrt(F.try_divide(F.greatest(F.col("n") - 2, F.lit(0)), 1 - F.col("r") * F.col("r")))
    p = (F.when(F.col("r").isNull(), F.lit(None))
         .when(F.abs(F.col("r")) >= 1.0, F.lit(0.0))
         .otherwise(dist.t_pvalue(t, F.col("n") - 2)))
    return staged.withColumn("p_value", p)


def anova_oneway(df: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    """One-way ANOVA of ``measure`` across the values of each string column."""
    long_df = (df.select(F.col(measure).cast("double").alias("_y"), *columns)
               .unpivot(["_y"], list(columns), "variable", "category")
               .where(F.col("category").isNotNull() & F.col("_y").isNotNull()))
    groups = long_df.groupBy("variable", "category").agg(
        F.count(F.lit(1)).alias("ng"), F.avg("_y").alias("mg"),
        F.coalesce(F.var_samp("_y") * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("ssw_g"))
    w = Window.partitionBy("variable")
    grand = F.sum(F.col("ng") * F.col("mg")).over(w) / F.sum("ng").over(w)
    g = groups.withColumn("_grand", grand)
    s = g.groupBy("variable").agg(
        F.count(F.lit(1)).alias("k"), F.sum("ng").alias("n"),
        F.sum(F.col("ng") * F.pow(F.col("mg") - F.col("_grand"), 2)).alias("ssb"),
        F.sum("ssw_g").alias("ssw"))
    ok = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ssw") > 0)
    f = F.when(ok, (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k"))))
    staged = s.select("variable", F.col("k").cast("int").alias("groups"), "n", f.alias("f_stat"))
    return staged.withColumn("p_value", dist.f_pvalue(F.col("f_stat"), F.col("groups") - 1,
                                                      F.col("n") - F.col("groups")))


def missing_pct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(variable, missing_pct)``: percent of null values per column, one pass."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("variable"), F.col(f"m{i}").alias("m"))
               for i, c in enumerate(columns)]
    return one.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.variable", (100.0 * F.col("e.m") / F.col("_rows")).alias("missing_pct"))


def significance_gate(df: DataFrame, numeric: Sequence[str], strings: Sequence[str],
                      label: str = LABEL, key: str = KEY, alpha: float = 0.05) -> DataFrame:
    """Welch's t for numerics, chi-square for strings; keep features with p < alpha."""
    from lendscope.operators.univariate import audit_long
    parts = []
    if numeric:
        w = welch_ttest(audit_long(df, numeric, key, label), label)
        parts.append(w.select("variable", F.lit("Welch's t-test").alias("test_type"),
                              F.col("t_stat").alias("metric_value"), "p_value"))
    if strings:
        c = chi_square(categorical_long(df, strings, label), label)
        parts.append(c.select("variable", F.lit("Chi-Square").alias("test_type"),
                              F.col("chi2").alias("metric_value"), "p_value"))
    tests = parts[0]
    for p in parts[1:]:
        tests = tests.unionByName(p)
    tests = tests.where(F.col("p_value").isNotNull())
    miss = missing_pct(df, list(numeric) + list(strings))
    high = F.col("p_value") < alpha
    return tests.join(miss, "variable").select(
        "variable", "test_type", "metric_value", "p_value",
        F.when(high, "High").otherwise("Low").alias("importance"), "missing_pct",
        high.alias("kept"))
