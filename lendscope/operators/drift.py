"""Distribution drift between a baseline population and current requests.

Both sides are stacked into one long table ``(side, field, value)``; every test
and distance is then a grouped aggregation over all fields at once. Numeric
fields use rank statistics from distinct value counts; categorical fields use
per-value shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import distributions as dist
from lendscope.functions import ranks
from lendscope.operators.significance import chi_square_of_counts

ALPHA = 0.05
DISTANCE_LIMIT = 0.1
FEW_VALUES = 5
ALERT_SHARE = 0.10


def stack_sides(baseline: DataFrame, current: DataFrame, numeric: Sequence[str],
                strings: Sequence[str]) -> DataFrame:
    """``(side, field, kind, num, text)`` rows for every field of both sides, nulls kept."""
    def side(df: DataFrame, name: str) -> DataFrame:
        entries = ([F.struct(F.lit(f).alias("field"), F.lit("numeric").alias("kind"),
                             F.col(f"`{f}`").cast("double").alias("num"),
                             F.lit(None).cast("string").alias("text")) for f in numeric]
                   + [F.struct(F.lit(f).alias("field"), F.lit("string").alias("kind"),
                               F.lit(None).cast("double").alias("num"),
                               F.col(f"`{f}`").cast("string").alias("text")) for f in strings])
        return df.select(F.lit(name).alias("side"), F.explode(F.array(*entries)).alias("e")) \
            .select("side", "e.*")
    return side(baseline, "baseline").unionByName(side(current, "current"))


def dataset_summary(stacked: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and numeric moments per side and field."""
    value = F.coalesce(F.col("num").cast("string"), F.col("text"))
    distinct = (stacked.where(value.isNotNull()).select("side", "field", value.alias("_v")).distinct()
                .groupBy("side", "field").agg(F.count(F.lit(1)).alias("distinct_values")))
    base = stacked.groupBy("side", "field", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("num").isNull() & F.col("text").isNull()).alias("nulls"),
        F.avg("num").alias("mean"), F.stddev_samp("num").alias("std"),
        F.min("num").alias("min"), F.max("num").alias("max"))
    return base.join(distinct, ["side", "field"], "left").select(
        "side", "field", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "mean", "std", "min", "max")


def side_counts(stacked: DataFrame) -> DataFrame:
    """``(field, kind, num, text, n_good, n_bad)``: how many baseline and current rows hold each value.

    The tests read these counts several times, so they are worked out once (reliable checkpoint); reading
    and checking the requests costs far more than the tests themselves.
    """
    return (stacked.where(F.col("num").isNotNull() | F.col("text").isNotNull()).groupBy("field", "kind", "num", "text")
            .agg(F.count_if(F.col("side") != "current").alias("n_good"), F.count_if(F.col("side") == "current").alias("n_bad"))
            .checkpoint())


def _running(counts: DataFrame) -> DataFrame:
    numeric = counts.where((F.col("kind") == "numeric") & F.col("num").isNotNull()).select(
        F.col("field").alias("variable"), F.col("num").alias("value"), "n_bad", "n_good")
    return ranks.with_running(numeric, ("n_bad", "n_good"), ranks.default_ranges(numeric))


def numeric_running(stacked: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Materialised running counts of numeric values split by side (``n_bad``: current)."""
    return _running(counts if counts is not None else side_counts(stacked)).checkpoint()


def ks_tests(stacked: DataFrame, running: DataFrame | None = None) -> DataFrame:
    """Two-sample KS statistic and asymptotic p per numeric field."""
    running = running if running is not None else numeric_running(stacked)
    f_cur = (F.col("n_bad_below") + F.col("n_bad")) / F.col("n_bad_total")
    f_base = (F.col("n_good_below") + F.col("n_good")) / F.col("n_good_total")
    d = running.where((F.col("n_bad_total") > 0) & (F.col("n_good_total") > 0)).groupBy("variable").agg(
        F.max(F.abs(f_cur - f_base)).alias("statistic"),
        F.first("n_bad_total").alias("_n2"), F.first("n_good_total").alias("_n1"))
    lam = F.col("statistic") * F.sqrt(F.col("_n1") * F.col("_n2") / (F.col("_n1") + F.col("_n2")))
    return d.select(F.col("variable").alias("field"), F.lit("ks").alias("test"), "statistic",
                    dist.ks_pvalue(lam).alias("p_value"))


def categorical_tests(sides_of_values: DataFrame) -> DataFrame:
    """z-test for two-valued string fields, chi-square for the others, from :func:`side_counts`."""
    each = F.array(*[F.struct(F.lit(side).alias("side"), F.col(n).alias("o")) for side, n in (("baseline", "n_good"), ("current", "n_bad"))])
    counts = (sides_of_values.where((F.col("kind") == "string") & F.col("text").isNotNull())
              .select("field", "text", F.inline(each)).where(F.col("o") > 0))
    values = counts.groupBy("field").agg(F.count_distinct("text").alias("_values"), F.min("text").alias("_first"))
    sides = counts.groupBy("field", "side").agg(F.sum("o").alias("_n"))
    # Two-proportion z on the first value in code-point order, pooled variance.
    first = (counts.join(F.broadcast(values.where(F.col("_values") == 2)), "field")
             .where(F.col("text") == F.col("_first"))
             .groupBy("field").agg(F.sum(F.when(F.col("side") == "baseline", F.col("o"))).alias("_x1"),
                                   F.sum(F.when(F.col("side") == "current", F.col("o"))).alias("_x2")))
    n = sides.groupBy("field").agg(F.sum(F.when(F.col("side") == "baseline", F.col("_n"))).alias("_n1"),
                                   F.sum(F.when(F.col("side") == "current", F.col("_n"))).alias("_n2"))
    z_in = first.join(n, "field").select(
        "field", F.coalesce("_x1", F.lit(0)).alias("x1"), F.coalesce("_x2", F.lit(0)).alias("x2"),
        "_n1", "_n2").where((F.col("_n1") > 0) & (F.col("_n2") > 0))
    pooled = (F.col("x1") + F.col("x2")) / (F.col("_n1") + F.col("_n2"))
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("_n1") + 1.0 / F.col("_n2")))
    z = F.when(se > 0, (F.col("x1") / F.col("_n1") - F.col("x2") / F.col("_n2")) / se)
    ztests = z_in.select("field", F.lit("z").alias("test"), z.alias("statistic")).withColumn(
        "p_value", dist.normal_pvalue(F.col("statistic")))
    # Chi-square on the side-by-value table (zero cells included).
    many = values.where(F.col("_values") != 2).select("field")
    chi = chi_square_of_counts(counts.join(F.broadcast(many), "field").select(
        F.col("field").alias("variable"), F.col("text").alias("category"), "side", "o"), "side").select(
        F.col("variable").alias("field"), F.lit("chi_square").alias("test"),
        F.col("chi2").alias("statistic"), "p_value")
    return ztests.unionByName(chi)


def drift_tests(stacked: DataFrame, running: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else side_counts(stacked)
    tests = ks_tests(stacked, running if running is not None else _running(counts)).unionByName(categorical_tests(counts))
    return tests.withColumn("drifted", F.col("p_value") < ALPHA)


def _js(stacked_values: DataFrame) -> DataFrame:
    """Jensen-Shannon distance per field from ``(field, side, v, o)`` counts."""
    totals = Window.partitionBy("field", "side")
    shares = stacked_values.withColumn("_s", F.col("o") / F.sum("o").over(totals))
    wide = shares.groupBy("field", "v").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "baseline", F.col("_s"))), F.lit(0.0)).alias("p"),
        F.coalesce(F.sum(F.when(F.col("side") == "current", F.col("_s"))), F.lit(0.0)).alias("q"))
    m = (F.col("p") + F.col("q")) / 2

    def kl(a):
        return F.when(a > 0, a * F.log(a / m)).otherwise(0.0)

    return wide.groupBy("field").agg(F.sum((kl(F.col("p")) + kl(F.col("q"))) / 2).alias("_jsd")).select(
        "field", F.lit("jensen_shannon").alias("method"),
        F.sqrt(F.greatest(F.col("_jsd"), F.lit(0.0))).alias("score"))


def drift_distances(stacked: DataFrame, running: DataFrame | None = None) -> DataFrame:
    """Normalised Wasserstein for rich numerics, Jensen-Shannon distance otherwise.

    The Wasserstein integral reuses the side-split running counts of the KS
    test: per distinct value, the CDF gap times the distance to the next value.
    """
    running = running if running is not None else numeric_running(stacked)
    d = F.col("value") - F.col("_mean")
    base = running.where(F.col("n_good") > 0)
    first = base.groupBy("variable").agg(
        F.count(F.lit(1)).alias("_nd"), F.sum("n_good").alias("_n"),
        (F.sum(F.col("n_good") * F.col("value")) / F.sum("n_good")).alias("_mean"))
    spread = (base.join(F.broadcast(first), "variable").groupBy("variable", "_nd", "_n")
              .agg(F.sqrt(F.sum(F.col("n_good") * d * d) / F.first("_n")).alias("_sd")))
    sides_present = (stacked.where(F.col("num").isNotNull() | F.col("text").isNotNull())
                     .groupBy("field").agg(F.count_distinct("side").alias("_sides")))
    rich = spread.where(F.col("_nd") > FEW_VALUES).select("variable", "_sd")
    # ``running`` is materialised, so sizing the value ranges reads it cheaply.
    nxt = ranks.with_next_value(running.select("variable", "value"), ranks.default_ranges(running)) \
        .select("variable", "value", "next_value")
    gap = F.abs((F.col("n_bad_below") + F.col("n_bad")) / F.col("n_bad_total")
                - (F.col("n_good_below") + F.col("n_good")) / F.col("n_good_total"))
    area = (running.join(F.broadcast(rich.select("variable")), "variable").join(nxt, ["variable", "value"])
            .where((F.col("n_bad_total") > 0) & (F.col("n_good_total") > 0))
            .groupBy("variable").agg(F.sum(F.coalesce(gap * (F.col("next_value") - F.col("value")),
                                                      F.lit(0.0))).alias("_w")))
    wass = area.join(rich, "variable").select(
        F.col("variable").alias("field"), F.lit("wasserstein").alias("method"),
        F.when(F.col("_sd") > 0, F.col("_w") / F.col("_sd")).alias("score"))
    # Everything else: shares of values (numbers compared as their double value).
    others = stacked.join(F.broadcast(rich.select(F.col("variable").alias("field"))), "field", "left_anti")
    vals = (others.select("field", "side", F.coalesce(F.col("num").cast("string"), F.col("text")).alias("v"))
            .where(F.col("v").isNotNull()).groupBy("field", "side", "v").agg(F.count(F.lit(1)).alias("o")))
    js = _js(vals)
    both = sides_present.where(F.col("_sides") == 2).select("field")
    return (wass.unionByName(js).join(both, "field")
            .withColumn("drifted", F.col("score") >= DISTANCE_LIMIT))


def drift_share(tests: DataFrame) -> DataFrame:
    return tests.agg(F.count(F.lit(1)).cast("int").alias("fields_tested"),
                     F.count_if(F.col("drifted")).cast("int").alias("fields_drifted")).select(
        "fields_tested", "fields_drifted",
        F.when(F.col("fields_tested") > 0, F.col("fields_drifted") / F.col("fields_tested")).alias("share"),
    ).withColumn("alert", F.col("share") > ALERT_SHARE)
