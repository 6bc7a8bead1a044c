"""Exact ranks, running counts and quantiles without a one-task sort.

Every rank-based statistic in the library (exact quantiles, ROC AUC, KS, the
precision-recall curve, mid-ranks for Spearman, Wasserstein distances) comes
from one table: per ``(variable, value)`` the number of rows, plus the number
of rows strictly below that value in the same variable.

A plain ``Window.partitionBy(variable).orderBy(value)`` would sort every
distinct value of a variable inside one task. Here values are first reduced to
distinct value counts (map-side combined, so a hot value costs one row per
partition), then split into value ranges by approximate quantiles of the
distinct values. Running sums are taken inside each range and shifted by the
range's offset, which comes from a table of ``variables x ranges`` rows. That
small table is the only thing broadcast; its size is bounded by the schema and
the range count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on value ranges per variable; keeps the broadcast offset table small.
MAX_RANGES = 256
# Distinct values one window task may sort; more values per variable split into ranges.
ROWS_PER_RANGE = 500_000


def default_ranges(counts: DataFrame) -> int:
    """Ranges needed so no window task sorts more than ``ROWS_PER_RANGE`` values.

    Reads only the per-variable size of the distinct-value table (one small
    aggregation; cheap when that table is materialised).
    """
    widest = counts.groupBy("variable").count().agg(F.max("count")).first()[0] or 0
    return max(1, min(MAX_RANGES, -(-widest // ROWS_PER_RANGE)))


def long_form(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
              variable: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into ``(ids..., variable, value)``."""
    cast = df.select(*[F.col(i) for i in ids],
                     *[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), variable, value)


def value_counts(long_df: DataFrame, label: str | None = None) -> DataFrame:
    """Distinct non-null ``(variable, value)`` with ``n`` (and class counts)."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    if label:
        aggs += [F.count_if(F.col(label) == 1).alias("n_bad"),
                 F.count_if(F.col(label) == 0).alias("n_good")]
    return (long_df.where(F.col("value").isNotNull())
            .groupBy("variable", "value").agg(*aggs))


def with_running(counts: DataFrame, measures: Sequence[str] = ("n",),
                 ranges: int | None = None) -> DataFrame:
    """Add ``<m>_below`` (sum over smaller values) and ``<m>_total`` per variable.

    ``counts`` must hold one row per ``(variable, value)``. Without an explicit
    ``ranges`` the counts are materialised (reliable checkpoint) so that sizing
    the ranges and computing the sums read them once.
    """
    if ranges is None:
        counts = counts.checkpoint()
        ranges = default_ranges(counts)
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = (counts.groupBy("variable")
                  .agg(F.array_distinct(F.percentile_approx("value", probs, 10000)).alias("_bounds")))
        ranged = (counts.join(F.broadcast(bounds), "variable")
                  .withColumn("_range", F.size(F.filter("_bounds", lambda b: b < F.col("value"))))
                  .drop("_bounds"))
    else:
        ranged = counts.withColumn("_range", F.lit(0))

    per_range = ranged.groupBy("variable", "_range").agg(
        *[F.sum(m).alias(f"_{m}_r") for m in measures])
    before = Window.partitionBy("variable").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("variable")
    offsets = per_range.select(
        "variable", "_range",
        *[F.coalesce(F.sum(f"_{m}_r").over(before), F.lit(0)).alias(f"_{m}_off") for m in measures],
        *[F.sum(f"_{m}_r").over(whole).alias(f"{m}_total") for m in measures])

    inside = Window.partitionBy("variable", "_range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    keep = [c for c in ranged.columns if c != "_range"]
    return (ranged.join(F.broadcast(offsets), ["variable", "_range"])
            .select(*keep,
                    *[(F.coalesce(F.sum(m).over(inside), F.lit(0)) + F.col(f"_{m}_off"))
                      .alias(f"{m}_below") for m in measures],
                    *[F.col(f"{m}_total") for m in measures]))


def quantiles_from_running(running: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles by linear interpolation (position ``(n - 1) * q``, 0-based).

    ``running`` comes from :func:`with_running` with measure ``n``. Returns
    ``(variable, q_index, q, quantile)`` for variables with at least one value.
    """
    totals = running.select("variable", "n_total").distinct()
    qs = F.array(*[F.struct(F.lit(i).alias("q_index"), F.lit(float(q)).alias("q"))
                   for i, q in enumerate(probs)])
    targets = (totals.select("variable", F.explode(qs).alias("t"), "n_total")
               .select("variable", "t.q_index", "t.q",
                       ((F.col("n_total") - 1) * F.col("q")).alias("pos"))
               .select("variable", "q_index", "q",
                       F.floor("pos").cast("long").alias("k_lo"),
                       F.ceil("pos").cast("long").alias("k_hi"),
                       (F.col("pos") - F.floor("pos")).alias("frac")))
    r = running.select("variable", "value", "n", "n_below")
    hit_lo = (F.col("k_lo") >= F.col("n_below")) & (F.col("k_lo") < F.col("n_below") + F.col("n"))
    hit_hi = (F.col("k_hi") >= F.col("n_below")) & (F.col("k_hi") < F.col("n_below") + F.col("n"))
    # The target table has variables x len(probs) rows: bounded by the schema.
    joined = r.join(F.broadcast(targets), "variable").where(hit_lo | hit_hi)
    agg = joined.groupBy("variable", "q_index", "q", "frac").agg(
        F.max(F.when(hit_lo, F.col("value"))).alias("v_lo"),
        F.max(F.when(hit_hi, F.col("value"))).alias("v_hi"))
    return agg.select("variable", "q_index", "q",
                      F.when(F.col("frac") == 0, F.col("v_lo"))
                      .otherwise(F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
                      .alias("quantile"))


def exact_quantiles(long_df: DataFrame, probs: Sequence[float],
                    ranges: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``variable`` in long form."""
    return quantiles_from_running(with_running(value_counts(long_df), ("n",), ranges), probs)


def quantile_edges(long_df: DataFrame, bins: int = 10, ranges: int | None = None) -> DataFrame:
    """``(variable, edges)``: the 0, 1/bins, ..., 1 quantiles, repeats removed, ascending."""
    probs = [i / bins for i in range(bins + 1)]
    q = exact_quantiles(long_df, probs, ranges)
    return (q.groupBy("variable")
            .agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges")))


def bin_of(value: Column, edges: Column) -> Column:
    """Right-closed bin: the number of interior edges strictly below the value."""
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.size(F.filter(interior, lambda e: e < value)))


def auc_from_running(running: DataFrame) -> DataFrame:
    """ROC AUC per variable from class-split running counts.

    ``running`` needs ``n_bad``, ``n_good`` and ``n_good_below``; a bad row
    beats every good row with a smaller value and ties count half.
    """
    return running.groupBy("variable").agg(
        F.sum("n_bad").alias("n_bad"), F.sum("n_good").alias("n_good"),
        F.sum(F.col("n_bad") * (F.col("n_good_below") + F.col("n_good") / 2.0)).alias("_wins"),
    ).select("variable", "n_bad", "n_good",
             F.try_divide(F.col("_wins"),
                          (F.col("n_bad") * F.col("n_good")).cast("double")).alias("auc"))


def class_running(long_df: DataFrame, label: str, ranges: int | None = None,
                  materialize: bool = True) -> DataFrame:
    """Value counts split by class with running class counts.

    The counts are read by several statistics (AUC, quantile edges, bins,
    moments), so by default they are cut from their lineage with a reliable
    checkpoint: the source is scanned and aggregated once.
    """
    counts = value_counts(long_df, label)
    running = with_running(counts, ("n", "n_bad", "n_good"), ranges)
    return running.checkpoint() if materialize else running


def moments_from_counts(counts: DataFrame) -> DataFrame:
    """Per variable: n, distinct values, population skewness and excess kurtosis.

    Central moments are taken around the exact mean in a second pass over the
    distinct value counts, as Spark's own ``skewness`` and ``kurtosis`` define them.
    """
    first = counts.groupBy("variable").agg(
        F.sum("n").alias("_n"), F.count(F.lit(1)).alias("distinct_values"),
        (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("_mean"))
    d = F.col("value") - F.col("_mean")
    m = (counts.join(F.broadcast(first), "variable").groupBy("variable", "_n", "distinct_values").agg(
        (F.sum(F.col("n") * d * d) / F.first("_n")).alias("_m2"),
        (F.sum(F.col("n") * d * d * d) / F.first("_n")).alias("_m3"),
        (F.sum(F.col("n") * d * d * d * d) / F.first("_n")).alias("_m4")))
    ok = F.col("_m2") > 0
    return m.select("variable", F.col("_n").alias("n"), "distinct_values",
                    F.when(ok, F.col("_m3") / F.pow(F.col("_m2"), 1.5)).alias("skewness"),
                    F.when(ok, F.col("_m4") / (F.col("_m2") * F.col("_m2")) - 3.0).alias("kurtosis"))


def with_next_value(counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add ``next_value``: the next larger distinct value of the same variable.

    ``counts`` holds one row per ``(variable, value)``. The lead is taken inside
    value ranges; the last row of a range takes the smallest value of the next
    non-empty range from a ``variables x ranges`` table.
    """
    if ranges is None:
        counts = counts.checkpoint()
        ranges = default_ranges(counts)
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = (counts.groupBy("variable")
                  .agg(F.array_distinct(F.percentile_approx("value", probs, 10000)).alias("_bounds")))
        ranged = (counts.join(F.broadcast(bounds), "variable")
                  .withColumn("_range", F.size(F.filter("_bounds", lambda b: b < F.col("value"))))
                  .drop("_bounds"))
    else:
        ranged = counts.withColumn("_range", F.lit(0))
    mins = ranged.groupBy("variable", "_range").agg(F.min("value").alias("_min"))
    following = Window.partitionBy("variable").orderBy("_range")
    heads = mins.select("variable", "_range", F.lead("_min").over(following).alias("_next_head"))
    inside = Window.partitionBy("variable", "_range").orderBy("value")
    keep = [c for c in ranged.columns if c != "_range"]
    return (ranged.join(F.broadcast(heads), ["variable", "_range"])
            .select(*keep, F.coalesce(F.lead("value").over(inside), F.col("_next_head"))
                    .alias("next_value")))
