"""Pairwise rank correlation and collinearity pruning.

Exact Spearman ranks each column within the rows where both columns of the
pair are present. A column's ranks depend on its partner only by where that one
is missing, and few columns differ in this. So each distinct value gets one
mid-rank per set of rows with a partner (range-partitioned running sums, so no
column is sorted in one task); the ranks meet again by row, not by pair, and
their products are added up as matrices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.functions.matrices import summed, whole_groups

RHO_LIMIT = 0.80


def _all_pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i + 1, n)]


def pairs_long(df: DataFrame, columns: Sequence[str], pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """``(pair_id, a, b)`` for each row and each pair with both values present."""
    cols = list(columns)
    entries = []
    for i, j in (pairs if pairs is not None else _all_pairs(len(cols))):
        a, b = F.col(f"`{cols[i]}`").cast("double"), F.col(f"`{cols[j]}`").cast("double")
        entries.append(F.when(a.isNotNull() & b.isNotNull(),
                              F.struct(F.lit(i * len(cols) + j).alias("pair_id"),
                                       a.alias("a"), b.alias("b"))))
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select(F.inline(arr))


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(variable_a, variable_b, n, rho)`` with ranks recomputed per pair."""
    return df.sparkSession.createDataFrame(_exact_pairs(df, columns, _all_pairs(len(columns))),
                                           "variable_a string, variable_b string, n long, rho double")


def _partner_sets(rows: DataFrame, size: int) -> list[int]:
    """Per column the number of the set of rows that have it; columns present in the same rows share one."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
        return there.T @ there

    both = summed(rows.select(*[f"c{i}" for i in range(size)]), (size, size), part)
    first = [next(j for j in range(i + 1) if both[i, i] == both[j, j] == both[i, j]) for i in range(size)]
    order = sorted(set(first))
    return [order.index(j) for j in first]


def _exact_pairs(df: DataFrame, columns: Sequence[str],
                 pairs: list[tuple[int, int]]) -> list[tuple[str, str, int, float | None]]:
    """Exact Spearman for the given pairs of columns."""
    if not pairs:
        return []
    size = len(columns)
    rows = df.select(F.monotonically_increasing_id().alias("row"), *[
        F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).checkpoint()
    sets = _partner_sets(rows, size)
    count = max(sets) + 1
    measures = [f"n{s}" for s in range(count)]
    values = F.filter(F.array(*[F.when(F.col(f"c{i}").isNotNull(), F.struct(F.lit(i).alias("variable"), F.col(f"c{i}").alias("value")))
                                for i in range(size)]), lambda v: v.isNotNull())
    there = [F.col(f"c{sets.index(s)}").isNotNull().cast("long").alias(m) for s, m in enumerate(measures)]
    counts = (rows.select(*there, F.inline(values)).groupBy("variable", "value")
              .agg(*[F.sum(m).alias(m) for m in measures]))
    # Twice the distance of a mid-rank from the mean rank: a whole number, and 0 throughout for a constant.
    ranked = ranks.with_running(counts, measures).select("variable", "value", *measures, *[f"{m}_total" for m in measures], *[
        (2 * F.col(f"{m}_below") + F.col(m) - F.col(f"{m}_total")).cast("double").alias(f"d{s}")
        for s, m in enumerate(measures)]).checkpoint()
    spread = {r["variable"]: r for r in ranked.groupBy("variable").agg(*[
        F.first(f"{m}_total").alias(m) for m in measures], *[
        F.sum(F.col(m) * F.col(f"d{s}") * F.col(f"d{s}")).alias(f"d{s}") for s, m in enumerate(measures)]).collect()}
    # Far more rows than their source has, so they are never broadcast; sorted by row, they need no grouping in memory.
    by_row = (rows.select("row", F.inline(values))
              .join(ranked.select("variable", "value", *[f"d{s}" for s in range(count)]).hint("merge"), ["variable", "value"])
              .select("row", "variable", *[f"d{s}" for s in range(count)])
              .repartition("row").sortWithinPartitions("row"))
    members = [np.flatnonzero(np.array(sets) == s) for s in range(count)]

    def products(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((size, size))
        row, variable, *ranked_by = [c.to_numpy() for c in batch.columns]
        line = np.cumsum(np.diff(row, prepend=row[0]) != 0)
        d = np.zeros((count, size, line[-1] + 1))
        d[:, variable, line] = np.stack(ranked_by)
        for s, own in enumerate(members):
            for t, other in enumerate(members):
                total[np.ix_(own, other)] += d[t, own] @ d[s, other].T
        return total

    product = summed(by_row, (size, size), products, whole_groups)
    out = []
    for i, j in pairs:
        a, b = spread.get(i), spread.get(j)
        n = a[measures[sets[j]]] if a and b else 0
        squares = a[f"d{sets[j]}"] * b[f"d{sets[i]}"] if n >= 2 else 0
        out.append((columns[i], columns[j], n, min(1.0, abs(float(product[i, j])) / math.sqrt(squares)) if squares else None))
    return out


def collinearity_walk(candidates: list[tuple[str, float]], rho: dict[tuple[str, str], float],
                      limit: float = RHO_LIMIT) -> list[tuple[str, float, bool, str | None]]:
    """Greedy pruning over candidates in order; state is bounded by features squared."""
    kept = {name: True for name, _ in candidates}
    lost_to: dict[str, str | None] = {name: None for name, _ in candidates}
    power = dict(candidates)
    order = [name for name, _ in candidates]
    for ci, c in enumerate(order):
        for e in order[:ci]:
            if not kept[c]:
                break
            if not kept[e]:
                continue
            r = rho.get((e, c), rho.get((c, e)))
            if r is None or not r > limit:
                continue
            if power[c] < power[e]:
                kept[c], lost_to[c] = False, e
            else:
                kept[e], lost_to[e] = False, c
    return [(name, power[name], kept[name], lost_to[name]) for name in order]


# Value buckets per column for the approximate matrix, and its largest error.
APPROX_BUCKETS = 2048
APPROX_ERROR = 0.01


def spearman_matrix_approx(df: DataFrame, columns: Sequence[str], buckets: int = APPROX_BUCKETS) -> DataFrame:
    """Spearman per pair on complete rows, at most ``APPROX_ERROR`` from the exact value.

    Values are replaced by quantile buckets, and pairs reduced at once to ``(pair, bucket_a, bucket_b)``
    cell counts by map-side aggregation, so the shuffle carries cells, not rows; ranks and the Pearson
    moments come from the cells. Seen as a vector, the bucketed ranks of a column lie at an angle to
    the exact ones whose sine follows from the spread of ranks within buckets that mix values. The two
    angles of a pair bound its error; pairs with a larger bound (of rare values, or with few complete
    rows) are ranked exactly.
    """
    cols = list(columns)
    probs = [i / buckets for i in range(1, buckets)]
    # One pass builds a quantile sketch per column; the bounds are bounded by the bucket count.
    numeric = df.select(*[F.col(f"`{c}`").cast("double").alias(f"b{i}") for i, c in enumerate(cols)])
    sketch = numeric.stat.approxQuantile([f"b{i}" for i in range(len(cols))], probs, 1e-4)
    bounds = {f"b{i}": q for i, q in enumerate(sketch)}
    # Binary search per value (MLlib Bucketizer) over each column's distinct bounds.
    from pyspark.ml.feature import Bucketizer
    raw = df.select(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))).alias(f"_x{i}")
                      for i, c in enumerate(cols)])
    splits = [[float("-inf")] + sorted(set(float(v) for v in (bounds[f"b{i}"] or []))) + [float("inf")]
              for i in range(len(cols))]
    binned = Bucketizer(splitsArray=splits, inputCols=[f"_x{i}" for i in range(len(cols))],
                        outputCols=[f"_b{i}" for i in range(len(cols))], handleInvalid="keep").transform(raw)
    bucketed = binned.select(*[F.when(~F.isnan(F.col(f"_x{i}")), F.col(f"_b{i}").cast("int")).alias(c)
                               for i, c in enumerate(cols)])
    cells = pairs_long(bucketed, cols).groupBy("pair_id", "a", "b").agg(F.count(F.lit(1)).alias("c"))
    # Buckets that hold a single value lose nothing: one row for each bucket of a column.
    held = F.array(*[F.when(~F.isnan(f"_x{i}"), F.struct(
        F.lit(i).alias("column"), F.col(f"_b{i}").cast("int").alias("bucket"), F.col(f"_x{i}").alias("x"))) for i in range(len(cols))])
    mixed = (binned.select(F.inline(F.filter(held, lambda e: e.isNotNull()))).groupBy("column", "bucket")
             .agg((F.min("x") < F.max("x")).alias("mixed")).where("mixed"))

    def side(name: str, column) -> DataFrame:
        """Mean rank of each bucket within the pair's complete rows, and the spread lost in it."""
        before = Window.partitionBy("pair_id").orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        n = F.col("n").cast("double")
        return (cells.groupBy("pair_id", name).agg(F.sum("c").alias("n"))
                .withColumn(f"r_{name}", F.coalesce(F.sum("n").over(before), F.lit(0)) + (F.col("n") + 1) / 2.0)
                .withColumns({"column": column.cast("int"), "bucket": F.col(name)})
                .join(mixed, ["column", "bucket"], "left")
                .select("pair_id", name, f"r_{name}", (F.when(F.col("mixed"), n * n * n - n).otherwise(0) / 12 / n).alias(f"lost_{name}")))

    side_a, side_b = side("a", F.floor(F.col("pair_id") / len(cols))), side("b", F.col("pair_id") % len(cols))
    ranked = cells.join(side_a, ["pair_id", "a"]).join(side_b, ["pair_id", "b"])
    c, ra, rb = F.col("c"), F.col("r_a"), F.col("r_b")
    sums = ranked.groupBy("pair_id").agg(
        F.sum("c").alias("n"), F.sum(c * ra).alias("sa"), F.sum(c * rb).alias("sb"), F.sum(c * ra * ra).alias("saa"),
        F.sum(c * rb * rb).alias("sbb"), F.sum(c * ra * rb).alias("sab"),
        F.sum(c * F.col("lost_a")).alias("lost_a"), F.sum(c * F.col("lost_b")).alias("lost_b"))
    close, exact = [], []
    found = {r.pair_id: r for r in sums.collect()}  # one row for each pair of columns
    for i, j in _all_pairs(len(cols)):
        r = found.get(i * len(cols) + j)
        if r is None:
            close.append((cols[i], cols[j], 0, None))
            continue
        va, vb = (max(0.0, square - total * total / r.n) for square, total in ((r.saa, r.sa), (r.sbb, r.sb)))
        if sum(math.asin(math.sqrt(lost / (v + lost))) if lost else 0.0 for v, lost in ((va, r.lost_a), (vb, r.lost_b))) > APPROX_ERROR:
            exact.append((i, j))
        elif r.n < 2 or va < 1e-9 * r.saa or vb < 1e-9 * r.sbb:
            close.append((cols[i], cols[j], r.n, None))
        else:
            close.append((cols[i], cols[j], r.n, min(1.0, abs(r.sab - r.sa * r.sb / r.n) / math.sqrt(va * vb))))
    used = sorted({i for pair in exact for i in pair})
    rest = _exact_pairs(df, [cols[i] for i in used], [(used.index(i), used.index(j)) for i, j in exact])
    return df.sparkSession.createDataFrame(close + rest, "variable_a string, variable_b string, n long, rho double")
