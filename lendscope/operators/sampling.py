"""Repeatable splits, folds and samples driven by a seeded hash of the key.

The position of an applicant inside its class is its rank by
``(hash(seed, key), key)``. Ranks are computed from distinct hash counts with
the range-partitioned running sums of :mod:`lendscope.functions.ranks`, so no
class is ever sorted inside one task, and the result does not depend on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.sources.tables import KEY, LABEL

SEED = 42


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """A 53-bit non-negative hash, exact as a double."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double")


def class_rank(df: DataFrame, label: str = LABEL, key: str = KEY, seed: int = SEED) -> DataFrame:
    """Add ``_rank`` (0-based position within the class) and ``_size`` (class size).

    Null labels form their own class.
    """
    staged = df.withColumns({"_cls": F.coalesce(F.col(label).cast("string"), F.lit("null")),
                             "_h": seeded_hash(F.col(key), seed)})
    counts = (staged.select(F.col("_cls").alias("variable"), F.col("_h").alias("value"))
              .groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n")))
    running = ranks.with_running(counts, ("n",)).select(
        F.col("variable").alias("_cls"), F.col("value").alias("_h"), "n_below",
        F.col("n_total").alias("_size"))
    tie = Window.partitionBy("_cls", "_h").orderBy(key)
    return (staged.join(running, ["_cls", "_h"])
            .withColumn("_rank", F.col("n_below") + F.row_number().over(tie) - 1)
            .drop("n_below", "_h"))


def stratified_split(df: DataFrame, test_share: float = 0.2, label: str = LABEL,
                     key: str = KEY, seed: int = SEED) -> DataFrame:
    """``split`` = 'test' for the first ``ceil(share * class size)`` ranks of each class."""
    ranked = class_rank(df, label, key, seed)
    test = F.col("_rank") < F.ceil(F.col("_size") * test_share)
    return ranked.withColumn("split", F.when(test, "test").otherwise("train")).drop(
        "_rank", "_size", "_cls")


def stratified_folds(df: DataFrame, k: int = 3, label: str = LABEL, key: str = KEY,
                     seed: int = SEED + 1) -> DataFrame:
    """``fold`` = rank mod k inside each class: sizes differ by at most one."""
    ranked = class_rank(df, label, key, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop(
        "_rank", "_size", "_cls")


def sample_n(df: DataFrame, n: int, key: str = KEY, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the smallest seeded hashes (a top-k, not a sort)."""
    return df.orderBy(seeded_hash(F.col(key), seed), F.col(key)).limit(n)


def first_per_class(df: DataFrame, columns: list[str], label: str = LABEL,
                    key: str = KEY) -> DataFrame:
    """Per non-null label: the row with the smallest key (partial aggregation)."""
    picked = (df.where(F.col(label).isNotNull()).groupBy(label)
              .agg(F.min_by(F.struct(key, *columns), F.col(key)).alias("_r")))
    return picked.select(label, "_r.*")
