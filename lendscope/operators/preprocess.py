"""Model-matrix preprocessing: median imputation, standard scaling, one-hot encoding.

Fitting computes small per-column tables on the training rows (medians,
means and scales, category vocabularies: bounded by columns and categories).
The fitted state is saved as Parquet and applied as literal expressions in one
projection, so transforming any number of rows is a narrow, codegen-friendly
``select``. Reloading the state reproduces identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.operators.encoding import sanitize
from lendscope.operators.quality import type_name
from lendscope.sources.tables import KEY, LABEL

MISSING = "missing"
# Largest vocabulary accepted for one categorical column.
MAX_CATEGORIES = 5_000


def fit_medians(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, median)``: exact median of non-null training values."""
    long_df = ranks.long_form(train, [], columns).where(F.col("value").isNotNull())
    med = ranks.exact_quantiles(long_df, [0.5]).select(F.col("variable").alias("column_name"),
                                                      F.col("quantile").alias("median"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(med, "column_name", "left")


def fit_scaling(train: DataFrame, medians: dict[str, float | None],
                columns: Sequence[str]) -> DataFrame:
    """``(column_name, mean, scale)`` of imputed training values; zero spread scales by 1."""
    imputed = train.select(*[_impute(c, medians.get(c)).alias(c) for c in columns])
    long_df = ranks.long_form(imputed, [], columns)
    stats = long_df.groupBy("variable").agg(F.avg("value").alias("mean"),
                                            F.stddev_pop("value").alias("_sd"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "variable string")
    return names.join(stats, "variable", "left").select(
        F.col("variable").alias("column_name"), "mean",
        F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"))


def fit_vocabulary(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, category, position)``: sorted distinct values, null as 'missing'."""
    long_df = (train.select(*[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in columns])
               .unpivot([], list(columns), "column_name", "category").distinct())
    w = Window.partitionBy("column_name").orderBy("category")
    return long_df.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def _impute(column: str, median: float | None) -> Column:
    c = F.col(f"`{column}`").cast("double")
    return c if median is None else F.coalesce(c, F.lit(float(median)))


@dataclass
class MatrixState:
    """Fitted preprocessing state, bounded by columns and categories."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)

    def feature_names(self) -> list[str]:
        names = [sanitize(c) for c in self.numeric]
        for c in self.categorical:
            names += [sanitize(f"{c}_{v}") for v in self.vocab.get(c, [])]
        return names

    def feature_columns(self) -> list[Column]:
        cols: list[Column] = []
        for c in self.numeric:
            x = _impute(c, self.medians.get(c))
            mean = self.means.get(c)
            centred = x if mean is None else x - F.lit(float(mean))
            cols.append(centred / F.lit(float(self.scales.get(c, 1.0))))
        for c in self.categorical:
            v = F.coalesce(F.col(f"`{c}`"), F.lit(MISSING))
            cols += [(v == F.lit(cat)).cast("double") for cat in self.vocab.get(c, [])]
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str] = (KEY, LABEL)) -> DataFrame:
        """Add ``features`` (array<double>) and ``feature_names`` in one projection."""
        return df.select(*keep, F.array(*self.feature_columns()).alias("features"),
                         F.array(*[F.lit(n) for n in self.feature_names()]).alias("feature_names"))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = ([("numeric", c, None, self.medians.get(c), self.means.get(c), self.scales.get(c), None)
                 for c in self.numeric]
                + [("categorical", c, v, None, None, None, i)
                   for c in self.categorical for i, v in enumerate(self.vocab.get(c, []))]
                + [("categorical", c, None, None, None, None, None)
                   for c in self.categorical if not self.vocab.get(c)])
        spark.createDataFrame(rows, "kind string, column_name string, category string, median double, "
                                    "mean double, scale double, position int") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, column_order: Sequence[str]) -> "MatrixState":
        rows = spark.read.parquet(path).collect()
        order = {c: i for i, c in enumerate(column_order)}
        num = sorted({r["column_name"] for r in rows if r["kind"] == "numeric"}, key=order.get)
        cat = sorted({r["column_name"] for r in rows if r["kind"] == "categorical"}, key=order.get)
        state = MatrixState(num, cat)
        for r in rows:
            if r["kind"] == "numeric":
                state.medians[r["column_name"]] = r["median"]
                state.means[r["column_name"]] = r["mean"]
                state.scales[r["column_name"]] = r["scale"]
        for c in cat:
            cats = sorted((r for r in rows if r["column_name"] == c and r["category"] is not None),
                          key=lambda r: r["position"])
            state.vocab[c] = [r["category"] for r in cats]
        return state


def fit_matrix(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> MatrixState:
    """Fit medians, scaling and vocabularies on ``train``; collect only the small state."""
    state = MatrixState(list(numeric), list(categorical))
    if numeric:
        for r in fit_medians(train, numeric).collect():
            state.medians[r["column_name"]] = r["median"]
        for r in fit_scaling(train, state.medians, numeric).collect():
            state.means[r["column_name"]] = r["mean"]
            state.scales[r["column_name"]] = r["scale"]
    if not categorical:
        return state
    vocab = fit_vocabulary(train, categorical)
    counts = vocab.groupBy("column_name").count().collect()
    too_big = [r["column_name"] for r in counts if r["count"] > MAX_CATEGORIES]
    if too_big:
        raise ValueError(f"vocabulary over {MAX_CATEGORIES} categories: {too_big}")
    for r in vocab.orderBy("column_name", "position").collect():
        state.vocab.setdefault(r["column_name"], []).append(r["category"])
    return state


def check_contract(df: DataFrame, contract: DataFrame) -> None:
    """Fail when a contract column is missing or changed type."""
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    problems = []
    for r in contract.select("column_name", "data_type").collect():
        if r["column_name"] not in types:
            problems.append(f"missing {r['column_name']}")
        elif types[r["column_name"]] != r["data_type"]:
            problems.append(f"{r['column_name']} is {types[r['column_name']]}, expected {r['data_type']}")
    if problems:
        raise ValueError("input breaks its contract: " + "; ".join(problems))
