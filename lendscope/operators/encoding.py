"""Column transforms: sentinels, unit changes, dummies, binning, alignment, shape fixes.

Stateless transforms are single projections. Transforms that need a fitted
value (quantile edges, caps, vocabularies) fit a table whose size is bounded by
the schema (features x bins, or distinct categories), then apply it as a
broadcast join or literal.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lendscope.functions import ranks
from lendscope.sources.tables import KEY, LABEL

# Placeholder strings of previous applications that mean "missing".
PLACEHOLDER_STRINGS = ["XNA", "XAP"]
# Day offset that means "no date" / "not employed".
NO_DATE = 365243
PREVIOUS_DATE_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                         "DAYS_LAST_DUE", "DAYS_TERMINATION"]
DAYS_PER_YEAR = -365.25
KURTOSIS_CAP = 100.0
CAP_QUANTILE = 0.99
SKEW_LIMIT = 2.0


def sentinel_to_null(df: DataFrame, date_columns: Sequence[str] = PREVIOUS_DATE_COLUMNS) -> DataFrame:
    """Exact ``XNA``/``XAP`` strings and 365243 in the date columns become null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(F.when(~c.isin(PLACEHOLDER_STRINGS), c).alias(f.name))
        elif f.name in date_columns:
            cols.append(F.when(c != NO_DATE, c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def years_birth(days: Column) -> Column:
    return days / DAYS_PER_YEAR


def years_employed(days: Column) -> Column:
    return F.when(days != NO_DATE, days / DAYS_PER_YEAR)


def sanitize(name: str) -> str:
    """Model-safe feature name: characters outside ``[A-Za-z0-9_]`` become ``_``."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def align_features(df: DataFrame, features: Sequence[str], key: str = KEY) -> DataFrame:
    """Select ``features`` in order by sanitised name; absent ones are 0.0.

    Fails when two source columns share a sanitised name.
    """
    by_name: dict[str, str] = {}
    for f in df.schema.fields:
        s = sanitize(f.name)
        if s in by_name:
            raise ValueError(f"columns {by_name[s]!r} and {f.name!r} both sanitise to {s!r}")
        by_name[s] = f.name
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    cols = [F.col(key)]
    for feat in features:
        src = by_name.get(feat)
        if src is not None and src in numeric:
            cols.append(F.col(f"`{src}`").cast("double").alias(feat))
        elif src is not None:
            raise ValueError(f"feature {feat!r} maps to non-numeric column {src!r}")
        else:
            cols.append(F.lit(0.0).alias(feat))
    return df.select(*cols)


def dummy_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` for every distinct non-null value (bounded by categories)."""
    long_df = df.select(*columns).unpivot([], list(columns), "column", "value")
    return long_df.where(F.col("value").isNotNull()).distinct()


def dummy_encode_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str],
                      prefix: str = "bu_") -> DataFrame:
    """Long one-hot form: one row per input row and vocabulary entry.

    The vocabulary is a distinct-value table joined by broadcast; its size is
    the number of categories, independent of the row count.
    """
    vocab = dummy_vocabulary(df, columns)
    long_df = df.select(*ids, *columns).unpivot(list(ids), list(columns), "column", "_v")
    joined = long_df.join(F.broadcast(vocab), "column")
    return joined.select(
        *ids, F.concat(F.lit(prefix), F.col("column"), F.lit("_"), F.col("value")).alias("dummy_name"),
        F.col("_v").eqNullSafe(F.col("value")).cast("int").alias("flag"))


def decode_dummies(values: Sequence[str], flags: Sequence[Column]) -> Column:
    """First category holding the largest indicator (arg-max, first wins)."""
    arr = F.array(*[f.cast("int") for f in flags])
    names = F.array(*[F.lit(v) for v in values])
    return F.element_at(names, F.array_position(arr, F.array_max(arr)).cast("int"))


def equal_width_edges(lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / bins
    return F.array(*[lo + width * k for k in range(bins + 1)])


def shape_fit(long_df: DataFrame) -> DataFrame:
    """Per variable: count, population skewness, excess kurtosis and min."""
    return long_df.groupBy("variable").agg(
        F.count("value").alias("n"), F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def winsorize_fit(long_df: DataFrame, limit: float = KURTOSIS_CAP,
                  q: float = CAP_QUANTILE, shape: DataFrame | None = None) -> DataFrame:
    """Heavy-tailed columns (kurtosis above ``limit``) with their ``q`` cap.

    ``shape`` may hold the result of :func:`shape_fit`, if it is known.
    """
    shape = (shape if shape is not None else shape_fit(long_df)).where(F.col("kurtosis") > limit)
    heavy = long_df.join(F.broadcast(shape.select("variable")), "variable")
    caps = ranks.exact_quantiles(heavy, [q]).select("variable", F.col("quantile").alias("cap"))
    return shape.select("variable", "kurtosis").join(caps, "variable")


def winsorize_report(long_df: DataFrame) -> DataFrame:
    fit = winsorize_fit(long_df)
    over = (long_df.join(F.broadcast(fit), "variable")
            .groupBy("variable").agg(F.count_if(F.col("value") > F.col("cap")).alias("rows_capped")))
    return fit.join(over, "variable").select(F.col("variable").alias("column_name"),
                                            "kurtosis", "cap", "rows_capped")


def log_skewed_fit(long_df: DataFrame, kurtosis_limit: float = KURTOSIS_CAP,
                   skew_limit: float = SKEW_LIMIT, shape: DataFrame | None = None) -> DataFrame:
    """Uncapped, non-negative columns with |skewness| above the limit."""
    shape = shape if shape is not None else shape_fit(long_df)
    chosen = shape.where((F.col("kurtosis") <= kurtosis_limit)
                         & (F.abs(F.col("skewness")) > skew_limit)
                         & (F.col("min_value") >= 0))
    return chosen.select("variable", "skewness", "min_value")


def log_skewed_report(long_df: DataFrame) -> DataFrame:
    chosen = log_skewed_fit(long_df)
    logs = (long_df.join(F.broadcast(chosen.select("variable")), "variable")
            .groupBy("variable").agg(F.avg(F.log1p("value")).alias("mean_log")))
    return chosen.join(logs, "variable").select(F.col("variable").alias("column_name"),
                                               "skewness", "min_value", "mean_log")


def stress_shift(df: DataFrame, factor: float = 1.5, keep: Sequence[str] = (KEY, LABEL)) -> DataFrame:
    """Every numeric column other than key and label multiplied by ``factor``."""
    cols = [F.col(k) for k in keep]
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType) and f.name not in keep:
            cols.append((F.col(f.name).cast("double") * factor).alias(f.name))
    return df.select(*cols)
