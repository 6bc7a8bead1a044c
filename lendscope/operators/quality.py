"""Contracts and data quality: inferring, checking and profiling tables.

Per-column profiles are computed in a single aggregation over all columns (one
scan), then unpivoted, so the job count does not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, NumericType,
                               StringType)

from lendscope.functions import ranks
from lendscope.sources.tables import KEY, LABEL


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _missing(field) -> Column:
    c = _q(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def type_name(dtype) -> str:
    """The type's name as users write it in schemas: ``long`` rather than ``bigint``."""
    return dtype.simpleString().lower().replace("bigint", "long")


def infer_contract(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Per column: position, type, null count, numeric bounds and role."""
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(f)).alias(f"n{i}"))
        if isinstance(f.dataType, NumericType):
            c = _q(f.name).cast("double")
            c = F.nanvl(c, F.lit(None).cast("double"))
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"lo{i}"),
                     F.lit(None).cast("double").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        role = ("id" if f.name == key else "target" if f.name == label
                else "numeric" if isinstance(f.dataType, NumericType) else "categorical")
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                             F.lit(type_name(f.dataType)).alias("data_type"),
                             F.col(f"n{i}").alias("null_count"),
                             (F.col(f"n{i}") > 0).alias("nullable"),
                             F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                             F.lit(role).alias("role")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percent of every column of every table, ranked per table."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        one = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(_missing(f)).alias(f"n{i}") for i, f in enumerate(fields)])
        entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                   for i, f in enumerate(fields)]
        parts.append(one.select(F.lit(name).alias("table_name"), "_rows",
                                F.explode(F.array(*entries)).alias("e")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    out = allp.select("table_name", "e.column_name", "e.null_count",
                      F.when(F.col("_rows") > 0, 100.0 * F.col("e.null_count") / F.col("_rows"))
                      .otherwise(0.0).alias("null_pct"))
    w = Window.partitionBy("table_name").orderBy(F.col("null_pct").desc(), "column_name")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def drop_sparse_constant(df: DataFrame, max_null_share: float = 0.9,
                         keep: Sequence[str] = (KEY, LABEL)) -> DataFrame:
    """Flag mostly-null and single-valued columns; key and label always stay.

    Distinct non-null values are counted exactly in long form (one shuffle
    for all columns) rather than one ``count_distinct`` per column.
    """
    fields = df.schema.fields
    as_text = df.select(*[F.when(~_missing(f), _q(f.name).cast("string")).alias(f.name)
                          for f in fields])
    long_df = as_text.unpivot([], [f.name for f in fields], "column_name", "v")
    distinct = (long_df.where(F.col("v").isNotNull()).select("column_name", "v").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    nulls = long_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("v").isNull()).alias("_nulls"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    t = (names.join(nulls, "column_name", "left").join(distinct, "column_name", "left")
         .select("column_name",
                 F.try_divide(F.col("_nulls").cast("double"), F.col("_rows")).alias("null_share"),
                 F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))
    sparse = F.col("null_share") > max_null_share
    const = F.col("distinct_values") <= 1
    protected = F.col("column_name").isin(list(keep))
    dropped = ~protected & (F.coalesce(sparse, F.lit(False)) | const)
    return t.select("column_name", "null_share", "distinct_values", dropped.alias("dropped"),
                    F.when(dropped & F.coalesce(sparse, F.lit(False)), "sparse")
                    .when(dropped, "constant").alias("reason"))


def sparse_or_constant(df: DataFrame, max_null_share: float = 0.9, keep: Sequence[str] = (KEY, LABEL)) -> list[str]:
    """The columns that :func:`drop_sparse_constant` flags, without counting their distinct values.

    A column is constant unless its largest value exceeds its smallest, so one aggregation without
    a shuffle of values decides for all columns.
    """
    fields = [f for f in df.schema.fields if f.name not in keep]
    checks = []
    for i, f in enumerate(fields):
        value = F.when(~_missing(f), _q(f.name))
        sparse = F.try_divide(F.count_if(_missing(f)).cast("double"), F.count(F.lit(1))) > max_null_share
        checks.append((F.coalesce(sparse, F.lit(False)) | ~F.coalesce(F.min(value) < F.max(value), F.lit(False))).alias(f"c{i}"))
    flags = df.agg(*checks).first() if checks else []
    return [f.name for f, dropped in zip(fields, flags) if dropped]


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    long_df = ranks.long_form(df, [], columns)
    basic = long_df.groupBy("variable").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = ranks.exact_quantiles(long_df, [0.25, 0.5, 0.75])
    qs = q.groupBy("variable").agg(
        *[F.max(F.when(F.col("q_index") == i, F.col("quantile"))).alias(n)
          for i, n in enumerate(["q25", "median", "q75"])])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "variable string")
    return (names.join(basic, "variable", "left").join(qs, "variable", "left")
            .select(F.col("variable").alias("column_name"),
                    F.coalesce("n", F.lit(0)).alias("n"), "mean",
                    F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "median", "q75", "max"))


def key_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values on two or more rows, with how many distinct whole rows they hold.

    Whole rows are compared as one struct, where nulls compare equal. Rows are
    first counted per ``(key, whole row)`` (shuffled on both, so a hot key
    spreads over tasks), then those counts are summed per key with map-side
    combining; no task ever holds one key's rows.
    """
    per = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key_value"),
                                                  F.struct(*[_q(c) for c in df.columns]).alias("_h"))
    rows = per.groupBy("key_value", "_h").agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy("key_value").agg(F.sum("_n").alias("row_count"),
                                          F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(table).alias("table_name"), "key_value", "row_count", "distinct_rows"))


def downcast_numeric(df: DataFrame, keep_wide: Sequence[str] = (KEY, LABEL)) -> DataFrame:
    """Doubles to float, integers to int (key and label stay long).

    ANSI casts raise on integer overflow instead of wrapping.
    """
    cols = []
    for f in df.schema.fields:
        c = _q(f.name)
        if f.name in keep_wide:
            cols.append(c)
        elif isinstance(f.dataType, DoubleType):
            cols.append(c.cast(FloatType()).alias(f.name))
        elif isinstance(f.dataType, (LongType, IntegerType)):
            cols.append(c.cast(IntegerType()).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


# Rules of the applicant contract: (column, rule, argument).
APPLICATION_RULES = [
    ("SK_ID_CURR", "present", None), ("SK_ID_CURR", "type", "long"),
    ("SK_ID_CURR", "not_null", None), ("SK_ID_CURR", "unique", None),
    ("TARGET", "present", None), ("TARGET", "type", "long"), ("TARGET", "not_null", None),
    ("TARGET", "isin", [0, 1]),
    ("AMT_INCOME_TOTAL", "present", None), ("AMT_INCOME_TOTAL", "type", "double"),
    ("AMT_INCOME_TOTAL", "range", (0.0, None)),
]


def validate(df: DataFrame, rules=APPLICATION_RULES) -> DataFrame:
    """Failure count of every rule over the whole table, gathered in one pass.

    Row rules become conditional counts of one aggregation; uniqueness joins a
    per-key count, so all failures are reported together.
    """
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    rows_col = F.count(F.lit(1))
    aggs: list[Column] = [rows_col.alias("_rows")]
    plan: list[tuple[str, str, str]] = []
    dup_keys = {c for c, r, _ in rules if r == "unique" and c in types}
    staged = df
    for c in dup_keys:
        counts = df.groupBy(c).agg(F.count(F.lit(1)).alias(f"_dup_{c}"))
        staged = staged.join(counts, c, "left")
    for i, (c, rule, arg) in enumerate(rules):
        name = f"f{i}"
        present = c in types
        if rule == "present":
            plan.append((c, rule, "present"))
            continue
        if rule == "type":
            plan.append((c, rule, "type:" + str(arg)))
            continue
        if not present:
            plan.append((c, rule, "absent"))
            continue
        col = F.col(c)
        if rule == "not_null":
            cond = col.isNull()
            if types[c] in ("double", "float"):
                cond = cond | F.isnan(col)
        elif rule == "unique":
            cond = F.col(f"_dup_{c}") > 1
        elif rule == "isin":
            cond = col.isNotNull() & ~col.isin(list(arg))
        elif rule == "range":
            lo, hi = arg
            bad = F.lit(False)
            if types[c] in ("double", "float"):
                bad = bad | F.isnan(col)
            if lo is not None:
                bad = bad | (col < lo)
            if hi is not None:
                bad = bad | (col > hi)
            cond = col.isNotNull() & bad
        else:
            raise ValueError(f"unknown rule {rule}")
        aggs.append(F.count_if(cond).alias(name))
        plan.append((c, rule, name))
    one = staged.agg(*aggs)
    entries = []
    for c, rule, how in plan:
        if how == "present":
            fail = F.lit(0) if c in types else F.col("_rows")
        elif how.startswith("type:"):
            want = how[5:]
            fail = F.lit(0) if types.get(c) == want else F.col("_rows")
        elif how == "absent":
            fail = F.col("_rows")
        else:
            fail = F.col(how)
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                                fail.cast("long").alias("failures")))
    return (one.select(F.explode(F.array(*entries)).alias("e"))
            .select("e.*", (F.col("e.failures") == 0).alias("passed")))


def null_cells(df: DataFrame) -> Column:
    return sum((F.count_if(_q(f.name).isNull()) for f in df.schema.fields), F.lit(0))


def nan_cells(df: DataFrame) -> Column:
    terms = [F.count_if(F.isnan(_q(f.name))) for f in df.schema.fields
             if isinstance(f.dataType, (DoubleType, FloatType))]
    return sum(terms, F.lit(0))


def string_fields(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
