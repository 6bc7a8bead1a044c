"""Applicant-table audits: profiles, contracts, feature power, tests, transforms, splits.

Every job reads the applicant table (exact repeat rows once, unless the job
says "as stored") and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions import ranks
from lendscope.operators import correlation, encoding, quality, sampling, significance, univariate
from lendscope.operators.fairness import age_bands
from lendscope.sources.tables import (KEY, LABEL, RAW_TABLES, applicants, numeric_columns,
                                      read_table, string_columns)


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicants(spark, data_dir)


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return univariate.audit_long(_people(spark, data_dir))


def _each_column(result: DataFrame, names: list[str], counts: list[str]) -> DataFrame:
    """``result`` with a row for every column in ``names``; columns without values count 0 rows."""
    spark = result.sparkSession
    listed = spark.createDataFrame([(name,) for name in names], "variable string")
    return listed.join(result, "variable", "left").select(
        *[F.coalesce(c, F.lit(0).cast(kind)).alias(c) if c in counts else F.col(c) for c, kind in result.dtypes])


def univariate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    names = numeric_columns(_people(spark, data_dir))
    return _each_column(univariate.univariate_auc(_long(spark, data_dir)), names, ["n_bad", "n_good"])


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return univariate.woe_table(_long(spark, data_dir))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    names = spark.createDataFrame([(c,) for c in numeric_columns(people)], "variable string")
    iv = univariate.auc_and_iv(univariate.audit_long(people)).select("variable", "iv")
    return names.join(iv, "variable", "left").select(
        "variable", "iv", univariate.iv_grade(F.col("iv")).alias("iv_interpretation"))


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    names = numeric_columns(_people(spark, data_dir))
    return _each_column(univariate.shape_moments(_long(spark, data_dir)), names, ["n"])


def univariate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return univariate.univariate_audit(_long(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return univariate.top_features(univariate.univariate_audit(_long(spark, data_dir)), 20)


def power_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    long_df = univariate.audit_long(people)
    varied = long_df.groupBy("variable").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).where("lo < hi")
    auc = univariate.univariate_auc(long_df).join(varied, "variable").select("variable", "predictive_power")
    numeric = set(numeric_columns(people))
    names = spark.createDataFrame([(f.name, f.name in numeric) for f in people.schema.fields],
                                  "column_name string, _numeric boolean")
    joined = names.join(auc, names.column_name == auc.variable, "left")
    kept = (~F.col("_numeric")) | (F.col("predictive_power") >= 0.01)
    return joined.select("column_name", F.when(F.col("_numeric"), F.col("predictive_power"))
                         .alias("predictive_power"), F.coalesce(kept, F.lit(False)).alias("kept"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    return people.agg(F.count(F.lit(1)).alias("applicants"),
                      F.count_if(F.col(LABEL) == 0).alias("good"),
                      F.count_if(F.col(LABEL) == 1).alias("bad")).select(
        "applicants", "good", "bad",
        F.try_divide(F.col("bad").cast("double"), F.col("good") + F.col("bad")).alias("default_rate"),
        F.try_divide(F.col("good").cast("double"), F.col("bad")).alias("pos_weight"))


def _global_pct(people: DataFrame) -> DataFrame:
    return people.agg((100.0 * F.avg(LABEL)).alias("global_pct"))


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    rates = univariate.category_rates(people, string_columns(people))
    return rates.crossJoin(F.broadcast(_global_pct(people)))


def rate_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    long_df = (ranks.long_form(people, [KEY, LABEL], numeric_columns(people))
               .where(F.col("value").isNotNull()))
    return univariate.bucket_rates(long_df).crossJoin(F.broadcast(_global_pct(people)))


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir).select(LABEL, F.col("EXT_SOURCE_2").alias("x"))
    return univariate.kernel_density(people.where(F.col(LABEL).isin(0, 1)), LABEL)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    return quality.describe_columns(people, numeric_columns(people, (KEY,)))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t, clean_nan=False) for t in RAW_TABLES}
    return quality.missing_profile(tables)


def drop_sparse_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_sparse_constant(read_table(spark, data_dir, "application"))


def infer_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.infer_contract(read_table(spark, data_dir, "application", clean_nan=False))


# Tables whose key must be unique, and that key.
UNIQUE_KEYS = [("application", "SK_ID_CURR"), ("previous_application", "SK_ID_PREV"),
               ("bureau", "SK_ID_BUREAU"), ("policy_documents", "doc_id")]


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.key_duplicates(read_table(spark, data_dir, t), t, k) for t, k in UNIQUE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.downcast_numeric(read_table(spark, data_dir, "application"))


def stress_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.stress_shift(read_table(spark, data_dir, "application"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.sentinel_to_null(read_table(spark, data_dir, "previous_application"))


def days_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    return people.select(KEY, encoding.years_birth(F.col("DAYS_BIRTH")).alias("YEARS_BIRTH"),
                         encoding.years_employed(F.col("DAYS_EMPLOYED")).alias("YEARS_EMPLOYED"))


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    bureau = read_table(spark, data_dir, "bureau")
    return encoding.dummy_encode_long(bureau, ["CREDIT_ACTIVE", "CREDIT_TYPE"],
                                      ["SK_ID_BUREAU", "SK_ID_CURR"])


# Largest vocabulary a one-hot block may hold before it is rejected.
MAX_VOCABULARY = 10_000


def dummy_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode NAME_INCOME_TYPE to one-hot columns, then decode them again.

    The vocabulary (distinct categories, checked against a cap) is the only
    state collected to the driver; it becomes literal column expressions.
    """
    people = _people(spark, data_dir)
    col = "NAME_INCOME_TYPE"
    vocab_rows = (people.where(F.col(col).isNotNull()).select(col).distinct()
                  .orderBy(col).limit(MAX_VOCABULARY + 1).collect())
    if len(vocab_rows) > MAX_VOCABULARY:
        raise ValueError(f"{col} has more than {MAX_VOCABULARY} categories")
    vocab = [r[0] for r in vocab_rows]
    flags = [F.col(col).eqNullSafe(F.lit(v)).cast("int") for v in vocab]
    encoded = people.select(KEY, F.col(col).alias("original"), *[f.alias(f"_d{i}") for i, f in enumerate(flags)])
    return encoded.select(KEY, "original", encoding.decode_dummies(
        vocab, [F.col(f"_d{i}") for i in range(len(vocab))]).alias("decoded"))


# Example model feature list used to check alignment.
MODEL_FEATURES = ["EXT_SOURCE_3", "EXT_SOURCE_2", "AMT_CREDIT", "DAYS_BIRTH",
                  "ORGANIZATION_TYPE_Self_employed", "BU_CAR_LOAN_MEAN"]


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.align_features(_people(spark, data_dir), MODEL_FEATURES)


def winsorize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    long_df = (ranks.long_form(people, [KEY], numeric_columns(people))
               .where(F.col("value").isNotNull()))
    return encoding.winsorize_report(long_df)


def log_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    long_df = (ranks.long_form(people, [KEY], numeric_columns(people))
               .where(F.col("value").isNotNull()))
    return encoding.log_skewed_report(long_df)


def quantile_bin(spark: SparkSession, data_dir: str, column: str = "EXT_SOURCE_3") -> DataFrame:
    people = _people(spark, data_dir).select(KEY, F.col(column).cast("double").alias(column))
    long_df = people.select(F.lit(column).alias("variable"), F.col(column).alias("value"))
    edges = ranks.quantile_edges(long_df.where(F.col("value").isNotNull()), 10).select("edges")
    b = ranks.bin_of(F.col(column), F.col("edges"))
    # One row of edges, or none when the whole column is null.
    staged = people.join(F.broadcast(edges), F.lit(True), "left").withColumn("bin", b.cast("int"))
    lo = F.try_element_at("edges", F.col("bin") + 1)
    return staged.select(KEY, column, "bin", lo.alias("lo"),
                         F.coalesce(F.try_element_at("edges", F.col("bin") + 2), lo).alias("hi"))


def equal_width_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    people = age_bands(_people(spark, data_dir))
    return people.select(KEY, F.col("_age").alias("age"), "age_band")


def client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "appraisal_requests")
    ids = (requests.where(F.col(KEY).isNotNull()).groupBy(KEY)
           .agg(F.count(F.lit(1)).alias("request_count")))
    people = _people(spark, data_dir).select(KEY, "AMT_INCOME_TOTAL", "AMT_CREDIT",
                                             "NAME_INCOME_TYPE", "EXT_SOURCE_2",
                                             F.lit(True).alias("_found"))
    return ids.join(people, KEY, "left").select(
        KEY, F.coalesce("_found", F.lit(False)).alias("found"), "request_count",
        "AMT_INCOME_TOTAL", "AMT_CREDIT", "NAME_INCOME_TYPE", "EXT_SOURCE_2")


def first_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.first_per_class(_people(spark, data_dir), ["AMT_INCOME_TOTAL", "EXT_SOURCE_2"])


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    names = numeric_columns(_people(spark, data_dir))
    return _each_column(significance.welch_ttest(_long(spark, data_dir)), names, ["n0", "n1"])


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    return significance.chi_square(significance.categorical_long(people, string_columns(people)))


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    names = numeric_columns(_people(spark, data_dir))
    return _each_column(significance.pearson_test(_long(spark, data_dir)), names, ["n"])


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    names = string_columns(people)
    return _each_column(significance.anova_oneway(people, names, "AMT_INCOME_TOTAL"), names, ["groups", "n"])


def significance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    return significance.significance_gate(people, numeric_columns(people), string_columns(people))


#: Per ranking: how many columns it lists, and whether the highest value comes first.
RANKINGS = {"iv": (10, True), "kurtosis": (20, True), "skewness": (20, True), "numeric_significance": (20, False),
            "category_significance": (10, False)}


def feature_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading columns by information value, outlier weight, skewness and significance.

    Values that agree to nine significant digits are ties, which go by name; p-values below 1e-300
    count as 0.
    """
    shape, tests = shape_moments(spark, data_dir), {"numeric_significance": welch_ttest, "category_significance": chi_square}
    parts = [("iv", information_value(spark, data_dir), F.col("iv")),
             *[(name, shape, F.col(f"{name}_corrected")) for name in ("kurtosis", "skewness")],
             *[(name, test(spark, data_dir), F.when(F.col("p_value") < 1e-300, 0.0).otherwise(F.col("p_value")))
               for name, test in tests.items()]]
    rows = None
    for name, values, value in parts:
        size, highest_first = RANKINGS[name]
        close = F.format_string("%.8e", value.cast("double")).cast("double")
        part = values.where(value.isNotNull()).select(
            F.lit(name).alias("ranking"), "variable", value.cast("double").alias("value"), F.lit(size).alias("size"),
            (-close if highest_first else close).alias("order"))
        rows = part if rows is None else rows.unionByName(part)
    place = F.row_number().over(Window.partitionBy("ranking").orderBy("order", "variable"))  # one row per column
    return rows.withColumn("rank", place).where(F.col("rank") <= F.col("size")).select("ranking", "rank", "variable", "value")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    return correlation.spearman_matrix(people, numeric_columns(people))


def collinearity_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy pruning of strongly rank-correlated predictive columns.

    Spark computes powers and pairwise correlations; the walk runs on the
    collected pair table, whose size is bounded by the number of features.
    """
    people = _people(spark, data_dir)
    cols = numeric_columns(people)
    power = {r["variable"]: r["predictive_power"] for r in
             univariate.univariate_auc(univariate.audit_long(people, cols)).collect()}
    candidates = [(c, power[c]) for c in cols if power.get(c) is not None and power[c] >= 0.01]
    names = [c for c, _ in candidates]
    rho = {}
    if len(names) >= 2:
        for r in correlation.spearman_matrix(people, names).where(F.col("rho").isNotNull()).collect():
            rho[(r["variable_a"], r["variable_b"])] = r["rho"]
    rows = correlation.collinearity_walk(candidates, rho)
    return spark.createDataFrame(rows, "variable string, predictive_power double, kept boolean, "
                                       "dropped_for string")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(_people(spark, data_dir).select(KEY, LABEL))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(_people(spark, data_dir).select(KEY, LABEL))


def sample_n(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return sampling.sample_n(_people(spark, data_dir).select(KEY, LABEL), n)


def spearman_matrix_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _people(spark, data_dir)
    return correlation.spearman_matrix_approx(people, numeric_columns(people))


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of EXT_SOURCE_2 for repaid versus defaulted applicants."""
    people = _people(spark, data_dir).select(LABEL, F.col("EXT_SOURCE_2").alias("x"))
    return univariate.histogram_by_class(people.where(F.col(LABEL).isin(0, 1)), LABEL)
