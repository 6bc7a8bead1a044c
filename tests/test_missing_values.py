"""Jobs on applicant tables with all-null, constant and label-equal columns."""

import random

import pytest
from pyspark.sql import functions as F

from lendscope.operators import thresholds
from lendscope.plans import audit, ingest


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The applicant table, one row per id, with three columns replaced for the test."""
    out = str(tmp_path_factory.mktemp("applicants"))
    people = spark.read.parquet(f"{sf0001}/application.parquet").dropDuplicates(["SK_ID_CURR"])
    people = (people.withColumn("EXT_SOURCE_3", F.lit(None).cast("double")).withColumn("OWN_CAR_AGE", F.lit(3.0))
              .withColumn("AMT_ANNUITY", F.col("TARGET").cast("double")).withColumn("OCCUPATION_TYPE", F.lit(None).cast("string"))
              .withColumn("AMT_INCOME_TOTAL", F.abs("AMT_INCOME_TOTAL")))
    people.coalesce(1).write.parquet(f"{out}/application.parquet")
    return out


@pytest.mark.parametrize("job, count", [(audit.univariate_auc, "n_bad"), (audit.shape_moments, "n"),
                                        (audit.welch_ttest, "n0"), (audit.pearson_test, "n")])
def test_each_column_has_a_row(spark, folder, job, count):
    rows = {r["variable"]: r for r in job(spark, folder).collect()}
    assert rows["EXT_SOURCE_3"][count] == 0 and "OWN_CAR_AGE" in rows


def test_column_equal_to_the_label(spark, folder):
    row = audit.pearson_test(spark, folder).where("variable = 'AMT_ANNUITY'").first()
    assert row["r"] == pytest.approx(1) and row["p_value"] == pytest.approx(0)


def test_anova_power_and_bins(spark, folder):
    assert audit.anova_oneway(spark, folder).where("variable = 'OCCUPATION_TYPE' and n = 0").count() == 1
    power = {r["column_name"]: r for r in audit.power_filter(spark, folder).collect()}
    assert power["OWN_CAR_AGE"]["predictive_power"] is None and not power["OWN_CAR_AGE"]["kept"]
    bins = audit.quantile_bin(spark, folder)
    assert bins.count() == spark.read.parquet(f"{folder}/application.parquet").count() == bins.where("bin is null").count()


def test_gate_accepts_a_clean_table_and_names_faults(spark, folder, tmp_path):
    report = ingest.run_validated_ingest(spark, folder, f"{tmp_path}/out")
    assert report.where("not passed").count() == 0
    assert spark.read.parquet(f"{tmp_path}/out/application_v1.parquet").count() > 0
    people = spark.read.parquet(f"{folder}/application.parquet")
    people.drop("TARGET").withColumn("SK_ID_CURR", F.col("SK_ID_CURR").cast("string")).write.parquet(f"{tmp_path}/bad/application.parquet")
    failed = {(r["column_name"], r["rule"]): r["failures"] for r in ingest.run_validated_ingest(
        spark, f"{tmp_path}/bad", f"{tmp_path}/out2", raise_on_failure=False).where("not passed").collect()}
    assert failed[("TARGET", "present")] == failed[("SK_ID_CURR", "type")] == people.count()
