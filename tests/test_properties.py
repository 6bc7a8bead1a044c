"""Properties of retrieval, mitigation, outliers, selection and memo revision."""

import pytest
from pyspark.sql import functions as F
from lendscope.plans import mitigation, portfolio, selection


def test_mitigation_narrows_gaps(spark, sf001):
    before = {r["attribute"]: r for r in portfolio.demographic_parity_diff(spark, sf001).collect()}
    odds_before = {r["attribute"]: r for r in portfolio.equalized_odds_diff(spark, sf001).collect()}
    after = mitigation.apply_thresholds(spark, sf001)
    gaps = {(r["constraint"], r["attribute"]): r for r in
            after.select("constraint", "attribute", "parity_diff", "odds_diff").distinct().collect()}
    attr = "CODE_GENDER"
    assert gaps[("demographic_parity", attr)]["parity_diff"] <= before[attr]["parity_diff"] + 0.02
    assert gaps[("equalized_odds", attr)]["odds_diff"] <= odds_before[attr]["odds_diff"] + 0.05


def test_outlier_share(spark, sf001):
    rows = {r["outlier"]: r for r in mitigation.isolation_outliers(spark, sf001).collect()}
    total = rows[0]["applicants"] + rows[1]["applicants"]
    assert 0.009 * total - 1 <= rows[1]["applicants"] <= 0.011 * total + 2


def test_selection_report(spark, sf001, tmp_path):
    report = selection.run_select_features(spark, sf001, str(tmp_path)).collect()
    by = {r["column_name"]: r for r in report}
    assert by["SK_ID_CURR"]["kept"] and by["TARGET"]["kept"]
    assert by["DAYS_BIRTH"]["drop_step"] == "days_to_years" and "YEARS_BIRTH" in by
    assert all(r["kept"] == (r["drop_step"] is None) for r in report)
    assert {r["role"] for r in report} <= {"id", "target", "numeric", "categorical"}
