"""Quality and ingest jobs against pandas and hashlib readings of the same files."""

import hashlib
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from lendscope.operators import quality
from lendscope.plans import audit, ingest
from lendscope.sources.tables import RAW_TABLES


def _pd(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_infer_contract_matches_pandas(spark, request, which):
    data = request.getfixturevalue(which)
    app = _pd(data, "application")
    got = {r["column_name"]: r for r in audit.infer_contract(spark, data).collect()}
    assert [got[c]["position"] for c in app.columns] == list(range(1, len(app.columns) + 1))
    for c in app.columns:
        col = app[c]
        assert got[c]["null_count"] == int(col.isna().sum())
        if col.dtype.kind in "if":
            lo = col.min(skipna=True)
            assert (got[c]["min_value"] is None and pd.isna(lo)) or got[c]["min_value"] == pytest.approx(float(lo))
        else:
            assert got[c]["min_value"] is None and got[c]["role"] == "categorical"


def test_drop_sparse_constant_matches_pandas(spark, odd_dir):
    app = _pd(odd_dir, "application")
    got = {r["column_name"]: r for r in audit.drop_sparse_constant(spark, odd_dir).collect()}
    for c in app.columns:
        share = app[c].isna().mean()
        distinct = app[c].dropna().nunique()
        assert got[c]["distinct_values"] == distinct
        assert got[c]["null_share"] == pytest.approx(share)
        dropped = c not in ("SK_ID_CURR", "TARGET") and (share > 0.9 or distinct <= 1)
        assert got[c]["dropped"] == dropped


def test_missing_profile_matches_pandas(spark, odd_dir):
    got = {(r["table_name"], r["column_name"]): r for r in audit.missing_profile(spark, odd_dir).collect()}
    for t in RAW_TABLES:
        df = _pd(odd_dir, t)
        nulls = df.isna().sum()
        for c in df.columns:
            r = got[(t, c)]
            assert r["null_count"] == int(nulls[c])
            assert r["null_pct"] == pytest.approx(100.0 * nulls[c] / len(df) if len(df) else 0.0)
        order = sorted(df.columns, key=lambda c: (-(100.0 * nulls[c] / len(df)), c))
        assert [got[(t, c)]["rank"] for c in order] == list(range(1, len(order) + 1))


def test_file_lineage_matches_hashlib(spark, sf0001):
    got = {r["file_name"]: r for r in ingest.file_lineage(spark, sf0001).collect()}
    for t in RAW_TABLES:
        path = os.path.join(sf0001, f"{t}.parquet")
        with open(path, "rb") as fh:
            digest = hashlib.md5(fh.read()).hexdigest()
        assert got[f"{t}.parquet"]["md5"] == digest
        assert got[f"{t}.parquet"]["size_bytes"] == os.path.getsize(path)


def test_stage_tables_convert_nan(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r["table_name"]: r for r in ingest.run_stage_raw_tables(spark, odd_dir, out).collect()}
    for t in RAW_TABLES:
        raw = _pd(odd_dir, t)
        nan = sum(int(np.isnan(raw[c].to_numpy(dtype=float, na_value=0.0)).sum())
                  for c in raw.columns if raw[c].dtype.kind == "f")
        assert report[t]["rows"] == len(raw)
        assert report[t]["nan_converted"] == nan
        assert report[t]["null_cells"] == int(raw.isna().sum().sum())
        staged = spark.read.parquet(os.path.join(out, t))
        assert staged.count() == len(raw)


def test_validation_gate_reports_every_rule(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = ingest.run_validated_ingest(spark, sf001, out, raise_on_failure=False).collect()
    assert len(rows) == 11
    app = _pd(sf001, "application")
    dup = app["SK_ID_CURR"].duplicated(keep=False).sum()
    uniq = [r for r in rows if r["column_name"] == "SK_ID_CURR" and r["rule"] == "unique"][0]
    assert uniq["failures"] == dup
    neg = [r for r in rows if r["rule"] == "range"][0]
    assert neg["failures"] == int((app["AMT_INCOME_TOTAL"] < 0).sum())
    if dup:
        with pytest.raises(ingest.IngestRejected):
            ingest.run_validated_ingest(spark, sf001, out)
        assert not os.path.exists(os.path.join(out, "application_v1.parquet"))


def test_csv_scan_with_declared_schema(spark, sf0001, tmp_path):
    from lendscope.sources.tables import read_csv_table, read_table
    src = read_table(spark, sf0001, "bureau")
    path = str(tmp_path / "bureau_csv")
    src.write.option("header", True).csv(path)
    back = read_csv_table(spark, path, "bureau")
    assert back.schema == src.schema
    assert sorted(back.collect()) == sorted(src.collect())


def test_sparse_or_constant_flags_the_columns_of_the_full_report(spark):
    rows = [(i, i % 2, 7.0, None if i else 5.0, float(i % 3), "a", "ab"[i % 2], None, float("nan") if i % 2 else 1.0)
            for i in range(40)]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, constant double, sparse double, varied double, "
                                        "one_word string, words string, empty string, one_or_nan double")
    for df in (table, table.limit(0)):
        report = quality.drop_sparse_constant(df).where("dropped").collect()
        assert set(quality.sparse_or_constant(df)) == {r["column_name"] for r in report}
    assert quality.sparse_or_constant(table) == ["constant", "sparse", "one_word", "empty", "one_or_nan"]
