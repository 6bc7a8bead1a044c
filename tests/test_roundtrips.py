"""Round trips and consistency checks for jobs without an SQL statement of their result."""

import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.operators import preprocess, quality
from lendscope.plans import audit, history, modeling, policies
from lendscope.sources import tables


def test_master_table_is_applicants_plus_rollups(spark, odd_dir):
    master = history.flatten_history(spark, odd_dir).toPandas().set_index("SK_ID_CURR")
    app = pd.read_parquet(os.path.join(odd_dir, "application.parquet")).drop_duplicates("SK_ID_CURR")
    assert len(master) == len(app) and master.index.is_unique
    prv = history.previous_rollup(spark, odd_dir).toPandas().set_index("SK_ID_CURR")
    bu = history.bureau_rollup(spark, odd_dir).toPandas().set_index("SK_ID_CURR")
    for key in master.index[:200]:
        for col, src in (("PRV_AMT_CREDIT_MEAN", prv), ("AMT_CREDIT_SUM_SUM", bu)):
            want = src[col].get(key) if key in src.index else None
            got = master.at[key, col]
            assert (pd.isna(want) and pd.isna(got)) or got == pytest.approx(want)


def test_median_and_scale_known_answers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    med = preprocess.fit_medians(df, ["x"]).first()["median"]
    assert med == 2.5
    sc = preprocess.fit_scaling(df.where(F.col("x").isNotNull()), {"x": med}, ["x"]).first()
    assert sc["mean"] == 4.0 and sc["scale"] == pytest.approx(3.535534, abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert preprocess.fit_scaling(const, {"x": 5.0}, ["x"]).first()["scale"] == 1.0


def test_ml_ready_state_reloads_identically(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = modeling.run_ml_ready_matrix(spark, sf001, out).orderBy("SK_ID_CURR").collect()
    people = modeling.split_applicants(spark, sf001)
    state = preprocess.MatrixState.load(spark, f"{out}/state", people.columns)
    again = state.transform(people, keep=("SK_ID_CURR", "TARGET", "split")).orderBy("SK_ID_CURR").collect()
    assert first == again
    names = first[0]["feature_names"]
    assert len(names) == len(first[0]["features"]) and len(names) == len(set(names))


def test_dummy_decode_recovers_values(spark, odd_dir):
    rows = audit.dummy_decode(spark, odd_dir).collect()
    values = sorted({r["original"] for r in rows if r["original"] is not None})
    for r in rows:
        assert r["decoded"] == (r["original"] if r["original"] is not None else values[0])


def test_downcast_keeps_values_and_fails_on_overflow(spark, sf001):
    out = audit.downcast_numeric(spark, sf001)
    types = dict(out.dtypes)
    assert types["SK_ID_CURR"] == "bigint" and types["AMT_CREDIT"] == "float" and types["DAYS_BIRTH"] == "int"
    src = pd.read_parquet(os.path.join(sf001, "application.parquet"))
    got = out.toPandas()
    assert len(got) == len(src)
    assert (got["AMT_CREDIT"].astype(float) - src["AMT_CREDIT"]).abs().max() <= src["AMT_CREDIT"].abs().max() * 1e-6
    big = spark.createDataFrame([(1, 0, 3_000_000_000)], "SK_ID_CURR long, TARGET long, n long")
    with pytest.raises(Exception):
        quality.downcast_numeric(big).collect()


def test_gate_matches_its_tests(spark, sf001):
    gate = {r["variable"]: r for r in audit.significance_gate(spark, sf001).collect()}
    welch = {r["variable"]: r for r in audit.welch_ttest(spark, sf001).collect()}
    chi = {r["variable"]: r for r in audit.chi_square(spark, sf001).collect()}
    for name, r in gate.items():
        src = welch.get(name) if r["test_type"] == "Welch's t-test" else chi.get(name)
        assert r["p_value"] == pytest.approx(src["p_value"])
        assert r["kept"] == (r["p_value"] < 0.05) and r["importance"] == ("High" if r["kept"] else "Low")
    assert set(gate) == {v for v, r in {**welch, **chi}.items() if r["p_value"] is not None}


def test_importance_is_mean_absolute_attribution(spark, sf001):
    attr = modeling.tree_attributions(spark, sf001).groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("m"))
    want = {r["feature"]: r["m"] for r in attr.collect()}
    got = modeling.global_importance(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert r["importance"] == pytest.approx(want[r["feature"]])
    q = modeling.reason_query(spark, sf001).first()["query"]
    assert q.startswith("Credit constraints, limits and rules related to: ")


def test_embeddings_are_deterministic(spark, sf001):
    a = policies.embed_chunks(spark, sf001).select("doc_id", "chunk_no", "embedding").collect()
    b = policies.embed_chunks(spark, sf001).select("doc_id", "chunk_no", "embedding").collect()
    assert sorted(a) == sorted(b)
    assert len({len(r["embedding"]) for r in a}) == 1 and all(r["embedding"] is not None for r in a)


def test_changed_tables_are_another_version(spark, sf0001, tmp_path):
    for name in tables.RAW_TABLES:
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    before = tables.data_version(spark, str(tmp_path))
    assert tables.data_version(spark, str(tmp_path)) == before
    shutil.copyfile(os.path.join(sf0001, "bureau.parquet"), tmp_path / "application.parquet")
    assert tables.data_version(spark, str(tmp_path)) != before


def test_density_clusters_hold_every_applicant(spark, sf0001):
    people = spark.read.parquet(os.path.join(sf0001, "application.parquet")).select("SK_ID_CURR").distinct()
    found = modeling.density_clusters(spark, sf0001)
    assert found.count() == people.count() == found.join(people, "SK_ID_CURR").count()


def test_saved_cluster_state_gives_the_same_features(spark, sf0001):
    known = modeling.fitted(spark, sf0001)
    again = modeling.saved_cluster_features(spark, known.root, known.app_matrix.repartition(3))
    want = {tuple(r) for r in known.clusters.collect()}
    assert want and {tuple(r) for r in again.select(known.clusters.columns).collect()} == want
