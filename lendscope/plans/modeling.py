"""Model jobs: preprocessing state, unsupervised enrichment, champion training, scoring, explanations.

Fitting happens once per data folder and session: fitted state (medians,
scales, vocabularies, components, centres, landmarks, density cells, the
champion model) is saved under the session's checkpoint folder and reused by
every job that applies it. Training only ever sees the train side of the
stratified split; the champion is chosen on a validation side cut from train.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import boosting, models, preprocess, sampling, unsupervised as unsup
from lendscope.plans import history
from lendscope.session import checkpoint_root, dealt_out, side_by_side, work_path
from lendscope.sources.tables import KEY, LABEL, applicants, data_version, numeric_columns, string_columns

EMBED_SAMPLE = 50_000
KM_COLUMNS = [f"KM_DIST_C{j}" for j in range(unsup.PERSONAS)]
CLUSTER_COLUMNS = KM_COLUMNS + ["KM_CLUSTER_ID", "HDBSCAN_CLUSTER_ID", "HDBSCAN_PROB"]


@dataclass
class Fitted:
    root: str
    app_state: preprocess.MatrixState
    app_matrix: DataFrame          # SK_ID_CURR, TARGET, split, features, feature_names
    projection: unsup.Projection
    projected: DataFrame           # SK_ID_CURR, TARGET, split, projected
    personas: unsup.Personas       # fitted on train rows
    embedding: unsup.Embedding
    embedded: DataFrame            # SK_ID_CURR, split, embedding
    density: unsup.DensityModel
    clusters: DataFrame            # SK_ID_CURR + eleven cluster features
    model_state: preprocess.MatrixState | None = None
    model_names: list[str] | None = None
    enriched: DataFrame | None = None
    leaderboard: list | None = None
    champion_path: str | None = None
    drivers: DataFrame | None = None


_FITTED: dict[tuple, Fitted] = {}


def split_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    people = applicants(spark, data_dir)
    split = sampling.stratified_split(people.select(KEY, LABEL)).select(KEY, "split")
    return people.join(split, KEY)


def _app_columns(people: DataFrame) -> tuple[list[str], list[str]]:
    return numeric_columns(people), string_columns(people)


def fit_app_state(spark: SparkSession, data_dir: str) -> tuple[preprocess.MatrixState, DataFrame]:
    people = split_applicants(spark, data_dir).checkpoint()  # read by every step of the fit
    num, cat = _app_columns(applicants(spark, data_dir))
    state = preprocess.fit_matrix(people.where(F.col("split") == "train"), num, cat)
    return state, people


def _cache_key(spark: SparkSession, data_dir: str) -> tuple:
    return id(spark.sparkContext), checkpoint_root(spark), data_dir, data_version(spark, data_dir)


def fitted(spark: SparkSession, data_dir: str, root: str | None = None) -> Fitted:
    """Fit (once per session and state of the data folder) the matrix state and cluster enrichment.

    A new state is saved in ``root``, by default a fresh folder.
    """
    cache_key = _cache_key(spark, data_dir)
    if cache_key in _FITTED:
        return _FITTED[cache_key]
    root = root or work_path(spark, "models")
    state, people = fit_app_state(spark, data_dir)
    state.save(spark, f"{root}/app_state")
    matrix = dealt_out(state.transform(people, keep=(KEY, LABEL, "split")), KEY)
    dim = len(state.feature_names())
    train = matrix.where(F.col("split") == "train")
    projection = unsup.fit_pca(train, "features", dim)
    projected = (matrix.select(KEY, LABEL, "split", projection.apply(F.col("features")).alias("projected"))
                 .checkpoint())
    ptrain = projected.where(F.col("split") == "train")
    # Personas and neighbourhoods do not need each other.
    personas, (embedding, embedded, density) = side_by_side(spark, [
        partial(unsup.fit_personas, ptrain, "projected"), partial(_neighbourhoods, projected, ptrain)])
    clusters = _cluster_rows(projected, embedded, personas, density).checkpoint()
    _save_cluster_state(spark, root, projection, personas, embedding, density, clusters)
    out = Fitted(root, state, matrix, projection, projected, personas, embedding, embedded, density, clusters)
    _FITTED[cache_key] = out
    return out


def _neighbourhoods(projected: DataFrame, train: DataFrame) -> tuple[unsup.Embedding, DataFrame, unsup.DensityModel]:
    """The embedding fitted on a sample of the training rows, every applicant's place in it, and its dense cells."""
    embedding = unsup.fit_embedding(dealt_out(sampling.sample_n(train, EMBED_SAMPLE), KEY), "projected")
    embedded = (unsup.embed_frame(projected, KEY, "projected", embedding)
                .join(projected.select(KEY, "split"), KEY).checkpoint())
    return embedding, embedded, unsup.fit_density(embedded.where(F.col("split") == "train"), "embedding")


def _cluster_rows(projected: DataFrame, embedded: DataFrame, personas: unsup.Personas,
                  density: unsup.DensityModel) -> DataFrame:
    """The eleven cluster features of every applicant."""
    dists = personas.distances(F.col("projected"))
    km = projected.select(KEY, *[d.cast("float").alias(c) for d, c in zip(dists, KM_COLUMNS)],
                          unsup.nearest(dists).alias("KM_CLUSTER_ID"))
    dens = density.assign(embedded, "embedding").select(
        KEY, F.col("density_cluster").alias("HDBSCAN_CLUSTER_ID"),
        F.col("membership").cast("float").alias("HDBSCAN_PROB"))
    return km.join(dens, KEY)


def _save_cluster_state(spark: SparkSession, root: str, projection: unsup.Projection,
                        personas: unsup.Personas, embedding: unsup.Embedding,
                        density: unsup.DensityModel, clusters: DataFrame) -> None:
    """Persist the fitted components, centres, landmarks and cells, and the eleven features."""
    spark.createDataFrame([(i, c, projection.ratios[i]) for i, c in enumerate(projection.components)],
                          "component int, weights array<double>, explained_variance_ratio double") \
        .withColumn("means", F.array(*[F.lit(float(m)) for m in projection.means])) \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/pca")
    spark.createDataFrame([(i, c) for i, c in enumerate(personas.centres)], "cluster int, centre array<double>") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/personas")
    spark.createDataFrame(
        [(i, [float(v) for v in row], [float(v) for v in embedding.basis[i]], float(embedding.mean[i]))
         for i, row in enumerate(embedding.landmarks)],
        "landmark int, centre array<double>, basis array<double>, mean double") \
        .withColumn("sigma", F.lit(float(embedding.sigma))).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/landmarks")
    density.cells.write.mode("overwrite").parquet(f"{root}/density_cells")
    spark.createDataFrame([(density.lo, density.width)], "lo array<double>, width array<double>") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/density_grid")
    clusters.write.mode("overwrite").parquet(f"{root}/cluster_features")


def saved_cluster_features(spark: SparkSession, root: str, matrix: DataFrame) -> DataFrame:
    """The eleven cluster features of new or known applicants, by the state saved in ``root``.

    ``matrix`` holds the applicant key and the preprocessed ``features``. Nothing is fitted again,
    so applicants that the state was fitted with get the same values as then.
    """
    def rows(name: str, order: str) -> list:
        return spark.read.parquet(f"{root}/{name}").orderBy(order).collect()  # one row per component or centre

    pca, land = rows("pca", "component"), rows("landmarks", "landmark")
    projection = unsup.Projection(pca[0]["means"], [r["weights"] for r in pca],
                                  [r["explained_variance_ratio"] for r in pca])
    personas = unsup.Personas([r["centre"] for r in rows("personas", "cluster")], 0.0)
    embedding = unsup.Embedding(np.array([r["centre"] for r in land]), land[0]["sigma"],
                                np.array([r["mean"] for r in land]), np.array([r["basis"] for r in land]))
    grid = spark.read.parquet(f"{root}/density_grid").first()
    density = unsup.DensityModel(grid["lo"], grid["width"], spark.read.parquet(f"{root}/density_cells"))
    projected = matrix.select(KEY, projection.apply(F.col("features")).alias("projected"))
    return _cluster_rows(projected, unsup.embed_frame(projected, KEY, "projected", embedding), personas, density)


def _selected(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, dict]:
    """The selected columns of the master table with each applicant's split, and the selection's manifest."""
    from lendscope.plans import selection
    split = split_applicants(spark, data_dir).select(KEY, "split")
    master = history.master_table(spark, data_dir).join(split, KEY).checkpoint()
    # Selection is fitted on training rows only; its caps and log list are applied to every row.
    _, manifest = selection.fit_selection(spark, master.where(F.col("split") == "train").drop("split"), f"{root}/selection")
    return selection.apply_selection(master.drop("split"), manifest).join(master.select(KEY, "split"), KEY), manifest


def trained(spark: SparkSession, data_dir: str) -> Fitted:
    """Fit the enriched model matrix and the champion (once per session and data folder)."""
    known = _FITTED.get(_cache_key(spark, data_dir))
    if known and known.champion_path is not None:
        return known
    root = known.root if known else work_path(spark, "models")
    # Clusters and selection do not need each other.
    f, (master, manifest) = side_by_side(spark, [partial(fitted, spark, data_dir, root), partial(_selected, spark, data_dir, root)])
    num, cat = manifest["numeric"], manifest["categorical"]
    state = preprocess.fit_matrix(master.where(F.col("split") == "train"), num, cat)
    state.save(spark, f"{f.root}/model_state")
    base = state.transform(master, keep=(KEY, LABEL, "split"))
    clus = f.clusters.select(KEY, F.array(*[F.col(c).cast("double") for c in CLUSTER_COLUMNS]).alias("_c"))
    enriched = (base.join(clus, KEY)
                .select(KEY, LABEL, "split", F.concat("features", "_c").alias("features")))
    enriched.write.mode("overwrite").parquet(f"{f.root}/enriched")
    enriched = spark.read.parquet(f"{f.root}/enriched")
    names = state.feature_names() + CLUSTER_COLUMNS
    train = enriched.where(F.col("split") == "train")
    inner = sampling.stratified_split(train.select(KEY, LABEL), seed=sampling.SEED + 7)
    train = train.join(inner.select(KEY, F.col("split").alias("_inner")), KEY)
    rows, _, model = models.train_candidates(train.where(F.col("_inner") == "train"),
                                             train.where(F.col("_inner") == "test"))
    path = f"{f.root}/champion"
    model.write().overwrite().save(path)
    f.model_state, f.model_names, f.enriched, f.leaderboard, f.champion_path = state, names, enriched, rows, path
    return f


# ---------------------------------------------------------------- preprocessing jobs

def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    people = split_applicants(spark, data_dir)
    num, _ = _app_columns(applicants(spark, data_dir))
    med = preprocess.fit_medians(people.where(F.col("split") == "train"), num)
    nulls = people.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in num])
    filled = nulls.unpivot([], num, "column_name", "_nulls")
    return med.join(filled, "column_name").select(
        "column_name", "median", F.when(F.col("median").isNotNull(), F.col("_nulls")).otherwise(F.lit(0))
        .cast("long").alias("filled"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    people = split_applicants(spark, data_dir)
    num, _ = _app_columns(applicants(spark, data_dir))
    train = people.where(F.col("split") == "train")
    meds = {r["column_name"]: r["median"] for r in preprocess.fit_medians(train, num).collect()}
    return preprocess.fit_scaling(train, meds, num)


def onehot_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    people = split_applicants(spark, data_dir)
    _, cat = _app_columns(applicants(spark, data_dir))
    return preprocess.fit_vocabulary(people.where(F.col("split") == "train"), cat)


def run_ml_ready_matrix(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit on train, save the state, reload it, transform all applicants, write Parquet."""
    from lendscope.operators.quality import infer_contract
    people_raw = applicants(spark, data_dir)
    contract = infer_contract(people_raw)
    preprocess.check_contract(people_raw, contract)
    state, people = fit_app_state(spark, data_dir)
    state.save(spark, f"{out_dir}/state")
    reloaded = preprocess.MatrixState.load(spark, f"{out_dir}/state", people_raw.columns)
    matrix = reloaded.transform(people, keep=(KEY, LABEL, "split"))
    matrix.write.mode("overwrite").parquet(f"{out_dir}/matrix")
    return spark.read.parquet(f"{out_dir}/matrix")


def ml_ready_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ml_ready_matrix(spark, data_dir, work_path(spark, "ml_ready_matrix"))


# ---------------------------------------------------------------- unsupervised jobs

def pca_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = fitted(spark, data_dir).projection
    rows, cum = [], 0.0
    for i, r in enumerate(p.ratios[:len(p.components)]):
        cum += r
        rows.append((i, r, cum))
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, cumulative_ratio double")


def _personas_all(spark: SparkSession, data_dir: str) -> unsup.Personas:
    f = fitted(spark, data_dir)
    key = ("all", f.root)
    if key not in _PERSONAS_ALL:
        _PERSONAS_ALL[key] = unsup.fit_personas(f.projected, "projected")
    return _PERSONAS_ALL[key]


_PERSONAS_ALL: dict = {}


def kmeans_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fitted(spark, data_dir)
    pers = _personas_all(spark, data_dir)
    assigned = f.projected.select(unsup.nearest(pers.distances(F.col("projected"))).alias("cluster"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    centres = spark.createDataFrame([(i, c) for i, c in enumerate(pers.centres)], "cluster int, centre array<double>")
    return centres.join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).alias("size"), "centre")


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fitted(spark, data_dir)
    pers = _personas_all(spark, data_dir)
    d = pers.distances(F.col("projected"))
    return f.projected.select(KEY, *[x.cast("float").alias(c) for x, c in zip(d, KM_COLUMNS)],
                              unsup.nearest(d).alias("KM_CLUSTER_ID"))


def neighbour_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(spark, data_dir).embedded.select(KEY, "embedding")


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The density cluster of every applicant, -1 for noise."""
    return density_assign(spark, data_dir).select(KEY, F.col("HDBSCAN_CLUSTER_ID").alias("cluster"))


def density_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(spark, data_dir).clusters.select(KEY, "HDBSCAN_CLUSTER_ID", "HDBSCAN_PROB")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fitted(spark, data_dir)
    pers = _personas_all(spark, data_dir)
    d = pers.distances(F.col("projected"))
    own = F.array_min(F.array(*d))
    inertia = f.projected.agg(F.sum(own * own).alias("inertia"))
    dens = f.clusters.agg(
        F.count_distinct(F.when(F.col("HDBSCAN_CLUSTER_ID") >= 0, F.col("HDBSCAN_CLUSTER_ID"))).cast("int")
        .alias("density_clusters"),
        F.avg((F.col("HDBSCAN_CLUSTER_ID") == -1).cast("double")).alias("noise_share"))
    return inertia.crossJoin(dens)


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(spark, data_dir).clusters.select(KEY, *CLUSTER_COLUMNS)


# ---------------------------------------------------------------- supervised jobs

def train_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    f = trained(spark, data_dir)
    return spark.createDataFrame(f.leaderboard, "model_name string, auc double, gini double, ks double, "
                                                "pr_auc double, brier double, fit_seconds double, champion boolean")


def champion(spark: SparkSession, data_dir: str) -> tuple[Fitted, models.TreeModel]:
    f = trained(spark, data_dir)
    return f, models.load_model(f.champion_path)


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    f, model = champion(spark, data_dir)
    return models.predict(model, f.enriched, keep=(KEY,))


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = trained(spark, data_dir)
    trees = models.load_trees(spark, f.champion_path)
    return models.attributions(f.enriched, trees, f.model_names)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window
    attr = tree_attributions(spark, data_dir)
    imp = attr.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    # One row per feature: the ranking window is over a schema-bounded table.
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    f = trained(spark, data_dir)
    if f.drivers is None:  # queries, contexts and memos all start from them
        f.drivers = models.top_drivers(f.enriched, models.load_trees(spark, f.champion_path), f.model_names).checkpoint()
    return f.drivers


QUERY_PREFIX = "Credit constraints, limits and rules related to: "


def reason_query_from(drivers: DataFrame) -> DataFrame:
    names = F.transform(F.slice(F.col("top_risk_drivers"), 1, 5), lambda d: d["feature"])
    return drivers.select(KEY, F.concat(F.lit(QUERY_PREFIX), F.array_join(names, ", ")).alias("query"))


def reason_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reason_query_from(reason_codes(spark, data_dir))


TUNE_SAMPLE = 50_000


def tune_model(spark: SparkSession, data_dir: str, trials: int = 30, folds: int = 3) -> DataFrame:
    """Seeded random search of boosted-tree settings by mean held-out-fold AUC.

    Rows: the train side of the preprocessed matrix, at most ``TUNE_SAMPLE`` applicants drawn as by
    ``sample_n``; folds as ``stratified_folds``. Every fit is one task.
    """
    rows = sampling.sample_n(fitted(spark, data_dir).app_matrix.where(F.col("split") == "train"), TUNE_SAMPLE)
    rows = (rows.join(sampling.stratified_folds(rows.select(KEY, LABEL), k=folds).select(KEY, "fold"), KEY)
            .select(KEY, LABEL, "fold", "features").toPandas().sort_values(KEY))
    settings = models.draw_settings(trials)
    fits = boosting.search(spark, np.array(rows["features"].tolist(), dtype=float), rows[LABEL].to_numpy(np.int64),
                           rows["fold"].to_numpy(), settings).toPandas()
    mean = fits.groupby("trial")["auc"].mean()
    best = mean.idxmax() if mean.notna().any() else None
    out = [(t, setting, None if np.isnan(mean[t]) else float(mean[t]), bool(t == best)) for t, setting in enumerate(settings)]
    return spark.createDataFrame(out, "trial int, params map<string,double>, mean_auc double, best boolean")
