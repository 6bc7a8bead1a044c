"""Unsupervised features: principal components, k-means personas, embedding, density clusters.

* PCA is an MLlib estimator, k-means starts from MLlib's first centres and moves
  those of all starts in the same passes over the rows. The projection and the
  centroid distances are matrix products per Arrow batch against fitted state
  (components, centres), bounded by features x components.
* The neighbour embedding is a landmark method: k-means landmarks fitted on a
  sample, each row's Gaussian affinities to its 15 nearest landmarks, then PCA
  to five dimensions. Rows are embedded independently in ``mapInPandas``.
* Density clusters are connected components of dense grid cells in the
  embedded space; components under the minimum size are noise. Rows are counted
  per cell by Spark; the cells, whose number the grid bounds, are labelled at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.matrices import arrays_of, matrix_of, summed
from lendscope.session import side_by_side

VARIANCE_TARGET = 0.80
PERSONAS = 8
STARTS = 10
LANDMARKS = 64
NEIGHBOURS = 15
EMBED_DIM = 5
GRID_BINS = 8
MIN_CLUSTER = 30
MIN_CELL = 3


def column_means(df: DataFrame, col: str, dim: int) -> list[float]:
    """Per-position means of an array column (one aggregation, state of ``dim`` values)."""
    row = df.select(*[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(dim)]).first()
    return [float(row[f"m{i}"] or 0.0) for i in range(dim)]


@dataclass
class Projection:
    means: list[float]
    components: list[list[float]]      # k x dim
    ratios: list[float]

    def apply(self, col: Column) -> Column:
        """Centre, then project on the kept components."""
        means, components = np.array(self.means), np.array(self.components)

        @F.arrow_udf("array<double>")
        def project(rows: pa.Array) -> pa.Array:
            return arrays_of((matrix_of(rows) - means) @ components.T if len(rows) else np.zeros((0, len(components))))

        return project(col)


def fit_pca(train: DataFrame, col: str, dim: int, target: float = VARIANCE_TARGET) -> Projection:
    """Fewest leading components whose cumulative explained variance exceeds ``target``."""
    means = column_means(train, col, dim)
    vec = train.select(array_to_vector(F.col(col)).alias("v"))  # centred by the estimator
    model = PCA(k=dim, inputCol="v", outputCol="p").fit(vec)
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    cum, k = 0.0, 0
    for r in ratios:
        cum += r
        k += 1
        if cum > target:
            break
    pc = model.pc.toArray()            # dim x dim, columns are components
    comps = [[float(pc[i, j]) for i in range(dim)] for j in range(k)]
    return Projection(means, comps, ratios)


@dataclass
class Personas:
    centres: list[list[float]]
    inertia: float

    def distances(self, col: Column) -> list[Column]:
        centres = np.array(self.centres)

        @F.arrow_udf("array<double>")
        def measure(rows: pa.Array) -> pa.Array:
            x = matrix_of(rows) if len(rows) else np.zeros((0, centres.shape[1]))
            return arrays_of(np.stack([np.sqrt(((x - c) ** 2).sum(axis=1)) for c in centres], axis=1))

        found = measure(col)
        return [found[i] for i in range(len(centres))]


def first_centres(vec: DataFrame, k: int, seed: int) -> np.ndarray:
    """The spread-out rows that one k-means start begins with."""
    return np.array(KMeans(k=k, seed=seed, featuresCol="v", maxIter=0).fit(vec).clusterCenters())


def assigned_sums(rows: DataFrame, col: str, fits: list[np.ndarray]) -> list[np.ndarray]:
    """For every fit, per centre: the sum of its rows, their number, and their squared distances.

    All fits share one pass over the rows.
    """
    ends = np.cumsum([len(centres) for centres in fits])[:-1]

    def part(batch: pa.RecordBatch) -> np.ndarray:
        x, sums = matrix_of(batch.column(0)), []
        for centres in fits:
            own = ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
            member = (own[:, None] == np.arange(len(centres))).astype(float)
            far = ((x - centres[own]) ** 2).sum(axis=1)
            sums.append(np.column_stack([member.T @ x, member.sum(axis=0), far @ member]))
        return np.concatenate(sums)

    return np.split(summed(rows.select(col), (sum(map(len, fits)), fits[0].shape[1] + 2), part), ends)


def fit_personas(projected: DataFrame, col: str, k: int = PERSONAS, starts: int = STARTS,
                 seed: int = 42, rounds: int = 40, tol: float = 1e-6) -> Personas:
    """Best of ``starts`` seeded k-means fits by training cost (inertia).

    The starts move their centres in the same passes over the rows, until their own rest.
    """
    rows = projected.select(F.col(col).alias("row"), array_to_vector(F.col(col)).alias("v")).persist()
    try:
        rows.count()  # filled once, before all starts read it
        fits = side_by_side(projected.sparkSession, [partial(first_centres, rows.select("v"), k, seed + s) for s in range(starts)])
        costs, moving = [0.0] * starts, list(range(starts))
        for _ in range(rounds):
            for s, sums in zip(list(moving), assigned_sums(rows, "row", [fits[s] for s in moving])):
                size = sums[:, -2:-1]
                centres = np.where(size > 0, sums[:, :-2] / np.maximum(size, 1), fits[s])
                if (((centres - fits[s]) ** 2).sum(axis=1) <= tol ** 2).all():
                    moving.remove(s)
                fits[s], costs[s] = centres, float(sums[:, -1].sum())
            if not moving:
                break
    finally:
        rows.unpersist()
    best = min(range(starts), key=costs.__getitem__)
    return Personas(fits[best].tolist(), costs[best])


def nearest(dists: list[Column]) -> Column:
    """Index of the smallest distance, lowest index on ties."""
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


# ---------------------------------------------------------------- embedding

@dataclass
class Embedding:
    landmarks: np.ndarray        # L x d
    sigma: float
    mean: np.ndarray             # L
    basis: np.ndarray            # L x EMBED_DIM

    def affinities(self, x: np.ndarray) -> np.ndarray:
        d2 = ((x[:, None, :] - self.landmarks[None, :, :]) ** 2).sum(axis=2)
        k = min(NEIGHBOURS, d2.shape[1])
        keep = np.argpartition(d2, k - 1, axis=1)[:, :k]
        a = np.zeros_like(d2)
        rows = np.arange(d2.shape[0])[:, None]
        a[rows, keep] = np.exp(-d2[rows, keep] / (2 * self.sigma ** 2))
        s = a.sum(axis=1, keepdims=True)
        return np.divide(a, s, out=np.zeros_like(a), where=s > 0)

    def embed(self, x: np.ndarray) -> np.ndarray:
        return (self.affinities(x) - self.mean) @ self.basis


def fit_embedding(sample: DataFrame, col: str, seed: int = 42) -> Embedding:
    """Landmarks by k-means on the sample; PCA of the sample's landmark affinities."""
    vec = sample.select(array_to_vector(F.col(col)).alias("v"))
    km = KMeans(k=LANDMARKS, seed=seed, featuresCol="v", maxIter=20).fit(vec)
    land = np.array([c for c in km.clusterCenters()])
    cost = km.summary.trainingCost
    n = max(1, sum(km.summary.clusterSizes))
    sigma = float(np.sqrt(max(cost / n, 1e-12)))
    partial = Embedding(land, sigma, np.zeros(land.shape[0]), np.zeros((land.shape[0], EMBED_DIM)))
    aff = affinity_frame(sample, col, partial).persist()  # the components take several passes
    dim = land.shape[0]
    try:
        proj = fit_pca(aff, "a", dim, target=1.0)
    finally:
        aff.unpersist()
    comps = np.array(proj.components[:EMBED_DIM]).T if proj.components else np.zeros((dim, EMBED_DIM))
    if comps.shape[1] < EMBED_DIM:
        comps = np.pad(comps, ((0, 0), (0, EMBED_DIM - comps.shape[1])))
    return Embedding(land, sigma, np.array(proj.means), comps)


def affinity_frame(df: DataFrame, col: str, emb: Embedding) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.array(b[col].tolist(), dtype=float) if len(b) else np.zeros((0, emb.landmarks.shape[1]))
            a = emb.affinities(x) if len(b) else np.zeros((0, emb.landmarks.shape[0]))
            yield pd.DataFrame({"a": list(a)})
    return df.select(col).mapInPandas(run, "a array<double>")


def embed_frame(df: DataFrame, key: str, col: str, emb: Embedding) -> DataFrame:
    """``(key, embedding array<double>)`` for every row, computed per Arrow batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b) == 0:
                continue
            x = np.array(b[col].tolist(), dtype=float)
            e = emb.embed(x)
            yield pd.DataFrame({key: b[key].values, "embedding": list(e)})
    return df.select(key, col).mapInPandas(run, f"{key} long, embedding array<double>")


# ---------------------------------------------------------------- density clusters

@dataclass
class DensityModel:
    lo: list[float]
    width: list[float]
    cells: DataFrame            # cell (array<int>), cluster int, strength double

    def cell_of(self, col: Column) -> Column:
        return F.array(*[F.least(F.greatest(F.floor((col[i] - F.lit(self.lo[i])) / F.lit(self.width[i])),
                                            F.lit(0)), F.lit(GRID_BINS - 1)).cast("int")
                         for i in range(len(self.lo))])

    def assign(self, df: DataFrame, col: str) -> DataFrame:
        """Cluster id (-1 noise) and 0..1 strength for any row, by cell lookup."""
        staged = df.withColumn("_cell", self.cell_of(F.col(col)))
        joined = staged.join(self.cells.withColumnRenamed("cell", "_cell"), "_cell", "left")
        return joined.withColumns({
            "density_cluster": F.coalesce(F.col("cluster"), F.lit(-1)).cast("int"),
            "membership": F.coalesce(F.col("strength"), F.lit(0.0))}).drop("_cell", "cluster", "strength")


def fit_density(embedded: DataFrame, col: str, min_cluster: int = MIN_CLUSTER) -> DensityModel:
    """Connected dense grid cells; components smaller than ``min_cluster`` rows are noise."""
    spark = embedded.sparkSession
    dim = EMBED_DIM
    b = embedded.select(*[F.min(F.col(col)[i]).alias(f"lo{i}") for i in range(dim)],
                        *[F.max(F.col(col)[i]).alias(f"hi{i}") for i in range(dim)]).first()
    lo = [float(b[f"lo{i}"] or 0.0) for i in range(dim)]
    width = [max((float(b[f"hi{i}"] or 0.0) - lo[i]) / GRID_BINS, 1e-12) for i in range(dim)]
    shell = DensityModel(lo, width, spark.createDataFrame([], "cell array<int>, cluster int, strength double"))
    counts = (embedded.select(shell.cell_of(F.col(col)).alias("cell"))
              .groupBy("cell").agg(F.count(F.lit(1)).alias("rows")))
    dense = counts.where(F.col("rows") >= MIN_CELL).withColumn("cid", F.xxhash64("cell"))
    found = dense.collect()  # at most GRID_BINS ** EMBED_DIM cells, however many rows
    labels = connected_labels([r["cell"] for r in found], [r["cid"] for r in found])
    size, peak = Counter(), Counter()
    for r, label in zip(found, labels):
        size[label] += r["rows"]
        peak[label] = max(peak[label], r["rows"])
    number = {label: i for i, label in enumerate(sorted(label for label in size if size[label] >= min_cluster))}
    cells = spark.createDataFrame([(r["cell"], number[label], r["rows"] / peak[label]) for r, label in zip(found, labels)
                                   if label in number], "cell array<int>, cluster int, strength double").checkpoint()
    return DensityModel(lo, width, cells)


def connected_labels(cells: list[list[int]], ids: list[int]) -> list[int]:
    """Per cell the smallest id among the cells that it is connected with, by sides or corners."""
    if not cells:
        return []
    own = tuple(np.array(cells).T + 1)  # a rim of empty cells around the grid
    none = np.iinfo(np.int64).max
    grid = np.full((GRID_BINS + 2,) * len(own), none)
    grid[own] = ids
    while True:
        near = grid
        for axis in range(grid.ndim):
            near = np.minimum(near, np.minimum(np.roll(near, 1, axis), np.roll(near, -1, axis)))
        if (near[own] == grid[own]).all():
            return grid[own].tolist()
        grid[own] = near[own]


def projected_features(df: DataFrame, projection: Projection, col: str = "features") -> DataFrame:
    return df.withColumn("projected", projection.apply(F.col(col)))


def vector_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]
