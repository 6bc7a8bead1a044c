"""Scoring texts for toxicity with a sparse linear model over hashed word n-grams and skip-grams.

Single words, neighbouring pairs and pairs with one word between them are hashed to a fixed number
of coordinates. FTRL-proximal gives every coordinate its own learning rate and leaves those without
clear evidence at exactly zero, so the weights are few and go to all executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import named, numbered, read, store, texts, without

#: ASCII letters in lower case, all other ASCII characters but digits as spaces.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Settings:
    """Learning settings; ``sample`` bounds the number of labelled documents used for the fit."""
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    toxic_weight: float = 3.0
    passes: int = 4
    sample: int = 30_000


def features(text: str, bits: int) -> np.ndarray:
    """The distinct coordinates of a text; none for a text without words."""
    words = text.lower().encode("utf-8", "replace").translate(WORD_BYTES).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = (one[:-1] * 0x9E3779B97F4A7C15) ^ (one[1:] * 0xC2B2AE3D27D4EB4F)
    skip = (one[:-2] * 0xD6E8FEB86659FD93) ^ (one[2:] * 0xA0761D6478BD642F)
    mixed = np.concatenate([one * 0x9FB21C651E98DF25, two, skip])
    return np.unique((mixed >> np.uint64(64 - bits)).astype(np.int32))


def probability(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit(rows: list[np.ndarray], labels: list[int], settings: Settings) -> np.ndarray:
    """Weights by FTRL-proximal over several passes; the last one is the intercept, free of L1."""
    size = (1 << settings.bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(z: np.ndarray, root: np.ndarray) -> np.ndarray:
        excess = np.abs(z) - settings.l1
        excess[-1] = abs(z[-1])
        return np.where(excess > 0, -np.sign(z) * excess / ((settings.beta + root) / settings.alpha + settings.l2), 0)

    rows = [np.append(row, size - 1) for row in rows]
    for _ in range(settings.passes):
        for row, label in zip(rows, labels):
            old, seen = z[row], n[row]
            root = np.sqrt(seen)
            own = weights(old, root)
            slope = (probability(own.sum()) - label) * (settings.toxic_weight if label else 1)
            seen += slope * slope
            z[row] = old + slope - (np.sqrt(seen) - root) / settings.alpha * own
            n[row] = seen
    return weights(z, np.sqrt(n))


def learn(labelled: DataFrame, settings: Settings = Settings()) -> dict[str, np.ndarray]:
    """The non-zero weights from rows with ``doc_id``, ``text`` and ``label`` (0 or 1).

    One task fits the model on at most about ``sample`` rows, drawn by a hash of their ids. Rows
    with a null label are left out. Without rows all scores are 0.5.
    """
    labelled = labelled.filter("label is not null")
    bits = settings.bits

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text or "", bits) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.int32())), batch.column(2)],
                ["doc_id", "features", "label"])

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.iloc[np.argsort([zlib.crc32(str(i).encode()) for i in frame["doc_id"]], kind="stable")]
        found = fit(frame["features"].tolist(), frame["label"].tolist(), settings)
        at = np.flatnonzero(found)
        return pd.DataFrame({"at": at, "weight": found[at]})

    rows = labelled.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int")).mapInArrow(
        extract, "doc_id long, features array<int>, label int")
    found = rows.groupBy().applyInPandas(train, "at long, weight double").toPandas()
    return {"at": found["at"].to_numpy(np.int64), "weight": found["weight"].to_numpy(np.float64)}


def training_rows(docs: DataFrame, labels: DataFrame, use: Column, sample: int) -> DataFrame:
    """Texts with their ``label`` (column ``toxic``), of labelled ids for which ``use`` holds."""
    known = labels.select("doc_id", F.col("toxic").alias("label")).filter("label is not null").filter(use)
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # About ``sample`` ids at most, whatever the size of the tables.
    return texts(docs).join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id")


def score(docs: DataFrame, model: dict[str, np.ndarray], settings: Settings = Settings()) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, from 0 to 1, higher where toxic is likelier."""
    size = (1 << settings.bits) + 1
    model = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(size)
        weights[model.value["at"]] = model.value["weight"]
        for batch in batches:
            total = np.array([weights[features(text.as_py(), settings.bits)].sum() for text in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(probability(total + weights[-1]), pa.float64())], ["doc_id", "score"])

    return texts(docs).mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out_ids() -> Column:
    """Whether an id is among the third, by a hash, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def learned(docs: DataFrame, labels: DataFrame, settings: Settings) -> dict[str, np.ndarray]:
    return learn(training_rows(docs, labels, ~held_out_ids(), settings.sample), settings)


def score_toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(),
                   reject_at: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of each document.

    A third of the ids, by a hash, is held out: their labels are never learned from. A null text
    is an empty one, which scores the model's base rate. Rows that repeat an id are all scored.
    """
    return score(docs, learned(docs, labels, settings), settings).select(
        "doc_id", held_out_ids().alias("held_out"), "score", (F.col("score") >= reject_at).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(),
               reject_at: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``reject_at`` or more."""
    rows = numbered(docs)
    scores = score(rows, learned(docs, labels, settings), settings)
    return named(without(rows, store(scores.filter(F.col("score") >= reject_at), "toxic-documents")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
