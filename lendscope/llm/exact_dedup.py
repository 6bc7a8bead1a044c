"""Exact deduplication that keeps very common texts out of the shuffle.

Texts are compared by the SHA-256 digest of their whitespace-normalised form. A Misra-Gries
summary finds the digests that many rows share; their exact count and smallest id are then
verified and broadcast, and the rows concerned are settled where they are read. All other rows are
grouped by an ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import named, numbered, read, store, texts, without

CAPACITY = 10_000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the digest of each text, runs of whitespace counted as one space."""
    normal = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    return texts(docs).select("doc_id", F.sha2(normal.cast("binary"), 256).alias("text_sha256"))


def shrink(counts: Counter, capacity: int) -> Counter:
    """The Misra-Gries reduction: lower all counters until at most ``capacity`` stay above 0."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def frequent(digests: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """At most ``capacity`` digests, among them each that over 1/capacity of all rows share."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = shrink(counts, capacity)
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
            ["text_sha256", "seen"])

    summaries = digests.select("text_sha256").mapInArrow(summarise, "text_sha256 string, seen long")
    return (summaries.groupBy("text_sha256").agg(F.sum("seen").alias("seen"))
            .orderBy(F.desc("seen"), "text_sha256").limit(capacity).select("text_sha256"))


def exact_groups(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. A null text equals an empty one. Rows that repeat an id share its fate. A row
    without an id counts in ``group_size`` and is kept only if its whole group has no id.
    """
    digests = store(text_digests(docs), "text-digests")
    smallest, size = F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    candidates = F.broadcast(frequent(digests, capacity))
    winners = store(digests.join(candidates, "text_sha256", "left_semi")
                    .groupBy("text_sha256").agg(smallest, size), "frequent-texts")
    common = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    rare = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumn("keep_id", F.min("doc_id").over(same))
            .withColumn("group_size", F.count(F.lit(1)).over(same)))
    return common.unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: one with the smallest id."""
    rows = numbered(docs)
    return named(without(rows, exact_groups(rows).filter("not kept")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_groups(read(spark, data_dir, "documents"))
