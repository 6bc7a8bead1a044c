"""Near-duplicate documents by exact Jaccard similarity of their word 5-grams.

Two sets can only reach the threshold if they share one of their first n-grams in a common order,
so documents meet on these prefixes alone. The order puts rare n-grams first: those of rare words,
and those that are not in passages that many documents share. Both are estimated by tables of
counters of fixed size; the order saves comparisons and never changes the result. Length, position
and a bitmap that covers the rest of the sets (the suffix) discard most pairs before texts are
compared.

What is wanted are the groups that links form. So each document is first compared with its most
promising neighbour, which ties the copies of a text together with as many comparisons as there
are copies; then only pairs from different groups are left to compare.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.components import components
from lendscope.llm.tables import named, numbered, read, store, texts, without

WORDS = 5
#: Similarity in percent from which two documents are linked.
PERCENT = 80
#: Counters for n-grams and for words (as powers of two).
SLOTS, WORD_SLOTS = 20, 16
#: Bits of a set's bitmap for each of its n-grams, at least; the number of bits is a power of two.
#: One is enough: sets with nothing in common then differ in about half of their n-grams' number of
#: bits or more, linked ones in 22 % at most.
BITS = 1
#: Bits of the sketch, a shorter bitmap that discards pairs of short documents while they meet.
SKETCH = 256
#: Bits that mark the documents of candidate pairs (as a power of two).
ID_SLOTS = 26
#: How often documents are compared with their nearest neighbour in another group before all
#: remaining pairs are.
ROUNDS = 2
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_codes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def runs(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of five words; of a shorter text as a whole."""
    length = min(WORDS, len(codes))
    mixed = np.full(len(codes) - length + 1 if length else 0, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ codes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingles(text: str) -> np.ndarray:
    """The distinct hashes of a text's runs of five words, ascending."""
    return np.unique(runs(word_codes(text)))


def parities(found: np.ndarray, size: int) -> np.ndarray:
    """A bitmap of a set: which hash values, modulo its number of bits, an odd number of n-grams have."""
    odd = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8))


def unlike_bits(one: pa.Array, two: pa.Array) -> np.ndarray:
    """In how many bits the bitmaps of each pair differ; the halves of a longer one are combined first."""
    sizes = np.stack([pc.binary_length(x).to_numpy(zero_copy_only=False) for x in (one, two)])
    out = np.zeros(len(one), np.int64)
    for pair in np.unique(sizes, axis=1).T:
        at = np.flatnonzero((sizes == pair[:, None]).all(0))
        short = []
        for bitmaps in (one, two):
            bits = np.frombuffer(b"".join(bitmaps.take(pa.array(at)).to_pylist()), np.uint64).reshape(len(at), -1)
            while 8 * bits.shape[1] > pair.min():
                bits = bits[:, :bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2:]
            short.append(bits)
        out[at] = np.bitwise_count(short[0] ^ short[1]).sum(1, dtype=np.int64)
    return out


def needed(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """The smallest intersection with which sets of these sizes are linked."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def common_slots(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How common the n-grams and the words of each counter are.

    For n-grams 0 stands for an ordinary counter and each doubling adds 1; for words the logarithm
    of the count to base 2 is rounded down.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, words = np.zeros(1 << SLOTS, np.int64), np.zeros(1 << WORD_SLOTS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                codes = [word_codes(text.as_py()) for text in batch.column(0).slice(at, 1000)]
                found = np.concatenate([np.unique(runs(x)) for x in codes]) >> np.uint64(64 - SLOTS)
                seen += np.bincount(found.astype(np.int64), minlength=1 << SLOTS)
                low = np.concatenate(codes) & np.uint64((1 << WORD_SLOTS) - 1)
                words += np.bincount(low.astype(np.int64), minlength=1 << WORD_SLOTS)
        slots = np.flatnonzero(seen > 2 * seen.mean() + 8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([slots, -1 - np.arange(len(words)), [1 << SLOTS]])),
             pa.array(np.concatenate([seen[slots], words, [seen.sum()]]))], ["slot", "seen"])

    # At most one row per counter, and one for the number of all n-grams.
    found = (texts(docs).select("text").mapInArrow(count, "slot long, seen long")
             .groupBy("slot").agg(F.sum("seen").alias("seen")).toPandas())
    slot, seen = found["slot"].to_numpy(np.int64), found["seen"].to_numpy(np.float64)
    total = np.zeros((1 << SLOTS) + 1)
    total[slot[slot >= 0]] = seen[slot >= 0]
    usual = max(8.0, total[-1] / (1 << SLOTS))
    words = np.zeros(1 << WORD_SLOTS)
    words[-1 - slot[slot < 0]] = seen[slot < 0]
    return (np.clip(np.log2(np.maximum(total[:-1] / usual, 1)), 0, 15).astype(np.uint8),
            np.clip(np.log2(np.maximum(words, 1)), 0, 50).astype(np.uint8))


def rare_first(codes: np.ndarray, common: np.ndarray, common_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes, and numbers that put them in the common order when sorted."""
    mixed = runs(codes)
    words = common_words[(codes & np.uint64((1 << WORD_SLOTS) - 1)).astype(np.int64)].astype(np.uint64)
    sums = sum((words[i:i + len(mixed)] for i in range(min(WORDS, len(codes)))), np.zeros(len(mixed), np.uint64))
    found, at = np.unique(mixed, return_index=True)
    level = common[(found >> np.uint64(64 - SLOTS)).astype(np.int64)].astype(np.uint64)
    spread = (found * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(13)
    return found, np.sort((level << np.uint64(59)) | (sums[at] << np.uint64(51)) | spread)


def ngram_sets(docs: DataFrame) -> DataFrame:
    """Per row: ``n`` n-grams, a ``digest`` of the set, a ``bitmap``, a ``sketch`` and the ``prefix``.

    ``row`` tells rows apart, once the result is stored.
    """
    levels = docs.sparkSession.sparkContext.broadcast(common_slots(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for text in part.column(1):
                    found, order = rare_first(word_codes(text.as_py()), *levels.value)
                    first = len(found) - -(-PERCENT * len(found) // 100) + 1 if len(found) else 0
                    rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                                 parities(found, 1 << max(6, (BITS * len(found) - 1).bit_length())).tobytes(),
                                 parities(found, SKETCH).view(np.int64), order[:first].view(np.int64)))
                n, digest, bitmap, sketch, prefix = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                     pa.array(bitmap, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (sketch, prefix))],
                    ["doc_id", "n", "digest", "bitmap", "sketch", "prefix"])

    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        describe, "doc_id long, n long, digest binary, bitmap binary, sketch array<long>, prefix array<long>"
    ).withColumn("row", F.monotonically_increasing_id())


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, and a few others.

    A bitmap of fixed size with one bit per hash value keeps most texts that a join would discard
    out of its shuffle. It lies in a table of at most a million words, which goes to all executors.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << ID_SLOTS))
    words = (ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")))
    marked = docs.withColumn("slot", slot).withColumn("word", F.expr("slot div 64"))
    return (marked.join(F.broadcast(words), "word")
            .filter("shiftright(bits, cast(slot % 64 as int)) & 1 = 1").select(*docs.columns))


def promising(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs ``a``, ``b``, those whose sizes and bitmaps allow a link, with their ``distance``.

    Where two sets differ in a bit, at least one n-gram is not shared; so ``distance``, the number
    of such bits, never exceeds that of n-grams that only one set has.
    """
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = unlike_bits(batch.column(2), batch.column(3))
            n, m = (batch.column(i).to_numpy() for i in (4, 5))
            fits = pa.array(apart <= n + m - 2 * needed(n, m))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(apart, pa.int64())],
                                             ["a", "b", "distance"]).filter(fits)

    pairs = store(pairs, "candidate-pairs")
    sets = among(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda key, h, n: sets.select(F.col("doc_id").alias(key), F.col("bitmap").alias(h), F.col("n").alias(n))
    rows = pairs.join(side("a", "h", "n"), "a").join(side("b", "i", "m"), "b").select("a", "b", "h", "i", "n", "m")
    return rows.mapInArrow(sift, "a long, b long, distance long")


def linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Of pairs ``a``, ``b``, those whose whole texts reach the similarity."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, own, keep = None, None, []
            for a, one, two in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:
                    last, own = a, shingles(one.as_py())
                other = shingles(two.as_py())
                both = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(own) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = store(pairs.select("a", "b"), "pairs-to-verify")
    docs = among(texts(docs), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda key, name: docs.select(F.col("doc_id").cast("long").alias(key), F.col("text").alias(name))
    rows = pairs.join(side("b", "two"), "b").join(side("a", "one"), "a")
    return rows.select("a", "b", "one", "two").mapInArrow(verify, "a long, b long")


def open_ngrams(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of n-grams that several groups share, with ``root`` and a ``previous`` of another group."""
    known = (rows.drop("root", "previous").join(groups, F.col("doc_id") == F.col("node"), "left")
             .withColumn("root", F.coalesce("root", "doc_id")).drop("node"))
    mixed = known.groupBy("ngram").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x < y").select("ngram")
    before = F.lag(F.struct("doc_id", "root")).over(Window.partitionBy("ngram").orderBy("n", "doc_id"))
    return store(known.join(mixed, "ngram", "left_semi").withColumn("before", before)
                 .withColumn("previous", F.expr("if(before.root <> root, before.doc_id, null)")).drop("before"), "open-ngrams")


def link_groups(docs: DataFrame, sets: DataFrame, distinct: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all linked documents among the ``distinct`` rows, whose sets differ from each other."""
    own = sets.join(distinct, "row", "left_semi")
    met = own.select("doc_id", "n", F.posexplode("prefix").alias("place", "ngram"))
    by_size = Window.partitionBy("ngram").orderBy("n", "doc_id")
    rows = store(met.select("*", F.lag("doc_id").over(by_size).alias("previous"), F.lead("doc_id").over(by_size).alias("following"))
                 .filter("previous is not null or following is not null").drop("following"), "shared-ngrams")
    groups = None
    for _ in range(ROUNDS):
        near = promising(rows.filter("previous is not null").select(
            F.least("doc_id", "previous").alias("a"), F.greatest("doc_id", "previous").alias("b")).distinct(), sets)
        links = store(linked(near.groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("a")), docs), "near-links")
        groups = components(links if groups is None else links.unionByName(groups.toDF("b", "a")))
        rows = open_ngrams(rows, groups)

    # Dealt by n-gram once, for both sides of the join.
    rows = rows.join(store(own.select("doc_id", "sketch"), "sketches"), "doc_id").repartition("ngram")
    one, two = (rows.select("ngram", *[F.col(c).alias(c + side) for c in ("doc_id", "n", "place", "root", "sketch")]) for side in "12")
    overlap = F.ceil(F.lit(PERCENT) * (F.col("n1") + F.col("n2")) / F.lit(100 + PERCENT))
    behind = F.least(F.col("n1") - F.col("place1"), F.col("n2") - F.col("place2"))
    apart = sum(F.bit_count(F.col("sketch1")[i].bitwiseXOR(F.col("sketch2")[i])) for i in range(SKETCH // 64))
    pairs = (one.join(two, "ngram").filter("doc_id1 < doc_id2 and root1 <> root2")
             .filter((behind >= overlap) & (apart <= F.col("n1") + F.col("n2") - 2 * overlap))
             .select(F.col("doc_id1").alias("a"), F.col("doc_id2").alias("b")).distinct())
    more = store(linked(promising(pairs, sets), docs), "near-links")
    return components(more.unionByName(groups.toDF("b", "a")))


def near_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when 100 * intersection >= 80 * union of their n-gram sets; the component
    is named after the smallest id reachable by links. A text without words (or a null one) has no
    n-grams and no links. Rows without an id are left out; rows that repeat an id count as one
    document if their texts are equal, and ids must be unique otherwise.
    """
    docs = docs.filter("doc_id is not null")
    sets = store(ngram_sets(docs), "ngram-sets")
    least = F.min(F.struct("doc_id", "row")).over(Window.partitionBy("digest"))
    classes = store(sets.select("doc_id", "n", "row", least.alias("least")).select(
        "doc_id", "n", "row", F.expr("if(n > 0, least.doc_id, doc_id)").alias("first"),
        F.expr("n > 0 and row = least.row").alias("leads")), "ngram-classes")
    distinct = classes.filter("leads").select("row")
    groups = link_groups(docs, sets, distinct)
    return classes.join(groups, classes["first"] == groups["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "first").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest id."""
    rows = numbered(docs)
    return named(without(rows, near_groups(rows).filter("component_id <> doc_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_groups(read(spark, data_dir, "documents"))
