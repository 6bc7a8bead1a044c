"""Removing passages that an earlier document already has, wherever they start and end.

A repeat is any string of LENGTH bytes that also starts in a document with a smaller id. Sorting
all suffixes of a corpus would bring equal strings together, but takes many times its size on disk.
So a sample of suffixes is sorted first and the order of the others is derived from it:

1. Every string of LENGTH bytes has one anchor, the run of ANCHOR bytes inside with the smallest
   hash. Only anchors are sorted, and only those that several documents share go on.
2. The surroundings of shared anchors are sorted as whole byte strings. One that equals its
   predecessor has a common prefix long enough for all strings around the anchor at once.
3. Where surroundings of one anchor differ, the single strings in them are sorted: in place for
   as many surroundings as a task can hold, else by one more shuffle.

Each sort is external: executors write sorted runs to disk and merge them through a priority
queue, and the rows are compared with their neighbours as they stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import named, numbered, read, store, texts

LENGTH, ANCHOR = 50, 16
#: Numbers of anchor runs that begin inside a string.
INNER = LENGTH - ANCHOR + 1
CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
#: Bytes that are hashed at a time; a position in them takes BITS bits.
BITS = 22


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of their two parts."""
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


def run_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length the hash of the run that begins at each byte, as far as runs fit."""
    powers = {1: CODES[data]}
    size = 1
    while 2 * size <= max(lengths):
        half = powers[size]
        size *= 2
        powers[size] = joined(half[:max(0, len(half) - size // 2)], half[size // 2:])
    out = []
    for length in lengths:
        size, rest = 1 << (length.bit_length() - 1), length
        found, at = powers[size], size
        while rest := length - at:
            size = 1 << (rest.bit_length() - 1)
            count = max(0, len(data) - at - size + 1)
            found = joined(found[:count], powers[size][at:at + count])
            at += size
        out.append(found)
    return out


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and last start of the strings that share an anchor, in order."""
    parts = []
    step = (1 << BITS) - LENGTH
    for begin in range(0, max(0, len(data) - LENGTH + 1), step):
        own, = run_hashes(data[begin:begin + step + LENGTH - 1], (ANCHOR,))
        # Position in the low bits: the leftmost of equal runs counts.
        low = np.uint64((1 << BITS) - 1)
        least = (own & ~low) | np.arange(len(own), dtype=np.uint64)
        size = 1
        while 2 * size <= INNER:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < INNER:
            least = np.minimum(least[:len(least) - INNER + size], least[INNER - size:])
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(least)) - 1
        parts.append((own[(least[first] & low).astype(np.int64)].view(np.int64), first + begin, last + begin))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.empty(0, np.int64),) * 3


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def find_anchors(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [np.unique(anchors(as_bytes(text.as_py()))[0]) for text in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), list(map(len, found)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["anchor", "doc_id"])

    return docs.mapInArrow(find, "anchor long, doc_id long")


def held_back(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch | None]]:
    """Each non-empty batch with the one that follows."""
    last = None
    for batch in batches:
        if batch.num_rows:
            if last is not None:
                yield last, batch
            last = batch
    if last is not None:
        yield last, None


def shared_anchors(found: DataFrame) -> DataFrame:
    """The rows of anchors that occur in more than one document."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch, following in held_back(batches):
            own = batch.column(0).to_numpy()
            same = own[1:] == own[:-1]
            after = following is not None and following.column(0)[0].as_py() == own[-1]
            yield batch.filter(pa.array(np.append(before == own[0], same) | np.append(same, after)))
            before = own[-1]

    return (found.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(compare, "anchor long, doc_id long"))


def surroundings(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """For each shared anchor in a text the bytes of all strings around it, and where they start."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows: list[list] = [[], [], [], []]
                for doc_id, text, wanted in zip(*(batch.slice(at, 200).column(i) for i in range(3))):
                    data = as_bytes(text.as_py())
                    anchor, first, last = anchors(data)
                    use = np.isin(anchor, wanted.values.to_numpy())
                    data = data.tobytes()
                    rows[0].append(anchor[use])
                    rows[1] += [data[a:b] for a, b in zip(first[use].tolist(), (last[use] + LENGTH).tolist())]
                    rows[2].append(np.full(use.sum(), doc_id.as_py()))
                    rows[3].append(first[use])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows[0])), pa.array(rows[1], pa.binary()),
                     pa.array(np.concatenate(rows[2])), pa.array(np.concatenate(rows[3]))],
                    ["anchor", "around", "doc_id", "start"])

    wanted = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("wanted"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        cut, "anchor long, around binary, doc_id long, start long")


def strings_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and start of every string in surroundings."""
    sizes = pc.binary_length(rows.column(1)).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8)
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes, = run_hashes(data, (LENGTH,))
    found = joined(hashes[(np.cumsum(sizes) - sizes)[row] + place], rows.column(0).to_numpy().view(np.uint64)[row])
    return found.view(np.int64), rows.column(2).to_numpy()[row], rows.column(3).to_numpy()[row] + place


def whole_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Rows in the same order, cut between anchors, and whether all rows of their anchors are there.

    Anchors with over ``most`` rows come in several parts.
    """
    held, split = None, None
    for batch in batches:
        if batch.num_rows:
            held = batch if held is None else pa.concat_batches([held, batch])
            own = held.column(0).to_numpy()
            if split is not None and (end := int(np.searchsorted(own, split, "right"))):
                yield held.slice(0, end), False
                held, own = held.slice(end), own[end:]
            last = int(np.searchsorted(own, own[-1])) if len(own) else 0
            if last:
                yield held.slice(0, last), True
                held = held.slice(last)
            if held.num_rows > most:
                split = own[-1]
                yield held, False
                held = None
    if held is not None and held.num_rows:
        yield held, held.column(0)[0].as_py() != split


def first_owners(new: np.ndarray, ids: np.ndarray, before: int) -> np.ndarray:
    """The id in the row where each row's group begins; ``before`` if it began earlier."""
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
    return np.where(head >= 0, ids[np.maximum(head, 0)], before)


def compare_surroundings(around: DataFrame, most: int = 50_000) -> DataFrame:
    """Repeats (``string`` null) from ``start`` to ``stop``, and single strings yet to be compared.

    Rows come in the order of anchor, bytes and document. A row repeats if the first row with its
    bytes is of an earlier document. Else its strings are compared with those in other surroundings
    of the same anchor; those of anchors with over ``most`` rows are returned.
    """
    def result(string: pa.Array | None, ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        string = pa.nulls(len(ids), pa.int64()) if string is None else string
        return pa.RecordBatch.from_arrays([string, pa.array(ids), pa.array(start), pa.array(stop)],
                                          ["string", "doc_id", "start", "stop"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = text = owner = None  # of the last row
        for rows, complete in whole_groups(batches, most):
            own, around, ids, start = (rows.column(i) for i in range(4))
            own, ids, start = own.to_numpy(), ids.to_numpy(), start.to_numpy()
            begins = np.append(own[0] != anchor, own[1:] != own[:-1])
            differs = pc.not_equal(around.slice(1), around.slice(0, len(around) - 1)).to_numpy(zero_copy_only=False)
            new = begins | np.append(around[0].as_py() != text, differs)
            first = first_owners(new, ids, owner or 0)
            repeats = ids > first
            sizes = pc.binary_length(around).to_numpy()
            yield result(None, ids[repeats], start[repeats], (start + sizes)[repeats])
            anchor, text, owner = own[-1], around[-1].as_py(), first[-1]

            group = np.cumsum(begins)
            alone = (np.bincount(group, new)[group] < 2) & complete
            single = rows.filter(pa.array(~repeats & ~alone))
            if not single.num_rows:
                continue
            string, ids, start = strings_of(single)
            if not complete:
                yield result(pa.array(string), ids, start, start + LENGTH)
                continue
            order = np.lexsort((ids, string))
            string, ids, start = string[order], ids[order], start[order]
            again = ids > first_owners(np.append(True, string[1:] != string[:-1]), ids, 0)
            ids, start = ids[again], start[again]
            order = np.lexsort((start, ids))
            ids, start = ids[order], start[order]
            if len(ids):  # strings that begin one byte after another make one span
                cut = np.flatnonzero((ids[1:] != ids[:-1]) | (start[1:] > start[:-1] + 1))
                yield result(None, ids[np.append(0, cut + 1)], start[np.append(0, cut + 1)],
                             start[np.append(cut, len(ids) - 1)] + LENGTH)

    return (around.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id")
            .mapInArrow(compare, "string long, doc_id long, start long, stop long"))


def repeated_strings(single: DataFrame) -> DataFrame:
    """Of single strings, those that an earlier document has too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, owner = None, 0
        for batch in batches:
            if batch.num_rows:
                own, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                first = first_owners(np.append(own[0] != before, own[1:] != own[:-1]), ids, owner)
                yield batch.select([1, 2, 3]).filter(pa.array(ids > first))
                before, owner = own[-1], first[-1]

    return (single.repartition("string").sortWithinPartitions("string", "doc_id")
            .mapInArrow(compare, "doc_id long, start long, stop long"))


def repeated_spans(docs: DataFrame, most: int = 50_000) -> DataFrame:
    """``doc_id`` and ``spans`` (start and stop, in bytes) of what earlier documents already have.

    Spans may overlap. Documents without repeats have no row. Rows without an id neither lose
    anything nor count as earlier; rows that repeat an id count as one document.
    """
    docs = texts(docs).filter("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    shared = store(shared_anchors(find_anchors(docs)), "shared-anchors")
    compared = store(compare_surroundings(surroundings(docs, shared), most), "repeated-surroundings")
    whole = compared.filter("string is null").drop("string")
    parts = repeated_strings(compared.filter("string is not null"))
    return (whole.unionByName(parts).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def covered(length: int, spans: np.ndarray | None) -> np.ndarray:
    """Which of ``length`` bytes lie in a span."""
    edges = np.zeros(length + 1, np.int64)
    if spans is not None and len(spans):
        ends = np.array([(s["start"], s["stop"]) for s in spans], np.int64)
        np.add.at(edges, ends[:, 0], 1)
        np.add.at(edges, ends[:, 1], -1)
    return np.cumsum(edges)[:length] > 0


def removal(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for data, own in zip(map(as_bytes, text), spans):
        gone = covered(len(data), own)
        runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def kept_text(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The bytes outside the spans; a character that was cut in two goes as well."""
    out = []
    for whole, own in zip(text, spans):
        if whole is not None and own is not None:
            data = as_bytes(whole)
            whole = data[~covered(len(data), own)].tobytes().decode("utf-8", "ignore")
        out.append(whole)
    return pd.Series(out, dtype=object)


def with_spans(docs: DataFrame) -> tuple[DataFrame, Column]:
    found = repeated_spans(docs).select(F.col("doc_id").alias("__repeat_id"), F.col("spans").alias("__spans"))
    return docs.join(found, docs["doc_id"] == found["__repeat_id"], "left").drop("__repeat_id"), F.col("__spans")


def measure_repeats(docs: DataFrame) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of what stays."""
    joined_docs, spans = with_spans(texts(docs))
    measure = F.pandas_udf(removal, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return joined_docs.select("doc_id", measure("text", spans).alias("found")).select("doc_id", "found.*")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeats cut out of ``text``; no row goes, and other columns stay as they are.

    Each row counts as a document; of rows that repeat an id, and of those without one, which come
    last, one is the earlier.
    """
    joined_docs, spans = with_spans(numbered(docs))
    cut = joined_docs.withColumn("text", F.pandas_udf(kept_text, "string")("text", spans))
    return named(cut).select(*docs.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_repeats(read(spark, data_dir, "documents"))
