"""Which tokens of two tokenizers cover the same text, and how common each such link is.

Both tokenizers cut a text into bytes; wherever both have a cut, a group of tokens ends, and all
tokens of a group are linked. How many documents hold a pair of ids linked is counted externally:

1. Documents are read in runs. A run keeps its pair-document records, sorted and compressed, and
   hands out its pairs with their numbers of documents, dealt by the id on the first side.
2. Each deal merges the pairs of all runs through a heap, one id of the first side after another.
   That gives the count of each pair, and once an id is complete, its highest count.
3. The counts stream back to the runs they came from, which add them up for each document.

So a pair that nearly every document holds travels once for each run, not once for each document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.chunks import once_per_worker
from lendscope.llm.packing import byte_encoding
from lendscope.llm.tables import read, store, texts
from lendscope.session import shuffle_partitions

#: No token of either side reaches across a place where a space follows anything but white space.
CHUNKS = re.compile(r"\s*\S+(?:(?! )\s+\S+)*(?:(?! )\s+)?|\s+")
MARKER = "▁"
#: Records and documents that a run holds at most, but for its last document.
RECORDS, DOCUMENTS = 1 << 20, 1 << 16
#: Distinct chunks that a worker remembers, besides those of the texts at hand.
KNOWN = 400_000
#: Bits for an id of either side.
BITS = 20
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Aligner:
    """Aligns each distinct chunk of text once and looks it up from then on."""

    def __init__(self, ranks_file: str, model_file: str):
        import sentencepiece
        self.a = byte_encoding(ranks_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size_a = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARKER, " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.size_b = np.array(list(map(len, self.bytes_b)))
        self.marker = self.b.piece_to_id(MARKER)
        self.names = pa.array(map(str, range(max(len(self.size_a), len(self.size_b)))), pa.string())
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.measures = np.zeros((0, 4), np.int64)
        self.starts = np.zeros(1, np.int64)
        self.pairs = np.zeros((0, 2), np.int64)

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks on either side; at most the last ones may end in white space."""
        solid = next((i for i, chunk in enumerate(chunks) if chunk[-1].isspace()), len(chunks))
        a = [self.a.encode_to_numpy("".join(chunks[:solid]), disallowed_special=()),
             *[self.a.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks[solid:]]]
        b = [ids or [self.marker] for ids in self.b.encode([chunk[1:] for chunk in chunks], num_threads=1)]
        return np.concatenate(a).astype(np.int64), np.fromiter(chain.from_iterable(b), np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks. Those with the second side's own marker, which it reads as a space, have
        no groups (None)."""
        self.add([chunk for chunk in chunks if MARKER in chunk])
        self.add(sorted([chunk for chunk in chunks if MARKER not in chunk], key=lambda chunk: chunk[-1].isspace()))

    def add(self, chunks: list[str]) -> None:
        if not chunks:
            return
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks))))
        n = len(chunks)
        a, b = self.encode(chunks)
        if b"".join(map(self.bytes_b.__getitem__, b.tolist())) != "".join(chunks).encode():
            self.groups += [None] * n
            self.measures = np.concatenate([self.measures, np.zeros((n, 4), np.int64)])
            self.starts = np.append(self.starts, np.repeat(self.starts[-1], n))
            return
        # Byte positions at which tokens of either side, groups and chunks end.
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
        last_a, last_b = np.searchsorted(ends_a, ends) + 1, np.searchsorted(ends_b, ends) + 1
        size_a, size_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        cuts = np.searchsorted(ends, np.cumsum([len(chunk.encode()) for chunk in chunks])) + 1

        def joined(values: pa.Array, lasts: np.ndarray, mark: str) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, lasts), pa.int32()), values), mark)

        groups = pc.binary_join_element_wise(joined(self.names.take(pa.array(a)), last_a, ","),
                                             joined(self.names.take(pa.array(b)), last_b, ","), "|")
        self.groups += joined(groups, cuts, ";").to_pylist()
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(
            np.stack([size_a, size_b, np.ones_like(ends), size_a * size_b], axis=1), axis=0)])
        self.measures = np.concatenate([self.measures, np.diff(sums[np.append(0, cuts)], axis=0)])

        # Ids repeat in very large groups, so those count theirs first.
        large = size_a * size_b > 4096
        own = np.repeat(np.arange(len(ends)), size_a)
        partners = np.where(large, 0, size_b)[own]
        pairs = np.repeat(a, partners) << BITS | b[spread((last_b - size_b)[own], partners)]
        owner, times = np.repeat(own, partners), np.ones(len(pairs), np.int64)
        for group in np.flatnonzero(large).tolist():
            x, n_x = np.unique(a[last_a[group] - size_a[group]:last_a[group]], return_counts=True)
            y, n_y = np.unique(b[last_b[group] - size_b[group]:last_b[group]], return_counts=True)
            pairs = np.append(pairs, (x[:, None] << BITS | y).ravel())
            times = np.append(times, (n_x[:, None] * n_y).ravel())
            owner = np.append(owner, np.full(len(x) * len(y), group))
        if large.any():
            order = np.argsort(owner, kind="stable")
            pairs, times, owner = pairs[order], times[order], owner[order]
        self.starts = np.append(self.starts, self.starts[-1] + np.searchsorted(owner, cuts))
        self.pairs = np.concatenate([self.pairs, np.stack([pairs, times], axis=1)])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Measures and digest of each text, and its linked pairs: text number, pair, times."""
        cut = [CHUNKS.findall(" " + text) if text else [] for text in texts]
        new = set(chain.from_iterable(cut)).difference(self.numbers)
        if new and len(new) + len(self.numbers) > KNOWN:
            self.forget()
            new = set(chain.from_iterable(cut))
        if new:
            self.learn(list(new))
        digests, owners, ids = [], [], []
        for chunks in cut:
            own = list(map(self.numbers.__getitem__, chunks))
            groups = list(map(self.groups.__getitem__, own))
            if not own or None in groups:
                own, groups = [], None
            digests.append("" if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest())
            owners.append(len(own))
            ids += own
        found = np.array(ids, np.int64)
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.measures[found], axis=0)])
        measures = np.diff(sums[np.append(0, np.cumsum(owners))], axis=0)
        held, times = np.unique(np.repeat(np.arange(len(texts)), owners) << 32 | found, return_counts=True)
        owner, found = held >> 32, held & (1 << 32) - 1
        sizes = self.starts[found + 1] - self.starts[found]
        at = spread(self.starts[found], sizes)
        return measures, digests, np.stack(
            [np.repeat(owner, sizes), self.pairs[at, 0], self.pairs[at, 1] * np.repeat(times, sizes)])


def pressed(numbers: np.ndarray, kind: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype(kind).tobytes())


def unpressed(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


class Run:
    """Documents whose pair-document records are sorted and kept together."""

    def __init__(self) -> None:
        self.ids: list = []
        self.measures: list[np.ndarray] = []
        self.digests: list[str] = []
        self.records: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: list, measures: np.ndarray, digests: list[str], records: np.ndarray) -> None:
        records[0] += len(self.ids)
        self.ids += ids
        self.measures.append(measures)
        self.digests += digests
        self.records.append(records)
        self.size += records.shape[1]

    def row(self, parts: int, schema: pa.Schema) -> pa.RecordBatch:
        doc, pair, times = np.concatenate(self.records, axis=1)
        key = (pair >> BITS) % parts << 2 * BITS | pair
        order = np.argsort(key, kind="stable")  # documents already follow each other
        doc, key, times = doc[order], key[order], times[order]
        first = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        doc, key = doc[first], key[first]
        times = np.add.reduceat(times, first) if len(first) else times
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        key, docs = key[starts], np.diff(np.append(starts, len(doc)))
        deal = key >> 2 * BITS
        cuts = np.flatnonzero(np.diff(deal, prepend=-1))
        dealt = [{"part": int(deal[i]), "pairs": side_major(key[i:j] & (1 << 2 * BITS) - 1, docs[i:j])}
                 for i, j in zip(cuts, np.append(cuts[1:], len(key)))]
        measures = np.concatenate(self.measures)
        columns = [[self.ids], *[[measures[:, i]] for i in range(4)], [self.digests], [dealt],
                   [pressed(docs, "<u4")], [pressed(doc, "<u2")], [pressed(times, "<i8")]]
        return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema)], schema=schema)


def side_major(pairs: np.ndarray, docs: np.ndarray) -> bytes:
    """For each id of the first side: the id, its number of partners, then each partner and its documents."""
    a, b = pairs >> BITS, pairs & (1 << BITS) - 1
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    sizes = np.diff(np.append(starts, len(a)))
    out = np.empty((len(a) + len(starts), 2), np.uint32)
    heads = starts + np.arange(len(starts))
    out[heads] = np.stack([a[starts], sizes], axis=1)
    out[np.delete(np.arange(len(out)), heads)] = np.stack([b, docs], axis=1)
    return pressed(out, "<u4")


def stream(run: int, data: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """What ``side_major`` wrote, one id of the first side at a time, with the number of the run."""
    with zstandard.ZstdDecompressor().stream_reader(data) as source:
        while head := source.read(8):
            a, size = np.frombuffer(head, "<u4").tolist()
            yield a, run, np.frombuffer(source.read(8 * size), "<u4").reshape(-1, 2)


def merge(runs: list[bytes]) -> list[bytes]:
    """For the pairs of each run, in their order: twice their count in all runs, plus 1 if it is the
    highest of the pair's first id."""
    out: list[list[np.ndarray]] = [[] for _ in runs]
    merged = heapq.merge(*[stream(run, data) for run, data in enumerate(runs)], key=lambda item: item[:2])
    for _, same in groupby(merged, key=lambda item: item[0]):
        held = [(run, partners) for _, run, partners in same]
        partners = np.concatenate([partners for _, partners in held])
        found, place = np.unique(partners[:, 0], return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, partners[:, 1])
        told, at = (2 * total + (total == total.max()))[place], 0
        for run, own in held:
            out[run].append(told[at:at + len(own)])
            at += len(own)
    return [pressed(np.concatenate(own), "<i8") for own in out]


def align_texts(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Links between the tokens of byte-level ranks (a) and of a SentencePiece model (b).

    Both encode a space and the text. Returns per document ``doc_id``, ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is in as many documents as any
    with the same first id), ``count_sum`` (documents of the pair, over all links) and
    ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2``. Null and empty texts,
    and those that a tokenizer changes, have no tokens: all numbers are 0 and the digest is ''.
    Rows that repeat an id, or have none, count as documents of their own.
    """
    parts = shuffle_partitions(docs.sparkSession)
    kind = docs.select("doc_id").schema
    id_type = pa.int64() if kind[0].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint") else pa.string()
    schema = pa.schema([
        ("doc_id", pa.list_(id_type)), *[(name, pa.list_(pa.int64())) for name in MEASURES],
        ("groups_sha256", pa.list_(pa.string())),
        ("dealt", pa.list_(pa.struct([("part", pa.int32()), ("pairs", pa.binary())]))),
        ("pair_docs", pa.binary()), ("docs", pa.binary()), ("times", pa.binary())])
    own = "long" if id_type == pa.int64() else "string"

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(("aligner", ranks_file, model_file), lambda: Aligner(ranks_file, model_file))
        run = Run()
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                size, held = 0, 0  # about a million bytes of text at a time
                while at + size < batch.num_rows and size < 200 and held < 1 << 20:
                    held += len(batch.column(1)[at + size].as_buffer() or b"")
                    size += 1
                rows = batch.slice(at, size)
                run.add(rows.column(0).to_pylist(), *aligner.align(rows.column(1).to_pylist()))
                at += size
                if run.size > RECORDS or len(run.ids) > DOCUMENTS - 200:
                    yield run.row(parts, schema)
                    run = Run()
        if run.ids:
            yield run.row(parts, schema)

    listed = ", ".join(f"{name} array<long>" for name in MEASURES)
    runs = store(
        texts(docs).withColumn("doc_id", F.col("doc_id").cast(own)).mapInArrow(
            collect, f"doc_id array<{own}>, {listed}, groups_sha256 array<string>, "
                     "dealt array<struct<part: int, pairs: binary>>, pair_docs binary, docs binary, times binary")
        .withColumn("run", F.monotonically_increasing_id()), "aligned-runs")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for part, same in groupby(rows, key=lambda row: row[0]):
            numbers, pairs = zip(*[row[1:] for row in same])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(numbers), pa.int32()), pa.array(numbers, pa.int64()), pa.array(merge(list(pairs)))],
                ["part", "run", "told"])

    told = (runs.select("run", F.inline("dealt")).select("part", "run", "pairs")
            .repartition("part").sortWithinPartitions("part", "run")
            .mapInArrow(count, "part int, run long, told binary")
            .groupBy("run").agg(F.sort_array(F.collect_list(F.struct("part", "told"))).alias("told")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = [column[row] for column in batch.columns]
                n = len(own[0])
                sums = np.zeros((2, n), np.int64)
                if told := own[9].as_py():
                    value = np.concatenate([unpressed(part["told"], "<i8") for part in told])
                    value = np.repeat(value, unpressed(own[6].as_py(), "<u4"))
                    doc, times = unpressed(own[7].as_py(), "<u2"), unpressed(own[8].as_py(), "<i8")
                    np.add.at(sums[0], doc, times * (value & 1))
                    np.add.at(sums[1], doc, times * (value >> 1))
                yield pa.RecordBatch.from_arrays(
                    [*[x.values for x in own[:5]], *map(pa.array, sums), own[5].values],
                    ["doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256"])

    return (runs.drop("dealt").join(told, "run", "left")
            .select("doc_id", *MEASURES, "groups_sha256", "pair_docs", "docs", "times", "told")
            .mapInArrow(settle, f"doc_id {own}, {', '.join(f'{name} long' for name in MEASURES)}, "
                                "n_best long, count_sum long, groups_sha256 string"))


def token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_texts(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                       os.path.join(folder, "piece_bpe_32k.model"))
