"""Packing tokenized documents into as few training sequences as possible.

Only lengths matter for packing, and a sequence of 1,024 tokens knows 1,024 of them. So the driver
plans with the number of pieces of each length, whatever the number of documents: it looks up
single lengths, pairs and triples that fill a gap exactly, takes each combination as often as the
numbers allow, and packs what is left by best fit. Pieces of one length are interchangeable: each
takes the place in the plan that its rank among them points to.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.chunks import once_per_worker
from lendscope.llm.tables import read, store, texts

#: The pattern by which this family of byte-level vocabularies splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END = 2
#: Groups into which the pieces of one length are dealt to be numbered.
DEALT = 256


def byte_encoding(ranks_file: str):
    """The byte-level encoding with the ranks in ``ranks_file`` (base64 token and rank per line)."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` tokens: full ones, but for the first."""
    first = n % size or size
    return [(0, first), *((start, size) for start in range(first, n, size))]


def token_pieces(docs: DataFrame, ranks_file: str, size: int = 1024, ids: bool = False,
                 short: bool = False) -> DataFrame:
    """The documents as pieces of at most ``size`` tokens, each document closed by the end id.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, and with ``ids`` also
    the ids (little-endian 32-bit numbers; with ``short``, 16-bit ones in documents whose ids all
    fit, see ``widened``). A null text is an empty one: the end id alone.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = once_per_worker(("bytes", ranks_file), lambda: byte_encoding(ranks_file))
        for batch in batches:
            found: list[list] = [[] for _ in schema]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), END)
                data = memoryview(tokens.astype("<u4").tobytes())
                narrow = memoryview(tokens.astype("<u2").tobytes()) if short and tokens.max() < 1 << 16 else None
                for piece, (start, length) in enumerate(cut(len(tokens), size)):
                    own = data[4 * start:4 * (start + length)]
                    kept = own if narrow is None else narrow[2 * start:2 * (start + length)]
                    row = [doc_id, piece, start, length, zlib.crc32(own), *([bytes(kept)] if ids else [])]
                    for column, value in zip(found, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(found, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()), *([("ids", pa.binary())] if ids else [])])
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(tokenize, kinds)


def widened() -> Column:
    """The column ``ids`` as 32-bit numbers; those of 16 bits take two bytes for each of ``length`` tokens."""
    wide = F.unhex(F.regexp_replace(F.hex("ids"), "(.{4})", "$10000"))
    return F.when(F.length("ids") == 2 * F.col("length"), wide).otherwise(F.col("ids"))


class Stock:
    """How many pieces of each length are left, with an index of the sums that two of them make."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size = size
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.pairs: np.ndarray | None = None

    def times(self, lengths: list[int]) -> int:
        """How often the lengths can be taken together."""
        return min(int(self.left[x]) // n for x, n in Counter(lengths).items())

    def take(self, lengths: list[int], times: int) -> None:
        for x in lengths:
            self.left[x] -= times
            if not self.left[x]:
                self.pairs = None

    def two(self, first: int, total: int) -> list[int] | None:
        """Two lengths, the longest possible first, that can join ``first`` and sum to ``total``."""
        a = np.arange(total - 1, (total - 1) // 2, -1)
        for x in a[(self.left[a] > 0) & (self.left[total - a] > 0)].tolist():
            if self.times([first, x, total - x]):
                return [x, total - x]
        return None

    def three(self, first: int, total: int) -> list[int] | None:
        if self.pairs is None:
            there = (self.left > 0).astype(np.float32)
            self.pairs = np.convolve(there, there)[:self.size + 1] > 0.5
        a = np.arange(total - 2, 0, -1)
        for x in a[(self.left[a] > 0) & self.pairs[total - a]].tolist():
            rest = self.two(first, total - x)
            if rest and self.times([first, x, *rest]):
                return [x, *rest]
        return None

    def complement(self, first: int) -> list[int] | None:
        """Up to three lengths that fill a sequence exactly after ``first``."""
        gap = self.size - first
        if gap == 0 or self.times([first, gap]):
            return [gap] if gap else []
        return self.two(first, gap) or self.three(first, gap)

    def best_fit(self, first: int) -> list[int]:
        """The longest length that fits, again and again."""
        out, gap = [], self.size - first
        while gap:
            fits = np.flatnonzero(self.left[:gap + 1]).tolist()
            x = next((x for x in reversed(fits) if self.times([first, *out, x])), 0)
            if not x:
                break
            out.append(x)
            gap -= x
        return out


def plan(counts: dict[int, int], size: int = 1024) -> list[tuple[list[int], int]]:
    """Contents of sequences as lengths, with the number of sequences that have them.

    Where few lengths fit each other exactly, best fit alone can do better; the shorter plan counts.
    """
    def fill(*ways: str) -> list[tuple[list[int], int]]:
        stock, out = Stock(counts, size), []
        for way in ways:
            for length in range(size, 0, -1):
                while stock.left[length] and (others := getattr(stock, way)(length)) is not None:
                    lengths = [length, *others]
                    out.append((lengths, times := stock.times(lengths)))
                    stock.take(lengths, times)
        return out

    return min(fill("complement", "best_fit"), fill("best_fit"), key=lambda out: sum(times for _, times in out))


def places(planned: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length the columns first rank, first sequence and offset, by rank."""
    out: dict[int, list] = {}
    used: Counter = Counter()
    sequence = 0
    for lengths, times in planned:
        offset = 0
        for length in lengths:
            out.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in out.items()}


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    The pieces of a sequence follow each other without gaps from offset 0. The result depends only
    on the pieces, not on how they are partitioned.
    """
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(DEALT)))
    groups = dealt.groupBy("length", "dealt").count()
    counts = groups.groupBy("length").agg(F.sum("count")).collect()  # at most one row per length
    table = places(plan(dict(map(tuple, counts)), size))
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    first = groups.select("length", "dealt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "dealt").orderBy("doc_id", "piece", "ids_crc32")
    # Both sides are already grouped by these columns, so the pieces are not shuffled again.
    ranked = (dealt.withColumn("rank", F.row_number().over(own) - 1).join(first, ["length", "dealt"])
              .withColumn("rank", F.col("rank") + F.col("first")).drop("dealt", "first"))

    columns = pieces.columns

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros((2, len(frame)), np.int64)
            lengths, ranks = frame["length"].to_numpy(), frame["rank"].to_numpy()
            for length in np.unique(lengths):
                mine, own = np.flatnonzero(lengths == length), table[int(length)]
                row = own[np.searchsorted(own[:, 0], ranks[mine], "right") - 1]
                sequence[mine], offset[mine] = row[:, 1] + ranks[mine] - row[:, 0], row[:, 2]
            yield frame[columns].assign(sequence_id=sequence, offset=offset)

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInPandas(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_file: str, size: int = 1024) -> DataFrame:
    """The pieces of all documents with their ``ids`` (see ``token_pieces``) and places (see ``pack``).

    Joined in the order of ``offset``, the ids of a ``sequence_id`` are one training sequence.
    """
    # Short ids halve what is stored and shuffled.
    placed = pack(store(token_pieces(docs, ranks_file, size, ids=True, short=True), "token-pieces"), size)
    return placed.withColumn("ids", widened())


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the pieces of the table ``documents`` lie, with a checksum in place of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks_file = os.path.join(folder, "byte_bpe_50k.tiktoken")
    return pack_documents(read(spark, data_dir, "documents"), ranks_file).drop("ids")
