"""Encoding and decoding texts with a SentencePiece model, one distinct marked word at a time.

The library turns each space into a marker that only ever begins a piece. A text is therefore cut
before each run of spaces; every distinct cut is segmented and decoded once, and the text's ids are
put together from that table by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.chunks import ChunkTable, once_per_worker
from lendscope.llm.tables import read, texts

MARKER = "▁"
WORDS = re.compile(" +[^ ]*")


class Codec:
    """Encodes like ``encode(text, add_bos=True, add_eos=True)`` and decodes like ``decode(ids)``."""

    def __init__(self, model_file: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        across = re.compile(f"[^{MARKER}]{MARKER}")
        if any(across.search(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())):
            raise ValueError("the model has pieces that reach across a space")
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in
                                (self.model.bos_id(), self.model.eos_id()))
        self.table = ChunkTable(self._segment)

    def _segment(self, words: list[str]) -> list[tuple[bytes, str]]:
        """Ids of words that begin with a space, and what the ids read as after another word."""
        # The library itself puts one marker before what it encodes, unless that is empty.
        ids = [found or [self.model.piece_to_id(MARKER)]
               for found in self.model.encode([word[1:] for word in words], num_threads=1)]
        before = self.model.encode("a")  # decoding drops the marker that starts a text
        said = self.model.decode([before + found for found in ids], num_threads=1)
        return [(np.array(found, "<u4").tobytes(), word if text[1:] == word else text[1:])
                for word, found, text in zip(words, ids, said)]

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as little-endian 32-bit numbers, and the text they decode to."""
        words = [WORDS.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        for found in self.table.look_up(words):
            yield (b"".join([self.begin, *[ids for ids, _ in found], self.end]),
                   "".join([said for _, said in found])[1:])


def encode_texts(docs: DataFrame, model_file: str, digests: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` holds little-endian 32-bit numbers, with the begin and end ids. A null text is an empty
    one, which has these two only. With ``digests``, ``ids_sha256`` and ``decoded_sha256`` (of the
    UTF-8 bytes) stand in place of the last two columns.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = once_per_worker(("sentencepiece", model_file), lambda: Codec(model_file))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                ids, said = zip(*codec.encode(rows.column(1).to_pylist()))
                counts = [len(x) // 4 for x in ids]
                if digests:
                    ids = [hashlib.sha256(x).hexdigest() for x in ids]
                    said = [hashlib.sha256(x.encode()).hexdigest() for x in said]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.string() if digests else pa.binary()), pa.array(said, pa.string())],
                    names)

    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "long", "string" if digests else "binary", "string"]
    return texts(docs).mapInArrow(encode, ", ".join(map(" ".join, zip(names, kinds))))


def sentencepiece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model_file = os.path.join(folder, "piece_bpe_32k.model")
    return encode_texts(read(spark, data_dir, "documents"), model_file, digests=True)
