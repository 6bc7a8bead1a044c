"""Encoding and packing against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pytest

from lendscope.llm import packing
from lendscope.llm.sentencepiece_codec import Codec, encode_texts

PARTS = ["a", "th", " ", "  ", "\n", "\t", "é", "▁", "中", "😀", ".", "\0", "</s>", "<0x41>", "0", "A", "'s", "<|endoftext|>", "\u3000"]


def made_up(n):
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(n)]


def test_codec_equals_the_library(tokenizer_dir):
    codec = Codec(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    codec.table.size = 50
    texts = made_up(3000)
    for at in range(0, len(texts), 20):
        for text, (ids, said) in zip(texts[at:at + 20], codec.encode(texts[at:at + 20])):
            expected = codec.model.encode(text, add_bos=True, add_eos=True)
            assert np.frombuffer(ids, "<u4").tolist() == expected
            assert said == codec.model.decode(expected)


def test_encode_odd_and_empty(odd, empty, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = {r.doc_id: r for r in encode_texts(odd, model).collect()}
    assert len(rows) == odd.count() and rows[1].n_tokens == 2 and rows[8].decoded.startswith("Ünï")
    assert encode_texts(empty, model).count() == 0


def test_pieces_equal_the_library(odd, frame, tokenizer_dir):
    import tokenizers
    library = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    docs = frame([(r.doc_id, r.text) for r in odd.collect()] + list(enumerate(made_up(300), 100)))
    found = {}
    for r in packing.token_pieces(docs, ranks, ids=True).orderBy("doc_id", "piece").collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.start == len(found.get(r.doc_id, b"")) // 4
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    for r in docs.collect():
        assert np.frombuffer(found[r.doc_id], "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("seed", range(3))
def test_plan_fills_sequences(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 1024): draw.randint(1, 50) for _ in range(200)}
    planned = packing.plan(counts)
    used = {}
    for lengths, times in planned:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts
    gaps = []  # best fit, one piece at a time
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 1024) - length)
    assert sum(times for _, times in planned) <= len(gaps)


def test_pack_leaves_no_gaps(odd, empty, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    ends = {}
    for r in packing.pack_documents(odd, ranks).orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert packing.pack_documents(empty, ranks).count() == 0


def test_packed_sequences_hold_every_token(frame, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    docs = frame([(1, "one two three"), (2, "word " * 3_000), (3, None)])
    texts, sequences = {}, {}
    for r in packing.pack_documents(docs, ranks).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.ids
        sequences.setdefault(r.sequence_id, {})[r.offset] = r.ids
    encoding = packing.byte_encoding(ranks)
    for r in docs.collect():
        assert np.frombuffer(texts[r.doc_id], "<u4").tolist() == [*encoding.encode(r.text or ""), packing.END]
    for own in sequences.values():
        assert all(at == sum(len(own[x]) // 4 for x in own if x < at) for at in own)
