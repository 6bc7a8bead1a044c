"""Token links against an alignment of whole texts with the tokenizer libraries themselves."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from lendscope.llm import token_alignment

PARTS = ["a", "th", " the", " of", "  ", "\n", "\n ", " \n", "\t", "é", "中", "😀", ".", "\0", "</s>", "<0x41>", "12", "A", "'s",
         "<|endoftext|>", "　", "\x1c", "\x85", "alignment", " tokenizers", "=====", "▁"]


def links_by_hand(rows, folder):
    import sentencepiece
    import tokenizers
    a_side = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [c for c in range(256) if c not in printable]
    shown = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(others)}

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    found, docs = [], Counter()
    for doc_id, text in rows:
        groups = []
        if text:
            a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
            a_parts = [bytes(shown[c] for c in a_side.id_to_token(i)) for i in a]
            b_parts = [b_bytes(i) for i in b]
            whole = (" " + text).encode()
            if b"".join(a_parts) == whole and b"".join(b_parts) == whole:
                i = j = at_a = at_b = 0
                group = ([], [])
                while i < len(a) or j < len(b):
                    if at_a <= at_b:
                        at_a += len(a_parts[i]); group[0].append(a[i]); i += 1
                    else:
                        at_b += len(b_parts[j]); group[1].append(b[j]); j += 1
                    if at_a == at_b:
                        groups.append(group)
                        group = ([], [])
        links = Counter((x, y) for own in groups for x in own[0] for y in own[1])
        docs.update(links.keys())
        found.append((doc_id, groups, links))
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    out = []
    for doc_id, groups, links in found:
        said = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
                    sum(n for pair, n in links.items() if docs[pair] == highest[pair[0]]),
                    sum(n * docs[pair] for pair, n in links.items()),
                    hashlib.sha256(said.encode()).hexdigest() if groups else ""))
    return out


def align(docs, folder):
    return token_alignment.align_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))


@pytest.mark.parametrize("records", [1 << 20, 500])
def test_links_are_those_of_whole_texts(frame, odd, tokenizer_dir, monkeypatch, records):
    monkeypatch.setattr(token_alignment, "RECORDS", records)
    draw = random.Random(2)
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    rows += [(i, "".join(draw.choices(PARTS[:-1] if i % 9 else PARTS, k=draw.randint(0, 40)))) for i in range(100, 900)]
    rows += rows[:200]
    found = sorted(tuple(r) for r in align(frame(rows).repartition(4), tokenizer_dir).collect())
    assert found == sorted(links_by_hand(rows, tokenizer_dir))


def test_no_documents_and_no_ids(empty, nameless, tokenizer_dir):
    assert align(empty, tokenizer_dir).collect() == []
    assert {r.doc_id for r in align(nameless, tokenizer_dir).collect()} == {None, 3, 5}
