"""Probability of words under a unigram model of pieces, over all ways to cut them.

The vocabulary comes from a tokenizer; each word is read as a marker and its characters. Every
chain of pieces that spells a word is one way to produce it, and the word's probability is their
sum, found by a forward recursion over its characters. Characters that are no piece of their own
are spelled by the byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MARKER = "▁"
#: Slots of the table that finds pieces by hash, as a power of two.
SLOTS = 22


def extended(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings that go on by one character."""
    mixed = (hashes ^ characters) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def code_points(words: list[str]) -> np.ndarray:
    """Words of equal length as rows of characters, after the marker."""
    text = "".join(MARKER + word for word in words)
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


class Lattice:
    """Pieces and the natural logarithms of their probabilities.

    ``scores`` has one more entry than there are pieces, for each single byte of an unknown
    character. Without it, frequencies fall as one over the rank.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray | None = None):
        self.pieces = pieces
        if scores is None:
            scores = self.normal(1 / (np.arange(len(pieces) + 1) + 10.0))
        self.scores = scores
        self.longest = max(map(len, pieces), default=1)
        self.hashes = np.zeros(len(pieces), np.uint64)
        self.table = np.full(1 << SLOTS, -1, np.int32)
        self.clashes: dict[int, int] = {}
        for i, piece in enumerate(pieces):
            code = np.zeros(1, np.uint64)
            for character in piece:
                code = extended(code, np.array([ord(character)], np.uint64))
            self.hashes[i] = code[0]
            slot = int(code[0] >> np.uint64(64 - SLOTS))
            if self.table[slot] < 0:
                self.table[slot] = i
            else:
                self.clashes[int(code[0])] = i

    @staticmethod
    def normal(weights: np.ndarray) -> np.ndarray:
        """Logarithms of probabilities that sum to 1, the last one standing for 256 bytes."""
        return np.log(weights / (weights.sum() + 255 * weights[-1]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, else -1."""
        found = self.table[(hashes >> np.uint64(64 - SLOTS)).astype(np.int64)]
        found = np.where(self.hashes[found] == hashes, found, -1)
        for code, i in self.clashes.items():
            found[hashes == np.uint64(code)] = i
        return found

    def edges(self, characters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, stop, piece (or -1) and score of all pieces in rows of characters."""
        width = characters.shape[1]
        hashes = np.zeros_like(characters)
        n_bytes = 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)
        for length in range(1, min(self.longest, width) + 1):
            hashes = extended(hashes[:, :width - length + 1], characters[:, length - 1:])
            found = self.find(hashes)
            score = np.where(found >= 0, self.scores[found], -np.inf)
            if length == 1:
                score = np.where(found >= 0, score, n_bytes * self.scores[-1])
            for start in np.flatnonzero((score > -np.inf).any(0)).tolist():
                yield start, start + length, found[:, start], score[:, start]

    def forward(self, words: list[str]) -> tuple[np.ndarray, list]:
        """For words of equal length: log probability up to each character, and the edges by stop."""
        characters = code_points(words)
        edges = sorted(self.edges(characters), key=lambda edge: edge[1])
        total = np.full((characters.shape[1] + 1, len(words)), -np.inf)
        total[0] = 0
        for start, stop, _, score in edges:
            total[stop] = np.logaddexp(total[stop], total[start] + score)
        return total, edges

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            for part in np.array_split(at, -(-len(at) * (length + 1) // 500_000)):
                yield part, [words[i] for i in part.tolist()]

    def log_probability(self, words: list[str]) -> np.ndarray:
        """The natural logarithm of each word's probability, over all its segmentations."""
        out = np.zeros(len(words))
        for at, own in self.by_length(words):
            out[at] = self.forward(own)[0][-1]
        return out

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each entry of ``scores`` is used in the words, weighted by ``counts``."""
        out = np.zeros(len(self.scores))
        for at, own in self.by_length(words):
            total, edges = self.forward(own)
            rest = np.full_like(total, -np.inf)
            rest[-1] = 0
            for start, stop, found, score in reversed(edges):
                weight = counts[at] * np.exp(total[start] + score + rest[stop] - total[-1])
                rest[start] = np.logaddexp(rest[start], score + rest[stop])
                out += np.bincount(np.where(found >= 0, found, len(self.pieces)), weight, len(out))
        return out
