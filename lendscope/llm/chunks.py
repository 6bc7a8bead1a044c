"""A table of distinct text chunks, each of which is segmented once.

A tokenizer whose pieces never reach across certain places in a text (before a run of spaces, say)
gives what stands between two such places the same ids everywhere. So the ids of a text are those
of its chunks, looked up in a table and joined in order.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain


class ChunkTable(dict):
    """Maps chunks to what ``segment`` makes of them.

    Holds ``size`` chunks at a time (about 200 bytes each); begins anew when they are full.
    """

    def __init__(self, segment: Callable[[list[str]], list[object]], size: int = 600_000):
        super().__init__()
        self.segment, self.size = segment, size

    def look_up(self, rows: list[list[str]]) -> list[list[object]]:
        """The entries of the chunks of each row, new chunks being segmented together."""
        chunks = set(chain.from_iterable(rows))
        if len(self) + len(new := chunks.difference(self)) > self.size:
            self.clear()
            new = chunks
        self.update(zip(new := list(new), self.segment(new) if new else [], strict=True))
        return [list(map(self.__getitem__, row)) for row in rows]


_MADE: dict[object, object] = {}


def once_per_worker(key: object, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker and kept for its later tasks."""
    if key not in _MADE:
        _MADE[key] = make()
    return _MADE[key]
