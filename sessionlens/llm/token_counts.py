"""Word-piece token counts without building the pieces.

Greedy longest-match-first splitting is done in one pass over a word: a trie
of the vocabulary is read byte by byte, and where it ends, a precomputed
failure link says where to go on and how many pieces are complete by then.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Words that a worker remembers with their counts.
REMEMBERED_WORDS = 500_000
NOWHERE = -1


class PieceCounter:
    """Automaton over a vocabulary of byte strings.

    ``steps`` holds the trie's edges under (node << 8 | byte).  When node v has
    no edge for the next byte, ``popped[v]`` pieces are complete and reading
    goes on at ``failure[v]``.
    """

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.steps: dict[int, int] = {}
        ends, edges = [False], []
        for piece in sorted({p for p in vocabulary if p}):
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.steps:
                    self.steps[key] = len(ends)
                    edges.append((node, byte, len(ends)))
                    ends.append(False)
                node = self.steps[key]
            ends[node] = True
        self.failure, self.popped = [NOWHERE] * len(ends), [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for parent, byte, node in edges:
            children.setdefault(parent, []).append((byte, node))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if ends[node]:
                    self.failure[node], self.popped[node] = 0, 1
                    continue
                at, count = self.failure[parent], self.popped[parent]
                while at != NOWHERE and at << 8 | byte not in self.steps:
                    count += self.popped[at]
                    at = self.failure[at]
                if at != NOWHERE:
                    self.failure[node], self.popped[node] = self.steps[at << 8 | byte], count

    def count(self, word: bytes) -> int:
        """Number of pieces of a word; 1 (unknown) if the vocabulary cannot spell it, 0 if it is empty."""
        steps, node, pieces = self.steps, 0, 0
        for byte in word:
            while (after := steps.get(node << 8 | byte)) is None:
                pieces += self.popped[node]
                node = self.failure[node]
                if node == NOWHERE:
                    return 1
            node = after
        while node:
            pieces += self.popped[node]
            node = self.failure[node]
            if node == NOWHERE:
                return 1
        return pieces


def read_vocabulary(path: str) -> list[bytes]:
    """Byte strings of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


@lru_cache(maxsize=1)
def text_counter(vocabulary: tuple[bytes, ...]) -> Callable[[str | None], int]:
    """A function that counts a text's pieces; a worker keeps it, and the words it has met, from task to task."""
    counter, known = PieceCounter(vocabulary), {}

    def count(text: str | None) -> int:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        pieces = 0
        for word in (text or "").encode("utf-8", "replace").split():
            n = known.get(word)
            if n is None:
                n = known[word] = counter.count(b" " + word)
            pieces += n
        return pieces

    return count


def piece_count(text: Column, vocabulary: Iterable[bytes]) -> Column:
    """Number of word pieces of the whole text as a bigint; 0 for a null text.

    Words are runs of anything but ASCII white space.  Each is split with a
    space before it, so that pieces which open a word differ from those inside.
    """
    pieces = tuple(vocabulary)

    @F.pandas_udf(LongType())
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = text_counter(pieces)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counts(text)
