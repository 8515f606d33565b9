"""Packing documents into training sequences of a fixed length by best-fit decreasing.

A document is first cut into full windows; what is left of it, and every short document, goes into the open
window that it fills most tightly. A segment tree over the windows' remaining capacities finds that window in
a logarithmic number of steps. Only lengths are dealt to the packing tasks, never texts or ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import settled, texts
from paysift.llm.tokens import encoder, read_vocabulary

WINDOW, END = 2048, 1
#: Pieces that one task packs together. More would save little padding: each task leaves a few open windows.
TOGETHER = 8192

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


class OpenWindows:
    """Windows by remaining capacity, in a segment tree whose nodes count the windows below them."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the window with the least capacity that is at least ``length``, and that capacity."""
        counts, node = self._counts, self._leaves + length
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._windows[remaining].pop(), remaining

    def _count(self, remaining: int, change: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; every length lies between 1 and ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, count = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take_tightest(length)
        if found is None:
            found, count = (count, capacity), count + 1
        window[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            opened.put(found[0], found[1] - length)
    return window, offset


def pieces(docs: DataFrame, vocabulary: str, capacity: int = WINDOW, end: int = END) -> DataFrame:
    """Full windows and the rest of each document: where they start, their lengths and a checksum of their ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, last = encoder(vocabulary).encode, end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = ids_of(text) + last
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return texts(docs).mapInPandas(cut, PIECES)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = WINDOW, end: int = END) -> DataFrame:
    """Packs every document (its ids, then ``end``) into sequences of at most ``capacity`` ids.

    Returns a row per piece: its document, place and checksum there, and its sequence and offset in that. Offsets
    of a sequence leave no gap. Null and empty texts are packed as the end id alone; repeated rows and rows without
    a ``doc_id`` are packed like any other; an empty table gives no rows.
    """
    cut = settled(pieces(docs, read_vocabulary(tokenizer_dir), capacity, end))
    groups = -(-max(1, cut.count()) // TOGETHER)

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ignore_index=True)
        window, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.drop(columns="task").assign(sequence_id=window + (int(key[0]) << 32), offset=offset)

    # Row numbers of the settled table don't change when a task is repeated, and spread repeated rows evenly.
    dealt = cut.withColumn("task", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("task").applyInPandas(fill, PACKED)
