"""Ranked lexical search of whole queries, such as benchmark items, over all documents.

Scores are exact integers: each term of an item adds its weight times its impact in the document, repeats included.
They are computed as dense matrix products, a tile of the items' vocabulary and a tile of documents at a time. Products
run in double precision; a tile ends before its sums could reach 2^53, so that they stay exact, and tiles are added up
as 64-bit integers.

Null and empty texts hold no terms and are never found. Long texts are read whole. Rows are documents of their own,
repeated ones and those without ``doc_id`` (which come first among ties) included. An empty table finds nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.llm.tables import settled, texts

#: Documents returned for each item.
TOP = 20
#: Items are searched for in blocks of at most this many cells, items times distinct terms (8 bytes each).
BLOCK_CELLS = 1 << 23
#: Vocabulary columns and documents of one matrix product, at most (32 MB).
TILE_TERMS, TILE_DOCS = 4096, 1024
#: Impacts stay below this, and sums of products in a tile below EXACT.
MAX_IMPACT, EXACT = 10 ** 6, 2 ** 53
#: Final ranking starts in this many parts per item.
PARTS = 32
NO_ID = -2 ** 63

# Terms are runs of digits, Latin letters and everything beyond ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, in UTF-8."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class ItemBlock:
    """Some items: their ids, how often each holds each term, and the number of every distinct term."""

    ids: list
    counts: list[Counter]
    vocabulary: dict[bytes, int]


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Distinct items in blocks that the driver holds one at a time. An item's id may be null."""
    ids, counts, vocabulary = [], [], {}
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        found = Counter(terms(row["text"]))
        new = [t for t in found if t not in vocabulary]
        if ids and (len(vocabulary) + len(new)) * (len(ids) + 1) > BLOCK_CELLS:
            yield ItemBlock(ids, counts, vocabulary)
            ids, counts, vocabulary, new = [], [], {}, list(found)
        ids.append(row["item_id"])
        counts.append(found)
        vocabulary |= {t: len(vocabulary) + i for i, t in enumerate(new)}
    if ids:
        yield ItemBlock(ids, counts, vocabulary)


def _count_terms(vocabulary: dict[bytes, int]) -> Callable:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text)
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                rows.append((doc_id, len(found), np.fromiter(known, np.int32, len(known)).tobytes(),
                             np.fromiter(known.values(), np.int32, len(known)).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "terms", "known", "times"])

    return count


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(np.frombuffer(b"".join(batch["known"]), np.int32), minlength=len(held))
        more[:len(held)] += held
        held = more
    used = np.flatnonzero(held)
    yield pd.DataFrame({"term": used, "documents": held[used]})


def weight_tiles(block: ItemBlock, weights: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Vocabulary tiles: the term of each column, and a matrix of columns by items with weight times repeats.

    A term whose products alone would be too large gets several columns that share its repeats.
    """
    by_term: dict[int, list[tuple[int, int]]] = {}
    for item, found in enumerate(block.counts):
        for term, times in found.items():
            by_term.setdefault(block.vocabulary[term], []).append((item, times))
    tiles, columns, reach = [], [], 0
    most = (EXACT - 1) // MAX_IMPACT

    def close() -> None:
        matrix = np.zeros((len(columns), len(block.ids)))
        for i, (_, held) in enumerate(columns):
            matrix[i, [item for item, _ in held]] = [value for _, value in held]
        tiles.append((np.array([term for term, _ in columns]), matrix))

    for term, held in by_term.items():
        left = [(item, times * weights[term]) for item, times in held]
        while left:
            part = [(item, min(value, most)) for item, value in left]
            left = [(item, value - most) for item, value in left if value > most]
            highest = max(value for _, value in part)
            if columns and (reach + highest > most or len(columns) == TILE_TERMS):
                close()
                columns, reach = [], 0
            columns.append((term, part))
            reach += highest
    if columns:
        close()
    return tiles


class Best:
    """The ``top`` highest-scoring documents of each item among those offered, equal scores by ascending id."""

    def __init__(self, items: int, top: int) -> None:
        self.top, self.floor = top, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item. Those that tie with the last place stay in the
        running, as their ids may be lower."""
        if len(docs) > self.top:
            place = len(docs) - self.top
            self.floor = np.maximum(self.floor, np.partition(scores, place, axis=0)[place])
        row, item = np.nonzero(scores >= self.floor)
        if not len(row):
            return
        item, doc, score = (np.concatenate(pair) for pair in (
            (self.item, item), (self.doc, docs[row]), (self.score, scores[row, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.top
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        last = place[kept] == self.top - 1
        self.floor[self.item[last]] = np.maximum(self.floor[self.item[last]], self.score[last])


def _search(block: ItemBlock, weights: list[int], documents: int, all_terms: int, top: int) -> Callable:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles, best = weight_tiles(block, weights), Best(len(block.ids), top)
        column_of = np.empty(len(block.vocabulary) + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCS):
                some = batch.iloc[at:at + TILE_DOCS]
                sizes = np.array([len(known) // 4 for known in some["known"]])
                row = np.repeat(np.arange(len(some)), sizes)
                term = np.frombuffer(b"".join(some["known"]), np.int32)
                times = np.frombuffer(b"".join(some["times"]), np.int32).astype(np.int64)
                length = np.array([75 + 25 * n * documents // all_terms for n in some["terms"].tolist()], np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[row])
                scores = np.zeros((len(some), len(block.ids)), np.int64)
                for column_terms, matrix in tiles:
                    column_of.fill(-1)
                    column_of[column_terms] = np.arange(len(column_terms))
                    column = column_of[term]
                    here = column >= 0
                    dense = np.zeros((len(some), len(column_terms)))
                    dense[row[here], column[here]] = impact[here]
                    scores += (dense @ matrix).astype(np.int64)
                best.offer(some["doc_id"].to_numpy(), scores)
        yield pd.DataFrame({"item": best.item, "item_id": pd.array([block.ids[i] for i in best.item], "Int64"),
                            "doc_id": best.doc, "score": best.score})

    return search


def _rank(docs: DataFrame, block: ItemBlock, top: int) -> DataFrame:
    keyed = texts(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    vectors = settled(keyed.mapInPandas(_count_terms(block.vocabulary),
                                        "doc_id long, terms long, known binary, times binary"))
    total = vectors.agg(F.count_if(F.col("terms") > 0), F.coalesce(F.sum("terms"), F.lit(0))).first()
    held = dict(vectors.select("known").mapInPandas(_count_documents, "term long, documents long")
                .groupBy("term").agg(F.sum("documents")).collect())
    weights = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * held.get(i, 0) + 1)))
               for i in range(len(block.vocabulary))]
    hits = vectors.where(F.length("known") > 0).mapInPandas(
        _search(block, weights, *total, top), "item int, item_id long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id")]
    part = W.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    first = hits.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(W.partitionBy("item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item with a score above 0: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``. Equal items count once; items that share an id but not their text are
    ranked apart. Equal scores come by ascending ``doc_id``.
    """
    found = [settled(_rank(docs, block, top)) for block in item_blocks(items)]
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else none
