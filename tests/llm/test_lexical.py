"""Lexical ranking against scores computed term by term."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from paysift.llm import lexical
from tests.llm.conftest import invented_words

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def split_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scores_one_by_one(docs, items, top):
    counts = [(i, Counter(split_terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            size = 75 + 25 * c.total() * n // max(total, 1)
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 12 * size)) for t in split_terms(text) if t in c), doc_id))
        best = sorted(((s, i) for s, i in scored if s), key=lambda x: (x[0], x[1] is not None, x[1] or 0))[:top]
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def corpus():
    words = invented_words(5, 60) + ["Café", "ÉTÉ", "a b", "12", "x-y"]
    docs = [(i, " ".join(words[(i * j * j) % 65] for j in range(i % 40))) for i in range(200)]
    docs += [(300 + i, docs[39][1]) for i in range(30)] + [(None, docs[39][1]), (7, None), (8, ""), (5, docs[5][1])]
    items = [(i, " ".join(words[(3 * i + j) % 65] for j in range(9)) + " again again") for i in range(12)]
    return docs, items + [(50, docs[39][1]), (51, None), (52, "unheardof"), (None, words[3]), (1, words[4])]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_CELLS": 60, "TILE_TERMS": 3, "TILE_DOCS": 7}])
def test_ranking_equals_scores_one_by_one(spark, make_docs, corpus, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    docs, items = corpus
    table = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = [tuple(r) for r in lexical.rank_documents(make_docs(docs), table, top=5).collect()]
    assert sorted(got, key=str) == scores_one_by_one(docs, items, 5)


def test_sums_stay_exact_beyond_double_precision():
    times = 3_000_000
    block = lexical.ItemBlock([1], [Counter({b"a": times, b"b": 1})], {b"a": 0, b"b": 1})
    tiles = lexical.weight_tiles(block, [30_000, 7])
    assert all(matrix.sum() * lexical.MAX_IMPACT < lexical.EXACT for _, matrix in tiles)
    impact = np.array([999_999, 333_333])
    assert sum(int(impact[terms] @ matrix[:, 0]) for terms, matrix in tiles) == times * 30_000 * 999_999 + 7 * 333_333


def test_empty_tables_find_nothing(spark, make_docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical.rank_documents(make_docs([]), items).collect() == []
    assert lexical.rank_documents(make_docs([(1, "word")]), items.limit(0)).collect() == []
