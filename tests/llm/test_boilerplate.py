"""Boilerplate lines against exact counts; all notices are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from paysift.llm.boilerplate import remove_boilerplate
from tests.llm.conftest import invented_words

NOTICE = " ".join(invented_words(70, 60))


def test_long_notice_goes_from_short_pages(make_docs):
    own = [" ".join(invented_words(700 + i, 10)) for i in range(40)]
    docs = [(i, f"{NOTICE}\n{own[i]}", "en", f"site{i}") for i in range(40)] + [(99, NOTICE, "en", "site3")]
    got = {r["doc_id"]: r["text"] for r in remove_boilerplate(make_docs(docs)).collect()}
    assert [got[i] for i in range(40)] == own and got[99] == ""


def test_lines_go_from_the_threshold_on(make_docs):
    docs = [(1000 * n + i, f"line on {n} sites\nown {n} {i}\n line on {n} sites ", "en", f"site{i % n}")
            for n in range(7, 15) for i in range(2 * n)]
    docs += [(i, f"a text that was copied\nto many sites", "en", f"site{i}") for i in range(40)]
    docs += [(100 + i, f"same site {i}\nshared there", "en", "site1") for i in range(40)]
    sites, texts = defaultdict(set), defaultdict(set)
    for _, text, _, source in docs:
        for line in text.split("\n"):
            sites[line.strip()].add(source)
            texts[line.strip()].add(text)
    got = {r["doc_id"]: r for r in remove_boilerplate(make_docs(docs)).collect()}
    for doc_id, text, _, _ in docs:
        kept = [x for x in text.split("\n") if min(len(sites[x.strip()]), len(texts[x.strip()])) < 10]
        assert got[doc_id]["text"] == "\n".join(kept)
        assert got[doc_id]["lines_removed"] == text.count("\n") + 1 - len(kept)


def test_edited_copies_keep_their_lines_if_not_counted(make_docs):
    docs = make_docs([(i, f"one\ntwo\nedited {i}", "en", f"site{i}") for i in range(20)])
    assert {r["text"] for r in remove_boilerplate(docs, counted=docs.where("doc_id = 1")).collect()} == {
        f"one\ntwo\nedited {i}" for i in range(20)}


@pytest.mark.parametrize("name", ["row_id", "gone", "doc", "a.b", "a", "spread", "lines_removed"])
def test_other_columns_stay(make_docs, name):
    docs = make_docs([(1, "x", "en", "s"), (2, None, None, None)]).withColumnRenamed("word", name)
    cleaned = remove_boilerplate(docs)
    assert sorted(cleaned.columns) == sorted({*docs.columns, "lines_removed"})
    assert sorted((r["doc_id"], r["text"]) for r in cleaned.collect()) == [(1, "x"), (2, None)]
