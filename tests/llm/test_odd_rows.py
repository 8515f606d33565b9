"""Every operator gives a defined result for odd rows and for empty tables."""

from __future__ import annotations

import pytest

from paysift.llm import (boilerplate, decontamination, fingerprints, language, lengths, near_duplicates, packing,
                         quality, toxicity, urls)
from tests.llm.conftest import invented_words

ROW_PER_DOCUMENT = {
    "lengths": lambda docs, labels: lengths.encoded_lengths(docs),
    "quality": quality.score_quality,
    "toxicity": toxicity.score_toxicity,
    "language": lambda docs, labels: language.identify_languages(docs),
    "boilerplate": lambda docs, labels: boilerplate.remove_boilerplate(docs),
    "fingerprints": lambda docs, labels: fingerprints.fingerprint_edits(docs),
}


@pytest.mark.parametrize("name", ROW_PER_DOCUMENT)
def test_every_row_gets_a_result(name, odd_docs, odd_labels):
    rows = ROW_PER_DOCUMENT[name](odd_docs, odd_labels).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r["doc_id"]) for r in odd_docs.collect())
    for r in rows:
        if "score" in r.asDict():
            assert 0 <= r["score"] <= 1


@pytest.mark.parametrize("name", ROW_PER_DOCUMENT)
def test_empty_table_gives_no_rows(name, make_docs, odd_labels):
    assert ROW_PER_DOCUMENT[name](make_docs([]), odd_labels.limit(0)).collect() == []


def test_groups_leave_out_missing_ids_only(odd_docs, make_docs):
    groups = sorted((r["doc_id"], r["group_id"]) for r in near_duplicates.group_near_duplicates(odd_docs).collect())
    assert groups == [(1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (5, 5), (6, 6), (7, 1), (8, 8), (9, 9)]
    kept = near_duplicates.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    # One row of 1, 2 and 7, which have no words, one of the copies 3, 4 and without id, and each of the others.
    stay = sorted(str(r["doc_id"]) for r in kept.collect())
    assert len(stay) == 6 and {"5", "6", "8", "9"} < set(stay)
    assert len({"1", "2", "7"} & set(stay)) == len({"3", "4", "None"} & set(stay)) == 1
    assert near_duplicates.group_near_duplicates(make_docs([])).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(make_docs):
    copied, own, other = (" ".join(invented_words(seed, 50)) for seed in (21, 22, 23))
    docs = make_docs([(1, copied), (2, copied), (2, own), (None, copied), (None, other), (None, other), (4, None), (5, "")])
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(["", copied, own, other])


def test_leaks_next_to_clashing_columns(make_docs, spark):
    item = " ".join(invented_words(31, 30))
    docs = make_docs([(1, item), (2, "something else that is long enough")])
    docs = docs.selectExpr("*", "1 AS leak_id", "2 AS row_hash", "3 AS `a.b`")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()] == [2]


def test_leaks_and_packing_of_odd_rows(odd_docs, make_docs, spark):
    item = odd_docs.where("doc_id = 4").select("text").first()["text"]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    leaks = decontamination.find_leaks(odd_docs, benchmark).collect()
    assert sorted((str(r["doc_id"]), r["item_id"], r["similarity"]) for r in leaks) == [
        ("3", 1, 1.0), ("4", 1, 1.0), ("None", 1, 1.0)]
    assert decontamination.without_leaks(odd_docs, benchmark).count() == odd_docs.count() - 4
    assert decontamination.without_leaks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontamination.find_leaks(make_docs([]), benchmark).collect() == []
    assert packing.pack(make_docs([])).collect() == []
    assert packing.pack(odd_docs).groupBy("doc_id").count().count() == 10


def test_addresses_that_are_null_or_malformed(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "no address", ""), (3, "http://A.Example.org/es/1?x#y", "<p>a</p>"),
                                   (3, "http://A.Example.org/es/1?x#y", "<p>a</p>"), (None, "x://\u00c4B?q", None)],
                                  "page_id long, url string, html string")
    got = {(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages).collect()}
    assert got == {(1, "", "", None, "allow"), (2, "", "", None, "allow"), (None, "\u00c4b", "", None, "allow"),
                   (3, "a.example.org", "/es/1", "example.org/es/", "block")}
    assert urls.judge_urls(pages.limit(0)).collect() == []
