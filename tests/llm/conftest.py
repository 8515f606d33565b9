"""Small corpora that the tests build themselves."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, word string, key long, group string"


def invented_words(seed: int, n: int, letters: str = "abdeilmnorst") -> list[str]:
    """Words made up for the tests."""
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, lang, source); further columns have names that operators
    use themselves."""
    def build(rows):
        full = [(*r, *[None] * (4 - len(r)), len(r[1]) if r[1] is not None else None, "x", 7, "y") for r in rows]
        return spark.createDataFrame(full, DOCS).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null ids and texts, empty and very long texts, repeated rows, equal texts, and texts without letters."""
    text = " ".join(invented_words(1, 60)) + "."
    return make_docs([
        (1, None, "en", "a"), (2, "", "en", None), (None, text, None, "b"), (3, text, "en", "a"), (3, text, "en", "a"),
        (4, text, None, "c"), (5, " ".join(invented_words(2, 60_000)), "fr", "a"), (6, "12 34 !!", "fr", "b"),
        (7, "\n\n  \n", "fr", "b"), (8, "\U0001f600 caf\u00e9 \u4e2d\u6587", "fr", "c"), (9, "x" * 70_000, "en", "a")])


@pytest.fixture(scope="session")
def odd_labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 1, 0), (3, 0, 1), (5, 0, 1), (None, 1, 1), (4, None, None), (9, 0, 0)],
                                 "doc_id long, quality int, toxic int")
