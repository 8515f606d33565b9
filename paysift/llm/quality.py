"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength, linear in measures of its text, so that the better one of
a labelled pair is likelier to win. The threshold is the score quantile that rejects as large a share of the
labelled documents as their labels do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import find_package, fold, settled, texts

#: The labels' fold that is kept for judging the model.
FOLDS, HELD_OUT = 5, 0
#: Documents of the rarer kind in a block of documents that are compared with each other, on average.
RARER_IN_BLOCK = 16
#: Score at the threshold.
ACCEPTED = 0.3

ODD_CHARACTERS = re.compile(r"[^\w\s.,;:'\"!?()-]")


def measures(text: str) -> list[float]:
    """What is measured of a text; none of it depends on the language."""
    words = text.split()
    n, letters = max(1, len(words)), max(1, len(text))
    distinct = len(set(words))
    return [
        sum(map(eq, words, words[1:])) / n,
        np.log1p(distinct) / np.log1p(n),
        distinct / n,
        sum(map(str.isupper, words)) / n,
        min(2.0, len(ODD_CHARACTERS.findall(text)) / n),
        min(2.0, text.count("!") / n),
        sum(map(str.isalpha, words)) / n,
        min(20.0, letters / n),
        np.log1p(n),
    ]


def measured(text: pd.Series) -> np.ndarray:
    return np.array([measures(t or "") for t in text.array], np.float64).reshape(len(text), -1)


@dataclass(frozen=True)
class PairwiseRanking:
    """Strength = ``weights`` times standardised measures; ``threshold`` is the strength where documents pass."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1, and ``ACCEPTED`` at the threshold."""
        margin = self.strength(x) - self.threshold + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def _newton_sums(blocks: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Slope and curve of the logistic loss at ``weights`` over all pairs in all blocks, and the number of pairs."""
    width = len(weights)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slope, curve, pairs = np.zeros(width), np.zeros((width, width)), 0
        for batch in batches:
            for won, lost in zip(batch["better"], batch["worse"]):
                if len(won) and len(lost):
                    difference = (np.stack(won)[:, None] - np.stack(lost)[None]).reshape(-1, width)
                    wins = 1 / (1 + np.exp(-np.clip(difference @ weights, -40, 40)))
                    slope += difference.T @ (1 - wins)
                    curve += (difference * (wins * (1 - wins))[:, None]).T @ difference
                    pairs += len(difference)
        yield pd.DataFrame({"sums": [np.concatenate([slope, curve.ravel(), [pairs]])]})

    parts = blocks.mapInPandas(sums, "sums array<double>")
    at = parts.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    total = np.array([r["value"] for r in at.orderBy("at").collect()])
    return total[:width], total[width:-1].reshape(width, width), total[-1]


def fit_ranking(rows: DataFrame) -> PairwiseRanking:
    """Fits strengths to all ``rows`` (``doc_id``, ``better``, measures ``x``) by Newton's method on the logistic loss.

    Documents are dealt into small blocks by a hash of their id, and in its block each is compared with all of the other
    kind. So every document counts, while the number of pairs grows only with that of documents.
    With only one kind of document there is nothing to prefer: all strengths are equal and all documents pass.
    """
    width = len(measures(""))
    found = rows.agg(F.count("*"), F.count_if("better"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)])
    n, good, *moments = found.first()
    if good in (0, n):
        return PairwiseRanking(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    mean, spread = np.array(moments[:width]), np.array(moments[width:]) + 1e-9
    standard = F.array(*[(F.col("x")[i] - float(mean[i])) / float(spread[i]) for i in range(width)])
    block = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, min(good, n - good) // RARER_IN_BLOCK)))
    blocks = settled(rows.select("better", standard.alias("z"), block.alias("block")).groupBy("block").agg(
        *[F.array_sort(F.collect_list(F.when(kind, F.col("z")))).alias(name)
          for name, kind in (("better", F.col("better")), ("worse", ~F.col("better")))]))
    weights = np.zeros(width)
    for _ in range(25):
        slope, curve, pairs = _newton_sums(blocks, weights)
        penalty = 1e-3 * max(1.0, pairs) * np.eye(width)
        step = np.linalg.solve(curve + penalty, slope - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    model = PairwiseRanking(mean, spread, weights, 0.0)

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(model.strength(np.stack(x)) if len(x) else [], dtype=float)

    # Between the strengths of the last document to reject and the first to accept.
    shares = [(n - good - 0.5) / n, (n - good + 0.5) / n]
    border = rows.select(strength("x").alias("s")).agg(F.percentile_approx("s", shares, 100_000)).first()[0]
    return replace(model, threshold=float(np.mean(border)))


def learn_quality(docs: DataFrame, labels: DataFrame) -> PairwiseRanking:
    """Fits the ranking on all labelled documents outside the held-out fold; ``labels`` has ``doc_id`` and ``quality``.

    Null ids, labels and texts are left out. If a document has several labels, the highest counts.
    """
    find_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measure(text: pd.Series) -> pd.Series:
        return pd.Series(list(measured(text)))

    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
             .groupBy("doc_id").agg((F.max("quality") >= 1).alias("better")))
    # Texts are measured where they are read; only the measures are joined.
    taught = docs.where(F.col("text").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    return fit_ranking(settled(taught.select("doc_id", measure("text").alias("x")).join(known, "doc_id")))


def quality_score(model: PairwiseRanking, text: Column) -> Column:
    """Score of a text column; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(measured(values)))

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good) for every document, repeated ones included.

    Without labels of both kinds, all documents get the same score.
    """
    model = learn_quality(docs, labels)
    scored = texts(docs).select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                                quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(quality_score(learn_quality(docs, labels), F.col("text")) >= ACCEPTED)
