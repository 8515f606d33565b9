"""Toxicity scores that see through disguised spelling.

Writers hide words from filters by digits and signs for letters (``1d10t``), by spacing (``i d i o t``) and by
repetition (``idiooot``). Such a word is a noisy copy of the one that was meant: a character lattice holds what
each sign may stand for, and Viterbi decoding finds the likeliest letters under a character model of the corpus.
The restored text is then scored by logistic regression on its words and word stems.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.labelled import labelled_sample
from paysift.llm.tables import fold, settled, texts

#: The labels' fold that is kept for judging the model, and the score from which a text counts as toxic.
FOLDS, HELD_OUT, TOXIC = 4, 2, 0.3
#: Labelled documents of each kind that the model is fitted on, at most.
PER_LABEL = 3000
#: Standard deviations by which a term must be commoner in toxic texts than by chance; three texts must have it.
EXCESS = 4.0

#: What a sign may stand for besides itself.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
         "+": "t", "|": "il", "€": "e", "£": "l", "*": "aeiou", "#": "aeiou"}
_SIGN = re.escape("".join(SIGNS))
#: Words with signs before or among their letters, or ending in digits; other signs behind a word are punctuation.
MIXED = re.compile(rf"(?<!\w)(?:[^\W\d_]*[{_SIGN}]+(?=[\w{_SIGN}]*[^\W\d_])|[^\W\d_]+[0-9@$])(?:[\w{_SIGN}]*\w)?")
#: Single letters or signs kept apart by the same kind of gap.
SPACED = re.compile(rf"(?<![\w{_SIGN}])[\w@$](?:([ ._\-])[\w@$!|])(?:\1[\w@$!|])+(?![\w])")
REPEATED = re.compile(r"(.)\1\1")
WORD = re.compile(r"[^\W\d_]+")

#: The character model knows the letters a to z, without accents; 0 stands between words.
LETTERS = 27
ORDER = 4


@lru_cache(maxsize=1)
def _code_of_character() -> np.ndarray:
    """Model code of each character up to Latin Extended-B: its base letter from 1 to 26, or 0."""
    base = [unicodedata.normalize("NFD", chr(c).lower())[:1] for c in range(0x250)]
    return np.array([ord(b) - 96 if "a" <= b <= "z" else 0 for b in base], np.uint32)


def letter_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = _code_of_character()
    return np.where(points < len(table), table[np.minimum(points, len(table) - 1)], 0)


def letter_sequences(docs: DataFrame) -> np.ndarray:
    """Counts of every sequence of ``ORDER`` letters over all texts, by its number to base 27.

    Tasks count their own texts; what reaches the driver is one number per possible sequence, at most 27 ** 4.
    """
    size = LETTERS ** ORDER

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 200):
                codes = letter_codes(" ".join(batch["text"].iloc[at:at + 200]))
                if len(codes) >= ORDER:
                    number = codes[:-3] * 19683 + codes[1:-2] * 729 + codes[2:-1] * 27 + codes[3:]
                    total += np.bincount(number, minlength=size)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"sequence": found, "n": total[found]})

    rows = (texts(docs).select("text").mapInPandas(count, "sequence long, n long")
            .groupBy("sequence").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size)
    counts[rows["sequence"].to_numpy(np.int64)] = rows["n"]
    return counts


class Restorer(dict):
    """Maps a disguised word to the likeliest one that was meant."""

    def __init__(self, counts: np.ndarray) -> None:
        super().__init__()
        # Shorter contexts fill in for sequences that the corpus doesn't have.
        chance = np.full(LETTERS, 1 / LETTERS)
        for order in range(1, ORDER + 1):
            seen = counts.reshape(-1, LETTERS ** order).sum(0).reshape(-1, LETTERS)
            below = np.tile(chance.reshape(-1, LETTERS), (LETTERS, 1)) if order > 1 else chance[None]
            chance = (seen + 5 * below) / (seen.sum(1, keepdims=True) + 5)
        table = _code_of_character()
        self._code = {chr(c): int(table[c]) for c in np.flatnonzero(table)}
        self._cost = (-np.log(chance)).astype(np.float32).ravel().tolist()

    def __missing__(self, word: str) -> str:
        if len(self) > 100_000:
            self.clear()
        self[word] = restored = self.decode(word)
        return restored

    def decode(self, word: str) -> str:
        """Viterbi search over the letters that each sign may stand for, and over runs kept, doubled or single.

        In letters that were spaced apart, marked by a space before them, words may also end anywhere.
        """
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", word.strip(), re.DOTALL)]
        breaks = word.startswith(" ")
        # Each state keeps its cost and a chain of (letters, chain before), so long words take linear time.
        best: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
        for sign, length in [*runs, (" ", 1)]:
            choices = SIGNS.get(sign, sign)
            counts = (length,) if length == 1 else (1, 2)
            reached: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
            for context, (cost, chain) in best.items():
                for letter in choices:
                    code = self._code.get(letter, 0)
                    for n in counts:
                        a, b, c = context
                        total = cost
                        for _ in range(n):
                            total += self._cost[((a * LETTERS + b) * LETTERS + c) * LETTERS + code]
                            a, b, c = b, c, code
                        if (a, b, c) not in reached or total < reached[a, b, c][0]:
                            reached[a, b, c] = total, (letter * n, chain)
            if breaks and sign != " ":
                for (a, b, c), (cost, chain) in list(reached.items()):
                    total = cost + self._cost[((a * LETTERS + b) * LETTERS + c) * LETTERS]
                    if c and ((b, c, 0) not in reached or total < reached[b, c, 0][0]):
                        reached[b, c, 0] = total, (" ", chain)
            best = reached
        parts, chain = [], min(best.values(), key=lambda state: state[0])[1]
        while chain:
            parts.append(chain[0])
            chain = chain[1]
        return "".join(reversed(parts)).strip()

    def words(self, text: str) -> set[str]:
        """The distinct words of the text in lower case, disguised ones as restored."""
        def joined(match: re.Match) -> str:
            # The first letter may be a word of its own, as in "a f o o l", or several words may be spaced alike.
            letters = match[0].replace(match[1], "")
            return f"{self[letters]} {self[letters[1:]]} {self[' ' + letters]}"

        text = SPACED.sub(joined, text.lower())
        if any(sign in text for sign in SIGNS):
            text = MIXED.sub(lambda m: self[m[0]], text)
        return set(WORD.findall(text))


def terms(word: str) -> tuple[str, ...]:
    """A word and its stems of four to eight letters."""
    return (word, *(word[:n] + "-" for n in range(4, min(len(word), 9))))


@dataclass(frozen=True)
class ToxicityModel:
    """Letter sequences of the corpus, and weights of the terms that tell toxic texts."""

    sequences: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -4.0

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer(dict):
    """Maps a word to those of its terms that have weight."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self._model, self._restorer = model, Restorer(model.sequences)

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 300_000:
            self.clear()
        meant = self._restorer[word] if REPEATED.search(word) else word
        self[word] = found = tuple(t for t in terms(meant) if t in self._model.weights)
        return found

    def score(self, text: str) -> float:
        found = {term for some in filter(None, map(self.__getitem__, self._restorer.words(text))) for term in some}
        margin = self._model.bias + sum(self._model.weights[t] for t in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(margin, -40, 40))))


def fit_weights(rows: list[np.ndarray], toxic: np.ndarray, stands_for: np.ndarray, size: int,
                rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on which terms a text has; weights are not negative, so no word excuses another.

    Each text counts by how many it stands for, so toxic texts keep their natural share however they were sampled.
    """
    counts = stands_for / stands_for.mean()
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term = np.concatenate(rows).astype(np.int64) if len(doc) else np.zeros(0, np.int64)
    weights, bias, past = np.zeros(size), -2.0, np.full(size + 1, 1e-3)
    for _ in range(rounds):
        margin = bias + np.bincount(doc, weights[term], len(rows))
        miss = counts * (toxic - 1 / (1 + np.exp(-np.clip(margin, -40, 40))))
        slope = np.append(np.bincount(term, miss[doc], size) - 0.05 * weights, miss.sum())
        past += slope ** 2
        step = 0.5 * slope / np.sqrt(past)
        weights, bias = np.maximum(0, weights + step[:-1]), bias + step[-1]
    return weights, float(bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns the character model from all texts and the weights from labelled ones outside the held-out fold."""
    sequences = letter_sequences(docs)
    sample = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, PER_LABEL)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(sequences)
        for batch in batches:
            found = [sorted({t for w in restorer.words(text)
                             for t in terms(restorer[w] if REPEATED.search(w) else w)}) for text in batch["text"].array]
            yield batch[["doc_id", "label", "stands_for"]].assign(terms=found)

    rows = settled(sample.mapInPandas(words, "doc_id long, label int, stands_for double, terms array<string>"))
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy((F.col("label") >= 1).alias("toxic")).agg(F.count("*").alias("n"))
             .collect()}
    if len(sizes) < 2:
        return ToxicityModel(sequences)
    share = sizes[True] / (sizes[True] + sizes[False])
    hits, n = F.sum((F.col("label") >= 1).cast("int")), F.count("*")
    # How far the toxic texts with a term exceed what chance would give, in standard deviations.
    excess = (hits - n * share) / F.sqrt(n * share * (1 - share))
    telling = (rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(excess.alias("excess"), hits.alias("hits"))
               .where((F.col("excess") > EXCESS) & (F.col("hits") >= 3)).orderBy(F.desc("excess"), "term"))
    known = {r["term"]: i for i, r in enumerate(telling.collect())}

    @F.pandas_udf("array<int>")
    def numbers(found: pd.Series) -> pd.Series:
        return found.map(lambda some: [known[t] for t in some if t in known])

    data = rows.select("label", "stands_for", numbers("terms").alias("terms")).toPandas()
    weights, bias = fit_weights([np.asarray(t, np.int64) for t in data["terms"]],
                                (data["label"].to_numpy() >= 1).astype(float), data["stands_for"].to_numpy(), len(known))
    return ToxicityModel(sequences, {t: float(weights[i]) for t, i in known.items() if weights[i] > 0.05}, bias)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column from 0 to 1; null and empty texts are scored as having no words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for values in batches:
            yield pd.Series([scorer.score(t) for t in values.array], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: toxic) for every document, repeated ones included.

    Without labels of both kinds, no text counts as toxic.
    """
    score = toxicity_score(learn_toxicity(docs, labels), F.col("text"))
    held_out = (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    return (texts(docs).select("doc_id", held_out, score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
