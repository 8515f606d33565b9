"""Language of texts, word by word, so that texts which switch between languages are read rightly.

A linear-chain conditional random field labels every word: its letters, affixes and identity speak for a language,
and learned transitions say how rarely a text switches. The forward-backward algorithm gives each word's
probabilities; a text's language is the one with most letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.labelled import labelled_sample
from paysift.llm.tables import fold, texts

#: The labels' fold that is kept for judging the model, and the language of texts without letters.
FOLDS, HELD_OUT, UNDETERMINED = 4, 2, "und"
#: Documents of each language that the model is fitted on, at most.
PER_LANGUAGE = 400
#: Rows of the hashed feature table; the last one belongs to absent features and stays 0.
FEATURES = 1 << 16
#: Letters that the features of one word see; longer words are read as several.
SEEN = 14
#: Words that are worked on at once. Longer texts are cut, and what each part says is carried over to the others.
CHAIN = 64

WORD = re.compile(r"[^\W\d_]{1,%d}" % SEEN)


def word_features(words: list[str]) -> np.ndarray:
    """Numbers of each word's features, a row per word: its trigrams with both ends marked (the first and last are
    its affixes), longer affixes, and the word itself as an entry of the lexicon."""
    count = len(words)
    marked = [f"^{w}$" for w in words]
    width = SEEN + 2
    c = np.frombuffer(np.array(marked, f"<U{width}").tobytes(), "<u4").reshape(count, width).astype(np.uint64)
    size = np.array([len(m) for m in marked])

    def number(kind: int, *columns: np.ndarray) -> np.ndarray:
        total = np.full(columns[0].shape, kind, np.uint64)
        for column in columns:
            total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return (total % np.uint64(FEATURES - 1)).astype(np.int32)

    trigrams = number(1, c[:, :-2], c[:, 1:-1], c[:, 2:])
    trigrams[np.arange(width - 2) + 3 > size[:, None]] = FEATURES - 1
    row, last = np.arange(count), np.maximum(size - 1, 4)
    prefix = number(2, *(c[:, i] for i in range(5)))
    suffix = number(3, *(c[row, last - i] for i in range(5)))
    whole = number(4, *(c[:, i] for i in range(width)))
    return np.column_stack([trigrams, prefix, suffix, whole])


def carried(scores: np.ndarray, inside: np.ndarray, switch: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the parts before and after each part of a text say about its first and its last word.

    ``part`` numbers the parts of each text, which follow each other, from 0. A part works like one matrix that leads from
    the word before it to its last word, so texts of any length need few steps.
    """
    own, move = np.exp(scores - scores.max(2, keepdims=True)), np.exp(switch)
    through = move * own[:, 0, None]
    for t in range(1, scores.shape[1]):
        step = through @ move * own[:, t, None]
        through = np.where(inside[:, t, None, None], step / step.sum((1, 2), keepdims=True), through)
    before, after = np.ones_like(own[:, 0]), np.ones_like(own[:, 0])
    state = own[:, 0].copy()
    for t in range(1, scores.shape[1]):
        step = state @ move * own[:, t]
        state = np.where(inside[:, t, None], step / step.sum(1, keepdims=True), state)
    by_part = np.argsort(part, kind="stable")
    steps = np.split(by_part, np.cumsum(np.bincount(part))[:-1])
    for now in steps[1:]:
        before[now] = state[now - 1] @ move
        reached = (state[now - 1, None] @ through[now])[:, 0]
        state[now] = reached / reached.sum(1, keepdims=True)
    for now in reversed(steps[1:]):
        seen = (through[now] @ after[now, :, None])[:, :, 0]
        after[now - 1] = seen / seen.sum(1, keepdims=True)
    return before, after


def marginals(scores: np.ndarray, inside: np.ndarray, switch: np.ndarray, before: np.ndarray | float = 1.0,
              after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length.

    ``scores`` (chain, word, language) are the words' own, ``inside`` marks words that exist and ``switch`` scores
    transitions; ``before`` and ``after`` hold what is known from outside the chain. Returns each word's probabilities,
    and the expected number of each transition over all chains.
    """
    own = np.exp(scores - scores.max(2, keepdims=True))
    own[~inside] = 1
    move, length = np.exp(switch), scores.shape[1]
    ahead, back = np.empty_like(own), np.empty_like(own)
    ahead[:, 0] = own[:, 0] * before
    ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        step = ahead[:, t - 1] @ move * own[:, t]
        step = np.where(inside[:, t, None], step, ahead[:, t - 1])
        ahead[:, t] = step / step.sum(1, keepdims=True)
    back[:, -1] = after
    expected = np.zeros_like(move)
    for t in range(length - 1, 0, -1):
        later = own[:, t] * back[:, t]
        pair = ahead[:, t - 1, :, None] * move * later[:, None]
        pair /= pair.sum((1, 2), keepdims=True)
        expected += pair[inside[:, t]].sum(0)
        step = later @ move.T
        step = np.where(inside[:, t, None], step, back[:, t])
        back[:, t - 1] = step / step.sum(1, keepdims=True)
    chance = ahead * back
    return chance / chance.sum(2, keepdims=True), expected


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    switch: np.ndarray


def fit(pieces: list[list[str]], language: np.ndarray, languages: list[str], steps: int = 400, batch: int = 48,
        seed: int = 1) -> LanguageModel:
    """Fits the field by stochastic gradients on its log-likelihood.

    ``pieces`` are runs of words in one language each. A training chain joins one to three pieces, so that the model
    sees switches as well as texts in a single language.
    """
    random, kinds = np.random.default_rng(seed), len(languages)
    weights, switch = np.zeros((FEATURES, kinds), np.float32), np.zeros((kinds, kinds))
    past, past_switch = np.full_like(weights, 1e-4), np.full_like(switch, 1e-4)
    by_language = [np.flatnonzero(language == k) for k in range(kinds)]
    for _ in range(steps if kinds > 1 else 0):
        features = np.full((batch, CHAIN, SEEN + 3), FEATURES - 1, np.int32)
        truth, inside = np.zeros((batch, CHAIN), np.int64), np.zeros((batch, CHAIN), bool)
        for i in range(batch):
            at = 0
            for k in random.integers(0, kinds, random.choice([1, 1, 2, 3])):
                words = pieces[random.choice(by_language[k])]
                words = words[:min(CHAIN - at, int(random.integers(4, CHAIN)))]
                if words:
                    features[i, at:at + len(words)] = word_features(words)
                    truth[i, at:at + len(words)], inside[i, at:at + len(words)] = k, True
                    at += len(words)
        chance, expected = marginals(weights[features].sum(2), inside, switch)
        miss = (np.eye(kinds)[truth] - chance) * inside[:, :, None]
        flat = np.repeat(miss.reshape(-1, kinds), SEEN + 3, 0)
        for k in range(kinds):
            slope = np.bincount(features.ravel(), flat[:, k], FEATURES)
            slope[-1] = 0
            past[:, k] += slope ** 2
            weights[:, k] += 0.3 * slope / np.sqrt(past[:, k])
        pairs = inside[:, 1:]
        real = np.bincount((truth[:, :-1] * kinds + truth[:, 1:])[pairs], minlength=kinds * kinds)
        slope = real.reshape(kinds, kinds) - expected
        past_switch += slope ** 2
        switch += 0.1 * slope / np.sqrt(past_switch)
    return LanguageModel(languages, weights, switch)


class Labeller(dict):
    """Reads texts with a model; maps a word to its row of remembered scores."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self._model = model
        self._scores = np.zeros((0, len(model.languages)), np.float32)

    def _learn(self, words: set[str]) -> None:
        if len(self) > 300_000:
            self.clear()
            self._scores = self._scores[:0]
            return
        new = [w for w in words if w not in self]
        rows = [self._model.weights[word_features(new[i:i + 20_000])].sum(1) for i in range(0, len(new), 20_000)]
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self._scores = np.concatenate([self._scores, *rows])

    def read(self, values: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its share of the letters, for each text."""
        found = [WORD.findall(text.lower()) for text in values]
        sizes = np.array([len(words) for words in found])
        words = [w for some in found for w in some]
        kinds = len(self._model.languages)
        letters = np.zeros((len(values), kinds))
        if words and kinds:
            distinct = set(words)
            if len(self) > 300_000:
                self._learn(distinct)
            self._learn(distinct)
            rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            length = np.fromiter(map(len, words), np.float64, len(words))
            text = np.repeat(np.arange(len(values)), sizes)
            place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            starts = np.flatnonzero(place % CHAIN == 0)
            chain, at = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words)))), place % CHAIN
            scores = np.zeros((len(starts), CHAIN, kinds), np.float32)
            inside = np.zeros((len(starts), CHAIN), bool)
            scores[chain, at], inside[chain, at] = self._scores[rows], True
            switch = self._model.switch.astype(np.float32)
            outside = carried(scores, inside, switch, place[starts] // CHAIN)
            chance = marginals(scores, inside, switch, *outside)[0][chain, at]
            for k in range(kinds):
                letters[:, k] = np.bincount(text, chance[:, k] * length, len(values))
        total = letters.sum(1)
        known = [t > 0 and any(c.isalpha() for w in some for c in w) for t, some in zip(total, found)]
        best = letters.argmax(1) if kinds else np.zeros(len(values), int)
        names = [self._model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        top = letters.max(1) if kinds else total
        return names, np.where(known, np.clip(top / np.maximum(total, 1e-9), 0, 1), 0.0)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of documents outside the held-out fold."""
    sample = labelled_sample(docs, docs, "lang", FOLDS, HELD_OUT, PER_LANGUAGE)
    pieces, named = [], []
    for row in sample.orderBy("doc_id", "text").toLocalIterator():
        words = WORD.findall(row["text"].lower())
        cut = [words[i:i + CHAIN] for i in range(0, len(words), CHAIN)]
        pieces += cut
        named += [row["label"]] * len(cut)
    languages = sorted(set(named))
    return fit(pieces, np.array([languages.index(n) for n in named], np.int64), languages)


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every document, repeated ones included.

    Texts that are null or have no letter, and all texts if no language can be learned, get ``und`` and score 0.
    """
    model = learn_languages(docs)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model)
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.iloc[at:at + 250]
                names, scores = labeller.read(part["text"].tolist())
                yield part[["doc_id", "held_out"]].assign(lang_pred=names, score=scores)

    held_out = (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    rows = texts(docs).select("doc_id", held_out, "text")
    return rows.mapInPandas(label, "doc_id long, held_out boolean, lang_pred string, score double")
