"""Weighted five-word shingles of many texts at once, as arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                     0xE7037ED1A0B428DB], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each character of the basic plane, its lower-case form, and whether it belongs to words."""
    lower = np.array([ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint32)
    return lower, np.array([chr(c).isalnum() for c in range(1 << 16)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _BASE
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters and digits, in lower case), and how many each text has."""
    lower, in_word = _letters()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), "<u4")
    basic = np.minimum(points, (1 << 16) - 1)
    inside = in_word[basic] | (points >= 1 << 16)
    letters = np.where(points < 1 << 16, lower[basic], points).astype(np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    start, end = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its letters: a difference of running sums, shifted back to the word's start.
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(len(points) + 1, _BASE, np.uint64))
        inverse = np.cumprod(np.full(len(points) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(letters + np.uint64(7)) * power[:-1])])
        hashes = _mix((sums[end] - sums[start]) * inverse[start])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    return hashes, np.diff(np.searchsorted(start, bounds))


def sequence_hashes(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's whole sequence of words; texts without words have the same ones."""
    text = np.repeat(np.arange(len(counts)), counts)
    place = (np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint64)
    with np.errstate(over="ignore"):
        both = []
        for factor in _FACTORS[:2]:
            total = np.zeros(len(counts), np.uint64)
            np.add.at(total, text, _mix(words ^ _mix((place + np.uint64(1)) * factor)))
            both.append(_mix(total + counts.astype(np.uint64)).view(np.int64))
    return both[0], both[1]


class Weights:
    """Smoothed inverse document frequencies of words; words that aren't listed are rare and weigh most, 1.5.

    The commonest weigh a little over 1. Steeper weights would let few edits outweigh a text with thousands of copies,
    whose own words are common for that very reason.
    """

    def __init__(self, words: np.ndarray, documents: np.ndarray, total: int, rarest: float) -> None:
        order = np.argsort(words)
        self._words = words[order]
        self._values = (1 + np.log1p(total / documents[order]) / np.log1p(1 / rarest) / 2).astype(np.float32)
        self._rare = np.float32(1.5)

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self._words):
            return np.full(len(words), self._rare)
        at = np.minimum(np.searchsorted(self._words, words), len(self._words) - 1)
        return np.where(self._words[at] == words, self._values[at], self._rare)


def weighted_shingles(words: np.ndarray, counts: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their weights, and how many each text has.

    A shingle weighs the mean weight of its words times its occurrences. A text of one to four words has one shingle.
    """
    number = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), number)
    first = np.cumsum(counts) - counts
    start = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + first[text]
    end, value = (first + counts)[text], weights.of(words)
    padded, value = np.append(words, np.uint64(0)), np.append(value, np.float32(0))
    with np.errstate(over="ignore"):
        total, weight = np.zeros(len(text), np.uint64), np.zeros(len(text), np.float32)
        for k in range(SHINGLE):
            at = np.where(start + k < end, start + k, len(words))
            total += padded[at] * _FACTORS[k]
            weight += value[at]
        shingle = _mix(total)
        _, place, times = np.unique(shingle ^ _mix((text + 1).astype(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(text[place], kind="stable")
    place, times = place[order], times[order]
    return shingle[place], weight[place] / SHINGLE * times, np.bincount(text[place], minlength=len(counts))
