"""Filtering of addresses by rules, and by the words in their names where no rule fits.

Host names run words together. A unigram model splits them by Viterbi search, and a multinomial naive Bayes model
scores the words of host and path. Nobody labels addresses for it: hosts named after an unwanted topic are its
examples of one kind, all others of the other kind, and from both it learns which further words go with them.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import find_package

#: Words that name an unwanted topic.
UNWANTED = ("ad", "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "hentai", "jackpot", "loan",
            "malware", "nude", "payday", "phishing", "pills", "poker", "porn", "roulette", "sex", "slots", "spam",
            "tracker", "tracking", "viagra", "warez", "xxx")
#: Everyday parts of names that the corpus may lack in running text.
COMMON = ("best", "big", "blog", "buy", "cheap", "click", "farm", "forum", "free", "home", "live", "mail", "mobile",
          "news", "online", "play", "shop", "site", "store", "super", "top", "track", "web", "win", "world")
#: Commonest words that the splitter and the classifier know, at most.
VOCABULARY = 50_000
#: Words that each kind is taken to have had before any was counted.
SMOOTHING = 10

LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            choice)
    return choice


class Splitter(dict):
    """Maps a name to the words that most likely make it up."""

    def __init__(self, counts: dict[str, int]) -> None:
        super().__init__()
        total = sum(counts.values()) + 1
        self._cost = {w: math.log(total / n) for w, n in counts.items()}
        self._longest, self._unknown = max(map(len, counts), default=1), math.log(total)

    def __missing__(self, name: str) -> tuple[str, ...]:
        if len(self) > 100_000:
            self.clear()
        # A stretch without known words costs more than any word, and more with each letter.
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            known = [(best[start][0] + self._cost[name[start:end]], start)
                     for start in range(max(0, end - self._longest), end) if name[start:end] in self._cost]
            new = [(best[start][0] + self._unknown + 2.5 * (end - start), start) for start in range(max(0, end - 30), end)]
            best.append(min(known + new))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        self[name] = found = tuple(reversed(words))
        return found

    def words(self, text: str) -> list[str]:
        return [w for name in LETTERS.findall(text.lower()) for w in self[name]]


@dataclass(frozen=True)
class NameModel:
    """Counts for the splitter, and what each word says for the unwanted kind, as logarithms of odds."""

    counts: dict[str, int]
    odds: dict[str, float]
    prior: float

    def score(self, splitter: Splitter, host: str, path: str) -> float:
        margin = self.prior + sum(self.odds.get(w, 0.0) for w in splitter.words(f"{host} {path}"))
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, margin))))


def word_counts(pages: DataFrame) -> dict[str, int]:
    """In how many pages the commonest words of running text occur; topics and common parts count as common words."""
    text = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " "))
    words = pages.select(F.explode(F.array_distinct(F.split(text, r"[^\p{L}]+"))).alias("word"))
    top = (words.where(F.length("word").between(2, 24)).groupBy("word").agg(F.count("*").alias("n"))
           .orderBy(F.desc("n"), "word").limit(VOCABULARY).collect())
    counts = {r["word"]: r["n"] for r in top}
    usual = sorted(counts.values())[len(counts) // 2] if counts else 1
    return counts | {w: max(usual, counts.get(w, 0)) for w in (*UNWANTED, *COMMON)}


def learn_names(pages: DataFrame) -> NameModel:
    """Learns the splitter from page texts and the classifier from the words of all distinct hosts and their paths."""
    find_package(pages.sparkSession)
    counts, unwanted = word_counts(pages), set(UNWANTED)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splitter = Splitter(counts)
        for batch in batches:
            seen = {(host, word, not unwanted.isdisjoint(splitter.words(host)))
                    for host, path in zip(batch["host"].array, batch["path"].array)
                    for word in ("", *splitter.words(f"{host} {path}"))}
            yield pd.DataFrame(sorted(seen), columns=["host", "word", "bad"])

    found = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).mapInPandas(
        words, "host string, word string, bad boolean")
    # A site counts once for each word, however many pages it has. The empty word counts the sites.
    flag = F.col("bad").cast("int")
    table = found.distinct().groupBy("word").agg(F.sum(flag).alias("bad"), F.sum(1 - flag).alias("good"))
    top = table.orderBy(F.desc(F.col("bad") + F.col("good")), "word").limit(VOCABULARY).collect()
    seen = {r["word"]: (r["bad"], r["good"]) for r in top}
    bad_sites, good_sites = seen.pop("", (0, 0))
    all_bad, all_good = (sum(n[i] for n in seen.values()) for i in (0, 1))
    odds = {}
    for word, (bad, good) in seen.items():
        # Both kinds start from the word's overall share, so that words which tell nothing weigh nothing.
        prior = SMOOTHING * (bad + good) / (all_bad + all_good)
        odds[word] = math.log((bad + prior) / (all_bad + SMOOTHING)) - math.log((good + prior) / (all_good + SMOOTHING))
    return NameModel(counts, odds, math.log((bad_sites + 1) / (good_sites + 1)))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` of every page.

    ``score`` from 0 to 1 says how unwanted the name looks; it decides where no rule fits. Null and malformed
    addresses have no words and are allowed unless most sites are unwanted. Repeated rows are all returned.
    """
    model = learn_names(pages)

    @F.pandas_udf("double")
    def unwanted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        splitter = Splitter(model.counts)
        for host, path in batches:
            yield pd.Series([model.score(splitter, h, p) for h, p in zip(host.array, path.array)], dtype="float64")

    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = parts.select("*", longest_rule(rules, F.col("host"), F.col("path")).alias("fit"),
                          unwanted("host", "path").alias("score"))
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", learned).alias("verdict"), "score")
