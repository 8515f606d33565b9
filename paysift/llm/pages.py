"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative; the contiguous stretch with the highest
sum is the article. A tag costs more, the more often it stands outside of articles in pages that mark theirs with an
``article`` element; how much in all is fitted to the same pages. Words of foreign elements, such as menus, forms,
adverts and reader comments, score nothing and are left out where they stand inside the stretch.

Null, empty and wordless pages have an empty text. Pages may be cut off or nested wrongly, and are read whole however
long they are. Every row gets a result, repeated ones included; of equally good stretches the first counts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import find_package

#: Pages that the weights are learned from, at most (in expectation).
LEARN_FROM = 2000

#: Comments, declarations and tags; attribute values may hold any sign.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that never have an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: Elements that are never part of an article, and words in class, id or role that say the same.
FOREIGN = {"head", "nav", "footer", "aside", "form", "button", "select", "template", "object", "svg", "canvas", "dialog",
           "menu"} | RAW
FOREIGN_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "advertising", "sponsor", "sponsored", "promo",
                 "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "complementary",
                 "footer", "contentinfo", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter",
                 "subscribe", "signup", "login", "search", "share", "sharing", "social", "related", "recommended",
                 "comment", "comments", "reply", "replies", "respond", "disqus"}
#: Words for the head of a page, or else of the article in it.
HEADER_NAMES = {"header", "masthead", "banner"}
#: Words that turn a name such as has-sidebar into one of the page's layout.
LAYOUT = {"has", "with", "no", "without", "is"}


@dataclass
class Token:
    """A tag (``tag``: its name, with what its names say) or a run of text within one block."""

    tag: str = ""
    text: str = ""
    words: int = 0
    block: int = 0
    foreign: bool = False
    article: bool = False


def _is_foreign(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of an article, by its own name and those in class, id or role."""
    if name in ("html", "body", "main"):
        return False
    unwanted = FOREIGN_NAMES if in_article else FOREIGN_NAMES | HEADER_NAMES
    if name in FOREIGN or name in unwanted:
        return True
    for match in NAMED.finditer(attributes):
        for given in (match[1] or match[2] or match[3] or "").lower().split():
            words = set(re.split("[^a-z]+", given))
            if words & unwanted and not words & LAYOUT:
                return True
    return False


def tokenize(html: str) -> list[Token]:
    """Tags and text runs of a page in order. End tags are named like their start tags, and tags in or of foreign
    elements are told apart from others."""
    tokens, at, block = [], 0, 0
    opened, open_names, foreign, article = [], Counter(), 0, 0

    def add_text(raw: str) -> None:
        text = unescape(raw)
        if text:
            tokens.append(Token(text=text, words=len(text.split()), block=block, foreign=foreign > 0, article=article > 0))

    while found := MARKUP.search(html, at):
        add_text(html[at:found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        block += name not in INLINE
        if not found[1]:
            unwanted = _is_foreign(name, found[3], article > 0)
            tag = f"foreign {name}" if unwanted or foreign else name
            tokens.append(Token(tag=tag, block=block))
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif name not in VOID:
                marked = name in ("article", "main") and not unwanted
                opened.append((name, tag, unwanted, marked))
                open_names[name] += 1
                foreign, article = foreign + unwanted, article + marked
        elif open_names[name]:
            depth = next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name)
            tokens.append(Token(tag=opened[depth][1], block=block))
            # The end of a block ends everything left open in it; that of a phrase only ends the phrase.
            closed = opened[depth:depth + 1] if name in INLINE else opened[depth:]
            del opened[depth:depth + len(closed)]
            open_names.subtract(entry[0] for entry in closed)
            foreign -= sum(entry[2] for entry in closed)
            article -= sum(entry[3] for entry in closed)
    add_text(html[at:])
    return tokens


@dataclass(frozen=True)
class TagCosts:
    """What each tag takes off a stretch in which every word adds 1."""

    costs: dict[str, float] = field(default_factory=dict)
    scale: float = 2.0 ** -6

    def of(self, tag: str) -> float:
        unseen = 3.0 if tag.startswith("foreign ") else 0.0
        return self.scale * self.costs.get(tag, unseen) + 0.01


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the first contiguous stretch with the highest sum, found in one pass; (0, 0) if none is
    positive."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    return span


def stretch_of(tokens: list[Token], costs: TagCosts) -> tuple[int, int]:
    return best_stretch([-costs.of(t.tag) if t.tag else float(0 if t.foreign else t.words) for t in tokens])


def main_text(html: str, costs: TagCosts) -> str:
    """The article's blocks, white space within each as one space, joined by empty lines."""
    tokens = tokenize(html)
    start, end = stretch_of(tokens, costs)
    blocks: dict[int, list[str]] = {}
    for token in tokens[start:end]:
        if not token.foreign:
            blocks.setdefault(token.block, []).append(" " if token.tag == "br" else token.text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(filter(None, lines))


def count_tags(tokens: list[Token]) -> Counter:
    """How often each tag stands inside (True) and outside of the page's article."""
    counts, inside = Counter(), False
    for token in tokens:
        if token.tag == "article":
            inside = not inside
        if token.tag:
            counts[token.tag, inside and token.tag != "article"] += 1
    return counts


def fit_costs(pages: list[list[Token]]) -> TagCosts:
    """Log-odds of standing outside as relative costs, and the least scale at which most stretches match the articles."""
    counts = sum(map(count_tags, pages), Counter())
    costs = {tag: max(0.0, float(np.log((counts[tag, False] + 0.5) / (counts[tag, True] + 0.5))))
             for tag in {tag for tag, _ in counts}}

    def matches(scale: float) -> int:
        fitted, right = TagCosts(costs, scale), 0
        for tokens in pages:
            start, end = stretch_of(tokens, fitted)
            wanted = [i for i, t in enumerate(tokens) if t.article and t.words and not t.foreign]
            right += wanted == [i for i in range(start, end) if tokens[i].words and not tokens[i].foreign]
        return right

    scales = [2.0 ** i for i in range(-6, 7)]
    return TagCosts(costs, max(scales, key=matches)) if pages else TagCosts()


def learn_costs(pages: DataFrame) -> TagCosts:
    """Tag costs from about ``LEARN_FROM`` pages that mark exactly one article; picked by a hash of their text."""
    marked = pages.where(F.regexp_count("html", F.lit("(?i)<article[ >]")) == 1).select("html")
    place = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) / (1 << 30)
    rows = pages.count()
    known = [tokenize(r["html"]) for r in marked.where(place < LEARN_FROM / max(rows, 1)).toLocalIterator()]
    return fit_costs(known)


def extracted(html: Column, costs: TagCosts) -> Column:
    """Main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(v or "", costs) for v in values.array], dtype=object)

    return extract(html)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    find_package(pages.sparkSession)
    found = pages.select("page_id", "url", extracted(F.coalesce("html", F.lit("")), learn_costs(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
