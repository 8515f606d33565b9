"""Groups of near-duplicate documents, by weighted MinHash and an exact check.

A document is the set of its five-word shingles, weighted by TF-IDF. Improved consistent weighted sampling draws
shingles so that two documents draw the same one with a probability equal to their weighted Jaccard similarity.
Documents that agree on all draws of a band share a bucket. In a large bucket all members are first compared with one
pivot, the likeliest source of the others, which links most of them. What it leaves in different groups is then
compared in full, many documents at once, so that every two members of a bucket end up in one group or have been
found to differ. The exact similarity decides each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.shingles import Weights, sequence_hashes, weighted_shingles, word_hashes
from paysift.llm.tables import settled, texts

#: Weighted Jaccard similarity from which documents are near-duplicates.
SIMILAR = 0.8
#: Bands and draws in each. Documents just at the threshold share a bucket with a probability of 99.9 %.
BANDS, DRAWS = 10, 3
#: Members up to which a bucket's documents are compared pair by pair from the start.
FEW = 4
#: Documents of a large bucket that are compared with as many others at once.
BLOCK = 500
#: Shingles that are compared at once.
COLUMNS = 4096
#: Words in a smaller share of documents than this all weigh the same, so at most 1000 times the words of an average
#: document have a weight of their own, however large the corpus is.
RAREST = 1e-3
#: Characters that are turned into arrays at once.
AT_ONCE = 1_000_000


def _parts(texts_: list[str]) -> Iterator[slice]:
    """Slices of consecutive texts with about ``AT_ONCE`` characters each."""
    start = size = 0
    for i, text in enumerate(texts_):
        size += len(text)
        if size >= AT_ONCE:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts_):
        yield slice(start, len(texts_))


def word_weights(docs: DataFrame) -> Weights:
    """Inverse document frequencies over all documents."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, found = batch["text"].tolist(), [np.zeros(0, np.uint64)]
            for part in _parts(values):
                words, counts = word_hashes(values[part])
                text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
                with np.errstate(over="ignore"):
                    _, first = np.unique(words * np.uint64(0x9E3779B97F4A7C15) + text, return_index=True)
                found.append(words[first])
            words, documents = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": documents})

    total = docs.count()
    known = (texts(docs).select("text").mapInPandas(tally, "word long, n long").groupBy("word")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= max(1.0, RAREST * total)).toPandas())
    return Weights(known["word"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.float64), total, RAREST)


class ConsistentSampler:
    """Improved consistent weighted sampling, with the random variables of a shingle looked up by its hash."""

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        self._r = random.gamma(2, 1, 1 << 16).astype(np.float32)
        self._log_c = np.log(random.gamma(2, 1, 1 << 16)).astype(np.float32)
        self._factors = random.integers(0, 1 << 63, BANDS * DRAWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, shingles: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row of band hashes for each text; all texts have shingles."""
        starts, log_weight = np.cumsum(counts) - counts, np.log(weights).astype(np.float32)
        out = np.zeros((len(counts), BANDS), np.uint64)
        text = np.repeat(np.arange(len(counts)), counts)
        with np.errstate(over="ignore"):
            for i, factor in enumerate(self._factors):
                mixed = shingles * factor
                mixed ^= mixed >> np.uint64(32)
                mixed *= factor
                r = self._r[mixed >> np.uint64(48)]
                beta = ((mixed >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
                t = np.floor(log_weight / r + beta)
                value = self._log_c[(mixed >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (t - beta) - r
                least = np.flatnonzero(value == np.minimum.reduceat(value, starts)[text])
                drawn = least[np.searchsorted(least, starts)]
                band = out[:, i // DRAWS]
                band ^= shingles[drawn] + t[drawn].astype(np.int64).view(np.uint64) * np.uint64(0x94D049BB133111EB)
                band *= factor
                band ^= band >> np.uint64(29)
        return out.view(np.int64)


def signatures(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id``, two hashes of the sequence of words, and the band hashes (none without words)."""
    sampler = ConsistentSampler()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in _parts(values):
                words, counts = word_hashes(values[part])
                a, b = sequence_hashes(words, counts)
                shingles, weight, number = weighted_shingles(words, counts, weights)
                bands: list[list[int]] = [[] for _ in counts]
                full = np.flatnonzero(number)
                if len(full):
                    for i, row in zip(full, sampler.bands(shingles, weight, number[full]).tolist()):
                        bands[i] = row
                yield pd.DataFrame({"doc_id": ids[part], "a": a, "b": b, "bands": bands})

    return texts(docs.where(F.col("doc_id").isNotNull())).mapInPandas(sign, "doc_id long, a long, b long, bands array<long>")


def similarities(left: list[str], right: list[str], weights: Weights) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts."""
    out = np.zeros(len(left))
    for part in _parts([a + b for a, b in zip(left, right)]):
        both = [t for pair in zip(left[part], right[part]) for t in pair]
        shingles, weight, number = weighted_shingles(*word_hashes(both), weights)
        pair = np.repeat(np.arange(len(both)) // 2, number)
        order = np.lexsort((shingles, pair))
        shingles, weight, pair = shingles[order], weight[order], pair[order]
        same = np.flatnonzero((shingles[1:] == shingles[:-1]) & (pair[1:] == pair[:-1]))
        shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), len(both) // 2)
        total = np.bincount(pair, weight, len(both) // 2)
        out[part] = shared / np.maximum(total - shared, 1e-12)
    return out


def similar_pairs(pairs: DataFrame, docs: DataFrame, weights: Weights) -> DataFrame:
    """Those of ``pairs`` (``left``, ``right`` and their groups) whose texts are near-duplicates."""
    left = docs.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text"))
    right = docs.select(F.col("doc_id").alias("right"), F.col("text").alias("right_text"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = similarities(batch["left_text"].tolist(), batch["right_text"].tolist(), weights) >= SIMILAR
            yield batch.loc[alike, ["left_group", "right_group"]]

    return pairs.join(right, "right").join(left, "left").mapInPandas(check, "left_group long, right_group long")


def linked_groups(docs: pd.DataFrame, weights: Weights) -> pd.DataFrame:
    """Pairs of groups (``left_group``, ``right_group``) that near-duplicates among ``docs`` link, directly or not.

    A product of matrices bounds the similarity of all documents in different groups from above. Where the bound
    reaches the threshold, the exact similarity decides, for as long as the two groups aren't linked.
    """
    values, groups = docs["text"].tolist(), docs["group"].to_numpy()
    names, group = np.unique(groups, return_inverse=True)
    # Two documents of different groups can't both be in the largest.
    outside = np.flatnonzero(group != np.bincount(group).argmax())
    found = [weighted_shingles(*word_hashes(values[part]), weights) for part in _parts(values)]
    shingles, weight, number = (np.concatenate(x) for x in zip(*found))
    doc = np.repeat(np.arange(len(values)), number)
    total = np.bincount(doc, weight, len(values))
    _, column, shared = np.unique(shingles, return_inverse=True, return_counts=True)
    column = np.where(shared > 1, np.cumsum(shared > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    column, doc, root = column[order], doc[order], np.sqrt(weight[order])
    overlap = np.zeros((len(outside), len(values)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        part = np.zeros((len(values), COLUMNS), np.float32)
        part[doc[some], column[some] - start] = root[some]
        overlap += part[outside] @ part.T
    # The root of two weights' product is never less than the smaller weight. The margin covers rounding.
    bound = overlap / np.maximum(total[outside, None] + total - overlap, 1e-12)
    x, y = np.nonzero((bound >= SIMILAR - 1e-3) & (group[outside, None] != group))
    order = np.argsort(-bound[x, y], kind="stable")
    x, y = outside[x[order]], y[order]
    into, links = np.arange(len(names)), []
    while len(x):
        low, high = np.minimum(into[group[x]], into[group[y]]), np.maximum(into[group[x]], into[group[y]])
        apart = np.flatnonzero(low != high)
        _, first = np.unique(low[apart] * len(names) + high[apart], return_index=True)
        tried = apart[first]
        alike = similarities([values[i] for i in x[tried]], [values[i] for i in y[tried]], weights) >= SIMILAR
        for i in tried[alike]:
            a, b = into[group[x[i]]], into[group[y[i]]]
            if a != b:
                into[into == max(a, b)] = min(a, b)
                links.append((names[group[x[i]]], names[group[y[i]]]))
        left = np.setdiff1d(apart, tried)
        x, y = x[left], y[left]
    return pd.DataFrame(links, columns=["left_group", "right_group"], dtype="int64")


def links_left(members: DataFrame, docs: DataFrame, weights: Weights) -> DataFrame:
    """Links between the groups that still share a bucket of more than ``FEW`` members.

    Members outside a bucket's largest group are compared with all others, in blocks, so no task gets a whole bucket.
    """
    sizes = members.groupBy("band", "hash", "group").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("member")).alias("x"), F.bit_xor(F.xxhash64("member", F.lit(1))).alias("y"))
    buckets = sizes.groupBy("band", "hash").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "group")).alias("main"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    # Bands often put the same documents together; one of such buckets is enough.
    buckets = buckets.where((F.col("size") > FEW) & (F.col("main.n") < F.col("size"))).groupBy("size", "x", "y").agg(
        F.min(F.struct("band", "hash", "main")).alias("bucket")).select("size", "bucket.*")
    rows = F.ceil((F.col("size") - F.col("main.n")) / BLOCK).cast("int")
    columns = F.ceil(F.col("size") / BLOCK).cast("int")
    row, column = F.pmod(F.xxhash64("member"), rows).cast("int"), F.pmod(F.xxhash64("member"), columns).cast("int")
    down = F.transform(F.sequence(F.lit(0), rows - 1), lambda i: F.struct(i.alias("row"), column.alias("column")))
    across = F.transform(F.sequence(F.lit(0), columns - 1), lambda i: F.struct(row.alias("row"), i.alias("column")))
    blocks = F.when(F.col("group") == F.col("main.group"), down).otherwise(F.array_union(down, across))
    dealt = members.join(buckets, ["band", "hash"]).select("band", "hash", "member", "group", F.explode(blocks).alias("block"))
    full = dealt.join(docs.select(F.col("doc_id").alias("member"), "text"), "member")
    return full.groupBy("band", "hash", "block").applyInPandas(
        lambda some: linked_groups(some, weights), "left_group long, right_group long")


def connected(links: DataFrame) -> DataFrame | None:
    """``node`` and ``group``, the smallest node that it is linked with over any number of links; None without links.

    Each round points every node to its smallest neighbour, and replaces nodes by what they point to.
    """
    links, groups = settled(links.where("left <> right").distinct()), None
    while not links.isEmpty():
        both = links.select(F.inline(F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
                                               for a, b in (("left", "right"), ("right", "left"))])))
        points = settled(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")))
        for side in ("left", "right"):
            to = points.select(F.col("node").alias(side), F.col("group").alias("to"))
            links = links.join(to, side).drop(side).withColumnRenamed("to", side)
        groups = points if groups is None else _regrouped(groups, points)
        links = settled(links.where("left <> right").distinct())
    return None if groups is None else settled(groups)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group of near-duplicates, for every document.

    Texts with the same words in the same order are copies; texts without words, null ones included, are copies of
    each other. A document that resembles no other is a group of its own. Rows without ``doc_id`` are left out, and
    repeated rows are returned as often as they occur.
    """
    weights = word_weights(docs)
    signed = settled(signatures(docs, weights))
    copies = settled(signed.groupBy("a", "b").agg(F.min("doc_id").alias("copy"), F.min("bands").alias("bands")))
    members = copies.select(F.col("copy").alias("member"), F.posexplode("bands").alias("band", "hash"))
    shared = members.groupBy("band", "hash").agg(F.count("*").alias("n")).where("n > 1")
    members = settled(members.join(shared, ["band", "hash"]))
    involved = members.groupBy(F.col("member").alias("doc_id")).agg(F.sum("n").alias("met"))
    compared = settled(texts(docs).join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    members = settled(members.withColumn("group", F.col("member")).join(
        involved.withColumnRenamed("doc_id", "member"), "member"))
    few, many = members.where(F.col("n") <= FEW), members.where(F.col("n") > FEW)
    # Copies with edits of their own may resemble only their common source. It shares buckets with most others.
    pivots = many.groupBy("band", "hash").agg(F.max_by("member", F.struct("met", "member")).alias("other"))
    others = few.select("band", "hash", F.col("member").alias("other")).union(pivots)
    pairs = members.join(others, ["band", "hash"]).where((F.col("n") > FEW) & (F.col("member") != F.col("other"))
                                                         | (F.col("member") < F.col("other")))
    pairs = pairs.select(F.least("member", "other").alias("left"), F.greatest("member", "other").alias("right")).distinct()
    pairs = pairs.select("left", "right", F.col("left").alias("left_group"), F.col("right").alias("right_group"))
    members = members.select("member", "band", "hash", "group")
    for find in (lambda: similar_pairs(pairs, compared, weights), lambda: links_left(members, compared, weights)):
        merged = connected(find().select(F.col("left_group").alias("left"), F.col("right_group").alias("right")))
        if merged is not None:
            members = settled(_regrouped(members, merged))
    grouped = members.select(F.col("member").alias("copy"), "group").distinct()
    groups = copies.select("a", "b", "copy").join(grouped, "copy", "left").select(
        "a", "b", F.coalesce("group", "copy").alias("group"))
    return signed.join(groups, ["a", "b"]).select("doc_id", F.col("group").alias("group_id"))


def _regrouped(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with column ``group`` replaced where its group has merged into another."""
    moved = merged.select(F.col("node").alias("group"), F.col("group").alias("into"))
    return rows.join(moved, "group", "left").withColumn("group", F.coalesce("into", "group")).drop("into")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Exactly one row of every group of near-duplicates, with all its columns.

    Rows are told apart by id and text together. So a text of its own stays, though its id may also stand at a copy, and
    of repeated rows and of copies without ``doc_id`` one stays.
    """
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    groups = settled(group_near_duplicates(docs.select(row.alias("doc_id"), "text")))
    extra = groups.where("doc_id <> group_id").select(F.col("doc_id").alias("_row")).distinct()
    kept = docs.withColumn("_row", row).join(extra, "_row", "left_anti")
    repeated = settled(groups.where("doc_id = group_id").groupBy(F.col("doc_id").alias("_row")).count().where("count > 1"))
    if not repeated.isEmpty():
        # Only texts of repeated rows are shuffled.
        one = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(one)
    return kept.select([f"`{name}`" for name in docs.columns])
