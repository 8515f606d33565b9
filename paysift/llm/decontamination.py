"""Finding benchmark items in documents, with DataFrame operations only.

Documents are compared in windows of an item's size. Every window and item gets a 64-bit SimHash of its five-word
shingles. Two fingerprints that differ in at most ``RADIUS`` bits agree on at least one of ``RADIUS + 1`` blocks of
bits, so a join on blocks finds every pair within the radius; the exact similarity of the shingles, weighted by how
often each occurs, then decides. A window without any shingle of the benchmark can't be similar to an item, so only
windows around a shared shingle are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a shingle, and the similarity from which a window contains an item.
SHINGLE, SIMILAR = 5, 0.8
#: Bits in which fingerprints may differ. Shingles at the required similarity differ in 10 bits on average, and in
#: more than 18 once in about a thousand times.
RADIUS = 18
#: Distinct shingles up to which the benchmark is sent to every task (16 MB); a larger one is joined by shuffling.
SENT = 1_000_000


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep inside lambdas it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Lower-case words of a text, without punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.split(plain, " ")


def shingles_of(words: Column, every: int = 1) -> Column:
    """Hashes of the shingles that start at each ``every``-th word; none if there are too few words."""
    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1), F.lit(every)))
        return F.transform(starts, lambda at: F.xxhash64(F.slice(w, at, SHINGLE)))

    return F.coalesce(once(words, hashes), F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint whose bits are the majority of the hashes' bits."""
    def majority(some: Column, bit: Column) -> Column:
        ones = F.aggregate(some, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return (2 * ones > F.size(some)).cast("long")

    return once(hashes, lambda some: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda total, bit: F.shiftleft(total, 1).bitwiseOR(majority(some, bit))))


def blocks_of(fingerprint: Column) -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks, each as a number that also holds the block's place."""
    count, parts = RADIUS + 1, []
    for i in range(count):
        low, high = 64 * i // count, 64 * (i + 1) // count
        bits = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long"))
        parts.append(bits + F.lit(i << 8).cast("long"))
    return F.array(*parts)


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as much as it has occurrences."""
    def occurrences(hashes: Column, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda x: x == h))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda n, h: n + F.least(occurrences(a, h), occurrences(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def _longest_stride(fewest: int) -> int:
    """Steps between looked-up shingles that can't miss a similar window.

    A similar window lacks at most a fifth of an item's ``fewest`` shingles. These gaps split the rest into runs, the
    longest of which has at least as many shingles as the result says.
    """
    lacking = int(fewest * (1 - SIMILAR) + 1e-9)
    return max(1, -(-(fewest - lacking) // (lacking + 1)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents contain benchmark items: ``doc_id``, ``row_hash`` (of the text), ``item_id``, ``similarity``.

    One row per document and item, for the most similar window. Items and texts of fewer than five words, null ones
    included, have no shingle and are never reported. Repeated rows are reported once.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).select(
        "item_id", F.size("words").alias("size"), shingles_of(F.col("words")).alias("item_hashes")
    ).where(F.size("item_hashes") > 0).withColumn("item_print", simhash(F.col("item_hashes"))).distinct()
    known = items.select("size", F.posexplode("item_hashes").alias("offset", "hash")).distinct()
    fewest, count = items.agg(F.min(F.size("item_hashes")), F.sum(F.size("item_hashes"))).first()
    stride = _longest_stride(fewest or 1)
    if (count or 0) <= SENT:
        known, items = F.broadcast(known), F.broadcast(items)

    key = ["doc_id", "row_hash"]
    read = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("row_hash"), "text")
    looked_up = read.select(*key, F.posexplode(shingles_of(words_of(F.col("text")), stride)).alias("place", "hash"))
    hits = looked_up.join(known, "hash").select(
        *key, "size", (F.col("place") * stride - F.col("offset")).alias("start"))
    places = hits.groupBy(*key).agg(F.collect_set(F.struct("start", "size")).alias("places"))

    texts = read.withColumnsRenamed({"doc_id": "doc", "row_hash": "hash"})
    same = F.col("doc").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("row_hash"))
    found = texts.join(places, same).select(*key, "places", words_of(F.col("text")).alias("words"))
    windows = (found.select(*key, F.explode(F.transform("places", lambda place: F.struct(
        place["size"].alias("size"), F.slice("words", F.greatest(place["start"], F.lit(0)) + 1,
                                             place["size"] + F.least(place["start"], F.lit(0))).alias("words")))
    ).alias("window")).select(*key, "window.size", shingles_of(F.col("window.words")).alias("hashes"))
               .where(F.size("hashes") > 0).withColumn("print", simhash(F.col("hashes"))))

    near = windows.withColumn("block", F.explode(blocks_of(F.col("print")))).join(
        items.withColumn("block", F.explode(blocks_of(F.col("item_print")))), ["size", "block"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    exact = near.withColumn("similarity", similarity(F.col("hashes"), F.col("item_hashes")))
    return (exact.where(F.col("similarity") >= SIMILAR).groupBy(*key, "item_id")
            .agg(F.max("similarity").alias("similarity")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; repeated rows stay."""
    leaks = find_leaks(docs, benchmark).select("doc_id", "row_hash").alias("leaks")
    same = F.col("docs.doc_id").eqNullSafe(F.col("leaks.doc_id")) & (F.xxhash64("docs.text") == F.col("leaks.row_hash"))
    return docs.alias("docs").join(leaks, same, "left_anti")
