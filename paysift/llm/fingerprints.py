"""Document fingerprints that tell how two versions of a text differ, with DataFrame operations only.

A text is the set of digests of its paragraphs, long ones in pieces. Its fingerprint is an invertible Bloom lookup
table, written as text: every digest is added to one cell in each of several rows, and a cell keeps the number, the XOR
and a check of what it holds. Subtracting one table from another cancels what both texts share. Peeling reads a digest
off each cell that holds a single one and takes it out of its other cells, which leaves further cells with a single one.
Pairs for which cells stay mixed start again with larger tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import settled

#: Characters in a piece of a paragraph, at most.
PIECE = 128
#: Rows of a table, how much wider each next attempt makes them, and how often one attempt peels a row.
ROWS, GROWTH, PASSES = 3, 2, 6
#: Documents of neighbouring ids that are handled together.
NEIGHBOURS = 2000
#: Parts with an equal number of documents that ids are first divided into.
PARTS = 1024


def digests(text: Column) -> Column:
    """Distinct digests of the pieces of a text's paragraphs."""
    pieces = F.regexp_extract_all(text, F.lit(r"[^\n]{1,%d}" % PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def table_width(digests: Column) -> Column:
    """Cells in a row of the table for so many digests: twice as many or more, as a power of two, so that wide tables fold
    to narrow ones."""
    return F.pow(2.0, F.ceil(F.log2(2 * F.greatest(digests, F.lit(2))))).cast("long")


def _cell(key: Column, row: int, width: Column) -> Column:
    return F.xxhash64(key, F.lit(row)).bitwiseAND(width - 1)


def fingerprints(texts: DataFrame, names: Sequence[str], growth: int = 0) -> DataFrame:
    """``id``, and for each of the digest lists ``names`` its table as text.

    A table is as wide as its list needs. With ``growth``, all of an id are that many times as wide as its longest needs.
    The text starts with the width. A cell follows as row, place and number in decimal, and XOR and check in hex.
    Cells without digests are left out. Ids for which all lists are empty have no row.
    """
    longest = F.greatest(*[F.size(name) for name in names], F.lit(0))
    listed = texts.select("id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("side"), F.col(name).alias("digests"),
                 (table_width(longest) * growth if growth else table_width(F.size(name))).alias("width"))
        for i, name in enumerate(names)])))
    entries = listed.select("id", "side", "width", F.explode("digests").alias("key"))
    places = F.posexplode(F.array(*[_cell(F.col("key"), row, F.col("width")) for row in range(ROWS)])).alias("row", "cell")
    cells = entries.select("id", "side", "width", "key", places).groupBy("id", "side", "width", "row", "cell").agg(
        F.count("*").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor(F.hash("key")).alias("check"))
    written = F.concat_ws(":", "row", "cell", "n", F.hex("key"), F.hex(F.col("check").cast("long").bitwiseAND(0xFFFFFFFF)))
    empty = F.max("width") if growth else F.lit(4)
    return cells.groupBy("id").agg(*[
        F.concat_ws(" ", F.coalesce(F.max(F.when(F.col("side") == i, F.col("width"))), empty).cast("string"),
                    F.array_sort(F.collect_list(F.when(F.col("side") == i, written)))).alias(name)
        for i, name in enumerate(names)])


def subtracted(pairs: DataFrame) -> DataFrame:
    """Cells of fingerprint ``a`` minus those of ``b`` for each ``id`` and ``pair``; the wider table is folded to the other."""
    width = F.least(*[F.substring_index(side, " ", 1).cast("long") for side in ("a", "b")])
    signed = pairs.select("id", "pair", width.alias("width"), F.inline(F.array(*[
        F.struct(F.lit(sign).alias("sign"), F.split(side, " ").alias("cells")) for sign, side in ((1, "a"), (-1, "b"))])))
    cells = signed.select("id", "pair", "width", "sign", F.posexplode("cells").alias("at", "cell")).where("at > 0")
    part = F.split("cell", ":")
    check = F.conv(part[4], 16, 10).cast("long")
    return _added(cells.select(
        "id", "pair", "width", part[0].cast("int").alias("row"), part[1].cast("long").bitwiseAND(F.col("width") - 1).alias("cell"),
        F.lit(None).cast("long").alias("digest"), (F.col("sign") * part[2].cast("long")).alias("n"),
        F.conv(part[3], 16, -10).cast("long").alias("key"), check.alias("check")))


def _added(cells: DataFrame) -> DataFrame:
    """Cells with the same place added up; those in which nothing is left are dropped."""
    return cells.groupBy("id", "pair", "width", "row", "cell", "digest").agg(
        F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check")
    ).where((F.col("n") != 0) | (F.col("key") != 0) | (F.col("check") != 0))


def peeled(cells: DataFrame) -> DataFrame:
    """Takes digests out of the cells that hold one alone, row after row; found ones are rows with a ``digest``.

    A digest has one cell in a row, so none is found twice. Cells that stay mixed keep a null ``digest``.
    """
    key, none = F.col("key"), F.lit(None).cast("long")
    check = F.hash("key").cast("long").bitwiseAND(0xFFFFFFFF)
    for step in range(PASSES):
        row = step % ROWS
        alone = (F.col("digest").isNull() & (F.col("row") == row) & (F.abs("n") == 1) & (F.col("check") == check)
                 & (F.col("cell") == _cell(key, row, F.col("width"))))

        def entry(row: Column, cell: Column, digest: Column, n: Column) -> Column:
            return F.struct(row.alias("row"), cell.alias("cell"), digest.alias("digest"), n.alias("n"), key.alias("key"),
                            F.col("check").alias("check"))

        found = [entry(F.lit(-1), F.lit(-1).cast("long"), key, F.col("n"))]
        found += [entry(F.lit(r), _cell(key, r, F.col("width")), none, -F.col("n")) for r in range(ROWS) if r != row]
        same = F.array(entry(F.col("row"), F.col("cell"), F.col("digest"), F.col("n")))
        cells = _added(cells.select("id", "pair", "width", F.inline(F.when(alone, F.array(*found)).otherwise(same))))
    return cells


def differing(pairs: DataFrame) -> DataFrame:
    """``digests`` that only one of the fingerprints ``a`` and ``b`` holds, for each ``id`` and ``pair`` that differ.

    Null if some can't be told apart; larger tables of the same texts can help.
    """
    return peeled(subtracted(pairs)).groupBy("id", "pair").agg(
        F.collect_list("digest").alias("digests"), F.count("*").alias("n")
    ).select("id", "pair", F.when(F.size("digests") == F.col("n"), F.col("digests")).alias("digests"))


def held(fingerprint: Column) -> Column:
    """Number of digests that a fingerprint holds: those in its first row."""
    first = F.filter(F.split(fingerprint, " "), lambda cell: cell.startswith("0:"))
    return F.aggregate(first, F.lit(0).cast("long"), lambda n, cell: n + F.split(cell, ":")[2].cast("long"))


def _by_id(rows: DataFrame) -> DataFrame:
    """Rows dealt by ``id``, so that tables are built and compared without shuffling their cells, which take far more space
    than the digests. Few bytes of digests make much work, so the partitions are not merged by size."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")


def differences(texts: DataFrame, own: str, others: Sequence[str]) -> DataFrame:
    """``id``, ``pair`` (a place in ``others``) and ``apart``, how many digests only one of both lists has, where they differ."""
    found, stuck = None, None
    left = texts.select("id", own, *others)
    for attempt in count():
        lists = _by_id(left)
        tables = fingerprints(lists, [own, *others], GROWTH ** attempt if attempt else 0)
        pair = F.posexplode(F.array(*others)).alias("pair", "b")
        if attempt:
            pairs = tables.join(stuck, "id").select("id", pair, F.col(own).alias("a"), "stuck").where(
                F.array_contains("stuck", F.col("pair"))).drop("stuck")
        else:
            pairs = tables.select("id", pair, F.col(own).alias("a"))
        sizes = differing(pairs).groupBy("id").agg(F.collect_list(F.struct(
            "pair", F.when(F.col("digests").isNotNull(), F.size("digests")).alias("apart"))).alias("sizes"))
        again = F.exists("sizes", lambda pair: pair["apart"].isNull())
        # Only lists that need larger tables are kept. Behind a shuffle, writing the rows doesn't repeat the peeling.
        sizes = settled(sizes.join(lists, "id").select(
            "id", "sizes", again.alias("again"), *[F.when(again, F.col(name)).alias(name) for name in (own, *others)]
        ).repartition("id"))
        done = sizes.select("id", F.inline("sizes")).where(F.col("apart").isNotNull())
        found = done if found is None else found.union(done)
        left = sizes.where("again").select("id", own, *others)
        stuck = sizes.where("again").select("id", F.filter("sizes", lambda pair: pair["apart"].isNull())["pair"].alias("stuck"))
        if left.isEmpty():
            return found


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``next_text``, that of the next higher ``doc_id``; the first follows the last.

    Rows without an id come first. Documents are dealt to ranges of ids, each of which also gets the first document
    of the next range, so texts are shuffled once and no task sees more than its range.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 62)))
    rows = docs.select("doc_id", key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    marks = [i / PARTS for i in range(PARTS + 1)]
    count, at = rows.agg(F.count("*"), F.percentile_approx("key", marks, 100_000)).first()
    at = sorted(set(at or [0]))
    # Between two marks lies an equal share of all documents; evenly spaced borders divide it further.
    finer = -(-count // (NEIGHBOURS * max(1, len(at) - 1)))
    borders = F.lit(at)
    part = F.greatest(F.lit(1), F.least(F.lit(len(at) - 1), F.size(F.filter(borders, lambda low: low <= F.col("key")))))
    low, high = F.element_at(borders, part), F.try_element_at(borders, part + 1)
    inside = F.coalesce(((F.col("key") - low) / (high - low) * finer).cast("long"), F.lit(0))
    area = part * finer + F.greatest(F.lit(0), F.least(inside, F.lit(finer - 1)))
    rows = rows.withColumn("area", area)
    # Of several rows with the same id, the one that comes first by its text's hash is the next document.
    firsts = settled(rows.groupBy("area").agg(
        F.min_by(F.struct("key", "text"), F.struct("key", F.xxhash64("text"))).alias("first")))
    order = Window.orderBy("area")
    following = firsts.select(F.col("area").alias("before"), F.coalesce(
        F.lead("area").over(order), F.first("area").over(order)).alias("area"))
    borders = firsts.join(following, "area").select("first.key", "first.text", F.col("before").alias("area"))
    every = rows.select("doc_id", "key", "text", "area", F.lit(False).alias("border")).union(
        borders.select(F.lit(None).cast("long"), "key", "text", "area", F.lit(True)))
    place = Window.partitionBy("area").orderBy("border", "key", F.xxhash64("text"))
    return every.withColumn("next_text", F.lead("text").over(place)).where(~F.col("border")).select(
        "doc_id", "text", "next_text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited text has its last quarter of characters replaced by as many from the start of the next document (or by
    all of it). Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` (likeness of both) and ``near_next`` (likeness to the next document's) for every row. Null texts
    are empty; the fingerprints of two empty texts are alike. Of rows with the same id, the order follows their texts' hashes.
    """
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = settled(with_next_text(docs).select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(edited).alias("edited"), digests(F.col("next_text")).alias("next")
    ).select("*", *[F.size(name).alias(f"n_{name}") for name in ("own", "edited", "next")]))
    # The rows are settled, so these numbers stay the same wherever they are computed.
    rows = rows.withColumn("id", F.monotonically_increasing_id())
    apart = differences(rows, "own", ["edited", "next"]).groupBy("id").agg(*[
        F.sum(F.when(F.col("pair") == i, F.col("apart"))).alias(f"from_{other}") for i, other in enumerate(("edited", "next"))])
    tables = fingerprints(_by_id(rows.select("id", "own", "edited")), ["own", "edited"]).withColumnsRenamed({"own": "fingerprint", "edited": "edited_fingerprint"})

    def likeness(other: str) -> Column:
        both, differ = F.col("n_own") + F.col(f"n_{other}"), F.coalesce(f"from_{other}", F.lit(0))
        return F.when(both == 0, 1.0).otherwise((both - differ) / (both + differ)).alias(f"near_{other}")

    def written(name: str) -> Column:
        return F.coalesce(name, F.lit("4")).alias(name)

    return rows.join(apart, "id", "left").join(tables, "id", "left").select(
        "doc_id", "n_chars", "edited_sha256", written("fingerprint"), written("edited_fingerprint"),
        likeness("edited"), likeness("next"))
