"""Removal of lines that spread over many sites: navigation, notices and other boilerplate.

Each line hash gets HyperLogLog sketches of the sites and of the different texts that have it, merged by plain
aggregation, so that a line with billions of copies costs no more than its sketches. Only lines with an estimate near
the threshold are counted exactly. Copies of one text count as one, so a document that many sites have copied keeps its
own lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import settled

#: Sites, and different texts, from which on a line is boilerplate.
MIN_SITES = 10
#: Base-2 logarithm of a sketch's registers; the estimate's relative standard error is 1.04 / sqrt(registers).
REGISTERS = 9


def _row_key() -> list[Column]:
    """Tells rows apart also where ids are missing or repeated; rows equal in both have the same outcome."""
    return [F.coalesce("doc_id", F.lit(-1)).alias("row_id"), F.xxhash64("text").alias("row_hash")]


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """Non-blank lines without outer spaces as two independent 64-bit hashes, with their places in the text."""
    lines = docs.select(*_row_key(), *columns, F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    line = F.trim("line")
    return lines.where(line != "").select("row_id", "row_hash", *columns, "place", F.xxhash64(line).alias("a"),
                                          F.xxhash64(F.lit(1), line).alias("b"))


def spread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes ``a`` and ``b`` of lines found on at least ``min_sites`` distinct sites (column ``source``; null is none)
    and in at least as many different texts."""
    lines = _lines(docs.where(F.col("source").isNotNull()), "source").select("a", "b", "source", "row_hash")
    margin = 4 * 1.04 / math.sqrt(2 ** REGISTERS)

    def estimate(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(REGISTERS)))

    spread = F.least(estimate("source"), estimate("row_hash"))
    wide = settled(lines.groupBy("a", "b").agg(spread.alias("spread"))
                   .where(F.col("spread") >= min_sites * (1 - margin) - 1))
    sure = F.col("spread") > min_sites * (1 + margin) + 1
    near = lines.join(wide.where(~sure), ["a", "b"], "left_semi").groupBy("a", "b").agg(
        F.least(F.count_distinct("source"), F.count_distinct("row_hash")).alias("spread"))
    return wide.where(sure).select("a", "b").union(near.where(F.col("spread") >= min_sites).select("a", "b"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, counted: DataFrame | None = None) -> DataFrame:
    """``docs`` with all columns, boilerplate lines cut from ``text``, and ``lines_removed``, the number of lines cut.

    Lines are counted over ``counted``, by default ``docs`` themselves; pass documents without near copies, and edited
    copies keep their lines too. Every row stays, repeated ones included, and long texts are read whole. Null texts
    stay null, and a text of nothing but boilerplate ends up empty.
    """
    # Storing the lines first lets Spark split the join where one line is in a large share of all documents.
    wide = settled(spread_lines(docs if counted is None else counted, min_sites))
    found = _lines(docs).join(wide, ["a", "b"], "left_semi")
    places = found.groupBy("row_id", "row_hash").agg(F.collect_set("place").alias("gone"))
    kept = {c: F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "lines_removed"}
    rows = docs.select(*_row_key(), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"))
    left = F.array_join(F.filter(F.split("doc.text", "\n", -1), lambda line, i: ~F.array_contains("gone", i)), "\n")
    kept["text"] = F.when(F.col("gone").isNotNull(), left).otherwise(F.col("doc.text")).alias("text")
    return rows.join(places, ["row_id", "row_hash"], "left").select(
        *kept.values(), F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
