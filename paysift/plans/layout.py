"""Storing payments so that a filter on any one of several columns skips most files.

Each status gets files by its share of the rows. Its rows are then halved again and again, by time, bank and mode in turn,
until every part is one file. Cuts are made by share of rows: common values get more room and are spread over it, so files
stay even, however dominant one bank or mode is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import uniform
from paysift.plans.publish import new_version_id, publish, read_published, version_path
from paysift.schemas import PAYMENTS

#: Columns by which the rows of a status are halved in turn, and how their values are grouped.
HALVED = {"txn_time": F.to_date, "bank_id": F.col, "mode_id": F.col}


def with_places(settled: DataFrame, cells: DataFrame) -> DataFrame:
    """Adds for each halved column where a row lies, from 0 to 1: the share of rows with lower values, plus a hashed part
    of the share of its own value. ``cells`` holds the number of rows ``n`` by those values."""
    rows, whole = settled, W.partitionBy()
    for name, grouped in HALVED.items():
        sizes = cells.groupBy(name).agg(F.sum("n").alias("n"))
        below = F.sum("n").over(whole.orderBy(F.col(name).asc_nulls_first())) - F.col("n")
        shares = sizes.select(F.col(name).alias("_value"), (below / F.sum("n").over(whole)).alias("_below"),
                              (F.col("n") / F.sum("n").over(whole)).alias("_share"))
        place = F.col("_below") + F.col("_share") * uniform(0, "txn_id", name)
        rows = rows.join(shares, grouped(name).eqNullSafe(F.col("_value")), "left").withColumn(f"{name}_place", place) \
            .drop("_value", "_below", "_share")
    return rows


def _halved(files: int, first: int, bounds: dict[str, tuple[float, float]], turn: int = 0) -> Column:
    """Number of the file for a row within ``bounds``, from ``first`` on."""
    if files <= 1:
        return F.lit(first)
    name, left = list(bounds)[turn % len(bounds)], files // 2
    low, high = bounds[name]
    cut = low + (high - low) * left / files
    return F.when(F.col(f"{name}_place") < cut, _halved(left, first, bounds | {name: (low, cut)}, turn + 1)).otherwise(
        _halved(files - left, first + left, bounds | {name: (cut, high)}, turn + 1))


def write_filter_ready(spark: SparkSession, settled: DataFrame, base: str, files: int = 64) -> str:
    """Write settled payments as ``files`` files of similar size and publish them as a new version; returns it."""
    # One row per status, day, bank and mode: few, whatever the number of payments.
    cells = settled.groupBy("status", *[grouped(name).alias(name) for name, grouped in HALVED.items()]).agg(
        F.count(F.lit(1)).alias("n"))
    sizes = dict(cells.groupBy("status").agg(F.sum("n")).collect())
    share = sizes.get("FAILED", 0) / max(1, sum(sizes.values()))
    failed = min(files - 1, max(1, round(files * share)))
    everywhere = dict.fromkeys(HALVED, (0.0, 1.0))
    number = F.when(F.col("status") == "FAILED", _halved(failed, 0, everywhere)).otherwise(
        _halved(files - failed, failed, everywhere))
    rows = with_places(settled, cells).withColumn("file", number).repartitionById(files, F.col("file"))
    rows = rows.sortWithinPartitions("status", "bank_id", "mode_id", "txn_time").select(settled.columns)
    version = new_version_id()
    rows.write.mode("errorifexists").parquet(version_path(base, version, "payments"))
    publish(spark, base, version, ["payments"])
    return version


def read_filter_ready(spark: SparkSession, base: str) -> DataFrame:
    """The published table."""
    return read_published(spark, base, "payments", PAYMENTS)


def file_ranges(table: DataFrame) -> DataFrame:
    """One row per file: its number, rows, and the least and greatest value of each filtered column."""
    columns, ranged = ["txn_time", "bank_id", "mode_id", "status"], [("min", F.min), ("max", F.max)]
    # Least and greatest texts are found by sorting rows, so rows are first reduced to one per file and status.
    parts = table.groupBy(F.col("_metadata.file_path").alias("file"), "status").agg(
        F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{name}_{c}") for c in columns[:-1] for name, f in ranged])
    files = parts.groupBy("file").agg(
        F.sum("rows").alias("rows"), *[f(f"{name}_{c}").alias(f"{name}_{c}") for c in columns[:-1] for name, f in ranged],
        *[f("status").alias(f"{name}_status") for name, f in ranged])
    number = F.row_number().over(W.partitionBy().orderBy("file")).alias("file_no")
    return files.select(number, "rows", *[f"{name}_{c}" for c in columns for name, _ in ranged])
