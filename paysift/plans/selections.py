"""Stored summaries behind the dashboard, and the key figures of every selection answered from them.

A summary row covers one day, bank and mode and one range of 32,768 payer ids. It holds counts, the value lost and two
bitmaps: who paid, and who had a failed payment. Counts add up and bitmaps merge, so any period, bank and mode is answered
exactly without reading payments again. A row's size doesn't depend on the number of payments.

A refresh writes the summaries of the given days only, with the list of those days, and publishes both together. The
newest refresh of a day counts, also where it left the day without payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import pct
from paysift.operators.kernel import LOST_TYPE
from paysift.plans.publish import new_version_id, publish, published_versions, version_path

#: Lengths in calendar months of the periods that can be selected.
PERIODS = [1, 3, 12]
FIGURES = ["total", "failed", "revenue_lost"]


def _together(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows dealt out by ``keys`` before they are grouped.

    Bitmaps are thousands of times larger in memory than when compressed. So they aren't built before the shuffle, and the
    shuffle's partitions, which look small, aren't merged.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def summarize(enriched: DataFrame) -> DataFrame:
    """Summaries of enriched payments per day, bank, mode and range of payer ids.

    Payments without a payer have a range of their own (NULL) with empty bitmaps.
    """
    position, keys = F.bitmap_bit_position("user_id"), ["day", "bank_name", "mode_name", "payer_range"]
    rows = enriched.select(F.to_date("txn_time").alias("day"), "bank_name", "mode_name", "user_id", "is_failed", "amount",
                           F.bitmap_bucket_number("user_id").alias("payer_range"))
    return _together(rows, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_failed").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("is_failed"), F.col("amount"))), F.lit(0)).cast(LOST_TYPE).alias("revenue_lost"),
        F.bitmap_construct_agg(position).alias("payers"),
        F.bitmap_construct_agg(F.when(F.col("is_failed"), position)).alias("failed_payers"))


def refresh_summaries(spark: SparkSession, enriched: DataFrame, target: str, days: DataFrame | None = None) -> None:
    """Stores the summaries of ``days`` (one column ``day``; all days of ``enriched`` by default) in ``target``.

    When payments arrive late or are corrected, pass the days that they belong to, and for a payment whose time changed
    also the day it was counted in before. Other days keep their stored summaries.
    """
    version = new_version_id()
    if days is not None:
        dated = enriched.withColumn("day", F.to_date("txn_time"))
        enriched = dated.join(days.select("day").distinct(), "day", "left_semi").drop("day")
    path = version_path(target, version, "summaries")
    summarize(enriched).withColumn("version", F.lit(version)).write.parquet(path)
    refreshed = spark.read.parquet(path) if days is None else days
    refreshed.select("day", F.lit(version).alias("version")).distinct() \
        .write.parquet(version_path(target, version, "days"))
    publish(spark, target, version, ["summaries", "days"])


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    """The newest stored summaries of every day."""
    versions = published_versions(spark, target)
    days, summaries = [spark.read.parquet(*[version_path(target, version, table) for version in versions])
                       for table in ("days", "summaries")]
    newest = days.groupBy("day").agg(F.max("version").alias("version"))
    return summaries.join(newest, ["day", "version"], "left_semi")


def selection_kpis(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Key figures of every selection: a period that ends with a month with payments, one bank or all, one mode or all.

    ``month`` is the period's last month and ``months`` its length; a NULL ``bank_name`` or ``mode_name`` stands for all.
    ``payers`` counts everyone once per selection, ``failed_payers`` those with a failed payment in it. Selections
    without payments are left out.
    """
    names, merged = ["bank_name", "mode_name"], ["payers", "failed_payers"]

    def added() -> list:
        return [*[F.sum(c).alias(c) for c in FIGURES], *[F.bitmap_or_agg(c).alias(c) for c in merged]]

    # Days merge into months first, so that the longer periods combine few rows.
    held = ["held", *names, "payer_range"]
    monthly = _together(summaries.withColumn("held", F.trunc("day", "month")), held).groupBy(*held).agg(*added())
    # A month counts in its own period and in those ending up to ``months - 1`` months later.
    offers = F.array(*[F.struct(F.lit(length).alias("months"), F.lit(later).alias("later"))
                       for length in periods for later in range(length)])
    ends = summaries.select(F.trunc("day", "month").alias("month")).distinct()
    offered = monthly.select("*", F.inline(offers)).withColumn("month", F.add_months("held", F.col("later")))
    period = offered.join(ends, "month", "left_semi").groupBy("month", "months", *names, "payer_range").agg(*added())
    # Each row counts for its own bank and mode, and for all banks and all modes.
    for name in names:
        period = period.withColumn(name, F.explode(F.array(F.col(name), F.lit(None).cast("string"))))
    ranges = period.groupBy("month", "months", *names, "payer_range").agg(*added())
    totals = ranges.groupBy("month", "months", *names).agg(
        *[F.sum(c).alias(c) for c in FIGURES], *[F.sum(F.bitmap_count(c)).alias(c) for c in merged])
    return totals.select(
        "month", "months", *names, F.col("total").cast("long"), F.col("failed").cast("long"),
        pct(F.col("total") - F.col("failed"), "total", 1).alias("success_rate_pct"),
        F.col("revenue_lost").cast(LOST_TYPE), *[F.col(c).cast("long") for c in merged])
