"""The stretch of a bank's payments in which most more failed than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import epoch_seconds_ntz, failed_flag, month_start
from paysift.operators.kernel import LOST_TYPE

#: Width in seconds of the time slices that split one bank's payments across tasks; months consist of whole slices.
SLICE_SECONDS = 300
#: Scores are whole numbers beyond the range of a long when banks have billions of payments.
SCORE = "decimal(38,0)"


def _stretch(end: Column, start: Column) -> Column:
    """The stretch from ``start`` to ``end``, ordered so that the least is the best: highest score, shortest, earliest."""
    return F.struct((start["score"] - end["score"]).cast(SCORE).alias("score"), (end["n"] + start["n"]).alias("txns"),
                    start["at"].alias("start"), end["at"].alias("end"))


def worst_outages(settled: DataFrame, banks: DataFrame) -> DataFrame:
    """Each bank's worst outage of each month: the unbroken run of payments with the most failures beyond twice its usual rate.

    With r for the bank's failure rate over all months, a run of ``txns`` payments has an excess of failed - 2 * r * txns.
    Months without an excess above 0 have no row. The fewest payments, then the earliest run, win ties.

    Every payment adds a score to a running sum, 1 - 2r if it failed and -2r if not, multiplied by the bank's number of
    payments to stay whole and exact. The best run ends where the sum has risen most above an earlier value. That is found
    within short time slices first, each summed up in one row, and across slices from those rows, so that no task holds all
    payments of a bank. ``settled`` is read three times; pass a stored table.
    """
    named = settled.join(banks.select("bank_id", "bank_name"), "bank_id").withColumn("month", month_start("txn_time"))
    failed = failed_flag("status")
    usual = named.groupBy("bank_name").agg(F.count(F.lit(1)).alias("all_txns"), F.count_if(failed).alias("all_failed"))

    rows = named.select("bank_name", "month", F.floor(epoch_seconds_ntz("txn_time") / SLICE_SECONDS).alias("slice"),
                        F.struct("txn_time", "txn_id").alias("at"), failed.alias("f")).join(usual, "bank_name")
    group = ["bank_name", "month"]
    upto = W.partitionBy(*group, "slice").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumns({"n": F.count(F.lit(1)).over(upto), "k": F.count_if("f").over(upto)})
    weight = F.col("all_txns").cast("decimal(19,0)")
    score = (weight * F.col("k") - F.col("all_failed").cast("decimal(19,0)") * 2 * F.col("n")).cast(SCORE)
    rows = rows.withColumn("score", score)
    # The best runs start and end with a failure. A start holds the sum before it and minus the payments before it, so
    # that the least start is the lowest sum and, among equals, the latest.
    before = (F.col("score") - weight + 2 * F.col("all_failed")).cast(SCORE)
    start = F.when(F.col("f"), F.struct(before.alias("score"), (1 - F.col("n")).alias("n"), "at"))
    rows = rows.withColumn("start", F.min(start).over(upto))
    end = F.struct("score", "n", "at")
    # An end is kept with its sum negated, so that the least end is the highest sum and, among equals, the earliest.
    negated = F.struct((-F.col("score")).cast(SCORE).alias("score"), "n", "at")
    slices = rows.groupBy(*group, "slice").agg(
        F.first("all_txns").alias("all_txns"), F.max("n").alias("n"), F.max_by("score", "n").alias("score"),
        F.min("start").alias("start"), F.min(F.when(F.col("f"), negated)).alias("end"),
        F.min(F.when(F.col("f"), _stretch(end, F.col("start")))).alias("within"))

    earlier = W.partitionBy(*group).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices = slices.withColumns({"n0": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
                                 "score0": F.coalesce(F.sum("score").over(earlier), F.lit(0)).cast(SCORE)})
    start = F.when(F.col("start").isNotNull(), F.struct(
        (F.col("start.score") + F.col("score0")).cast(SCORE).alias("score"), (F.col("start.n") - F.col("n0")).alias("n"),
        F.col("start.at").alias("at")))
    slices = slices.withColumn("start", start).withColumn("opened", F.min("start").over(earlier))
    end = F.struct((F.col("score0") - F.col("end.score")).cast(SCORE).alias("score"), (F.col("end.n") + F.col("n0")).alias("n"),
                   F.col("end.at").alias("at"))
    across = F.when(F.col("opened").isNotNull() & F.col("end").isNotNull(), _stretch(end, F.col("opened")))
    worst = slices.groupBy(*group).agg(F.first("all_txns").alias("all_txns"),
                                       F.min(F.least("within", across)).alias("worst")).where(F.col("worst.score") < 0)

    inside = F.struct("txn_time", "txn_id").between(F.col("worst.start"), F.col("worst.end"))
    cost = named.where(failed).join(worst, group).where(inside).groupBy(*group, "worst", "all_txns").agg(
        F.count(F.lit(1)).alias("failed"), F.count_distinct("user_id").alias("failed_payers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(LOST_TYPE).alias("revenue_lost"))
    return cost.select(
        *group, F.col("worst.start.txn_time").alias("started_at"), F.col("worst.end.txn_time").alias("ended_at"),
        F.col("worst.txns").alias("txns"), "failed",
        (-F.col("worst.score").cast("double") / F.col("all_txns")).alias("excess"), "failed_payers", "revenue_lost")
