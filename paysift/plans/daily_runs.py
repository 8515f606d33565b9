"""Loading payments day by day as they arrive, with the failure figures known after every run.

A run covers one UTC date of arrivals. Runs that are due are caught up on together, in one pass over their rows: figures
after each date follow from what its rows changed. Loading every day on its own gives the same tables.

What a call loads is one published version of three tables in the target folder: ``versions``, for each payment and date
the row that the run left in place; ``quarantine``, the rejected feed lines; and ``runs``, the figures. They are published
together, so what a stopped call has written is never read and the next call does its work. Payments that a run doesn't
touch are not rewritten. A loaded date is closed: load a date only when it is over (see ``upto``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import is_settled, normalized_status, pct
from paysift.operators import feed as fd
from paysift.operators.kernel import LOST_TYPE
from paysift.operators.versions import PAYMENT_COLUMNS, latest_per_key
from paysift.plans.publish import new_version_id, publish, published_versions, version_path

TABLES = ["versions", "quarantine", "runs"]
FIGURES = ["total", "failed", "revenue_lost"]
DAY_SECONDS = 86_400


def _utc_date(instant: str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int"))


def _arrived(rows: DataFrame, instant: str, after: dt.date | None, upto: dt.date | None) -> DataFrame:
    """Rows that arrived on later dates than ``after`` and up to ``upto``, as ranges that the scan can use."""
    def midnight_after(day: dt.date) -> Column:
        return F.timestamp_seconds(F.lit(((day - dt.date(1970, 1, 1)).days + 1) * DAY_SECONDS))
    if after is not None:
        rows = rows.where(F.col(instant) >= midnight_after(after))
    return rows if upto is None else rows.where(F.col(instant) < midnight_after(upto))


def _read(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    done = published_versions(spark, target)
    return spark.read.parquet(*[version_path(target, v, table) for v in done]) if done else None


def changes_by_date(versions: DataFrame, held: DataFrame | None) -> DataFrame:
    """What each date's rows changed: payments added and corrected, and the differences in total, failures and loss.

    ``versions`` holds at most one row per payment and date; ``held`` the rows in place before them.
    """
    rows = versions.withColumn("arrived", F.lit(True))
    if held is not None:
        rows = rows.unionByName(held.withColumn("arrived", F.lit(False)))
    settled, failed = is_settled("status"), normalized_status("status") == "FAILED"
    counted = F.struct(F.when(settled, 1).otherwise(0).alias("total"), F.when(failed, 1).otherwise(0).alias("failed"),
                       F.when(failed, F.coalesce("amount", F.lit(0))).otherwise(0).alias("revenue_lost"))
    rows = rows.select("txn_id", "run_date", "arrived", counted.alias("now"))
    before = F.lag("now").over(W.partitionBy("txn_id").orderBy("run_date"))
    return rows.withColumn("before", before).where("arrived").groupBy("run_date").agg(
        F.count_if(F.col("before").isNull()).alias("new_payments"),
        F.count_if(F.col("before").isNotNull()).alias("corrected_payments"),
        *[F.sum(F.col(f"now.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in FIGURES])


def load_daily_runs(spark: SparkSession, payments: DataFrame, feed: DataFrame, lookups: Mapping[str, DataFrame],
                    target: str, upto: dt.date | None = None) -> DataFrame:
    """Loads all dates of arrivals that ``target`` doesn't hold yet, up to ``upto``; returns the figures of all runs."""
    runs = _read(spark, target, "runs")
    last = None if runs is None else runs.orderBy(F.col("run_date").desc()).first()
    after = None if last is None else last["run_date"]
    version = new_version_id()
    versions_path, quarantine_path, runs_path = [version_path(target, version, table) for table in TABLES]

    lines = fd.parse_lines(fd.distinct_lines(_arrived(feed, "landed_at", after, upto)), lookups)
    lines_path = version_path(target, version, "lines")  # parsed once for all that follows
    lines.select(*fd.TYPED_COLUMNS, "failed_column").write.parquet(lines_path)
    lines = spark.read.parquet(lines_path).withColumn("run_date", _utc_date("landed_at"))
    fd.quarantine_rows(lines).write.parquet(quarantine_path)

    arrived = fd.payment_versions(_arrived(payments, "ingested_at", after, upto)).unionByName(
        fd.feed_versions(fd.valid_rows(lines))).withColumn("run_date", _utc_date("ingested_at"))
    latest_per_key(arrived, ["txn_id", "run_date"], [fd.version_key().desc()]).write.parquet(versions_path)
    versions, held = spark.read.parquet(versions_path), _read(spark, target, "versions")
    if held is not None:
        held = latest_per_key(held.join(versions, "txn_id", "left_semi"), "txn_id", [F.col("run_date").desc()])

    by_line = lines.groupBy("run_date").agg(F.count(F.lit(1)).alias("feed_lines"),
                                            F.count("failed_column").alias("quarantined_lines"))
    days = by_line.join(changes_by_date(versions, held), "run_date", "full_outer").na.fill(0)
    # One row per date: few enough to add up in one place.
    so_far = W.partitionBy().orderBy("run_date").rowsBetween(W.unboundedPreceding, 0)
    known = {c: F.sum(c).over(so_far) + F.lit(0 if last is None else last[c]) for c in FIGURES}
    days = days.withColumns(known).select(
        "run_date", *[F.col(c).cast("long") for c in ("feed_lines", "quarantined_lines", "new_payments",
                                                      "corrected_payments", "total", "failed")],
        pct("failed", "total").alias("failure_rate"), F.col("revenue_lost").cast(LOST_TYPE))
    days.write.parquet(runs_path)
    if last is None or not spark.read.parquet(runs_path).isEmpty():
        publish(spark, target, version, TABLES)
    return _read(spark, target, "runs")


def loaded_payments(spark: SparkSession, target: str) -> DataFrame:
    """All payments as the last run left them."""
    return latest_per_key(_read(spark, target, "versions"), "txn_id", [F.col("run_date").desc()]).select(*PAYMENT_COLUMNS)
