"""The failure diagnostics: where settled payments fail and what the failures cost.

Every function takes settled payments (see ``versions.settled_payments``) and the
lookups it needs, and returns a small ordered DataFrame. Rates are 100 x failed / total
rounded half away from zero to two places; ``revenue_lost`` is the amount of FAILED
payments (NULL when there is none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import failed_flag, hour_of_day, month_start, pct, weekday_name
from paysift.operators.kernel import LOST_TYPE, counts, relabel, with_rate

POCKET_BANK = "Nilgiri Commerce Bank"
POCKET_DEVICE_TYPE = "Android"
POCKET_HOURS = (0, 1, 2)
REST_LABEL = "Everything else"


def status_summary(settled: DataFrame) -> DataFrame:
    """Rows, share of all rows and total amount per status; largest first."""
    by_status = settled.groupBy("status").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").cast(LOST_TYPE).alias("total_amount"),
    )
    everything = F.sum("txns").over(W.partitionBy())
    return by_status.select(
        "status", "txns", pct("txns", everything).alias("pct_of_total"), "total_amount"
    ).orderBy(F.col("txns").desc(), "status")


def failure_by_bank(settled: DataFrame, banks: DataFrame) -> DataFrame:
    """Rate and lost value per bank name; worst first."""
    agg = relabel(counts(settled, ["bank_id"]), [(banks, "bank_id", ["bank_name"])], ["bank_name"])
    return with_rate(agg).select(
        "bank_name", F.col("total").alias("total_txns"), F.col("failed").alias("failed_txns"),
        "failure_rate_pct", F.col("lost").alias("revenue_lost"),
    ).orderBy(F.col("failure_rate_pct").desc(), "bank_name")


def failure_by_mode(settled: DataFrame, modes: DataFrame) -> DataFrame:
    """Rate per payment mode name; worst first."""
    agg = relabel(counts(settled, ["mode_id"]), [(modes, "mode_id", ["mode_name"])], ["mode_name"])
    return with_rate(agg).select(
        "mode_name", F.col("total").alias("total_txns"), "failure_rate_pct"
    ).orderBy(F.col("failure_rate_pct").desc(), "mode_name")


def failure_by_device(settled: DataFrame, devices: DataFrame) -> DataFrame:
    """Rate per (device_type, os_version) label pair, NULL version its own group; worst first."""
    agg = relabel(counts(settled, ["device_id"]), [(devices, "device_id", ["device_type", "os_version"])],
                  ["device_type", "os_version"])
    return with_rate(agg).select(
        "device_type", "os_version", F.col("total").alias("total_txns"), "failure_rate_pct"
    ).orderBy(F.col("failure_rate_pct").desc(), "device_type", F.col("os_version").asc_nulls_last())


def failure_by_hour(settled: DataFrame) -> DataFrame:
    """Rate per hour of day present, hour ascending."""
    agg = counts(settled.withColumn("hour_of_day", hour_of_day("txn_time")), ["hour_of_day"])
    return with_rate(agg).select(
        "hour_of_day", F.col("total").alias("total_txns"), "failure_rate_pct"
    ).orderBy("hour_of_day")


def failure_by_hour_weekday(settled: DataFrame) -> DataFrame:
    """Rate per (hour of day, weekday) present."""
    df = settled.select(hour_of_day("txn_time").alias("hour_of_day"), weekday_name("txn_time").alias("weekday"),
                        "status", "amount")
    return with_rate(counts(df, ["hour_of_day", "weekday"])).select(
        "hour_of_day", "weekday", "failure_rate_pct"
    ).orderBy("hour_of_day", "weekday")


def _worst(agg: DataFrame, label_order: list, min_txns: int, k: int) -> DataFrame:
    ranked = with_rate(agg.where(F.col("total") > F.lit(min_txns)))
    return ranked.orderBy(F.col("failure_rate_pct").desc(), *label_order).limit(k)


def worst_bank_mode(settled: DataFrame, banks: DataFrame, modes: DataFrame,
                    min_txns: int = 50, k: int = 10) -> DataFrame:
    """Top ``k`` (bank, mode) groups by rate among groups of more than ``min_txns`` rows."""
    agg = relabel(counts(settled, ["bank_id", "mode_id"]),
                  [(banks, "bank_id", ["bank_name"]), (modes, "mode_id", ["mode_name"])],
                  ["bank_name", "mode_name"])
    return _worst(agg, ["bank_name", "mode_name"], min_txns, k).select(
        "bank_name", "mode_name", F.col("total").alias("total_txns"), "failure_rate_pct")


def worst_bank_device(settled: DataFrame, banks: DataFrame, devices: DataFrame,
                      min_txns: int = 50, k: int = 10) -> DataFrame:
    """Top ``k`` (bank, device type, OS version) groups by rate among groups over ``min_txns``."""
    agg = relabel(counts(settled, ["bank_id", "device_id"]),
                  [(banks, "bank_id", ["bank_name"]), (devices, "device_id", ["device_type", "os_version"])],
                  ["bank_name", "device_type", "os_version"])
    order = ["bank_name", "device_type", F.col("os_version").asc_nulls_last()]
    return _worst(agg, order, min_txns, k).select(
        "bank_name", "device_type", "os_version", F.col("total").alias("total_txns"), "failure_rate_pct")


def pocket_label(bank: str = POCKET_BANK) -> str:
    return f"{bank} + Android + 12-3am"


def pocket_vs_rest(settled: DataFrame, banks: DataFrame, devices: DataFrame,
                   bank: str = POCKET_BANK, device_type: str = POCKET_DEVICE_TYPE,
                   hours: tuple[int, ...] = POCKET_HOURS) -> DataFrame:
    """The problem bank's Android payments in the night hours against all other joined rows."""
    night = hour_of_day("txn_time").isin(*hours)
    agg = relabel(counts(settled.withColumn("night", night), ["bank_id", "device_id", "night"]),
                  [(banks, "bank_id", ["bank_name"]), (devices, "device_id", ["device_type"])],
                  ["bank_name", "device_type", "night"])
    in_pocket = (F.col("bank_name") == bank) & (F.col("device_type") == device_type) & F.col("night")
    label = F.when(in_pocket, F.lit(f"{bank} + {device_type} + 12-3am")).otherwise(F.lit(REST_LABEL))
    seg = agg.groupBy(label.alias("segment")).agg(
        F.sum("total").cast("long").alias("total"), F.sum("failed").cast("long").alias("failed"),
        F.sum("lost").cast(LOST_TYPE).alias("lost"))
    return with_rate(seg).select(
        "segment", F.col("total").alias("total_txns"), "failure_rate_pct", F.col("lost").alias("revenue_lost"))


def with_previous_rate(df: DataFrame, window: W) -> DataFrame:
    """Add the previous row's rounded rate and the change in points, exact on hundredths."""
    hundredths = F.round(F.col("failure_rate_pct") * 100).cast("long")
    prev = F.lag(hundredths).over(window)
    return df.select(
        "*",
        (prev.cast("double") / F.lit(100.0)).alias("prev_month_pct"),
        ((hundredths - prev).cast("double") / F.lit(100.0)).alias("change_pct_pts"),
    )


def monthly_trend(settled: DataFrame) -> DataFrame:
    """Rate per month with the change from the latest earlier month present."""
    agg = with_rate(counts(settled.withColumn("month", month_start("txn_time")), ["month"]))
    agg = agg.select("month", F.col("total").alias("total_txns"), "failure_rate_pct")
    # One row per month: the ordered window runs over a few dozen aggregated rows.
    return with_previous_rate(agg, W.partitionBy().orderBy("month")).orderBy("month")


def monthly_bank_trend(settled: DataFrame, banks: DataFrame) -> DataFrame:
    """Rate per bank and month with the change from that bank's previous month present."""
    agg = relabel(counts(settled.withColumn("month", month_start("txn_time")), ["bank_id", "month"]),
                  [(banks, "bank_id", ["bank_name"])], ["bank_name", "month"])
    agg = with_rate(agg).select("bank_name", "month", F.col("total").alias("total_txns"), "failure_rate_pct")
    return with_previous_rate(agg, W.partitionBy("bank_name").orderBy("month")).orderBy("bank_name", "month")


def failure_reason_share(settled: DataFrame, reasons: DataFrame) -> DataFrame:
    """Failures per reason text and their share of failures that have a known reason."""
    by_id = settled.where(failed_flag("status")).groupBy("reason_id").agg(F.count(F.lit(1)).alias("n"))
    by_text = by_id.join(reasons.select("reason_id", "reason_text"), "reason_id", "inner") \
        .groupBy("reason_text").agg(F.sum("n").cast("long").alias("occurrences"))
    everything = F.sum("occurrences").over(W.partitionBy())
    return by_text.select(
        "reason_text", "occurrences", pct("occurrences", everything).alias("pct_of_failures")
    ).orderBy(F.col("occurrences").desc(), "reason_text")
