"""Running failure totals kept current as payments arrive: by window, by bank, and bank alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import pct
from paysift.streaming.versions import delta_sink, payment_stream, read_totals, run_available

VERSION_COLUMNS = ["txn_id", "ingested_at", "bank_id", "txn_time", "status", "amount"]


def _window_keys(minutes: int):
    def keys(side: str):
        w = F.window(F.col(f"{side}.txn_time"), f"{minutes} minutes")
        return [w.start.alias("window_start"), w.end.alias("window_end")]
    return keys


def _bank_keys(side: str):
    return [F.col(f"{side}.bank_id").alias("bank_id")]


def _bank_window_keys(minutes: int):
    def keys(side: str):
        w = F.window(F.col(f"{side}.txn_time"), f"{minutes} minutes")
        return [F.col(f"{side}.bank_id").alias("bank_id"), w.start.alias("window_start"), w.end.alias("window_end")]
    return keys


def _run(spark: SparkSession, source: str, work_dir: str, keys, max_files_per_trigger: int | None) -> str:
    target, checkpoint = f"{work_dir}/deltas", f"{work_dir}/checkpoint"
    stream = payment_stream(spark, source, max_files_per_trigger).select(*VERSION_COLUMNS)
    run_available(stream, delta_sink(target, f"{checkpoint}/versions", keys), checkpoint)
    return target


def failure_windows(spark: SparkSession, target: str) -> DataFrame:
    """Current per-window totals from the delta log."""
    t = read_totals(spark, target, ["window_start", "window_end"])
    return t.select("window_start", "window_end", "total", "failed",
                    F.coalesce("lost", F.lit(0)).cast("decimal(22,2)").alias("revenue_lost")).orderBy("window_start")


def stream_failure_windows(spark: SparkSession, source: str, work_dir: str, minutes: int = 15,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Failure counts and value lost per ``minutes`` window of payment time, kept current."""
    target = _run(spark, source, work_dir, _window_keys(minutes), max_files_per_trigger)
    return failure_windows(spark, target)


def bank_totals(spark: SparkSession, target: str, banks: DataFrame) -> DataFrame:
    """Current per-bank totals as the failure-by-bank table."""
    t = read_totals(spark, target, ["bank_id"]).join(banks.select("bank_id", "bank_name"), "bank_id")
    g = t.groupBy("bank_name").agg(F.sum("total").cast("long").alias("total_txns"),
                                   F.sum("failed").cast("long").alias("failed_txns"),
                                   F.sum("lost_rows").alias("lost_rows"), F.sum("lost").alias("lost"))
    return g.select("bank_name", "total_txns", "failed_txns", pct("failed_txns", "total_txns").alias("failure_rate_pct"),
                    F.when(F.col("lost_rows") > 0, F.col("lost")).cast("decimal(22,2)").alias("revenue_lost")) \
        .orderBy(F.col("failure_rate_pct").desc(), "bank_name")


def stream_bank_totals(spark: SparkSession, source: str, work_dir: str, banks: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per bank, finally equal to the failure-by-bank table."""
    target = _run(spark, source, work_dir, _bank_keys, max_files_per_trigger)
    return bank_totals(spark, target, banks)


def bank_alerts(spark: SparkSession, target: str, banks: DataFrame, min_txns: int = 20,
                min_rate: float = 0.30) -> DataFrame:
    """(bank, window) cells with at least ``min_txns`` payments and a failure share of ``min_rate`` or more."""
    t = read_totals(spark, target, ["bank_id", "window_start", "window_end"]) \
        .join(banks.select("bank_id", "bank_name"), "bank_id")
    g = t.groupBy("bank_name", "window_start", "window_end").agg(
        F.sum("total").cast("long").alias("total"), F.sum("failed").cast("long").alias("failed"))
    # Compared in whole percent points so 30% of 20 is exactly 6.
    hits = (F.col("total") >= min_txns) & (F.col("failed") * 100 >= F.lit(int(round(min_rate * 100))) * F.col("total"))
    return g.where(hits).select("bank_name", "window_start", "window_end", "total", "failed",
                                pct("failed", "total").alias("failure_rate")).orderBy("bank_name", "window_start")


def stream_bank_alerts(spark: SparkSession, source: str, work_dir: str, banks: DataFrame, minutes: int = 10,
                       min_txns: int = 20, min_rate: float = 0.30,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for banks whose failure share in a ``minutes`` window reaches ``min_rate``."""
    target = _run(spark, source, work_dir, _bank_window_keys(minutes), max_files_per_trigger)
    return bank_alerts(spark, target, banks, min_txns, min_rate)
