"""The wide payment table behind every dashboard dataset, and the selection filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import device_label, failed_flag, hour_of_day, month_start, weekday_name
from paysift.operators.joins import lookup

ENRICHED_COLUMNS = ["txn_id", "user_id", "merchant_id", "amount", "txn_time", "status", "reason_id",
                    "bank_name", "mode_name", "device_type", "os_version", "reason_text",
                    "device", "hour", "weekday", "month", "is_failed"]


def attach_labels(settled: DataFrame, banks: DataFrame, modes: DataFrame, devices: DataFrame,
                  reasons: DataFrame) -> DataFrame:
    """Bank, mode and device labels (inner joins) and the reason text (left join).

    Lookups are broadcast when a bounded count proves them small.
    """
    df = lookup(settled, banks.select("bank_id", "bank_name"), "bank_id")
    df = lookup(df, modes.select("mode_id", "mode_name"), "mode_id")
    df = lookup(df, devices.select("device_id", "device_type", "os_version"), "device_id")
    return lookup(df, reasons.select("reason_id", "reason_text"), "reason_id", how="left")


def derive_columns(df: DataFrame) -> DataFrame:
    """Adds ``device`` (type and version), ``hour``, ``weekday``, ``month`` and ``is_failed``."""
    return df.select(
        "txn_id", "user_id", "merchant_id", "amount", "txn_time", "status", "reason_id",
        "bank_name", "mode_name", "device_type", "os_version", "reason_text",
        device_label().alias("device"),
        hour_of_day("txn_time").alias("hour"),
        weekday_name("txn_time").alias("weekday"),
        month_start("txn_time").alias("month"),
        failed_flag("status").alias("is_failed"),
    )


def enriched_payments(settled: DataFrame, banks: DataFrame, modes: DataFrame, devices: DataFrame,
                      reasons: DataFrame) -> DataFrame:
    """Settled payments with their labels and derived time fields: the dashboard's base table."""
    return derive_columns(attach_labels(settled, banks, modes, devices, reasons))


def filter_options(enriched: DataFrame) -> DataFrame:
    """Distinct bank names (kind 'bank') and mode names (kind 'mode') present, sorted.

    Each row offers both of its names through one explode, so the rows are read once.
    """
    pairs = F.array(F.struct(F.lit("bank").alias("kind"), F.col("bank_name").alias("value")),
                    F.struct(F.lit("mode").alias("kind"), F.col("mode_name").alias("value")))
    return enriched.select(F.explode(pairs).alias("p")).select("p.*").distinct().orderBy("kind", "value")


def _member(col: str, values: Sequence[str] | None):
    if values is None:
        return F.lit(True)
    values = list(values)
    return F.col(col).isin(values) if values else F.lit(False)


def filtered_view(enriched: DataFrame, banks: Sequence[str] | None = None,
                  modes: Sequence[str] | None = None) -> DataFrame:
    """Rows whose bank and mode are in the chosen lists; None means all, [] means none."""
    return enriched.where(_member("bank_name", banks) & _member("mode_name", modes))
