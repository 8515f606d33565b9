"""Resolving delivered payment rows to payment versions.

The fact is a delivery log: a payment may arrive several times (exact repeats, an
earlier PENDING row, corrections). The current version of a payment is its row with the
greatest ``ingested_at``; rows equal in (txn_id, ingested_at) are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import epoch_seconds_ntz, is_settled, normalized_status, pct

PAYMENT_COLUMNS = ["txn_id", "user_id", "bank_id", "mode_id", "device_id", "merchant_id",
                   "amount", "txn_time", "status", "reason_id", "ingested_at"]


def latest_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order`` (descending columns).

    Planned as a hash shuffle on the key with a per-group top-1; Spark applies the
    limit before the shuffle as well (window group limit), so repeats are dropped
    map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(W.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")


def current_payments(payments: DataFrame) -> DataFrame:
    """The latest delivered row per txn_id, all columns as delivered."""
    return latest_per_key(payments.select(*PAYMENT_COLUMNS), "txn_id", [F.col("ingested_at").desc()])


def settled_payments(current: DataFrame) -> DataFrame:
    """Current payments whose status is SUCCESS or FAILED (trimmed, any case), upper-cased."""
    return current.where(is_settled("status")).withColumn("status", normalized_status("status"))


def duplicate_txn_report(payments: DataFrame) -> DataFrame:
    """Every txn_id delivered more than once: copies, distinct versions, first/last arrival.

    ``versions`` counts distinct whole rows with NULL equal to NULL (a hash of the row
    is not used, so the count is exact).
    """
    per_row = payments.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("txn_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.max_by("status", "ingested_at").alias("latest_status"),
        )
        .where(F.col("copies") > 1)
        .select("txn_id", F.col("copies").cast("long"), F.col("versions").cast("long"),
                "first_ingested_at", "last_ingested_at", "latest_status")
    )


def stuck_pending_payments(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose latest row is still PENDING, with whole hours waited up to ``as_of``.

    ``as_of`` is the latest arrival in the whole fact (one scalar aggregate, joined back
    as a single row).
    """
    as_of = payments.agg(F.max("ingested_at").alias("as_of"))
    pending = current.where(normalized_status("status") == F.lit("PENDING"))
    waited = F.floor(
        (F.unix_micros(F.col("as_of")) - F.lit(1_000_000) * epoch_seconds_ntz("txn_time")) / F.lit(3_600_000_000)
    )
    return pending.crossJoin(F.broadcast(as_of)).select(
        "txn_id", "bank_id", "amount", "txn_time", "ingested_at", waited.cast("long").alias("waiting_hours")
    )


def late_arrival_report(payments: DataFrame) -> DataFrame:
    """Per date of payment: payments, how many first arrived over 1 h and 1 day late.

    A payment's first arrival is its least ``ingested_at``; its delay is that instant
    minus ``txn_time`` read as UTC, floored to whole seconds.
    """
    first = payments.groupBy("txn_id").agg(
        F.min_by("txn_time", "ingested_at").alias("txn_time"),
        F.min("ingested_at").alias("first_at"),
    )
    delay = (F.unix_micros("first_at") - F.lit(1_000_000) * epoch_seconds_ntz("txn_time"))
    delay_s = F.floor(delay / F.lit(1_000_000)).cast("long")
    per_txn = first.select(F.to_date("txn_time").alias("txn_date"), delay_s.alias("delay"))
    daily = per_txn.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("delay") > 3600).alias("late_1h"),
        F.count_if(F.col("delay") > 86400).alias("late_1d"),
        F.max("delay").alias("max_delay_seconds"),
    )
    return daily.select(
        "txn_date", "payments", "late_1h", "late_1d", "max_delay_seconds",
        pct("late_1h", "payments").alias("pct_late_1h"),
    )
