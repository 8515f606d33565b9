"""How a month's figures change after its close, as late and corrected payments arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import epoch_seconds_ntz, is_settled, month_start, normalized_status, pct
from paysift.operators.feed import VERSION_ORDER, feed_versions, payment_versions, version_key
from paysift.operators.kernel import LOST_TYPE

VALUES = ["txn_id", "txn_time", "status", "amount"]


def version_periods(payments: DataFrame, valid: DataFrame) -> DataFrame:
    """Every delivered version of each payment with the time ``held_until`` at which the next one replaced it.

    A version held from its ``ingested_at`` on; ``held_until`` is NULL for the current one. One pass in version order
    finds all periods, so that any past state can be read off without resolving payments again.
    """
    versions = payment_versions(payments).unionByName(feed_versions(valid)).select(*VALUES, *VERSION_ORDER)
    following = F.lead("ingested_at").over(W.partitionBy("txn_id").orderBy(version_key()))
    return versions.withColumn("held_until", following)


def monthly_close_restatement(payments: DataFrame, valid: DataFrame) -> DataFrame:
    """Payments, failures, value lost and failure rate of each month as known at its close, and as known now.

    A month closes at midnight UTC before the next one begins. At either time a payment counts by the version held
    then, in the month of that version. ``valid`` holds typed feed lines. Repeated deliveries change nothing.
    """
    month = month_start("txn_time")
    close = F.timestamp_seconds(epoch_seconds_ntz(F.add_months(month, 1).cast("timestamp_ntz")))
    settled = version_periods(payments, valid).where(is_settled("status"))
    closing = (F.col("ingested_at") < close) & (F.col("held_until").isNull() | (F.col("held_until") >= close))
    states = {"closing": closing, "final": F.col("held_until").isNull()}
    failed = normalized_status("status") == "FAILED"

    def figures(name: str, held: Column) -> list[Column]:
        return [F.count_if(held).alias(f"{name}_total"), F.count_if(held & failed).alias(f"{name}_failed"),
                F.coalesce(F.sum(F.when(held & failed, F.col("amount"))), F.lit(0)).cast(LOST_TYPE).alias(f"{name}_lost")]

    monthly = settled.where(closing | states["final"]).groupBy(month.alias("month")).agg(
        *[column for name, held in states.items() for column in figures(name, held)])
    for name in states:
        monthly = monthly.withColumn(f"{name}_rate", pct(f"{name}_failed", f"{name}_total"))
    return monthly.select(
        "month", *[f"{name}_{value}" for name in states for value in ("total", "failed", "lost", "rate")],
        (F.col("final_rate") - F.col("closing_rate")).alias("change_pct_pts"))
