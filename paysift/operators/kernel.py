"""The shared counting kernel: payments, failures and lost value for any grouping.

Diagnostics aggregate the fact by lookup ids first. Partial aggregation runs before the
shuffle, so only one row per id combination and task crosses the network, whatever the
data volume or key skew. Labels are attached to that small result afterwards and the
counts re-aggregated by label, because labels (reason texts, device pairs) need not be
unique per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import failed_flag, pct

LOST_TYPE = "decimal(22,2)"


def counts(df: DataFrame, keys: list, failed: Column | None = None, amount: str = "amount") -> DataFrame:
    """Group ``df`` by ``keys``: total rows, failed rows and the amount of failed rows.

    ``failed`` defaults to status = FAILED. ``lost`` is NULL when no failed row has an amount.
    """
    failed = failed_flag("status") if failed is None else failed
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(failed).alias("failed"),
        F.sum(F.when(failed, F.col(amount))).cast(LOST_TYPE).alias("lost"),
    )


def relabel(agg: DataFrame, lookups: list[tuple[DataFrame, str, list[str]]], labels: list) -> DataFrame:
    """Inner-join each (lookup, key, label columns) onto aggregated counts, regroup by ``labels``.

    The inputs are aggregates, so these joins are between small tables.
    """
    out = agg
    for dim, key, cols in lookups:
        out = out.join(dim.select(key, *cols), on=key, how="inner")
    return out.groupBy(*labels).agg(
        F.sum("total").cast("long").alias("total"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("lost").cast(LOST_TYPE).alias("lost"),
    )


def with_rate(df: DataFrame, name: str = "failure_rate_pct", places: int = 2) -> DataFrame:
    """Add the rounded failure rate of ``failed`` over ``total``."""
    return df.withColumn(name, pct("failed", "total", places))
