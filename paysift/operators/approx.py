"""Approximate and sampled views of the payments.

Distinct payers use mergeable HyperLogLog sketches: one sketch per bank id is built with
partial aggregation, then sketches of ids sharing a bank name are unioned. Quantiles use
Spark's mergeable quantile summaries. Heavy merchants are counted exactly, because the
per-merchant partial aggregation is already cheaper than a sketch. The sample keeps each
payment by a hashed draw of its id, so it is the same however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import failed_flag, uniform

# 2^16 registers: relative standard error about 0.4%.
HLL_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct_payers_by_bank(settled: DataFrame, banks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per bank name: exact payment count and approximate distinct non-NULL payers."""
    per_id = settled.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.hll_sketch_agg(F.col("user_id"), lg_k).alias("sketch"))
    per_name = per_id.join(banks.select("bank_id", "bank_name"), "bank_id", "inner") \
        .groupBy("bank_name").agg(F.sum("txns").cast("long").alias("txns"),
                                  F.hll_union_agg("sketch").alias("sketch"))
    return per_name.select("bank_name", "txns", F.hll_sketch_estimate("sketch").cast("long").alias("approx_payers")) \
        .orderBy("bank_name")


def approx_amount_quantiles_by_mode(view: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per mode: count of non-NULL amounts and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = view.where(F.col("amount").isNotNull()).groupBy("mode_name") \
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("mode_name", "rows", *[F.col("q")[i].cast("decimal(12,2)").alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])]).orderBy("mode_name")


def approx_top_failing_merchants(settled: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Merchants holding at least ``min_share`` of failed payments, with their failed count.

    The share's denominator is a whole-frame sum over the per-merchant counts (one row
    per merchant), so the payments are read once.
    """
    per = settled.where(failed_flag("status")).groupBy("merchant_id").agg(F.count(F.lit(1)).alias("approx_failed"))
    everything = F.sum("approx_failed").over(W.partitionBy())
    return per.withColumn("all_failed", everything) \
        .where(F.col("approx_failed") >= F.lit(min_share) * F.col("all_failed")) \
        .select("merchant_id", "approx_failed").orderBy(F.col("approx_failed").desc(), "merchant_id")


def stratified_sample_payments(settled: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each payment kept with probability ``fraction``, decided by (seed, txn_id) alone."""
    return settled.where(uniform(seed, "txn_id", "sample") < F.lit(fraction))


def audit_sample(settled: DataFrame, k: int = 300, seed: int = 91) -> DataFrame:
    """``k`` failed payments (all, if fewer) drawn one after another, each time in proportion to amount.

    Every payment gets an exponential waiting time with its amount as rate, hashed from (seed, txn_id). Taking payments
    in the order of these times is the same as drawing without replacement. Only ``k`` rows of each task are compared,
    and the draw doesn't depend on how the data is split.
    """
    failed = settled.where((F.col("status") == "FAILED") & (F.col("amount") > 0))
    wait = -F.log(uniform(seed, "txn_id", "audit")) / F.col("amount").cast("double")
    drawn = failed.select("txn_id", "bank_id", "amount", wait.alias("wait")).orderBy("wait", "txn_id").limit(k)
    return drawn.select(F.row_number().over(W.partitionBy().orderBy("wait", "txn_id")).alias("draw_no"),
                        "txn_id", "bank_id", "amount")
