"""Seeded synthetic payments whose failures cluster where the risk rules say.

Every draw is hashed from (seed, row key, stream name), so output depends only on the
seed and the keys, never on partitioning. Rows come from ``spark.range`` and keys are
drawn by joining a dense 0..N-1 index of each lookup, so nothing is generated on the
driver and no lookup needs to fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.functions import (device_label, epoch_seconds_ntz, hour_of_day, pct, standard_normal, uniform,
                               weighted_index)
from paysift.operators.kernel import counts, relabel
from paysift.operators.risk import RULES, RiskRules, failure_probability, reason_weight_array

# Lookup tables and the key column drawn from each.
KEY_SOURCES = {
    "user_id": ("users", "user_id"),
    "bank_id": ("banks", "bank_id"),
    "mode_id": ("payment_modes", "mode_id"),
    "device_id": ("devices", "device_id"),
    "merchant_id": ("merchants", "merchant_id"),
}

# Relative traffic per hour of day: 0-5 0.3; 6-8 0.8; 9-11 1.4; 12-14 1.6; 15-18 1.5; 19-22 1.7; 23 0.7.
HOUR_WEIGHTS = [0.3] * 6 + [0.8] * 3 + [1.4] * 3 + [1.6] * 3 + [1.5] * 4 + [1.7] * 4 + [0.7]

SPAN_START = dt.date(2025, 1, 1)
SPAN_DAYS = 272
PEAK_SHARE = 0.7

# Amount range in rupees per mode: UPI 10-6,000; Wallet 10-3,000; Debit Card 100-25,000;
# Credit Card 200-60,000; Net Banking 500-90,000.
AMOUNT_RANGES = {
    "UPI": (10, 6000),
    "Wallet": (10, 3000),
    "Debit Card": (100, 25000),
    "Credit Card": (200, 60000),
    "Net Banking": (500, 90000),
}

INDEX_BUCKETS = 256

# Syllables of invented names, and merchant categories.
SYLLABLES = ["ba", "di", "ga", "ju", "ka", "lo", "mi", "na", "pu", "ra", "sha", "ti", "va", "ye", "zo"]
CATEGORIES = ["Groceries", "Travel", "Fashion", "Electronics", "Utilities"]


def dense_index(df: DataFrame, key: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Distinct non-NULL ``key`` values numbered 0..N-1 in a distributed way.

    Values are hashed into buckets, numbered within their bucket, and shifted by the
    sizes of the earlier buckets (a running sum over one row per bucket).
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct() \
        .withColumn("__b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    within = keys.withColumn("__i", F.row_number().over(W.partitionBy("__b").orderBy(key)) - 1)
    sizes = keys.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket.
    offsets = sizes.withColumn("__off", F.sum("__n").over(W.partitionBy().orderBy("__b")) - F.col("__n"))
    return within.join(F.broadcast(offsets.select("__b", "__off")), "__b") \
        .select(key, (F.col("__off") + F.col("__i")).alias("idx"))


def assign_keys(rows: DataFrame, lookups: dict[str, DataFrame], seed: int = 91) -> DataFrame:
    """For each ``row_id``, one uniformly drawn id from each lookup, independently."""
    out = rows.select("row_id")
    for col, (table, key) in KEY_SOURCES.items():
        index = dense_index(lookups[table], key).withColumnRenamed(key, col)
        size = index.agg(F.count(F.lit(1)).alias("n"))  # one row, so broadcasting it is always safe
        pick = F.floor(uniform(seed, "row_id", col) * F.col("n")).cast("long")
        out = out.crossJoin(F.broadcast(size)).withColumn("idx", pick).drop("n")
        out = out.join(index, "idx").drop("idx")
    return out.select("row_id", *KEY_SOURCES)


def _triangular(u, lo: float, hi: float, mode: float):
    """Inverse CDF of the triangular distribution on [lo, hi) with the given mode."""
    left = (mode - lo) / (hi - lo)
    return F.when(u < left, F.lit(lo) + F.sqrt(u * (hi - lo) * (mode - lo))) \
        .otherwise(F.lit(hi) - F.sqrt((F.lit(1.0) - u) * (hi - lo) * (hi - mode)))


def event_time(seed: int, key: str, start: dt.date = SPAN_START, days: int = SPAN_DAYS,
               peak: float = PEAK_SHARE):
    """A time with a triangular day (mode at ``peak`` of the span), weighted hour, uniform minute and second."""
    day = F.floor(_triangular(uniform(seed, key, "day"), 0.0, float(days), peak * days)).cast("int")
    hour = weighted_index(uniform(seed, key, "hour"), HOUR_WEIGHTS) - 1
    minute = F.floor(uniform(seed, key, "minute") * 60).cast("int")
    second = F.floor(uniform(seed, key, "second") * 60).cast("int")
    midnight = F.date_add(F.lit(start), day).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", hour * 3600 + minute * 60 + second, midnight)


def assign_event_time(rows: DataFrame, seed: int = 91) -> DataFrame:
    """row_id and a synthetic event time drawn from (seed, row_id)."""
    return rows.select("row_id", event_time(seed, "row_id").alias("txn_time"))


def amount_for_mode(seed: int, key: str, ranges: dict = AMOUNT_RANGES):
    """lo + (hi - lo) * min(x / 6, 1) rounded to paise, x lognormal(0, 1) hashed from the key."""
    x = F.exp(standard_normal(seed, key, "amount"))
    frac = F.least(x / F.lit(6.0), F.lit(1.0))
    lo = hi = None
    for name, (a, b) in ranges.items():
        cond = F.col("mode_name") == name
        lo = F.when(cond, float(a)) if lo is None else lo.when(cond, float(a))
        hi = F.when(cond, float(b)) if hi is None else hi.when(cond, float(b))
    unknown = F.raise_error(F.concat(F.lit("unknown payment mode: "), F.coalesce(F.col("mode_name"), F.lit("NULL"))))
    lo, hi = lo.otherwise(unknown).cast("double"), hi.otherwise(unknown).cast("double")
    return F.round(lo + (hi - lo) * frac, 2).cast("decimal(12,2)")


def assign_amount(view: DataFrame, seed: int = 91) -> DataFrame:
    """txn_id and a synthetic amount within its mode's range."""
    return view.select("txn_id", amount_for_mode(seed, "txn_id").alias("amount"))


def outcome_columns(seed: int, rules: RiskRules = RULES):
    """(status, reason_id) columns: FAILED when a hashed uniform falls below p_fail."""
    failed = uniform(seed, "txn_id", "outcome") < failure_probability(rules)
    reason = weighted_index(uniform(seed, "txn_id", "reason"), reason_weight_array(rules))
    status = F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCESS"))
    return status, F.when(failed, reason).cast("int")


def assign_outcome(view: DataFrame, seed: int = 91, rules: RiskRules = RULES) -> DataFrame:
    """txn_id, drawn status and a reason on failures only."""
    status, reason = outcome_columns(seed, rules)
    return view.select("txn_id", status.alias("status"), reason.alias("reason_id"))


def synthesize_payments(spark: SparkSession, rows: int, lookups: dict[str, DataFrame], seed: int = 91,
                        rules: RiskRules = RULES) -> DataFrame:
    """``rows`` synthetic payments (ids 1..rows) in the payments schema.

    Keys are uniform over the lookups, times follow the traffic curve, amounts the mode
    ranges, and outcomes the risk rules. Each row arrives a hashed 1-30 seconds after it
    happens. A mode that the rules do not know raises an error.
    """
    base = spark.range(1, rows + 1).withColumnRenamed("id", "row_id")
    keyed = assign_keys(base, lookups, seed).withColumn("txn_time", event_time(seed, "row_id"))
    labelled = keyed.withColumnRenamed("row_id", "txn_id") \
        .join(lookups["banks"].select("bank_id", "bank_name"), "bank_id") \
        .join(lookups["payment_modes"].select("mode_id", "mode_name"), "mode_id") \
        .join(lookups["devices"].select("device_id", "device_type", "os_version"), "device_id") \
        .withColumn("hour", hour_of_day("txn_time"))
    status, reason = outcome_columns(seed, rules)
    delay = (F.lit(1) + F.floor(uniform(seed, "txn_id", "delay") * 30)).cast("int")
    arrival = F.timestamp_seconds(epoch_seconds_ntz("txn_time") + delay)
    return labelled.select(
        "txn_id", "user_id", "bank_id", "mode_id", "device_id", "merchant_id",
        amount_for_mode(seed, "txn_id").alias("amount"), "txn_time",
        status.alias("status"), reason.alias("reason_id"),
        arrival.alias("ingested_at"),
    )


def _invented_name(seed: int, key: str, stream: str, syllables: int) -> Column:
    """A capitalised word of hashed syllables."""
    parts = F.array(*[F.lit(x) for x in SYLLABLES])
    return F.initcap(F.concat(*[F.element_at(parts, (F.floor(uniform(seed, key, f"{stream}{i}") * len(SYLLABLES)) + 1)
                                             .cast("int")) for i in range(syllables)]))


def synthesize_payers(spark: SparkSession, payers: int, seed: int = 91) -> DataFrame:
    """Invented payers with ids 1 to ``payers``, in the users schema."""
    rows = spark.range(1, payers + 1).withColumnRenamed("id", "user_id")
    name = F.concat_ws(" ", _invented_name(seed, "user_id", "first", 2), _invented_name(seed, "user_id", "last", 3))
    signup = F.date_sub(F.lit(SPAN_START), F.floor(uniform(seed, "user_id", "signup") * 1000).cast("int"))
    return rows.select("user_id", name.alias("name"), _invented_name(seed, "user_id", "city", 2).alias("city"),
                       signup.alias("signup_date"))


def synthesize_merchants(spark: SparkSession, merchants: int = 60, seed: int = 91) -> DataFrame:
    """Invented merchants with ids 1 to ``merchants``, in the merchants schema."""
    rows = spark.range(1, merchants + 1).select(F.col("id").cast("int").alias("merchant_id"))
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]),
                            (F.col("merchant_id") % len(CATEGORIES) + 1).cast("int"))
    return rows.select("merchant_id", F.concat(_invented_name(seed, "merchant_id", "shop", 3), F.lit(" Traders"))
                       .alias("merchant_name"), category.alias("category"))


def renumbered(lookup: DataFrame, key: str) -> DataFrame:
    """The rows of a lookup with ids dense from 1."""
    index = dense_index(lookup, key)
    return lookup.join(index, key).withColumn(key, (F.col("idx") + 1).cast("int")).select(lookup.columns)


def synthesize_star(spark: SparkSession, labels: dict[str, DataFrame], payers: int, per_payer: int = 50, seed: int = 91,
                    rules: RiskRules = RULES) -> dict[str, DataFrame]:
    """A whole synthetic star with dense ids: invented payers and merchants, lookups with the given labels, and
    ``per_payer`` payments per payer on average. The same seed gives the same star, however the data is split."""
    star = {name: renumbered(labels[name], key) for name, key in
            (("banks", "bank_id"), ("payment_modes", "mode_id"), ("devices", "device_id"), ("failure_reasons", "reason_id"))}
    star["users"] = synthesize_payers(spark, payers, seed)
    star["merchants"] = synthesize_merchants(spark, seed=seed)
    star["payments"] = synthesize_payments(spark, payers * per_payer, star, seed, rules)
    return star


def _by_pattern(rows: DataFrame) -> DataFrame:
    """Every row once for each of the four patterns that the rules plant, with the row's value."""
    values = {"bank": F.col("bank_name"), "mode": F.col("mode_name"), "device": device_label(),
              "hour": F.col("hour").cast("string")}
    pairs = F.array(*[F.struct(F.lit(name).alias("pattern"), value.alias("value")) for name, value in values.items()])
    return rows.select("*", F.inline(pairs))


def expected_rates(star: dict[str, DataFrame], rules: RiskRules = RULES) -> DataFrame:
    """Failure rate that the rules imply for every ``pattern`` and ``value``, in percent.

    It is the mean over the grid of all banks, modes, devices and hours, whose size depends on the lookups only.
    """
    weights = F.array(*[F.lit(w) for w in HOUR_WEIGHTS])
    grid = star["banks"].crossJoin(star["payment_modes"]).crossJoin(star["devices"]).select(
        "*", F.posexplode(weights).alias("hour", "weight"))
    grid = _by_pattern(grid.withColumn("p", failure_probability(rules)))
    return grid.groupBy("pattern", "value").agg(
        (100 * F.sum(F.col("p") * F.col("weight")) / F.sum("weight")).alias("expected_rate"))


def diagnose_star(star: dict[str, DataFrame], rules: RiskRules = RULES) -> DataFrame:
    """Observed and expected failure rate by bank, mode, device and hour, the patterns that the rules plant."""
    cells = counts(star["payments"].withColumn("hour", hour_of_day("txn_time")), ["bank_id", "mode_id", "device_id", "hour"])
    cells = relabel(cells, [(star["banks"], "bank_id", ["bank_name"]), (star["payment_modes"], "mode_id", ["mode_name"]),
                            (star["devices"], "device_id", ["device_type", "os_version"])],
                    ["bank_name", "mode_name", "device_type", "os_version", "hour"])
    found = _by_pattern(cells).groupBy("pattern", "value").agg(F.sum("total").alias("total"), F.sum("failed").alias("failed"))
    return found.join(expected_rates(star, rules), ["pattern", "value"]).select(
        "pattern", "value", "total", "failed", pct("failed", "total").alias("failure_rate"), "expected_rate")
