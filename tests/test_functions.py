"""Column functions: exact rounding at any count, hashed draws, weighted picks."""

from __future__ import annotations

import time
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from paysift.functions import epoch_seconds_ntz, inr_label, pct, uniform, weighted_index


def test_rates_are_exact_for_huge_counts(spark):
    cases = [(1, 32), (1, 8), (2, 3), (333_333_333_335, 1_000_000_000_000), (5, 10_000_000_000_000)]
    df = spark.createDataFrame(cases, "f long, t long")
    got = [r["r"] for r in df.select(pct("f", "t").alias("r")).collect()]
    want = [float((Decimal(100 * f) / Decimal(t)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for f, t in cases]
    assert got == want


def test_uniform_stays_inside_the_open_interval(spark):
    df = spark.range(200_000).select(uniform(3, "id", "x").alias("u"))
    lo, hi = df.agg(F.min("u"), F.max("u")).first()
    assert 0.0 < lo < 0.001 and 0.999 < hi < 1.0


def test_weighted_index_edges(spark):
    df = spark.createDataFrame([(1e-12,), (0.5,), (1 - 1e-12,)], "u double")
    weights = F.array(F.lit(1.0), F.lit(0.0), F.lit(1.0))
    got = [r["i"] for r in df.select(weighted_index(F.col("u"), weights).alias("i")).collect()]
    assert got == [1, 3, 3]


def test_weighted_index_takes_numbers_and_columns_alike(spark):
    numbers = [0.3, 0.0, 0.8, 1.4, 1.6]
    df = spark.range(2000).withColumn("u", uniform(5, "id", "pick"))
    picks = df.select(weighted_index(F.col("u"), numbers).alias("a"),
                      weighted_index(F.col("u"), F.array(*[F.lit(w) for w in numbers])).alias("b"))
    assert picks.where("a <> b").count() == 0
    assert {r["a"] for r in picks.select("a").distinct().collect()} == {1, 3, 4, 5}


def test_epoch_seconds_of_wall_clock_time(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2025-01-01 00:00:01' AS t")
    assert df.select(epoch_seconds_ntz("t").alias("s")).first()["s"] == 1735689601


def test_rupee_labels_are_rounded_once(spark):
    cases = {"100499.99": "₹1.00 L", "112499.99": "₹1.12 L", "112500.00": "₹1.13 L", "10049997.00": "₹1.00 Cr",
             "10049999.99": "₹1.00 Cr", "10050000.00": "₹1.01 Cr", "99999.49": "₹99,999", "12345678901234567890.12":
             "₹1234567890123.46 Cr"}
    df = spark.createDataFrame([(Decimal(v),) for v in cases], "v decimal(22,2)")
    assert [r["label"] for r in df.select(inr_label("v").alias("label")).collect()] == list(cases.values())


def test_weighted_index_adds_up_each_rows_weights_once(spark):
    many = spark.range(4).select(F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda i: i.cast("double")).alias("w"))
    began = time.monotonic()
    got = [r["i"] for r in many.select(weighted_index(F.lit(0.25), F.col("w")).alias("i")).collect()]
    assert got == [10_000] * 4
    assert time.monotonic() - began < 20
