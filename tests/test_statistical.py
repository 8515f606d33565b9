"""Randomised and approximate operators: tolerances, repeatability, and the exact model optimum."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift import jobs
from paysift.operators import approx as ap
from paysift.operators import model as ml
from paysift.operators import synth as sy
from paysift.operators.versions import current_payments, settled_payments
from paysift.sources import Star


def within(count: int, n: int, p: float, k: float = 4.0) -> bool:
    return abs(count - n * p) <= k * math.sqrt(n * p * (1 - p)) + 1e-9


@pytest.fixture(scope="module")
def view(spark, mid_root):
    return jobs.enriched_payments(spark, mid_root).cache()


def test_amounts_stay_in_range_with_the_lognormal_shape(spark, view):
    out = sy.assign_amount(view, seed=11).join(view.select("txn_id", "mode_name"), "txn_id")
    for mode, (lo, hi) in sy.AMOUNT_RANGES.items():
        rows = out.where(F.col("mode_name") == mode)
        agg = rows.agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("lo"), F.max("amount").alias("hi"),
                       F.count_if(F.col("amount") == hi).alias("at_hi"),
                       F.count_if(F.col("amount") < lo + (hi - lo) / 6).alias("low")).first()
        assert agg["lo"] >= lo and agg["hi"] <= hi
        assert within(agg["at_hi"], agg["n"], 0.0366)
        assert within(agg["low"], agg["n"], 0.5)


def test_keys_are_uniform_and_exist(spark, mid_root):
    star = Star(spark, mid_root)
    lookups = {n: star.table(n) for n in ["users", "banks", "payment_modes", "devices", "merchants"]}
    n = 100_000
    rows = spark.range(1, n + 1).withColumnRenamed("id", "row_id")
    keys = sy.assign_keys(rows, lookups, seed=91).cache()
    assert keys.count() == n and keys.select("row_id").distinct().count() == n
    for col, (table, key) in sy.KEY_SOURCES.items():
        size = lookups[table].count()
        counts = keys.groupBy(col).count()
        assert counts.join(lookups[table].select(F.col(key).alias(col)), col, "left_anti").count() == 0
        for r in counts.collect():
            assert within(r["count"], n, 1 / size)


def test_event_times_have_the_span_ramp_and_daily_curve(spark):
    n = 50_000
    times = sy.assign_event_time(spark.range(1, n + 1).withColumnRenamed("id", "row_id"), seed=9).cache()
    bounds = times.agg(F.min("txn_time").alias("lo"), F.max("txn_time").alias("hi")).first()
    assert str(bounds["lo"]) >= "2025-01-01" and str(bounds["hi"]) <= "2025-09-29 23:59:59"
    early = times.where(F.datediff(F.to_date("txn_time"), F.lit("2025-01-01")) < 190.4).count()
    assert within(early, n, 0.7)
    total = sum(sy.HOUR_WEIGHTS)
    for r in times.groupBy(F.hour("txn_time").alias("h")).count().collect():
        assert within(r["count"], n, sy.HOUR_WEIGHTS[r["h"]] / total)


def test_sample_is_repeatable_and_proportional(spark, mid_root):
    settled = settled_payments(current_payments(Star(spark, mid_root).payments))
    a = ap.stratified_sample_payments(settled.repartition(5), 0.01, seed=1).select("txn_id").collect()
    b = ap.stratified_sample_payments(settled.repartition(2), 0.01, seed=1).select("txn_id").collect()
    assert sorted(a) == sorted(b)
    kept = ap.stratified_sample_payments(settled, 0.01, seed=1).groupBy("bank_id").count()
    sizes = {r["bank_id"]: r["count"] for r in settled.groupBy("bank_id").count().collect()}
    for r in kept.collect():
        assert within(r["count"], sizes[r["bank_id"]], 0.01)


def test_approximate_aggregates_are_within_tolerance(spark, mid_root, view):
    star = Star(spark, mid_root)
    settled = settled_payments(current_payments(star.payments))
    approx = {r["bank_name"]: r["approx_payers"] for r in
              ap.approx_distinct_payers_by_bank(settled, star.banks).collect()}
    exact = settled.join(star.banks, "bank_id").groupBy("bank_name").agg(F.count_distinct("user_id").alias("d"))
    for r in exact.collect():
        assert abs(approx[r["bank_name"]] - r["d"]) <= 0.05 * r["d"]
    quant = ap.approx_amount_quantiles_by_mode(view).collect()
    for r in quant:
        amounts = view.where((F.col("mode_name") == r["mode_name"]) & F.col("amount").isNotNull())
        n = amounts.count()
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            at_or_below = amounts.where(F.col("amount") <= r[name]).count()
            assert abs(at_or_below / n - q) <= 0.01 + 1e-9
    failed = settled.where("status = 'FAILED'")
    total = failed.count()
    heavy = {r["merchant_id"]: r["approx_failed"] for r in ap.approx_top_failing_merchants(settled).collect()}
    for r in failed.groupBy("merchant_id").count().collect():
        share = r["count"] / total
        if share >= 0.025:
            assert r["merchant_id"] in heavy
        if share < 0.015:
            assert r["merchant_id"] not in heavy
        if r["merchant_id"] in heavy:
            assert abs(heavy[r["merchant_id"]] - r["count"]) <= 0.005 * total


def _exact_minimiser(cells, columns, l2):
    """Newton's method on the regularised mean log loss of aggregated cells."""
    levels = {c: sorted({str(r[c]) for r in cells}) for c in columns}
    names = [f"{c}={v}" for c in columns for v in levels[c]]
    x = np.array([[1.0] + [1.0 if str(r[c]) == v else 0.0 for c in columns for v in levels[c]] for r in cells])
    n = np.array([float(r["n"]) for r in cells])
    f = np.array([float(r["failed"]) for r in cells])
    total = n.sum()
    penalty = np.full(x.shape[1], 2 * l2)
    penalty[0] = 0.0
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (n * p - f) / total + penalty * beta
        hess = (x.T * (n * p * (1 - p))) @ x / total + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return {"intercept": beta[0], **dict(zip(names, beta[1:]))}


def test_model_matches_the_exact_minimiser(spark, view):
    cells = ml.feature_cells(view).collect()
    exact = _exact_minimiser(cells, ml.FEATURE_COLUMNS, ml.L2)
    fitted = {r["feature"]: r["coefficient"] for r in ml.learn_failure_model(view).collect()}
    assert set(fitted) == set(exact)
    for name, value in exact.items():
        assert abs(fitted[name] - value) <= 0.01, name


def test_holdout_metrics_are_consistent(spark, view):
    row = ml.predict_failure_holdout(view).first()
    assert row["train_rows"] + row["test_rows"] == view.count()
    assert 0.5 < row["test_auc"] < 1.0 and 0.0 < row["test_log_loss"] < 1.0


def test_synthetic_star_shows_the_planted_patterns(spark, small_root):
    rows = jobs.synthetic_star_diagnosis(spark, small_root).collect()
    assert {r["pattern"]: 0 for r in rows} == dict.fromkeys(["bank", "mode", "device", "hour"], 0)
    for r in rows:
        p = r["expected_rate"] / 100
        assert abs(r["failed"] - r["total"] * p) <= 5 * math.sqrt(r["total"] * p * (1 - p))
    worst = max((r for r in rows if r["pattern"] == "bank"), key=lambda r: r["expected_rate"])
    assert worst["value"] == "Nilgiri Commerce Bank"


def test_synthetic_star_depends_on_the_seed_only(spark, small_root):
    star = Star(spark, small_root)
    labels = {n: star.table(n) for n in ("banks", "payment_modes", "devices", "failure_reasons")}
    split = {n: df.repartition(3) for n, df in labels.items()}
    one, two = (sy.synthesize_star(spark, some, payers=20, per_payer=10) for some in (labels, split))
    for name in one:
        assert sorted(one[name].collect(), key=str) == sorted(two[name].collect(), key=str)
    assert [r["user_id"] for r in one["users"].orderBy("user_id").collect()] == list(range(1, 21))
