"""Hand-written rows for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paysift.functions import inr_label, pct
from paysift.operators import diagnostics as dx
from paysift.operators import enrich as en
from paysift.operators import versions as vx
from tests.builders import UTC, frame, lookups, payment


def settled_of(spark, rows):
    return vx.settled_payments(vx.current_payments(frame(spark, "payments", rows)))


def enriched_of(spark, rows):
    lk = lookups(spark)
    return en.enriched_payments(settled_of(spark, rows), lk["banks"], lk["payment_modes"], lk["devices"],
                                lk["failure_reasons"])


def test_one_failure_in_32_rounds_half_away_from_zero(spark):
    rows = [payment(i, "FAILED" if i == 0 else "SUCCESS") for i in range(32)]
    out = dx.failure_by_bank(settled_of(spark, rows), lookups(spark)["banks"]).first()
    assert out["failure_rate_pct"] == 3.13
    assert spark.range(1).select(pct(F.lit(1), F.lit(8), 1).alias("r")).first()["r"] == 12.5
    assert spark.range(1).select(pct(F.lit(1), F.lit(0)).alias("r")).first()["r"] is None


def test_size_guard_is_strict(spark):
    rows = [payment(i, bank_id=1) for i in range(50)] + [payment(100 + i, bank_id=2) for i in range(51)]
    lk = lookups(spark)
    out = dx.worst_bank_mode(settled_of(spark, rows), lk["banks"], lk["payment_modes"]).collect()
    assert [r["bank_name"] for r in out] == ["Coral Coast Bank"]


def test_top_k_ties_break_by_name(spark):
    agg = spark.createDataFrame([(f"B{i:02d}", "UPI", 60, 6) for i in range(11)],
                                "bank_name string, mode_name string, total long, failed long")
    out = dx._worst(agg, ["bank_name", "mode_name"], 50, 10).collect()
    assert [r["bank_name"] for r in out] == [f"B{i:02d}" for i in range(10)]


def test_pocket_ends_before_three(spark):
    rows = [payment(1, bank_id=12, device_id=4, txn_time=dt.datetime(2025, 3, 3, 2, 59, 59)),
            payment(2, bank_id=12, device_id=1, txn_time=dt.datetime(2025, 3, 3, 3, 0, 0))]
    lk = lookups(spark)
    out = {r["segment"]: r["total_txns"] for r in
           dx.pocket_vs_rest(settled_of(spark, rows), lk["banks"], lk["devices"]).collect()}
    assert out == {"Nilgiri Commerce Bank + Android + 12-3am": 1, "Everything else": 1}


def test_previous_month_is_the_latest_present(spark):
    rows = [payment(1, "FAILED", txn_time=dt.datetime(2025, 1, 5)), payment(2, txn_time=dt.datetime(2025, 1, 6)),
            payment(3, txn_time=dt.datetime(2025, 3, 5))]
    out = dx.monthly_trend(settled_of(spark, rows)).collect()
    assert [r["month"] for r in out] == [dt.date(2025, 1, 1), dt.date(2025, 3, 1)]
    assert out[0]["prev_month_pct"] is None and out[0]["change_pct_pts"] is None
    assert out[1]["prev_month_pct"] == 50.0 and out[1]["change_pct_pts"] == -50.0


def test_failure_without_reason_counts_in_summary_not_in_reason_share(spark):
    rows = [payment(1, "FAILED", reason_id=None), payment(2, "FAILED", reason_id=4),
            payment(3, "FAILED", reason_id=8), payment(4)]
    settled = settled_of(spark, rows)
    summary = {r["status"]: r["txns"] for r in dx.status_summary(settled).collect()}
    assert summary == {"FAILED": 3, "SUCCESS": 1}
    share = dx.failure_reason_share(settled, lookups(spark)["failure_reasons"]).collect()
    assert [(r["reason_text"], r["occurrences"], r["pct_of_failures"]) for r in share] == [("Gateway error", 2, 100.0)]


def test_rupee_labels(spark):
    values = ["99999", "100000", "10000000", "112500", "99999.50", "0"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(22,2)")
    labels = [r["l"] for r in df.select(inr_label("v").alias("l")).collect()]
    # 99,999.50 rounds half up to 100,000 whole rupees, still below the lakh threshold.
    assert labels == ["₹99,999", "₹1.00 L", "₹1.00 Cr", "₹1.13 L", "₹100,000", "₹0"]


def test_latest_delivery_wins_and_pending_stays_pending(spark):
    early = dt.datetime(2025, 3, 3, 12, 0, 5, tzinfo=UTC)
    late = dt.datetime(2025, 3, 3, 13, 0, 0, tzinfo=UTC)
    rows = [payment(1, "PENDING", ingested_at=early), payment(1, "FAILED", ingested_at=late),
            payment(1, "FAILED", ingested_at=late), payment(2, "PENDING", ingested_at=early),
            payment(3, " failed ", ingested_at=early)]
    current = {r["txn_id"]: r["status"] for r in vx.current_payments(frame(spark, "payments", rows)).collect()}
    assert current == {1: "FAILED", 2: "PENDING", 3: " failed "}
    settled = {r["txn_id"]: r["status"] for r in settled_of(spark, rows).collect()}
    assert settled == {1: "FAILED", 3: "FAILED"}


def test_device_label_without_version(spark):
    out = enriched_of(spark, [payment(1, device_id=9)]).first()
    assert out["device"] == "Web" and out["os_version"] is None
