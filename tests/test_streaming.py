"""Streams over payments split into several arrival files, with a stop and restart in between."""

from __future__ import annotations

import os

from paysift.operators import diagnostics as dx
from paysift.operators import versions as vx
from paysift.sources import Star
from paysift.streaming import aggregates as sa
from paysift.streaming import versions as sv
from tests.helpers import as_bag


def _split_source(spark, root, folder, parts=3):
    """Payments cut into ``parts`` consecutive pieces of arrival order (a test-sized global window)."""
    from pyspark.sql import Window as W
    from pyspark.sql import functions as F
    payments = Star(spark, root).payments
    tagged = payments.withColumn("piece", F.ntile(parts).over(W.orderBy("ingested_at", "txn_id")))
    return [tagged.where(F.col("piece") == k + 1).drop("piece") for k in range(parts)]


def test_ingest_stream_survives_restart(spark, small_root, scratch):
    pieces = _split_source(spark, small_root, scratch)
    src = f"{scratch}/src"
    pieces[0].coalesce(1).write.parquet(f"{src}/part0")
    pieces[1].coalesce(1).write.parquet(f"{src}/part1")
    glob = f"{src}/part*/*.parquet"
    work = f"{scratch}/ingest"
    first = sv.stream_ingest_payments(spark, glob, work, max_files_per_trigger=1)
    assert first.count() > 0
    pieces[2].coalesce(1).write.parquet(f"{src}/part2")
    final = sv.stream_ingest_payments(spark, glob, work, max_files_per_trigger=1)
    expected = vx.current_payments(Star(spark, small_root).payments)
    assert as_bag(final.collect()) == as_bag(expected.collect())


def test_bank_totals_stream_retracts_replaced_versions(spark, small_root, scratch):
    pieces = _split_source(spark, small_root, scratch)
    src = f"{scratch}/src"
    for k, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{src}/part{k}")
    star = Star(spark, small_root)
    out = sa.stream_bank_totals(spark, f"{src}/part*/*.parquet", f"{scratch}/banks", star.banks,
                                max_files_per_trigger=1)
    expected = dx.failure_by_bank(vx.settled_payments(vx.current_payments(star.payments)), star.banks)
    assert as_bag(out.collect()) == as_bag(expected.collect())


def test_window_stream_counts_each_payment_once(spark, small_root, scratch):
    star = Star(spark, small_root)
    out = sa.stream_failure_windows(spark, sv.source_glob(small_root), f"{scratch}/windows")
    settled = vx.settled_payments(vx.current_payments(star.payments))
    assert out.agg({"total": "sum"}).first()[0] == settled.count()


def test_bank_alert_thresholds_and_late_corrections(spark, scratch):
    import datetime as dt

    from tests.builders import UTC, frame, lookups, payment
    base = dt.datetime(2025, 6, 1, 10, 0, 0)
    rows = []
    # Made-up traffic: bank 1 has 20 payments with 6 failures in one 10-minute window (30%).
    rows += [payment(100 + i, "FAILED" if i < 6 else "SUCCESS", bank_id=1, txn_time=base + dt.timedelta(seconds=i))
             for i in range(20)]
    # Bank 2 has 19 payments, all failed: too few to alert.
    rows += [payment(200 + i, "FAILED", bank_id=2, txn_time=base + dt.timedelta(seconds=i)) for i in range(19)]
    # Bank 12 has 20 payments with 5 failures: 25%, below the threshold at first.
    rows += [payment(300 + i, "FAILED" if i < 5 else "SUCCESS", bank_id=12, txn_time=base + dt.timedelta(seconds=i))
             for i in range(20)]
    src = f"{scratch}/src"
    frame(spark, "payments", rows).coalesce(1).write.parquet(f"{src}/part0")
    work = f"{scratch}/alerts"
    banks = lookups(spark)["banks"]
    first = {r["bank_name"]: (r["total"], r["failed"], r["failure_rate"])
             for r in sa.stream_bank_alerts(spark, f"{src}/part*/*.parquet", work, banks).collect()}
    assert first == {"Aravali Union Bank": (20, 6, 30.0)}
    # A correction arriving a day later turns one of bank 12's successes into a failure.
    late = dt.datetime(2025, 6, 2, 10, 0, 0, tzinfo=UTC)
    fix = [payment(310, "FAILED", bank_id=12, txn_time=base + dt.timedelta(seconds=10), ingested_at=late)]
    frame(spark, "payments", fix).coalesce(1).write.parquet(f"{src}/part1")
    second = {r["bank_name"]: (r["total"], r["failed"])
              for r in sa.stream_bank_alerts(spark, f"{src}/part*/*.parquet", work, banks).collect()}
    assert second == {"Aravali Union Bank": (20, 6), "Nilgiri Commerce Bank": (20, 6)}
    # Only the corrected payment was looked up and logged again, with the version that it replaces.
    log = spark.read.parquet(f"{work}/checkpoint/versions").where("epoch = 1")
    assert [(r["txn_id"], r["old"]["status"], r["new"]["status"]) for r in log.collect()] == [(310, "SUCCESS", "FAILED")]


def test_ingest_keeps_no_payments_in_memory(spark, small_root, scratch):
    sv.stream_ingest_payments(spark, sv.source_glob(small_root), scratch)
    folder = scratch.removeprefix("file:")
    assert os.path.isdir(f"{folder}/checkpoint/offsets") and not os.path.exists(f"{folder}/checkpoint/state")


def test_window_stream_logs_each_payment_once(spark, small_root, scratch):
    sa.stream_failure_windows(spark, sv.source_glob(small_root), scratch)
    log = spark.read.parquet(f"{scratch}/checkpoint/versions")
    assert log.count() == vx.current_payments(Star(spark, small_root).payments).count()
    assert log.where("old IS NOT NULL").isEmpty()
