"""Feed validation on hand-made lines (made up for the tests), batch loading and merging."""

from __future__ import annotations

import datetime as dt
from paysift.plans import feed_load as fl
from tests.builders import frame, lookups

LANDED = dt.datetime(2025, 3, 4, 0, 0, tzinfo=dt.timezone.utc)
GOOD = ["900", "7", "1", "1", "5", "1", "120.50", "2025-03-03 10:00:00", "SUCCESS", ""]


def line(batch: str, no: int, **changes) -> tuple:
    cells = dict(zip(["txn_id", "user_id", "bank_id", "mode_id", "device_id", "merchant_id", "amount",
                      "txn_time", "status", "reason_id"], GOOD))
    cells["txn_id"] = str(900 + no)
    cells.update(changes)
    return (batch, no, LANDED, *cells.values())


def feed_of(spark, rows):
    return frame(spark, "payment_feed", rows)


def test_batch_load_skips_loaded_batches_and_restarts_cleanly(spark, scratch):
    lk = lookups(spark)
    first = [line("b1", 2), line("b1", 3, amount="x")]
    second = first + [line("b2", 2, txn_id="950"), line("b2", 2, txn_id="950")]
    assert fl.ingest_feed_batches(spark, feed_of(spark, first), lk, scratch)["new_batches"] == 1
    assert fl.ingest_feed_batches(spark, feed_of(spark, second), lk, scratch)["new_batches"] == 1
    assert fl.ingest_feed_batches(spark, feed_of(spark, second), lk, scratch)["new_batches"] == 0
    valid = fl.read_ingested(spark, scratch)
    assert sorted((r["batch_id"], r["line_no"]) for r in valid.collect()) == [("b1", 2), ("b2", 2)]
    assert fl.read_quarantine(spark, scratch).count() == 1


def test_late_lines_join_their_loaded_batch(spark, scratch):
    lk = lookups(spark)
    early, late = [line("007", 2), line("007", 3, txn_id="951")], [line("007", 3, txn_id="951"), line("007", 4, txn_id="952")]
    fl.ingest_feed_batches(spark, feed_of(spark, early), lk, scratch)
    assert fl.read_quarantine(spark, scratch).count() == 0
    for _ in range(2):
        fl.ingest_feed_batches(spark, feed_of(spark, late), lk, scratch)
        loaded = fl.read_ingested(spark, scratch)
        assert sorted((r["batch_id"], r["line_no"], r["txn_id"]) for r in loaded.collect())[1:] == [
            ("007", 3, 951), ("007", 4, 952)]
