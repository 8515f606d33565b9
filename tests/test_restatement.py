"""Figures at a month's close and later, and repaired feed lines; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from paysift.operators.restatement import monthly_close_restatement
from paysift.plans import feed_load as fl
from tests.builders import  lookups
from tests.test_feed import feed_of, line


def test_repaired_lines_move_once(spark, scratch):
    lk = lookups(spark)
    feed = feed_of(spark, [
        line("b1", 2), line("b1", 3, amount="1,200.00"), line("b1", 4, txn_time="2025/03/03 10:00:00", status="failed"),
        line("b2", 2, txn_time="2025-03-03T10:00:00Z"), line("b2", 3, amount="1,200.005"), line("b2", 4, status="Done"),
        line("b2", 5, txn_time="2025/02/30 10:00:00"), line("b1", 3, amount="1,200.00")])
    fl.ingest_feed_batches(spark, feed, lk, scratch)
    assert fl.read_quarantine(spark, scratch).count() == 6
    for _ in range(2):
        got = {(r["batch_id"], r["line_no"]): r for r in fl.repair_quarantined_lines(spark, feed, lk, scratch).collect()}
        assert {key: r["repaired_columns"] for key, r in got.items()} == {
            ("b1", 3): ["amount"], ("b1", 4): ["txn_time", "status"], ("b2", 2): ["txn_time"]}
        assert float(got["b1", 3]["amount"]) == 1200 and got["b2", 2]["txn_time"] == dt.datetime(2025, 3, 3, 10)
        assert fl.read_ingested(spark, scratch).count() == 4
        assert sorted(tuple(r)[:2] for r in fl.read_quarantine(spark, scratch).collect()) == [("b2", 3), ("b2", 4), ("b2", 5)]
        fl.ingest_feed_batches(spark, feed, lk, scratch)
