"""File layout for filters and the audit sample; all payments are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paysift.operators.approx import audit_sample
from paysift.plans.layout import file_ranges, read_filter_ready, write_filter_ready
from tests.builders import frame, payment


def test_a_dominant_bank_and_mode_spread_over_even_files(spark, scratch):
    # Nine payments in ten are of one bank, and four in five of one mode.
    rows = [payment(i, "FAILED" if i % 8 == 0 else "SUCCESS", 1 if i % 10 else 2 + i % 3, 1 if i % 5 else 2 + i % 4,
                    txn_time=dt.datetime(2025, 1, 1) + dt.timedelta(hours=i % 4000)) for i in range(8000)]
    settled = frame(spark, "payments", rows)
    write_filter_ready(spark, settled, scratch, files=64)
    table = read_filter_ready(spark, scratch)
    assert table.exceptAll(settled).isEmpty() and table.count() == 8000
    files = file_ranges(table).collect()
    assert [r["file_no"] for r in files] == list(range(1, 65)) and max(r["rows"] for r in files) < 2 * 125
    for column, value, most in (("status", "FAILED", 0.2), ("bank_id", 3, 0.5), ("mode_id", 3, 0.5),
                                ("txn_time", dt.datetime(2025, 2, 1), 0.5)):
        assert sum(r["rows"] for r in files if r[f"min_{column}"] <= value <= r[f"max_{column}"]) <= most * 8000


def test_audit_sample_prefers_large_amounts_and_repeats(spark):
    rows = [payment(i, "FAILED", amount="1000" if i < 100 else "1") for i in range(1100)]
    rows += [payment(2000, "SUCCESS", amount="99999"), payment(2001, "FAILED", amount="0"), payment(2002, "FAILED", amount=None)]
    settled = frame(spark, "payments", rows)
    drawn = audit_sample(settled, k=50).collect()
    assert sorted(r["draw_no"] for r in drawn) == list(range(1, 51)) and len({r["txn_id"] for r in drawn}) == 50
    assert sum(r["txn_id"] < 100 for r in drawn) >= 45
    assert sorted(drawn) == sorted(audit_sample(settled.repartition(7, F.rand(3)), k=50).collect())
    assert audit_sample(settled, k=5000).count() == 1100
