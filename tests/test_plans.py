"""Writes: versioned publishing, rollback on rejection, layout, round trips, incremental state."""

from __future__ import annotations

import datetime as dt

import pytest

from paysift import jobs
from paysift.operators import versions as vx
from paysift.plans import reports as rp
from paysift.schemas import SCHEMAS
from tests.builders import frame


def test_quality_gate_fails_after_writing_report(spark, scratch, small_root):
    from paysift.sources import Star
    star = Star(spark, small_root)
    tables = {n: star.table(n) for n in list(SCHEMAS)}
    settled = vx.settled_payments(vx.current_payments(star.payments))
    with pytest.raises(rp.QualityGateError):
        rp.write_quality_report(spark, tables, settled, scratch)
    report = spark.read.parquet(scratch + "/report")
    assert report.where("rule = 'domain' AND NOT passed").count() == 1
    assert spark.read.parquet(scratch + "/offending/domain/payments").count() > 0


def test_report_writers_write_every_table(spark, small_root):
    index = {r["table_name"]: r["rows"] for r in jobs.failure_diagnostics_report(spark, small_root).collect()}
    assert len(index) == 11 and index["failure_by_bank"] == 12 and index["status_summary"] == 2
    dash = {r["table_name"]: r["rows"] for r in jobs.dashboard_datasets(spark, small_root).collect()}
    assert dash["weekday_hour_heatmap"] == 7 and dash["kpi_summary"] == 1


def test_typed_csv_read_keeps_quoted_commas(spark, scratch):
    from paysift.sources.csv import read_csv_table, write_csv
    merchants = frame(spark, "merchants", [(1, 'Made-up "Store", Ltd', None), (2, "  padded  ", "Groceries")])
    write_csv(merchants, scratch)
    back = sorted(read_csv_table(spark, "merchants", scratch).collect())
    assert back == sorted(merchants.collect())
