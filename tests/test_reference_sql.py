"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from paysift import jobs
from tests.helpers import assert_same, duck, reference_queries

REFERENCE = reference_queries()
# Queries whose job writes tables; they run once, on the small star, in test_writes.
WRITERS = {"export_payments_csv", "write_month_partitioned_payments", "data_quality_report",
           "incremental_daily_aggregates", "ingest_payment_feed", "upsert_feed_into_payments",
           "stream_ingest_payments", "stream_failure_windows", "stream_bank_totals", "stream_bank_alerts",
           "load_star_from_csv", "repair_quarantined_lines"}
PURE = sorted(n for n in REFERENCE if hasattr(jobs, n) and n not in WRITERS)


@pytest.fixture(scope="module")
def small_con(small_root):
    return duck(small_root)


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", PURE)
def test_small_star_matches_reference(spark, small_root, small_con, name):
    assert_same(getattr(jobs, name)(spark, small_root), small_con, REFERENCE[name])


@pytest.mark.parametrize("name", PURE)
def test_odd_rows_match_reference(spark, odd_root, odd_con, name):
    assert_same(getattr(jobs, name)(spark, odd_root), odd_con, REFERENCE[name])


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_writing_jobs_match_reference(spark, small_root, small_con, name):
    assert_same(getattr(jobs, name)(spark, small_root), small_con, REFERENCE[name])
