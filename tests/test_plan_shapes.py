"""Physical plans: no Python in any plan, pruned scans, broadcast lookups, one shuffle of the fact."""

from __future__ import annotations

import contextlib
import io

import pytest

from paysift import jobs
from tests.test_reference_sql import PURE

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE + ["score_failure_risk", "reason_weights", "weighted_reason_choice",
                                         "assign_amount", "assign_outcome", "approx_distinct_payers_by_bank",
                                         "approx_amount_quantiles_by_mode", "stratified_sample_payments"])
def test_no_python_in_plans(spark, small_root, name):
    text = plan_text(getattr(jobs, name)(spark, small_root))
    assert not any(node in text for node in PYTHON_NODES)


def test_diagnostic_scans_only_needed_columns_and_broadcasts_lookups(spark, small_root):
    text = plan_text(jobs.failure_by_bank(spark, small_root))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "txn_id" in line][0]
    assert "user_id" not in scan and "merchant_id" not in scan and "bank_id" in scan
    assert "BroadcastHashJoin" in text


def test_filter_reaches_the_scan(spark, small_root):
    from pyspark.sql import functions as F
    from paysift.sources import Star
    text = plan_text(Star(spark, small_root).payments.where(F.col("bank_id") == 12).select("txn_id"))
    assert "PushedFilters: [IsNotNull(bank_id), EqualTo(bank_id,12)]" in text


def test_orphan_check_counts_values_before_any_join(spark, small_root):
    text = plan_text(jobs.orphan_foreign_keys(spark, small_root))
    assert "LeftAnti" not in text


def test_payer_profile_keeps_no_hash_table_of_slices(spark, small_root):
    tree = plan_text(jobs.user_failure_profile(spark, small_root)).split("\n\n")[0]
    # Partial and final, for the payers.
    assert tree.count("HashAggregate") == 2


def test_payer_bitmaps_are_built_after_the_shuffle(spark, small_root):
    from paysift.plans.selections import summarize
    assert "REPARTITION_BY_NUM" in plan_text(summarize(jobs.enriched_payments(spark, small_root)))


def test_file_ranges_sort_no_payments(spark, small_root):
    from paysift.plans.layout import file_ranges
    from paysift.sources import Star
    tree = plan_text(file_ranges(Star(spark, small_root).payments)).split("\n\n")[0]
    # The payments are aggregated in hash tables; only the few rows after that are sorted.
    assert "Aggregate" in tree and tree.rindex("HashAggregate") > tree.rindex("SortAggregate")
    assert tree.rindex("HashAggregate") > tree.rindex("- Sort")
