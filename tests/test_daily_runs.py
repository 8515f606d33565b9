"""Daily loads and the stored selection summaries; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paysift.operators import enrich as en
from paysift.plans import daily_runs as dr
from paysift.plans import selections as sl
from tests.builders import UTC, frame, lookups, payment
from tests.test_feed import feed_of, line


def rows_of(df):
    return sorted(map(repr, df.collect()))


def arrivals(spark):
    def on(day, txn_id, status="SUCCESS", hour=12, **more):
        return payment(txn_id, status, ingested_at=dt.datetime(2025, 3, day, hour, tzinfo=UTC), **more)

    rows = [on(1, 1), on(1, 2, "PENDING"), on(1, 3, "FAILED", hour=0), on(1, 3, "FAILED", hour=23, amount="7.00"),
            on(2, 2, "FAILED", amount=None), on(5, 1, "SUCCESS"), on(5, 4, " failed ")]
    feed = feed_of(spark, [line("b1", 2, txn_id="3", status="SUCCESS"), line("b1", 3, amount="much"),
                           line("b1", 3, amount="much"), line("b1", 4, txn_id="9", status="FAILED", amount="5.50")])
    return frame(spark, "payments", rows + rows[:2]), feed


def test_figures_after_every_run(spark, scratch):
    payments, feed = arrivals(spark)
    landed = feed.agg(F.max(F.to_date("landed_at"))).first()[0]
    runs = {r["run_date"]: tuple(r)[1:] for r in dr.load_daily_runs(spark, payments, feed, lookups(spark), scratch).collect()}
    assert len(runs) == 3 + (landed not in {dt.date(2025, 3, d) for d in (1, 2, 5)})
    # Payments only, so that the figures don't depend on when the lines landed.
    alone = dr.load_daily_runs(spark, payments, feed.limit(0), lookups(spark), scratch + "-payments").orderBy("run_date")
    assert [[float(x) for x in tuple(r)[1:]] for r in alone.collect()] == [
        [0, 0, 3, 0, 2, 1, 50, 7], [0, 0, 0, 1, 3, 2, 66.67, 7], [0, 0, 1, 1, 4, 3, 75, 107]]


def test_selections_count_payers_once_and_refresh_single_days(spark, scratch):
    lk = lookups(spark)

    def enriched(rows):
        return en.enriched_payments(frame(spark, "payments", rows), lk["banks"], lk["payment_modes"], lk["devices"],
                                    lk["failure_reasons"])

    jan, feb, march = dt.datetime(2025, 1, 31, 23, 59), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 9)
    rows = [payment(1, txn_time=jan, user_id=32768), payment(2, "FAILED", txn_time=feb, user_id=32768, bank_id=2),
            payment(3, txn_time=march, user_id=32769), payment(4, "FAILED", txn_time=march, user_id=None, amount="3.00")]
    sl.refresh_summaries(spark, enriched(rows), scratch)

    def figures(month, months, bank=None):
        found = sl.selection_kpis(sl.read_summaries(spark, scratch)).where(
            (F.month("month") == month) & (F.col("months") == months) & F.col("bank_name").eqNullSafe(F.lit(bank))
            & F.col("mode_name").isNull()).collect()
        return [(r["total"], r["failed"], r["success_rate_pct"], float(r["revenue_lost"]), r["payers"], r["failed_payers"])
                for r in found]

    assert figures(3, 3) == [(4, 2, 50.0, 103.0, 2, 1)] and figures(2, 12) == [(2, 1, 50.0, 100.0, 1, 1)]
    assert figures(3, 3, "Coral Coast Bank") == [(1, 1, 0.0, 100.0, 1, 1)] and not figures(3, 1, "Coral Coast Bank")
    # The failed payment of February turns out to be one of March; other days are passed over though they differ now.
    moved = [rows[2], rows[3], payment(2, "FAILED", txn_time=march, user_id=5, bank_id=2)]
    days = spark.createDataFrame([(feb.date(),), (march.date(),)], "day date")
    sl.refresh_summaries(spark, enriched(moved), scratch, days)
    assert not figures(2, 1) and figures(3, 1) == [(3, 2, 33.3, 103.0, 2, 1)] and figures(3, 3) == [(4, 2, 50.0, 103.0, 3, 1)]
