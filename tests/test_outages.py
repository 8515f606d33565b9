"""Worst outages against all runs of payments, and payers' returns on exact day limits; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from paysift.operators.outages import worst_outages
from tests.builders import T0, frame, lookups, payment


def every_run(rows):
    """The best run of one bank's payments in one month, found by trying all."""
    rate = Fraction(sum(r[8] == "FAILED" for r in rows), len(rows))
    rows = sorted(rows, key=lambda r: (r[7], r[0]))
    runs = []
    for i in range(len(rows)):
        for j in range(i, len(rows)):
            failed = [r for r in rows[i:j + 1] if r[8] == "FAILED"]
            runs.append((2 * rate * (j + 1 - i) - len(failed), j + 1 - i, i, rows[i][7], rows[j][7], len(failed),
                         len({r[1] for r in failed} - {None}), sum(r[6] for r in failed)))
    best = min(runs)
    return (best[3], best[4], best[1], best[5], pytest.approx(float(-best[0])), best[6], best[7]) if best[0] < 0 else None


@pytest.mark.parametrize("seed", range(4))
def test_worst_outage_is_the_best_of_all_runs(spark, seed):
    draw = random.Random(seed)
    # Few distinct times, some in other slices, so that runs tie and cross slices.
    rows = [payment(i, draw.choice(["FAILED", "SUCCESS", "SUCCESS", "SUCCESS"]), bank_id=draw.choice([1, 2]),
                    user_id=draw.choice([None, 1, 2, 3]), txn_time=T0 + dt.timedelta(seconds=150 * draw.randrange(12)))
            for i in range(70)]
    got = {r["bank_name"]: tuple(r)[2:] for r in worst_outages(frame(spark, "payments", rows), lookups(spark)["banks"]).collect()}
    assert got == {"Aravali Union Bank": every_run([r for r in rows if r[2] == 1]),
                   "Coral Coast Bank": every_run([r for r in rows if r[2] == 2])}


def test_no_outage_without_failures_or_where_all_fail(spark):
    rows = [payment(1), payment(2), payment(3, "FAILED", bank_id=2)]
    assert worst_outages(frame(spark, "payments", rows), lookups(spark)["banks"]).count() == 0
