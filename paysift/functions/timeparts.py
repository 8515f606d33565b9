"""Time parts of wall-clock payment times (TIMESTAMP_NTZ), free of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: Column | str = "txn_time") -> Column:
    """Hour 0-23 of the time as written."""
    return F.hour(_col(ts)).cast("int")


def weekday_name(ts: Column | str = "txn_time") -> Column:
    """English three-letter day name, Mon to Sun."""
    return F.date_format(_col(ts), "EEE")


def month_start(ts: Column | str = "txn_time") -> Column:
    """First day of the month, as DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock time read as UTC."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("SECOND", epoch, _col(ts))
