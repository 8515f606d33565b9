"""Small hand-built stars for edge cases. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from paysift.schemas import SCHEMAS

BANKS = [(1, "Aravali Union Bank"), (2, "Coral Coast Bank"), (12, "Nilgiri Commerce Bank")]
MODES = [(1, "UPI"), (2, "Credit Card"), (3, "Debit Card"), (4, "Net Banking"), (5, "Wallet")]
DEVICES = [(1, "Android", "15"), (4, "Android", "9"), (5, "iOS", "18"), (9, "Web", None)]
REASONS = [(1, "Insufficient funds"), (2, "Issuer server timeout"), (4, "Gateway error"), (8, "Gateway error")]

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, 12, 0, 0)  # a Monday


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def payment(txn_id: int, status: str = "SUCCESS", bank_id: int = 1, mode_id: int = 1, device_id: int = 5,
            amount="100.00", txn_time: dt.datetime = T0, reason_id=None, user_id=7, merchant_id=1,
            ingested_at: dt.datetime | None = None) -> tuple:
    arrived = ingested_at or (txn_time + dt.timedelta(seconds=5)).replace(tzinfo=UTC)
    amt = None if amount is None else Decimal(amount)
    return (txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amt, txn_time, status, reason_id, arrived)


def lookups(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "banks": frame(spark, "banks", BANKS),
        "payment_modes": frame(spark, "payment_modes", MODES),
        "devices": frame(spark, "devices", DEVICES),
        "failure_reasons": frame(spark, "failure_reasons", REASONS),
        "merchants": frame(spark, "merchants", [(1, "Made-up Store, Ltd", "Groceries"), (2, "Other", None)]),
        "users": frame(spark, "users", [(7, "Test Payer", "Kanthal", dt.date(2024, 1, 1)),
                                        (8, "Second Payer", None, None)]),
    }
