"""Declared schemas of the payment star and its raw feed.

Tables are always read with these schemas, never inferred, so a drifted file fails
loudly instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

BANKS = T.StructType([
    T.StructField("bank_id", T.IntegerType()),
    T.StructField("bank_name", T.StringType()),
])

PAYMENT_MODES = T.StructType([
    T.StructField("mode_id", T.IntegerType()),
    T.StructField("mode_name", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("os_version", T.StringType()),
])

FAILURE_REASONS = T.StructType([
    T.StructField("reason_id", T.IntegerType()),
    T.StructField("reason_text", T.StringType()),
])

MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.IntegerType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

AMOUNT = T.DecimalType(12, 2)

PAYMENTS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("bank_id", T.IntegerType()),
    T.StructField("mode_id", T.IntegerType()),
    T.StructField("device_id", T.IntegerType()),
    T.StructField("merchant_id", T.IntegerType()),
    T.StructField("amount", AMOUNT),
    T.StructField("txn_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason_id", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The cells of a feed line, in file order, all text.
FEED_CELLS = [
    "txn_id", "user_id", "bank_id", "mode_id", "device_id", "merchant_id",
    "amount", "txn_time", "status", "reason_id",
]

PAYMENT_FEED = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_CELLS]
)

# Delivered CSV files, one row per line.
STAR_FILES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "banks": BANKS,
    "payment_modes": PAYMENT_MODES,
    "devices": DEVICES,
    "failure_reasons": FAILURE_REASONS,
    "merchants": MERCHANTS,
    "users": USERS,
    "payments": PAYMENTS,
    "payment_feed": PAYMENT_FEED,
    "star_files": STAR_FILES,
}

# The six lookups and the fact, in the order a load must respect (lookups first).
STAR_TABLES = ["users", "banks", "payment_modes", "devices", "merchants", "failure_reasons", "payments"]

# Primary key of each star table.
PRIMARY_KEYS = {
    "users": "user_id",
    "banks": "bank_id",
    "payment_modes": "mode_id",
    "devices": "device_id",
    "merchants": "merchant_id",
    "failure_reasons": "reason_id",
    "payments": "txn_id",
}

# Foreign keys of payments: column -> (lookup table, its key).
FOREIGN_KEYS = {
    "user_id": ("users", "user_id"),
    "bank_id": ("banks", "bank_id"),
    "mode_id": ("payment_modes", "mode_id"),
    "device_id": ("devices", "device_id"),
    "merchant_id": ("merchants", "merchant_id"),
    "reason_id": ("failure_reasons", "reason_id"),
}

# Columns that may not be NULL, per table.
REQUIRED_COLUMNS = {
    "users": ["user_id", "name"],
    "banks": ["bank_id", "bank_name"],
    "payment_modes": ["mode_id", "mode_name"],
    "devices": ["device_id", "device_type"],
    "merchants": ["merchant_id", "merchant_name"],
    "failure_reasons": ["reason_id", "reason_text"],
    "payments": ["txn_id", "user_id", "bank_id", "mode_id", "device_id", "merchant_id",
                 "amount", "txn_time", "status"],
}

# Declared text lengths in characters (VARCHAR(n) of the relational schema).
TEXT_LIMITS = [
    ("users", "name", 120),
    ("users", "city", 80),
    ("banks", "bank_name", 80),
    ("payment_modes", "mode_name", 40),
    ("devices", "device_type", 20),
    ("devices", "os_version", 20),
    ("merchants", "merchant_name", 120),
    ("merchants", "category", 40),
    ("failure_reasons", "reason_text", 80),
    ("payments", "status", 10),
]

# Unique label columns besides the keys.
UNIQUE_NAMES = [("banks", "bank_name"), ("payment_modes", "mode_name")]

SETTLED_STATUSES = ("SUCCESS", "FAILED")
