"""Typed scans of the payment star stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysift.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; Parquet filters and pruning apply."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Star:
    """Lazy handles on every table of the star under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def payment_feed(self) -> DataFrame:
        return self.table("payment_feed")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def banks(self) -> DataFrame:
        return self.table("banks")

    @property
    def payment_modes(self) -> DataFrame:
        return self.table("payment_modes")

    @property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @property
    def failure_reasons(self) -> DataFrame:
        return self.table("failure_reasons")
