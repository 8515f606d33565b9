"""Reading corpus tables and cutting lineage."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.storage import shared_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder; any path that Spark can read."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def find_package(spark: SparkSession) -> None:
    """Lets Python workers find this package also where it runs from its source folder instead of being installed."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` (null: empty) and those in ``more``, in this order."""
    find_package(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, from where later reads take it.

    A lost executor costs nothing but a reread, and what follows doesn't repeat the work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fold(key: Column, of: int) -> Column:
    """A stable number from 0 to ``of`` - 1 for splitting rows by key: CRC-32 of the key as text, modulo ``of``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % of
