"""Typed CSV scans and writes in the layout of the loader's files.

Files have a header, cells by position, an empty cell for NULL, double-quoted cells for
text holding commas, quotes or line breaks (inner quotes doubled), and wall-clock
times written yyyy-MM-dd HH:mm:ss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.schemas import SCHEMAS

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, name: str, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Scan table ``name`` from CSV with its declared schema.

    ``mode`` FAILFAST (the default) makes a malformed line fail the job, as a strict
    loader would; PERMISSIVE turns unparseable cells into NULL instead.
    """
    return spark.read.schema(SCHEMAS[name]).options(**READ_OPTIONS).option("mode", mode).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header plus one line per row, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
