"""Loading a payment star from delivered CSV files, all tables or none.

A delivery is kept as the lines of its files. They are laid down as CSV files again, in order but cut into slices of
even size, so that one huge file doesn't end up in one task. Every table is then read with its declared types and
written as part of a new version. Only when all constraints hold is that version published; until then, and after any
error, readers see the previous one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysift.operators import quality as qc
from paysift.operators.feed import PLAIN_AMOUNT
from paysift.plans.load import LOOKUPS, LoadRejected
from paysift.plans.publish import new_version_id, publish, read_published, version_path
from paysift.schemas import (AMOUNT, FEED_CELLS, PAYMENTS, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, TEXT_LIMITS,
                             UNIQUE_NAMES)
from paysift.sources.csv import READ_OPTIONS

#: Table of the payments in a delivery; it has no arrival times.
FACT = "transactions"
FILE_SCHEMAS = {name: SCHEMAS[name] for name in LOOKUPS} | {FACT: StructType([PAYMENTS[c] for c in FEED_CELLS])}


def _header(table: str) -> str:
    return ",".join(FILE_SCHEMAS[table].fieldNames())


def file_faults(lines: DataFrame) -> DataFrame:
    """Files (``file_name``) that belong to no table, or whose first line isn't the header of theirs."""
    headers = F.create_map(*[F.lit(x) for table in FILE_SCHEMAS for x in (table, _header(table))])
    first = lines.groupBy("table", "file_name").agg(F.min(F.struct("line_no", "text")).alias("first"))
    expected = F.struct(F.lit(1).alias("line_no"), F.try_element_at(headers, F.col("table")).alias("text"))
    return first.where(~F.col("first").eqNullSafe(expected)).select("file_name")


def lay_down_csv(lines: DataFrame, path: str) -> set[str]:
    """Writes delivered lines (``file_name``, ``line_no``, ``text``) as CSV files without headers, one folder a table.

    The table is what comes before ``_p`` in the file's name. Raises ``LoadRejected`` for files that don't fit and for
    tables without a file. Returns the tables that have rows.
    """
    lines = lines.select(F.regexp_extract("file_name", "^(.*)_p", 1).alias("table"), "file_name", "line_no", "text")
    faults = [(row["file_name"], "header", 1) for row in file_faults(lines).limit(20).collect()]
    tables = {row["table"]: row["last"] > 1 for row in lines.groupBy("table").agg(F.max("line_no").alias("last")).collect()}
    faults += [(name, "missing", 1) for name in FILE_SCHEMAS if name not in tables]
    if faults:
        raise LoadRejected(faults)
    order = ["table", "file_name", "line_no"]
    rows = lines.where(F.col("line_no") > 1).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.select("table", "text").write.partitionBy("table").text(path)
    return {name for name, filled in tables.items() if filled}


def read_laid_down(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table with its declared types. A line that doesn't fit them makes the job fail."""
    schema = FILE_SCHEMAS[table]
    # Amounts are read as text first: Spark's CSV parser would round them and skip thousands separators.
    cells = StructType([StructField(f.name, StringType()) if f.name == "amount" else f for f in schema])
    options = READ_OPTIONS | {"header": "false", "multiLine": "false", "lineSep": "\n", "mode": "FAILFAST"}
    rows = spark.read.schema(cells).options(**options).csv(f"{path}/table={table}")
    if "amount" not in schema.fieldNames():
        return rows
    amount = F.when(F.col("amount").rlike(PLAIN_AMOUNT), F.col("amount").try_cast(AMOUNT))
    wrong = F.raise_error(F.concat(F.lit("malformed amount: "), F.col("amount"))).cast(AMOUNT)
    return rows.withColumn("amount", F.when(F.col("amount").isNotNull(), F.coalesce(amount, wrong)))


def star_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``rule`` and ``violations`` over every constraint of a typed star, zeros left out."""
    star = {("payments" if name == FACT else name): df for name, df in tables.items()}
    counted = [
        qc.check_primary_keys(star, PRIMARY_KEYS).select(
            "table_name", F.lit("primary_key"), F.col("null_keys") + F.col("excess_rows")),
        qc.check_unique_names(star, UNIQUE_NAMES).select("table_name", F.lit("unique"), "rows"),
        qc.null_counts(star, REQUIRED_COLUMNS).select("table_name", F.lit("not_null"), "null_rows"),
        qc.text_length_violations(star, TEXT_LIMITS).select("table_name", F.lit("length"), "violations"),
        qc.orphan_foreign_keys(star["payments"], star).select(F.lit(FACT), F.lit("foreign_key"), "orphan_rows"),
        qc.status_domain_violations(star["payments"]).select(F.lit(FACT), F.lit("domain"), "rows"),
    ]
    rows = counted[0]
    for more in counted[1:]:
        rows = rows.union(more)
    rows = rows.toDF("table_name", "rule", "n").replace("payments", FACT, "table_name")
    return rows.groupBy("table_name", "rule").agg(F.sum("n").alias("violations")).where("violations > 0")


def publish_star(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> dict[str, int]:
    """Writes the seven tables as one version, checks them and publishes them; returns the rows of each.

    Raises ``LoadRejected`` and publishes nothing if a constraint is broken.
    """
    version, written = new_version_id(), {}
    for name, df in tables.items():
        df.write.parquet(version_path(target, version, name))
        written[name] = spark.read.schema(df.schema).parquet(version_path(target, version, name))
    found = [tuple(row) for row in star_violations(written).collect()]
    if found:
        raise LoadRejected(found)
    publish(spark, target, version, list(tables))
    return {row["table_name"]: row["rows"] for row in qc.table_row_counts(written).collect()}


def load_star_from_csv(spark: SparkSession, lines: DataFrame, target: str) -> dict[str, int]:
    """Lays the delivered lines down as CSV files under ``target``, and loads and publishes the star in them.

    Returns the rows of each table.
    """
    files = f"{target}/files/{new_version_id()}"
    filled = lay_down_csv(lines, files)
    return publish_star(spark, {name: read_laid_down(spark, files, name) if name in filled else
                                spark.createDataFrame([], schema) for name, schema in FILE_SCHEMAS.items()}, target)


def labelled_transactions(spark: SparkSession, target: str) -> DataFrame:
    """The published payments with the labels of their payer, merchant, bank, mode, device and reason."""
    star = {name: read_published(spark, target, name, schema) for name, schema in FILE_SCHEMAS.items()}
    rows = star[FACT].join(star["users"].withColumnRenamed("name", "user_name"), "user_id")
    for name in ("merchants", "banks", "payment_modes", "devices"):
        rows = rows.join(star[name], PRIMARY_KEYS[name])
    return rows.join(star["failure_reasons"], "reason_id", "left").select(
        "txn_id", "user_name", "city", "merchant_name", "category", "bank_name", "mode_name", "device_type",
        "os_version", "amount", "txn_time", "status", "reason_text")
