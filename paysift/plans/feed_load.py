"""Loading feed batches: typed rows and quarantine, and merging corrections into payments.

Typed and quarantined lines are appended to two tables partitioned by batch_id. What is
loaded is decided line by line: lines that are already in either table are skipped, so a
rerun adds nothing, lines that land later for a loaded batch are added to it, and a run
that was interrupted is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysift.operators import feed as fd
from paysift.plans.publish import new_version_id, publish, published_version, read_published, version_path


# Lines of one batch that go to one file; a larger batch is split.
LINES_PER_FILE = 1_000_000


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """A table partitioned by batch_id, or None if nothing has been written yet.

    Batch ids are text; left to itself, Spark would read an id such as 007 as a number.
    """
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    fields = [StructField("batch_id", StringType()) if f.name == "batch_id" else f for f in found]
    return spark.read.schema(StructType(fields)).parquet(path)


def _append_lines(df: DataFrame, path: str) -> None:
    """Appends lines, gathered by batch so that each batch gets few files."""
    part = F.floor(F.col("line_no") / LINES_PER_FILE)
    df.repartition("batch_id", part).write.mode("append").partitionBy("batch_id").parquet(path)


def ingest_feed_batches(spark: SparkSession, feed: DataFrame, lookups: Mapping[str, DataFrame],
                        target: str) -> dict[str, int]:
    """Append the valid lines not loaded yet to ``target``/valid, the rest to ``target``/quarantine.

    Returns how many batches had new lines.
    """
    valid_path, bad_path = f"{target}/valid", f"{target}/quarantine"
    new_lines = fd.distinct_lines(feed)
    for path in (valid_path, bad_path):
        loaded = _read_batches(spark, path)
        if loaded is not None:
            new_lines = new_lines.join(loaded.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
    parsed = fd.parse_lines(new_lines, lookups).cache()
    try:
        count = parsed.select("batch_id").distinct().count()
        if count:
            _append_lines(fd.valid_rows(parsed), valid_path)
            _append_lines(fd.quarantine_rows(parsed), bad_path)
        return {"new_batches": count}
    finally:
        parsed.unpersist()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Typed rows of every loaded batch, in the column order of the feed ingest."""
    return _read_batches(spark, f"{target}/valid").select(*fd.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines that have not been repaired and loaded since."""
    found = _read_batches(spark, f"{target}/quarantine")
    if found is None:  # no line was ever rejected
        return spark.createDataFrame([], "batch_id string, line_no int, failed_column string")
    found = found.select("batch_id", "line_no", "failed_column")
    loaded = _read_batches(spark, f"{target}/valid")
    return found if loaded is None else found.join(loaded, ["batch_id", "line_no"], "left_anti")


def repair_quarantined_lines(spark: SparkSession, feed: DataFrame, lookups: Mapping[str, DataFrame],
                             target: str) -> DataFrame:
    """Loads quarantined lines that are valid once written properly; returns all that were, with ``repaired_columns``.

    Being in the typed table is what takes a line out of quarantine, so a single write moves it. A rerun, also after a
    stop half-way, adds only lines that are still quarantined.
    """
    keys = ["batch_id", "line_no"]
    repaired = fd.repaired_lines(feed, lookups)
    _append_lines(repaired.drop("repaired_columns").join(read_quarantine(spark, target), keys, "left_semi"),
                  f"{target}/valid")
    return read_ingested(spark, target).join(repaired.select(*keys, "repaired_columns"), keys).select(
        *fd.TYPED_COLUMNS, "repaired_columns")


def publish_payments(spark: SparkSession, payments: DataFrame, base: str) -> str:
    """Write ``payments`` as a new published version of the merged payments table.

    Besides the payment columns the table keeps what orders versions: their source, batch and line.
    """
    if "_source" not in payments.columns:
        payments = fd.payment_versions(payments)
    version = new_version_id()
    payments.write.mode("errorifexists").parquet(version_path(base, version, "payments"))
    publish(spark, base, version, ["payments"])
    return version


def merge_feed_into_payments(spark: SparkSession, base: str, valid: DataFrame) -> str:
    """Merge typed feed rows into the published payments table by txn_id; newest version wins.

    The merged table is written as a new version and published only when complete.
    Merging batches again, also older ones after newer ones, changes nothing.
    """
    if published_version(spark, base) is None:
        raise FileNotFoundError(f"no payments table published under {base}")
    return publish_payments(spark, fd.merge_versions(read_published(spark, base, "payments"), valid), base)
